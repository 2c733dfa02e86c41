"""Score documents for toxicity with a small recurrent network over all their windows of words.

The network (see ``gated_network``) learns on the driver from a bounded number of labelled texts.
Labels belong to documents, not to windows: after a first pass in which every window has its
document's label, toxic documents keep only the windows that the network finds toxic, and the windows of
others that it finds most toxic are learned as well. A document
scores as its most toxic window does, turned into a probability on other labelled documents.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.llm.gated_network import GatedNetwork, cut_windows, joined
from surveylake.llm.shared import Shared
from surveylake.llm.words import blocks
from surveylake.sources.tables import read_table

THRESHOLD = 0.3
SAMPLE = {1: 2000, 0: 6000}  # labelled documents to learn from, by label; a quarter as many calibrate
TRAINING_WINDOWS = 1 << 16  # of all windows of these documents, for the first pass
MIN_TEXTS = 5  # a word of fewer sampled texts has no vector of its own
SHARD_BYTES = 1 << 20


def window_peaks(net: GatedNetwork, texts: pa.Array) -> np.ndarray:
    """Logit of the most toxic window of every text."""
    peaks = np.full(len(texts), -np.inf)
    for a, b in blocks(texts, SHARD_BYTES):
        windows = cut_windows(texts[a:b])
        np.maximum.at(peaks, windows.text_of + a, net.logits(windows))
    return peaks


def train_network(texts: pa.Array, toxic: np.ndarray, seed: int = 0) -> GatedNetwork:
    if not len(texts):
        texts, toxic = pa.array([""]), np.zeros(1, int)
    windows = joined([cut_windows(texts[a:b]) for a, b in blocks(texts, SHARD_BYTES)])
    n_words = len(windows.word_hash)
    in_texts = np.zeros(n_words + 1, np.int64)
    for a, b in itertools.pairwise([*np.searchsorted(windows.text_of, np.arange(0, len(texts), 64)), len(windows.text_of)]):
        pairs = np.unique(windows.words[a:b] + windows.text_of[a:b, None] * (n_words + 1))
        in_texts += np.bincount(pairs % (n_words + 1), minlength=n_words + 1)
    net = GatedNetwork(np.sort(windows.word_hash[in_texts[:n_words] >= MIN_TEXTS]), seed=seed)
    labels, random = toxic[windows.text_of], np.random.default_rng(seed)
    some = random.permutation(len(labels))[:TRAINING_WINDOWS]
    for turn in range(2):
        rows = some
        if turn:
            logits = net.logits(windows)
            peaks = np.full(len(texts), -np.inf)
            np.maximum.at(peaks, windows.text_of, logits)
            # The windows that decide, of all texts, and others of texts that are not toxic.
            decides = logits >= np.where(labels == 1, np.minimum(peaks[windows.text_of], 0), peaks[windows.text_of])
            rows = np.union1d(np.flatnonzero(decides), some[labels[some] == 0])
        net.fit(windows, labels, rows, epochs=1, batch=int(np.clip(len(rows) // 100, 16, 256)), seed=seed + turn)
    return net


def calibrate(peaks: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability of toxicity by peak (logistic regression, slope not below 0)."""
    if len(set(toxic)) < 2:
        return 0.0, float(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5)))
    x = np.stack([peaks, np.ones(len(peaks))], 1)
    beta, prior = np.array([1.0, 0.0]), np.diag([0.5, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (toxic - p)) - prior @ (beta - [1, 0])
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + prior, gradient)
        beta = beta + np.clip(step, -1, 1)
    return max(0.0, float(beta[0])), float(beta[1])


class ToxicityModel:
    """A trained network and its calibration."""

    def __init__(self, net: GatedNetwork, slope: float, offset: float):
        self.net, self.slope, self.offset = net, slope, offset

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * window_peaks(self.net, texts) + self.offset, -30, 30)))


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   toxic: str = "toxic") -> ToxicityModel:
    """Fit on documents with a label of 0 or 1; see the constants for how many.

    Documents without a label, text or id are left out. With labels of one kind only, every text
    gets the same score.
    """
    known = labels.select(labels[f"`{doc_id}`"].alias("of"), labels[f"`{toxic}`"].cast("int").alias("label")).filter(
        F.col("of").isNotNull() & F.col("label").isin(0, 1)).distinct()
    chance = F.xxhash64("of").bitwiseAND((1 << 53) - 1) / (1 << 53)
    known = known.withColumn("chance", F.pmod(chance * 5, F.lit(1))).withColumn("calibrates", chance * 5 < 1)
    counts = {(r.label, r.calibrates): r["count"] for r in known.groupBy("label", "calibrates").count().collect()}
    limits = {k: SAMPLE[k[0]] // (4 if k[1] else 1) for k in counts}
    picked = F.lit(False)
    for (label, calibrates), n in counts.items():
        picked |= ((F.col("label") == label) & (F.col("calibrates") == calibrates)
                   & (F.col("chance") * n < limits[label, calibrates]))
    # About as many rows as the sample has.
    sample = (docs.select(docs[f"`{doc_id}`"].alias("id"), docs[f"`{text}`"].alias("text")).dropna()
              .join(F.broadcast(known.filter(picked)), F.col("id") == F.col("of")))
    rows = sample.filter("not calibrates").select("chance", "label", "text").toArrow()
    rows = rows.sort_by([(c, "ascending") for c in rows.column_names]).combine_chunks()
    net = train_network(pa.concat_arrays(rows["text"].chunks) if len(rows) else pa.array([], pa.string()), rows["label"].to_numpy())
    shared = Shared(docs.sparkSession, net)

    def peaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(window_peaks(shared.value, batch["text"]))],
                                             ["label", "peak"])

    seen = sample.filter("calibrates").select("label", "text").mapInArrow(peaks, "label int, peak double").collect()
    found = np.array([r.label for r in seen], int)
    # Toxic documents are sampled more densely than others.
    weight = np.array([counts[label, True] / min(counts[label, True], limits[label, True]) for label in found])
    return ToxicityModel(net, *calibrate(np.array([r.peak for r in seen]), found, weight))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """``row`` (a struct of the columns ``keep``, all by default) and ``score`` (0 to 1) of every document.

    A null or empty text is scored as one window without words.
    """
    shared = Shared(docs.sparkSession, model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    # Only texts go to Python. Filters on the score must not have it computed twice.
    scored = F.arrow_udf(score, "double").asNondeterministic()
    own = [docs[f"`{c}`"] for c in (docs.columns if keep is None else keep)]
    return docs.select(F.struct(*own).alias("row"), scored(docs[f"`{text}`"]).alias("score"))


def without_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more; columns stay as they are."""
    kept = score_toxicity(docs, model, text=text).filter(F.col("score") < threshold)
    return kept.select(*(F.col(f"row.`{c}`") for c in docs.columns))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted.

    A quarter of the documents, chosen by a checksum of the id, is held out: their labels are not used.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    scored = score_toxicity(docs, model, keep=["doc_id"]).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
