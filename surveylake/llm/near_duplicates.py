"""Group near-duplicate documents: consistent weighted sampling, bands, then exact verification.

A document is the set of its runs of five words, each weighted by how often it occurs there times its
inverse document frequency. Frequencies come from one sketch of counters over all documents; its error
is a small share of the documents, and runs below that share all have the highest weight.

Every text draws samples such that two texts agree on a sample with the probability of their weighted
Jaccard similarity; further samples ignore the weights and stand for the plain similarity. Texts that agree
on all samples of a band share a bucket, and links are looked for there, never between all pairs:

1. with one text of the bucket, the same in all bands, which connects most copies;
2. with the text that has most links so far, the original of copies edited in different places;
3. where a bucket still holds several groups, within parts of it: texts of like length, and texts that agree
   on further samples.

Links are verified on the runs themselves. Groups are the connected texts. With ``exact``, texts instead meet
on the rare runs that alike texts must share. No link is lost then, but every such pair is looked at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.llm.links import connected, stored
from surveylake.llm.shared import Shared
from surveylake.llm.words import blocks, cut_words, mix
from surveylake.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
PLAIN_BANDS, PLAIN_ROWS = 10, 4
SHARD_BYTES = 1 << 20
_COUNTER_BITS = 18
_COMMON = 0.01  # the smallest document frequency that the sketch tells apart
_TABLE_BITS = 16
_ROUNDING = 1e-4  # bounds are this much wider, relative to the whole, than exact numbers need


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all runs of SHINGLE words, sorted within each text, and the texts' bounds.

    A text of fewer words, but not none, is one run.
    """
    words = cut_words(texts)
    n_words = np.diff(words.bounds)
    count = np.where(n_words > 0, np.maximum(n_words - SHINGLE + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(count)])
    text = np.repeat(np.arange(len(texts)), count)
    at = np.arange(bounds[-1]) - bounds[text] + words.bounds[text]
    padded = np.concatenate([words.hashes, np.zeros(SHINGLE, np.uint64)])
    run = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        run = mix(run + np.where(k < n_words[text], padded[at + k], np.uint64(k)))
    keyed = np.sort(text.astype(np.uint64) << np.uint64(32) | run >> np.uint64(32))
    return (keyed & np.uint64(0xFFFFFFFF)).astype(np.uint32), bounds


def _distinct(runs: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of each text, how often each occurs, and the new bounds."""
    new = np.ones(len(runs), bool)
    new[1:] = runs[1:] != runs[:-1]
    new[bounds[:-1][bounds[:-1] < len(runs)]] = True
    first = np.flatnonzero(new)
    return runs[first], np.diff(np.append(first, len(runs))), np.searchsorted(first, bounds)


class Weights:
    """Weight of runs: occurrences in the text times inverse document frequency.

    ``seen`` has the documents counted by each counter of the sketch. It puts runs in order, rare ones first.
    """

    def __init__(self, n_docs: int, seen: np.ndarray):
        self.seen = np.minimum(seen, (1 << 32) - 1).astype(np.uint64)
        self.idf = np.full(len(seen), np.log1p(1 / _COMMON), np.float32)
        common = (seen > 0) & (seen >= _COMMON * n_docs)
        self.idf[common] = np.log1p(n_docs / np.minimum(seen[common], n_docs))

    def of(self, runs: np.ndarray, times: np.ndarray) -> np.ndarray:
        return times * self.idf[runs & ((1 << _COUNTER_BITS) - 1)]


def run_frequencies(docs: DataFrame, text: str = "text") -> Weights:
    """Document frequencies of all runs, from counters that runs share by hash."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << _COUNTER_BITS, np.int64)
        for batch in batches:
            for a, b in blocks(batch["text"], SHARD_BYTES):
                runs, _, _ = _distinct(*shingles(batch["text"][a:b]))
                counters += np.bincount(runs & ((1 << _COUNTER_BITS) - 1), minlength=len(counters))
        used = np.flatnonzero(counters)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counters[used])], ["counter", "n"])

    n_docs = docs.count()
    total = (docs.select(docs[f"`{text}`"].alias("text")).mapInArrow(count, "counter int, n long")
             .groupBy("counter").agg(F.sum("n").alias("n"))).toArrow()
    seen = np.zeros(1 << _COUNTER_BITS, np.int64)
    seen[total["counter"].to_numpy()] = total["n"].to_numpy()
    return Weights(n_docs, seen)


class Sampler:
    """Improved consistent weighted sampling, and plain sampling.

    For a run of weight S, with r and c from Gamma(2, 1) and b from U(0, 1), all fixed by the run:
    t = floor(ln S / r + b) and ln a = ln c - r (t - b + 1). The run with the smallest a is drawn, and
    texts agree when they draw the same run with the same t. The random numbers come from a table that
    every sample enters by another hash of the run. A plain sample is the run with the smallest hash.
    """

    def __init__(self, weights: Weights, seed: int = 1):
        random = np.random.default_rng(seed)
        size = 1 << _TABLE_BITS
        self.weights = weights
        self.r, self.b = random.gamma(2, 1, size), random.random(size)
        self.log_c = np.log(random.gamma(2, 1, size))
        samples = BANDS * ROWS + PLAIN_BANDS * PLAIN_ROWS
        self.enter = random.integers(1 << 62, size=samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.usual = np.log(weights.idf.max())
        self.usual_rank = self._rank(self.usual, np.arange(size))

    def _rank(self, log_weight: np.ndarray | float, at: np.ndarray) -> np.ndarray:
        """ln a as an integer of the same order, in the upper half."""
        r, b = self.r[at], self.b[at]
        log_a = self.log_c[at] - r * (np.floor(log_weight / r + b) - b + 1)
        return np.clip((log_a + 128) * (1 << 24), 0, (1 << 32) - 1).astype(np.uint64) << np.uint64(32)

    def bands(self, runs: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For every text: a number for each band, and for each band 16 bits of each of four samples outside it;
        number and weight of its distinct runs. A text without runs has zeros."""
        runs, times, bounds = _distinct(runs, bounds)
        size = np.diff(bounds)
        weight = self.weights.of(runs, times)
        log_weight = np.log(weight)
        unusual = np.flatnonzero(np.abs(log_weight - self.usual) > 1e-6)
        log_weight = log_weight[unusual]
        spread, own = mix(runs.astype(np.uint64)), runs.astype(np.uint64)
        some, start = size > 0, bounds[:-1][size > 0]
        samples = np.zeros((len(self.enter), len(size)), np.uint64)
        for k, factor in enumerate(self.enter):
            entered = spread * factor
            if k < BANDS * ROWS:
                at = entered >> np.uint64(64 - _TABLE_BITS)
                entered = self.usual_rank[at]
                entered[unusual] = self._rank(log_weight, at[unusual])
                entered |= own
            if len(start):
                samples[k, some] = mix(np.minimum.reduceat(entered, start))
        found, further = [], []
        for rows, band in ((ROWS, samples[:BANDS * ROWS]), (PLAIN_ROWS, samples[BANDS * ROWS:])):
            for k in range(0, len(band), rows):
                number = np.zeros(len(size), np.uint64)
                for sample in band[k:k + rows]:
                    number = mix(number + sample)
                found.append(number)
                others = np.roll(band, -k - rows, axis=0)[:4] >> np.uint64(48)
                further.append(sum(other << np.uint64(16 * i) for i, other in enumerate(others)))
        total = np.concatenate([[0], np.cumsum(weight, dtype=np.float64)])
        return np.stack(found, 1), np.stack(further, 1), size, total[bounds[1:]] - total[bounds[:-1]]


class FirstRuns(NamedTuple):
    """The runs by which alike texts meet, text by text.

    ``left`` and ``left_weight`` are the number and the weight of the text's distinct runs from this one
    on, ``size`` and ``weight`` those of the whole text.
    """

    runs: np.ndarray
    left: np.ndarray
    left_weight: np.ndarray
    bounds: np.ndarray
    size: np.ndarray
    weight: np.ndarray


def first_runs(runs: np.ndarray, bounds: np.ndarray, weights: Weights, threshold: float) -> FirstRuns:
    """Runs of each text, rare ones first, as long as those from there on make up ``threshold`` of the text."""
    runs, times, bounds = _distinct(runs, bounds)
    size = np.diff(bounds)
    text = np.repeat(np.arange(len(size)), size)
    seen = weights.seen[runs & ((1 << _COUNTER_BITS) - 1)]
    order = np.argsort(text.astype(np.uint64) << np.uint64(32) | seen, kind="stable")
    sums = np.concatenate([[0], np.cumsum(weights.of(runs, times)[order], dtype=np.float64)])
    weight = sums[bounds[1:]] - sums[bounds[:-1]]
    left, left_weight = bounds[1:][text] - np.arange(len(runs)), sums[bounds[1:]][text] - sums[:-1]
    least = threshold - _ROUNDING
    first = np.flatnonzero((left >= least * size[text]) | (left_weight >= least * weight[text]))
    return FirstRuns(runs[order][first], left[first], left_weight[first], np.searchsorted(first, bounds), size, weight)


def similarity(a: np.ndarray, b: np.ndarray, weights: Weights) -> float:
    """Weighted or plain Jaccard similarity of two texts' sorted runs, whichever is larger."""
    a, n_a, _ = _distinct(a, np.array([0, len(a)]))
    b, n_b, _ = _distinct(b, np.array([0, len(b)]))
    common, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = weights.of(common, np.minimum(n_a[in_a], n_b[in_b])).sum()
    plain = len(common) / (len(a) + len(b) - len(common))
    return max(plain, float(shared / (weights.of(a, n_a).sum() + weights.of(b, n_b).sum() - shared)))


def _alike(x: str, y: str, threshold: float) -> Column:
    """Whether the sizes or weights of two texts allow a similarity of ``threshold``."""
    pairs = [(F.col(f"{x}.{c}"), F.col(f"{y}.{c}")) for c in ("size", "weight")]
    return F.greatest(*(F.least(a, b) / F.greatest(a, b) for a, b in pairs)) >= threshold - _ROUNDING


def _pairs(met: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs (a, b) of the columns ``one`` and ``other``, without a text and itself."""
    return (met.filter((F.col("one.key") != F.col("other.key")) & _alike("one", "other", threshold))
            .select(F.least("one.key", "other.key").alias("a"), F.greatest("one.key", "other.key").alias("b")).distinct())


def _verified(pairs: DataFrame, vectors: DataFrame, weights: Shared, threshold: float) -> DataFrame:
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [similarity(np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32),
                               weights.value) >= threshold for x, y in zip(batch["of_a"], batch["of_b"], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    return (pairs.join(vectors.toDF("a", "of_a"), "a").join(vectors.toDF("b", "of_b"), "b")
            .mapInArrow(check, "a long, b long"))


def _sampled_links(texts: DataFrame, vectors_of: Callable[[DataFrame], DataFrame], weights: Shared, threshold: float) -> DataFrame:
    """Links found in the buckets of all bands."""
    one = F.struct("key", "size", "weight")
    entries = texts.select(one.alias("one"), F.posexplode(F.arrays_zip("bands", "further")).alias("nr", "at")).select(
        "one", F.xxhash64("nr", "at.bands").alias("bucket"), "at.further")
    hubs = entries.groupBy("bucket").agg(F.min("one").alias("other"), F.count("*").alias("n")).filter("n > 1").drop("n")
    met = stored(entries.join(hubs, "bucket"), "buckets")
    vectors = stored(vectors_of(met.select("one.key").distinct()), "vectors")
    pairs = stored(_pairs(met, threshold), "pairs")
    links = stored(_verified(pairs, vectors, weights, threshold), "links")

    met = met.drop("other")
    degree = links.select(F.explode(F.array("a", "b")).alias("key")).groupBy("key").agg(F.count("*").alias("links"))
    hubs = met.join(degree, met["one.key"] == degree["key"]).groupBy("bucket").agg(F.max(F.struct("links", "one")).alias("hub"))
    more = stored(_pairs(met.join(hubs.select("bucket", F.col("hub.one").alias("other")), "bucket"), threshold)
                  .join(pairs, ["a", "b"], "left_anti"), "pairs")
    links = stored(links.union(_verified(more, vectors, weights, threshold)), "links")

    groups = connected(links)
    grouped = met.join(groups, met["one.key"] == groups["key"], "left").select(
        "bucket", "one", "further", F.coalesce("group", "one.key").alias("group"))
    mixed = grouped.groupBy("bucket").agg((F.min("group") != F.max("group")).alias("mixed")).filter("mixed").drop("mixed")
    length = F.log("one.size") / float(-np.log(threshold))
    parts = F.array(F.xxhash64("bucket", F.lit("length"), F.floor(length)), F.xxhash64("bucket", F.lit("between"), F.round(length)),
                    F.xxhash64("bucket", F.lit("two"), F.col("further").bitwiseAND((1 << 32) - 1)), F.xxhash64("bucket", F.lit("four"), "further"))
    dealt = grouped.join(mixed, "bucket").select("one", "group", F.explode(parts).alias("part"))
    hubs = dealt.groupBy("part").agg(F.min(F.struct(F.xxhash64("part", "one.key").alias("rank"), "one", "group")).alias("hub"))
    rest = dealt.join(hubs, "part").filter("group != hub.group").select("one", F.col("hub.one").alias("other"))
    rest = stored(_pairs(rest, threshold).join(pairs.union(more), ["a", "b"], "left_anti"), "pairs")
    return links.union(_verified(rest, vectors, weights, threshold))


def _exact_links(texts: DataFrame, vectors_of: Callable[[DataFrame], DataFrame], weights: Shared, threshold: float) -> DataFrame:
    """All links, between texts that share a run among the first of both."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, runs in zip(batch["key"], batch["runs"], strict=True):
                runs = np.frombuffer(runs.as_buffer(), np.uint32)
                first = first_runs(runs, np.array([0, len(runs)]), weights.value, threshold)
                whole = [np.full(len(first.runs), x) for x in (key.as_py(), first.size[0], first.weight[0])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (first.runs.view(np.int32), *whole, first.left, first.left_weight)],
                    ["run", "key", "size", "weight", "left", "left_weight"])

    vectors = stored(vectors_of(texts.select("key")), "vectors")
    entries = stored(vectors.mapInArrow(cut, "run int, key long, size long, weight double, left long, left_weight double"), "first-runs")
    share = threshold / (1 + threshold) - _ROUNDING
    enough = [F.least(f"x.{left}", f"y.{left}") >= share * (F.col(f"x.{whole}") + F.col(f"y.{whole}"))
              for left, whole in (("left", "size"), ("left_weight", "weight"))]
    pairs = entries.alias("x").join(entries.alias("y"), (F.col("x.run") == F.col("y.run")) & (F.col("x.key") < F.col("y.key"))
                                    & (enough[0] | enough[1])).select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct()
    return _verified(pairs, vectors, weights, threshold)


def _text_key(text: Column) -> Column:
    """128 bits of a text; null for a null text."""
    return F.unhex(F.md5(text))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    threshold: float = SIMILARITY, exact: bool = False) -> DataFrame:
    """``id``, ``text_key`` (hash of the text) and ``group`` of every document.

    Documents of one group are connected by similarities of at least ``threshold``; equal texts are
    always together. Texts without words, null texts included, are each a group of their own text.
    """
    spark = docs.sparkSession
    source = docs.select(docs[f"`{doc_id}`"].cast("long").alias("id"), _text_key(docs[f"`{text}`"].cast("binary")).alias("text_key"),
                         docs[f"`{text}`"].alias("text"))
    frequencies = run_frequencies(source)
    weights, sampler = Shared(spark, frequencies), Shared(spark, Sampler(frequencies))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch["text"], SHARD_BYTES):
                part = batch.slice(a, b - a)
                runs, bounds = shingles(part["text"])
                bands, further, size, weight = sampler.value.bands(runs, bounds)
                at = pa.array(np.arange(len(part) + 1) * bands.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["text_key"], pa.array(size, pa.int32()), pa.array(weight),
                     *(pa.ListArray.from_arrays(at, pa.array(x.reshape(-1).view(np.int64))) for x in (bands, further)),
                     pa.array([runs[x:y].tobytes() for x, y in zip(bounds, bounds[1:], strict=False)], pa.binary())],
                    ["id", "text_key", "size", "weight", "bands", "further", "runs"])

    signed = stored(source.mapInArrow(
        sign, "id long, text_key binary, size int, weight double, bands array<long>, further array<long>, runs binary")
        .withColumn("row_nr", F.monotonically_increasing_id()), "signatures")
    # The first row of each text stands for it.
    texts = stored(signed.groupBy("text_key").agg(F.min("row_nr").alias("key")), "texts")
    distinct = signed.join(texts.select("key"), F.col("row_nr") == F.col("key")).filter("size > 0").select(
        "key", "size", "weight", "bands", "further")

    def vectors_of(keys: DataFrame) -> DataFrame:
        return signed.select(F.col("row_nr").alias("key"), "runs").join(keys, "key", "left_semi")

    groups = connected(stored((_exact_links if exact else _sampled_links)(distinct, vectors_of, weights, threshold), "links"))
    of_text = texts.join(groups, "key", "left").select(F.col("text_key").alias("of"), F.coalesce("group", "key").alias("group"))
    return signed.join(of_text, F.col("text_key").eqNullSafe(F.col("of"))).select("id", "text_key", "group")


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group, one with the smallest id; columns stay as they are.

    Texts without words all stay.
    """
    rows = near_duplicates(docs, doc_id, text, **options).groupBy("group", "id", "text_key").agg(F.count("*").alias("n"))
    first = rows.groupBy("group").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("first"), F.sum("n").alias("in_group"))
    several = rows.join(first.filter("in_group > 1"), "group").select(
        F.col("id").alias("of"), "text_key", "n",
        (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_key") == F.col("first.text_key"))).alias("is_first"))
    several = stored(several, "repeated")
    has_words = F.col(f"`{text}`").rlike("[0-9A-Za-z\\x{80}-\\x{10FFFF}]")

    def same(found: DataFrame) -> Column:
        return (docs[f"`{doc_id}`"].cast("long").eqNullSafe(found["of"])
                & (_text_key(docs[f"`{text}`"].cast("binary")) == found["text_key"]) & has_words)

    gone = several.filter("not is_first or n > 1")
    kept = docs.join(gone, same(gone), "left_anti")
    again = several.filter("is_first and n > 1")
    if again.isEmpty():
        return kept
    row = F.struct(*(docs[f"`{c}`"] for c in docs.columns))
    return kept.unionAll(docs.join(again, same(again)).groupBy(again["of"], again["text_key"])
                         .agg(F.first(row).alias("row")).select("row.*"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: doc_id and class_id, which near-duplicates share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).select(F.col("id").alias("doc_id"), F.col("group").alias("class_id"))
