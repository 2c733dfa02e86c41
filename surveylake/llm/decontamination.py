"""Find and remove benchmark passages in documents.

A passage is ``window`` consecutive words of a benchmark item; an item of fewer words is one
passage. Each task indexes its shard of documents (see ``phrase_index``), searches all passages
at once, and merges the words they cover into spans.

The benchmark is searched in blocks of bounded size, each broadcast and searched in a pass of
its own, so neither the benchmark nor the documents need to fit one machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.llm.phrase_index import PhraseIndex
from surveylake.llm.shared import Shared
from surveylake.llm.words import blocks, cut_words
from surveylake.sources.tables import read_table

WINDOW = 10
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 4 << 20


class Passages:
    """All passages of some benchmark items as rows of word numbers, with the items they are from."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int):
        words = cut_words(pa.array(texts, pa.large_string()))
        self.vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
        self.leading = np.zeros(1 << 20, bool)
        self.leading[self.vocabulary >> np.uint64(44)] = True
        n_words = np.diff(words.bounds)
        length = np.minimum(n_words, window)
        count = np.where(n_words > 0, n_words - length + 1, 0)
        item = np.repeat(np.arange(len(texts)), count)
        first = (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)) + words.bounds[item]
        at = first[:, None] + length[item][:, None] - window + np.arange(window)
        rows = np.where(at >= first[:, None], (symbols + 1)[at] if len(symbols) else 0, 0).astype(np.int32)
        self.phrases, which = np.unique(rows, axis=0, return_inverse=True)
        self.lengths = (self.phrases > 0).sum(axis=1)
        order = np.argsort(which, kind="stable")
        self.items = item[order]
        self.item_bounds = np.searchsorted(which[order], np.arange(len(self.phrases) + 1))
        self.ids = ids

    def word_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, 0 for words that no passage has."""
        numbers = np.zeros(len(hashes), np.int64)
        if len(self.vocabulary):
            likely = np.flatnonzero(self.leading[hashes >> np.uint64(44)])
            at = np.minimum(np.searchsorted(self.vocabulary, hashes[likely]), len(self.vocabulary) - 1)
            numbers[likely] = np.where(self.vocabulary[at] == hashes[likely], at + 1, 0)
        return numbers


def _lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def _search(texts: pa.Array, spans: pa.Array, items: pa.Array, passages: Passages) -> list[pa.Array]:
    """n_words, n_hit, word spans, character spans and items of each text, with earlier hits kept."""
    n, words = len(texts), cut_words(texts)
    # A 0 between texts keeps passages from running over an end.
    text_of = np.repeat(np.arange(n), np.diff(words.bounds))
    place = np.arange(len(words.hashes)) + text_of
    symbols = np.zeros(len(words.hashes) + n, np.int64)
    symbols[place] = passages.word_numbers(words.hashes)
    which, at = PhraseIndex(symbols, len(passages.vocabulary)).occurrences(passages.phrases, passages.lengths)

    change = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + passages.lengths[which], -1)
    before = spans.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if len(before):
        earlier = np.repeat(np.arange(n), np.diff(spans.offsets.to_numpy()))
        np.add.at(change, before + words.bounds[earlier] + earlier, np.tile([1, -1], len(before) // 2))
    hit = np.cumsum(change)[:-1] > 0
    edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    text_at = np.searchsorted(words.bounds[:-1] + np.arange(n), first, "right") - 1
    first, last = first - text_at, last - text_at
    per_text = np.bincount(text_at, minlength=n)
    word_span = np.stack([first, last], 1) - words.bounds[text_at][:, None]
    n_hit = np.bincount(text_at, last - first, minlength=n)

    char_span = np.zeros((len(first), 2), np.int64)
    for i in range(len(first)):
        head = words.data[words.text_start[text_at[i]]:words.start[first[i]]]
        body = words.data[words.start[first[i]]:words.end[last[i] - 1]]
        begin = np.count_nonzero((head & 0xC0) != 0x80)
        char_span[i] = begin, begin + np.count_nonzero((body & 0xC0) != 0x80)

    found: dict[int, set[str]] = {}
    hit_text = np.searchsorted(words.bounds[:-1] + np.arange(n), at, "right") - 1
    pairs = np.unique(np.stack([hit_text, which], 1), axis=0) if len(at) else np.zeros((0, 2), np.int64)
    for text, phrase in pairs.tolist():
        own = passages.items[passages.item_bounds[phrase]:passages.item_bounds[phrase + 1]]
        found.setdefault(text, set()).update(passages.ids[i] for i in own)
    names = [sorted(x for x in found.get(i, set()) | set(old) if x is not None)
             for i, old in enumerate(items.to_pylist())]
    return [pa.array(np.diff(words.bounds), pa.int64()), pa.array(n_hit.astype(np.int64)),
            _lists(pa.array(word_span.reshape(-1), pa.int32()), per_text * 2),
            _lists(pa.array(char_span.reshape(-1), pa.int32()), per_text * 2), pa.array(names, pa.list_(pa.string()))]


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the parts that ``spans`` lists as start, end, start, end ... in characters."""
    found = texts.to_pylist()
    for i, edges in enumerate(spans.to_pylist()):
        if edges:
            edges = [0, *edges, len(found[i])]
            found[i] = "".join(found[i][a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
    return pa.array(found, pa.string())


def _searcher(passages, with_text: bool, cut: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch["text"], SHARD_BYTES):
                part = batch.slice(a, b - a)
                new = _search(part["text"], part["word_spans"], part["items"], passages.value)
                own = [part["row"]]
                if with_text:
                    own.append(_without(part["text"], new[3]) if cut else part["text"])
                yield pa.RecordBatch.from_arrays(
                    own + new, ["row", *["text"] * with_text, "n_words", "n_hit", "word_spans", "spans", "items"])
    return run


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", keep: list[str] | None = None,
                  item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, cut: bool = False) -> DataFrame:
    """Benchmark passages in every document.

    Returns one row per document: ``row`` (a struct of the columns ``keep``, all by default),
    ``n_words``, ``n_hit`` (words inside passages), ``word_spans`` and ``spans`` (merged passages as
    start, end, start, end ... in words and in characters) and ``items`` (ids of the items found, as
    sorted strings), and with ``cut`` also ``text``, what remains without the passages. A null text has no
    words. Items that share an id count once, an item without an id is searched for but not listed, and
    without items nothing is hit.
    """
    spark = docs.sparkSession
    source = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-total // BLOCK_BYTES) or 1
    own = [docs[f"`{c}`"] for c in (docs.columns if keep is None else keep)]
    frame = docs.select(F.struct(*own).alias("row"), docs[f"`{text}`"].alias("text"))
    row_type = frame.schema["row"].dataType.simpleString()
    frame = frame.select("row", "text", F.array().cast("array<int>").alias("word_spans"),
                         F.array().cast("array<string>").alias("items"))
    for k in range(n_blocks):
        block = source.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == k).collect()
        passages = Shared(spark, Passages([r.id for r in block], [r.text for r in block], window))
        last = k == n_blocks - 1
        needed = cut or not last
        frame = frame.mapInArrow(_searcher(passages, needed, cut and last), f"row {row_type}, " + "text string, " * needed +
                                 "n_words long, n_hit long, word_spans array<int>, spans array<int>, items array<string>")
    return frame


def remove_passages(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with every benchmark passage cut out of the text column.

    Documents that consist of passages only are dropped; all others keep their row, including
    those whose text is null or has no words. Columns and their order stay as they are.
    """
    found = find_passages(docs, items, text, keep=[c for c in docs.columns if c != text], cut=True, **options)
    left = found.filter("n_hit = 0 or n_hit < n_words")
    return left.select(*(F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in passages of the benchmark and which items they are from.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (SHA-256 of the sorted item ids, joined by
    commas), contaminated, spans (the passages as character offsets).
    """
    found = find_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                          read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
