"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

Common beginning and common end of such a pair together reach the longer length minus one. So one of them
is at least half as long as the word, and only words that agree on that half are compared. These are laid
out as matrices of code points, padded to one width, and blocks of them are compared with each other: the
first column that differs is the length of the common beginning, and of reversed words that of the end.

Where very many words share a half, they are dealt into parts, and every two parts are a task's work.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.llm.links import stored, whole_buckets

MIN_CHARS = 5
MIN_COUNT = 3
WORD = re.compile("[A-Za-zÀ-ÿ]+")
PART_WORDS = 2048
_BLOCK = 64
_CELLS = 1 << 20


def word_counts(docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences, with A-Z as a-z. Null texts have no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for content in batch["text"]:
                seen.update(WORD.findall((content.as_py() or b"").lower().decode(errors="replace")))
            words = [w for w in seen if len(w) >= min_chars]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([seen[w] for w in words], pa.int64())], ["word", "n"])

    return (docs.select(docs[f"`{text}`"].cast("binary").alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def _padded(words: list[str], fill: int) -> np.ndarray:
    """Code points, one row per word, with ``fill`` after each word's end."""
    points = np.array(words, f"U{max(map(len, words)) + 1}").view(np.uint32).reshape(len(words), -1)
    points[points == 0] = fill
    return points


def _common(a: list[str], b: list[str]) -> np.ndarray:
    """Length of the common beginning of every word of ``a`` with every word of ``b``."""
    x, y = _padded(a, 1), _padded(b, 2)
    width = min(x.shape[1], y.shape[1])
    return (x[:, None, :width] != y[None, :, :width]).argmax(2)


def single_edits(a: list[str], b: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every word of ``a`` with every word of ``b``: whether one edit makes them equal, and the common beginning."""
    begin, end = _common(a, b), _common([w[::-1] for w in a], [w[::-1] for w in b])
    x, y = np.array([len(w) for w in a])[:, None], np.array([len(w) for w in b])
    longer = np.maximum(x, y)
    return (begin + end >= longer - 1) & (abs(x - y) <= 1) & ~((x == y) & (begin == longer)), begin


def near_rows(rows: pa.Table) -> np.ndarray:
    """Pairs of row numbers (2, n) of words one edit apart. Rows are sorted by length and tile, see ``near_words``."""
    words = rows["word"].to_pylist()
    length, tile, part = (rows[c].to_numpy() for c in ("length", "tile", "part"))
    by_end, across = (rows[c].to_numpy(zero_copy_only=False) for c in ("by_end", "across"))
    size = np.array([len(w) for w in words])
    blocks, at = [], 0
    while at < len(words):  # blocks of long words have few rows
        rows_fit = min(_BLOCK, max(1, math.isqrt(_CELLS // int(length[at]))))
        blocks.append(slice(at, min(at + rows_fit, int(np.searchsorted(length, 2 * length[at], "right")))))
        at = blocks[-1].stop
    found = [np.zeros((2, 0), np.int64)]
    for i, a in enumerate(blocks):
        for b in blocks[i:]:
            if b is not a and tile[b.start] != tile[a.stop - 1]:
                break
            near, begin = single_edits(words[a], words[b])
            near &= (tile[a, None] == tile[b]) & ((part[a, None] != part[b]) == across[a, None])
            # A pair can share up to four tiles. It counts in the one for its longer word and the half that it agrees on.
            near &= (np.maximum(size[a, None], size[b]) == length[a, None]) & ((begin < length[a, None] // 2) == by_end[a, None])
            x, y = np.nonzero(np.triu(near, 1) if b is a else near)
            found.append(np.stack([x + a.start, y + b.start]))
    return np.concatenate(found, axis=1)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n``, both ways, for all pairs of different words (``word``, ``n``) one edit apart."""
    halves = []
    for more in (0, 1):  # the other word of a pair may be longer by one
        length = F.length("word") + more
        half = F.floor(length / 2).cast("int")
        halves += [F.struct(length.alias("length"), F.lit(by_end).alias("by_end"), cut(F.col("word"), half).alias("half"))
                   for by_end, cut in ((False, F.left), (True, F.right))]
    entries = words.select("word", "n", F.inline(F.array(*halves))).select(
        "word", "n", "length", "by_end", F.xxhash64("length", "by_end", "half").alias("bucket"))
    large = entries.groupBy("bucket").agg(F.ceil(F.count("*") / PART_WORDS).cast("int").alias("parts")).filter("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    dealt = (entries.join(large, "bucket", "left").withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("word", "n", "length", "by_end", "part", (F.col("part") != F.col("other")).alias("across"),
                     F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("tile"))
             .repartition("tile").sortWithinPartitions("length", "tile"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_buckets(batches, "tile"):
            same = np.diff(rows["tile"].to_numpy()) == 0
            rows = rows.filter(pa.array(np.append(same, False) | np.append(False, same)))
            if len(rows):
                a, b = near_rows(rows)
                one, other = pa.array(np.append(a, b)), pa.array(np.append(b, a))
                yield from pa.table([rows["word"].take(one), rows["word"].take(other), rows["n"].take(other)],
                                    ["word", "near", "near_n"]).to_batches()

    return dealt.mapInArrow(run, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain that begins with the word's ``form``.

    A form is at least twice as frequent as its word, so chains end; each round doubles the steps taken.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.toDF("root", "further")
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                  F.col("further").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for a table of distinct words with their counts.

    A word's form is the most frequent word one edit apart (of equally frequent ones the first), if it is at
    least twice as frequent as the word, else null. The root is reached from form to form. ``n_near`` counts all
    words one edit apart.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent = -F.col("best.rank") >= 2 * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.rank")).alias("form_n")), "forms")
    return found.join(_roots(found.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
