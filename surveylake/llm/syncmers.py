"""Document fingerprints from closed syncmers, written with Spark's own functions only.

Words are the letters here. Of all runs of five words, those are kept whose smallest inner pair of
words (by hash) is the first or the last pair. Whether a run is kept depends on nothing outside
it, so two texts keep the same runs wherever they share a passage, and the order of the kept runs
allows matching by position. About half of all runs are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def anchors(text: Column) -> Column:
    """Hashes (32 bits) of the kept runs of a text, in text order.

    Words are runs of letters and digits in lower case. A text of fewer than five words has one
    anchor for all its words, or for itself if it has none; an empty or null text has no anchor.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")

    def kept(pairs: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            second, third, last = (F.get(pairs, i + k) for k in range(1, RUN - 1))
            smallest = F.least(first, second, third, last)
            return F.when((i <= F.size(pairs) - RUN) & ((smallest == first) | (smallest == last)),
                          F.hash(first, third, last))
        return F.array_compact(F.transform(pairs, anchor))

    def of_words(words: Column) -> Column:
        pairs = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))
        return (F.when(F.size(words) >= RUN, _let(pairs, kept))
                .when(F.size(words) > 0, F.array(F.hash(words)))
                .when(text != "", F.array(F.hash(text))).otherwise(F.array().cast("array<int>")))

    return _let(words, of_words)


def fingerprint(found: Column) -> Column:
    """Anchors as text: eight hexadecimal digits each, in text order."""
    return F.array_join(F.transform(found, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of common anchors among all distinct anchors of two texts (0 to 1); 1 for two empty texts."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)
