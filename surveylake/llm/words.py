"""Words of Arrow text columns as 64-bit numbers, cut and hashed with numpy.

A word is a longest run of digits, ASCII letters and non-ASCII characters; A-Z count as a-z.
Tasks that look at every word of a corpus use this instead of Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_classes() -> np.ndarray:
    """Lower-cased value of each byte that belongs to a word, 0 for the others."""
    table = np.arange(256, dtype=np.uint8)
    table[:48] = 0
    table[58:65] = 0
    table[65:91] += 32
    table[91:97] = 0
    table[123:128] = 0
    return table


class Words(NamedTuple):
    """Words of several texts in order: hash, byte span in ``data``, and each text's word range."""

    data: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    text_start: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; a null text is empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` of text each; a longer text gets a range of its own."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        yield at, min(to, len(texts))
        at = to


def hash_spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for many spans at once, from one running polynomial sum."""
    n = len(values)
    powers = np.full(n + 1, _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    spread = mix(np.arange(1, 257, dtype=np.uint64))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(spread[values] * powers[:n], out=sums[1:])
    total = sums[end] - sums[start]
    powers[1:] = _BASE_INVERSE
    np.multiply.accumulate(powers, out=powers)
    return mix(total * powers[start])


def cut_words(texts: pa.Array) -> Words:
    """All words of ``texts``."""
    data, offsets = text_bytes(texts)
    lowered = byte_classes()[data]
    inside = np.zeros(len(data) + 1, bool)
    np.not_equal(lowered, 0, out=inside[:-1])
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    start = np.flatnonzero(first)
    last = inside[:-1] & ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    end = np.flatnonzero(last) + 1
    return Words(data, hash_spans(lowered, start, end), start, end,
                 np.searchsorted(start, offsets), offsets)


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and the byte at which each begins."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = data[at].astype(np.int32)
    lead = points.copy()
    for low, high, size in ((0xC0, 0xE0, 2), (0xE0, 0xF0, 3), (0xF0, 0xF8, 4)):
        wide = np.flatnonzero((lead >= low) & (lead < high))
        point = lead[wide] & (0x7F >> size)
        for k in range(1, size):
            point = point << 6 | (data[at[wide] + k] & 0x3F)
        points[wide] = point
    return points, at
