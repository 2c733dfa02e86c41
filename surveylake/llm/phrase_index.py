"""FM-index over the words of one shard of documents.

Only words that occur in the searched phrases can be part of a match, so the index is that of a
string collection: every other word (and every end of a text) ends a string. Rows are all
suffixes of the strings in sorted order; equal suffixes keep text order, which is what backward
search and walking back to a sampled position need.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def sort_suffixes(symbols: np.ndarray, rows: np.ndarray, bits: int) -> np.ndarray:
    """``rows`` (text positions) ordered by the suffix that starts there and ends at the next 0.

    Prefix doubling: as many symbols of ``bits`` bits as fit a 64-bit key are compared first, and
    twice as many in every later pass, in which only rows still tied take part.
    """
    n, width = len(symbols), min(16, 64 // bits)
    padded = np.concatenate([symbols, np.zeros(width, symbols.dtype)]).astype(np.uint64)
    key = padded[:n].copy()
    alive = padded[:n] > 0
    for k in range(1, width):
        nxt = np.where(alive, padded[k:n + k], np.uint64(0))
        key = (key << np.uint64(bits)) | nxt
        alive = nxt > 0
    row_key = key[rows]
    order = np.argsort(row_key, kind="stable")
    row_key = row_key[order]
    rows = rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = row_key[1:] != row_key[:-1]
    rank = np.zeros(n + 1, np.int64)
    first = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
    rank[rows] = first + 1
    while True:
        tied = ~new
        tied[:-1] |= ~new[1:]
        open_rows = np.flatnonzero(tied & alive[rows])
        if not len(open_rows):
            return rows
        at = rows[open_rows]
        group = first[open_rows]
        follow = rank[np.minimum(at + width, n)]
        order = np.lexsort((at, follow, group))
        rows[open_rows] = at[order]
        group, follow = group[order], follow[order]
        new[open_rows[1:]] = (group[1:] != group[:-1]) | (follow[1:] != follow[:-1])
        new[open_rows[0]] = True
        first[open_rows] = np.maximum.accumulate(np.where(new[open_rows], open_rows, 0))
        rank[rows[open_rows]] = first[open_rows] + 1
        # A string that ends within the compared width is fully compared.
        alive[at] &= alive[np.minimum(at + width, n - 1)] & (at + width < n)
        width *= 2


class WaveletMatrix:
    """Occurrences of a symbol before a row, by one bit plane per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.planes = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1 == 1
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.planes.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        start = np.zeros_like(row)
        for bit, before, zeros in self.planes:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            row = np.where(one, zeros + before[row], row - before[row])
        return row - start


class PhraseIndex:
    """Find phrases (sequences of symbols 1..) in a sequence in which 0 ends a string."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        previous = np.concatenate([[0], symbols[:-1]]) if len(symbols) else symbols
        rows = np.flatnonzero((symbols > 0) | (previous > 0))
        if len(symbols) and symbols[-1] > 0:
            symbols = np.append(symbols, 0)
            previous = np.append(previous, symbols[-2])
            rows = np.append(rows, len(symbols) - 1)
        bits = max(1, int(n_symbols).bit_length())
        position = sort_suffixes(symbols, rows, bits)
        self.last = previous[position].astype(np.int64)
        counts = np.bincount(symbols[position], minlength=n_symbols + 2)
        self.before = np.concatenate([[0], np.cumsum(counts)])
        self.wavelet = WaveletMatrix(self.last, bits)
        self.sampled = (position % SAMPLE_EVERY == 0) | (self.last == 0)
        self.sample_row = np.cumsum(self.sampled) - 1
        self.samples = position[self.sampled]

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.before[symbol] + self.wavelet.rank(symbol, row)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row range of every phrase; ``phrases`` is right-aligned and padded with 0 on the left."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        active = np.arange(len(phrases))
        for k in range(1, phrases.shape[1] + 1):
            active = active[(lengths[active] >= k) & (high[active] > low[active])]
            if not len(active):
                break
            symbol = phrases[active, -k].astype(np.int64)
            low[active] = self._step(symbol, low[active])
            high[active] = self._step(symbol, high[active])
        return low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text position of rows: walk back to a sampled suffix and add the steps."""
        row, steps = row.copy(), np.zeros(len(row), np.int64)
        walking = np.flatnonzero(~self.sampled[row])
        while len(walking):
            row[walking] = self._step(self.last[row[walking]], row[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[row[walking]]]
        return self.samples[self.sample_row[row]] + steps

    def occurrences(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, text position) of every occurrence of every phrase."""
        low, high = self.search(phrases, lengths)
        found = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(phrases)), found)
        offset = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
        return which, self.locate(low[which] + offset)
