"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It classifies windows of words. A word's input is the sum of a vector for the word, if the vocabulary
has it, and the mean of vectors for its runs of three bytes, so unseen forms are recognised too.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from surveylake.llm.words import byte_classes, cut_words

WINDOW = 32
STRIDE = 16
PART = 8192
_CHAR_BITS = 14


class Windows(NamedTuple):
    """Overlapping windows of several texts over a table of distinct words (the last is padding)."""

    words: np.ndarray  # (windows, WINDOW) numbers of distinct words
    text_of: np.ndarray
    word_hash: np.ndarray
    char_bucket: np.ndarray
    char_bounds: np.ndarray


def cut_windows(texts: pa.Array) -> Windows:
    """Windows of WINDOW words, one every STRIDE words; every text has at least one."""
    ends = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.string()), "\n", "")
    words = cut_words(ends)
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    low = np.concatenate([[0], byte_classes()[words.data], [0]]).astype(np.uint32)
    gram = (low[:-2] << 16 | low[1:-1] << 8 | low[2:]) * np.uint32(2654435761) >> np.uint32(32 - _CHAR_BITS)
    length = words.end[first] - words.start[first]
    bounds = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - words.start[first], length)
    n_words = np.diff(words.bounds)
    n_windows = np.maximum(1, -(-(n_words - WINDOW) // STRIDE) + 1)
    text_of = np.repeat(np.arange(len(texts)), n_windows)
    begin = STRIDE * (np.arange(len(text_of)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows))
    place = begin[:, None] + np.arange(WINDOW)
    inside = place < n_words[text_of][:, None]
    numbers = np.append(which, len(first))
    place = np.where(inside, place + words.bounds[text_of][:, None], len(which))
    return Windows(numbers[place].astype(np.int32), text_of, words.hashes[first], gram[at].astype(np.uint16), bounds)


def joined(parts: list[Windows]) -> Windows:
    """Windows of successive texts over one table of distinct words."""
    _, first, which = np.unique(np.concatenate([p.word_hash for p in parts]), return_index=True, return_inverse=True)
    words, texts = np.empty((sum(len(p.words) for p in parts), WINDOW), np.int32), []
    row, done, n_texts = 0, 0, 0
    for p in parts:
        numbers = np.append(which[done:done + len(p.word_hash)], len(first)).astype(np.int32)
        np.take(numbers, p.words, out=words[row:row + len(p.words)], mode="clip")
        texts.append(p.text_of + n_texts)
        row, done, n_texts = row + len(p.words), done + len(p.word_hash), n_texts + int(p.text_of[-1]) + 1
    buckets = np.concatenate([p.char_bucket for p in parts])
    length = np.concatenate([np.diff(p.char_bounds) for p in parts])
    start = (np.cumsum(length) - length)[first]
    bounds = np.concatenate([[0], np.cumsum(length[first])])
    at = np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], length[first])
    return Windows(words, np.concatenate(texts), np.concatenate([p.word_hash for p in parts])[first], buckets[at], bounds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class GatedNetwork:
    """Parameters and their use.

    ``vocabulary`` holds sorted word hashes; ``size`` is that of word vectors and of each direction's state.
    """

    def __init__(self, vocabulary: np.ndarray, size: int = 8, seed: int = 0):
        random = np.random.default_rng(seed)
        self.size, self.vocabulary = size, vocabulary

        def normal(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) * 0.3).astype(np.float32)

        self.parameters = {
            "word": 0.1 * normal(len(vocabulary) + 1, size), "char": 0.1 * normal(1 << _CHAR_BITS, size),
            "attention": normal(2 * size), "out": normal(2 * size), "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            self.parameters |= {f"in_{way}": normal(size, 3 * size), f"state_{way}": normal(size, 3 * size),
                                f"bias_{way}": np.zeros(3 * size, np.float32)}

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word in the vocabulary; one past its end for all others."""
        at = np.searchsorted(self.vocabulary, hashes)
        known = np.append(self.vocabulary, 0)[at] == hashes
        return np.where(known & (at < len(self.vocabulary)), at, len(self.vocabulary))

    def word_vectors(self, windows: Windows) -> np.ndarray:
        """Input of every distinct word, and zeros for padding."""
        vectors = np.zeros((len(windows.word_hash) + 1, self.size), np.float32)
        if len(windows.word_hash):
            sums = np.add.reduceat(self.parameters["char"][windows.char_bucket], windows.char_bounds[:-1], axis=0)
            vectors[:-1] = self.parameters["word"][self._numbers(windows.word_hash)] + sums / np.diff(windows.char_bounds)[:, None]
        return vectors

    def _run(self, way: str, vectors: np.ndarray, words: np.ndarray, keep: list | None) -> np.ndarray:
        """States of one direction after every word: (WINDOW, windows, size)."""
        p, n = self.parameters, self.size
        gates = vectors @ p[f"in_{way}"] + p[f"bias_{way}"]
        state = np.zeros((len(words), n), np.float32)
        states = np.zeros((words.shape[1], len(words), n), np.float32)
        for t in range(words.shape[1]) if way == "ahead" else reversed(range(words.shape[1])):
            at = words[:, t]
            given, own = gates[at], state @ p[f"state_{way}"]
            both = _sigmoid(given[:, :2 * n] + own[:, :2 * n])
            update, reset = both[:, :n], both[:, n:]
            update = np.where((at == len(vectors) - 1)[:, None], np.float32(1), update)  # padding changes nothing
            new = np.tanh(given[:, 2 * n:] + reset * own[:, 2 * n:])
            if keep is not None:
                keep.append((t, state, update, reset, new, own[:, 2 * n:]))
            state = new + update * (state - new)
            states[t] = state
        return states

    def logits(self, windows: Windows) -> np.ndarray:
        """Toxicity of every window before the logistic function; a bounded number is in work at once."""
        vectors = self.word_vectors(windows)
        return np.concatenate([self._logits(windows.words[a:a + PART], vectors) for a in range(0, len(windows.words), PART)]
                              or [np.zeros(0)])

    def _logits(self, words: np.ndarray, vectors: np.ndarray, trace: dict | None = None) -> np.ndarray:
        p = self.parameters
        kept = {way: [] if trace is not None else None for way in ("ahead", "back")}
        states = np.concatenate([self._run(way, vectors, words, kept[way]) for way in kept], axis=2)
        score = states @ p["attention"]
        score[(words == len(vectors) - 1).T] = -30
        share = np.exp(score - score.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tnk->nk", share, states)
        if trace is not None:
            trace |= {"kept": kept, "states": states, "share": share, "pooled": pooled, "vectors": vectors}
        return pooled @ p["out"] + p["bias"][0]

    def gradients(self, windows: Windows, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        p, n, trace = self.parameters, self.size, {}
        error = ((_sigmoid(self._logits(windows.words, self.word_vectors(windows), trace)) - labels) / len(labels)).astype(np.float32)
        states, share, pooled, vectors = (trace[k] for k in ("states", "share", "pooled", "vectors"))
        found = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * p["out"]
        d_share = np.einsum("nk,tnk->tn", d_pooled, states)
        d_score = share * (d_share - (share * d_share).sum(axis=0))
        found["attention"] = np.einsum("tn,tnk->k", d_score, states)
        d_states = share[:, :, None] * d_pooled + d_score[:, :, None] * p["attention"]
        d_vectors = np.zeros_like(vectors)
        for way, half in (("ahead", slice(0, n)), ("back", slice(n, 2 * n))):
            d_gates = np.zeros((len(vectors), 3 * n), np.float32)
            d_matrix, carry = np.zeros_like(p[f"state_{way}"]), np.zeros((len(labels), n), np.float32)
            for t, before, update, reset, new, own in reversed(trace["kept"][way]):
                carry = carry + d_states[t][:, half]
                d_new = carry * (1 - update) * (1 - new * new)
                d_update = carry * (before - new) * update * (1 - update)
                d_reset = d_new * own * reset * (1 - reset)
                d_own = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                d_matrix += before.T @ d_own
                carry = carry * update + d_own @ p[f"state_{way}"].T
                np.add.at(d_gates, windows.words[:, t], np.concatenate([d_update, d_reset, d_new], axis=1))
            d_gates[-1] = 0
            found |= {f"state_{way}": d_matrix, f"in_{way}": vectors.T @ d_gates, f"bias_{way}": d_gates.sum(axis=0)}
            d_vectors += d_gates @ p[f"in_{way}"].T
        found["word"], found["char"] = np.zeros_like(p["word"]), np.zeros_like(p["char"])
        np.add.at(found["word"], self._numbers(windows.word_hash), d_vectors[:-1])
        length = np.diff(windows.char_bounds)
        np.add.at(found["char"], windows.char_bucket, np.repeat(d_vectors[:-1] / length[:, None], length, axis=0))
        return found

    def fit(self, windows: Windows, labels: np.ndarray, rows: np.ndarray, epochs: int, batch: int = 256, rate: float = 0.02,
            seed: int = 0) -> None:
        """Adam over shuffled batches of the windows ``rows``."""
        random, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        square = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        for _ in range(epochs):
            order = random.permutation(rows)
            for a in range(0, len(order), batch):
                step += 1
                some = order[a:a + batch]
                for k, g in self.gradients(subset(windows, some), labels[some]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.parameters[k] -= (rate * mean[k] / (1 - 0.9 ** step)
                                           / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-6)).astype(np.float32)


def subset(windows: Windows, rows: np.ndarray) -> Windows:
    """Some of the windows, with the distinct words that they have."""
    padding = len(windows.word_hash)
    used, words = np.unique(np.append(windows.words[rows], padding), return_inverse=True)
    used = used[:-1]
    length = np.diff(windows.char_bounds)[used]
    bounds = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(bounds[-1]) + np.repeat(windows.char_bounds[used] - bounds[:-1], length)
    return Windows(words[:-1].reshape(len(rows), WINDOW), windows.text_of[rows], windows.word_hash[used],
                   windows.char_bucket[at], bounds)
