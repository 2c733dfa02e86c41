"""Count a byte-level BPE tokenizer's tokens with finite-state transducers instead of the tokenizer.

Two deterministic machines are compiled from the tokenizer's file:

- The splitter finds where pre-tokens (words with their leading space, numbers, punctuation, runs
  of white space) begin. It has eight states, so what a chunk of text does to each of them fits a
  small map. All chunks of a shard are run at once, their maps are composed by a parallel prefix
  scan, and a second run marks the beginnings.
- The counter reads the bytes of a pre-token. Its state holds, for every place where a longer
  token may still begin, the token that ends there and how many there are so far; each transition
  is annotated with the change in emitted tokens. Transitions are compiled when first taken.

Every distinct pre-token of a shard is read once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from surveylake.llm.shared import Shared
from surveylake.llm.words import blocks, code_points, hash_spans, text_bytes
from surveylake.sources.tables import read_table

SHARD_BYTES = 4 << 20
CHUNK = 256
MAX_STATES = 300_000

# Character classes, then the input symbols of the splitter.
OTHER, LETTER, NUMBER, SPACE = range(4)
SHORT, LONG, INNER_SPACE, LAST_BLANK, LAST_SPACE = range(3, 8)
N_SYMBOLS = 8
# States: start, in letters, in numbers, in others, in white space, after a blank that joins the
# next run, one or two letters of a contraction left.
START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, JOINS, ONE_LEFT, TWO_LEFT = range(8)


def _splitter() -> np.ndarray:
    """``table[state, symbol]``: next state, plus 8 where a pre-token begins at this character."""
    table = np.zeros((8, 2 * N_SYMBOLS), np.uint8)
    for state in range(8):
        for symbol, own in ((OTHER, IN_OTHERS), (LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (INNER_SPACE, IN_SPACE)):
            table[state, symbol] = own + 8 * (state != own and not (state == JOINS and own != IN_SPACE))
        for symbol, left in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):
            table[state, symbol] = IN_OTHERS if state in (IN_OTHERS, JOINS) else left + 8
        table[state, LAST_BLANK] = JOINS + 8
        table[state, LAST_SPACE] = START + 8
    table[ONE_LEFT, LETTER] = START
    table[TWO_LEFT, LETTER] = ONE_LEFT
    table[:, N_SYMBOLS:] = table[START, :N_SYMBOLS]  # first character of a text
    return table


def character_classes(tokenizer: Tokenizer) -> np.ndarray:
    """Class of every code point, as the tokenizer's own Unicode tables have it."""
    points = np.r_[1:0xD800, 0xE000:0x40000]
    text = "".join(f"1{chr(p)}a" for p in points)
    begins = np.zeros(len(text) + 1, bool)
    begins[[a for _, (a, _) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]] = True
    classes = np.zeros(0x110000, np.uint8)
    classes[points[~begins[2::3][:len(points)]]] = LETTER
    classes[points[~begins[1::3][:len(points)]]] = NUMBER
    classes[[p for p in range(0x3001) if chr(p).isspace() and not 0x1C <= p < 0x20]] = SPACE
    return classes


class BpeCounter:
    """Transducer from the bytes of a pre-token to its number of tokens."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        # Vocabulary files write a printable byte as itself and the others, in order, as U+0100 up.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        raw = {t: bytes(map(letters.get, t)) for t in vocabulary if all(c in letters for c in t)}
        self.ranks = {(raw[a], raw[b]): i for i, (a, b) in enumerate(merges)}
        self.child: dict[tuple[int, int], int] = {}
        self.token: dict[int, bytes] = {}
        self.inner: set[int] = set()
        for token in raw.values():
            node = 0
            for byte in token:
                self.inner.add(node)
                node = self.child.setdefault((node, byte), len(self.child) + 1)
            self.token[node] = token
        self.pairs: dict[tuple[bytes | None, bytes], bool] = {}
        self.reset()

    def reset(self) -> None:
        self.states = [((0, None, 0),)]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, int] = {}
        self.pairs.clear()

    def _merged(self, text: bytes) -> list[bytes]:
        parts = [text[i:i + 1] for i in range(len(text))]
        while True:
            best = min(((self.ranks.get(p, 1 << 30), i) for i, p in enumerate(zip(parts, parts[1:], strict=False))),
                       default=(1 << 30, 0))
            if best[0] == 1 << 30:
                return parts
            i = best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _follows(self, last: bytes | None, token: bytes) -> bool:
        """Whether the tokenizer leaves ``token`` whole right after ``last``."""
        if (known := self.pairs.get((last, token))) is None:
            known = self._merged((last or b"") + token) == ([last, token] if last else [token])
            self.pairs[last, token] = known
        return known

    def _compile(self, state: int, byte: int) -> int:
        ahead, ending, emitted = [], None, 0
        for node, last, count in self.states[state]:
            node = self.child.get((node, byte))
            if node is None:
                continue
            if ending is None and node in self.token and self._follows(last, self.token[node]):
                ending, emitted = self.token[node], count + 1
            if node in self.inner:
                ahead.append((node, last, count))
        found = (*((node, last, count - emitted) for node, last, count in ahead), (0, ending, 0))
        number = self.numbers.setdefault(found, len(self.states))
        if number == len(self.states):
            self.states.append(found)
        # Tokens have at most a few hundred bytes, so the change fits the low 12 bits.
        step = self.steps[state << 8 | byte] = number << 12 | (emitted + 2048)
        return step

    def count(self, text: bytes) -> int:
        if len(self.states) > MAX_STATES:
            self.reset()
        state = total = 0
        steps = self.steps
        for byte in text:
            step = steps.get(state << 8 | byte)
            if step is None:
                step = self._compile(state, byte)
            state = step >> 12
            total += (step & 4095) - 2048
        return total


class TokenCounter:
    """Token counts of texts as ``Tokenizer.encode(text, add_special_tokens=False)`` has them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = file.read()
        spec = json.loads(content)
        model, split, added = spec["model"], spec["pre_tokenizer"], spec["added_tokens"]
        if (model["type"], split["type"], spec["normalizer"]) != ("BPE", "ByteLevel", None) or split["add_prefix_space"] \
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path}: only plain byte-level BPE tokenizers are supported")
        self.classes = character_classes(Tokenizer.from_str(content))
        self.table = _splitter()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.bpe = BpeCounter(model["vocab"], merges)
        self.added = "|".join(re.escape(t["content"]) for t in sorted(added, key=lambda t: -len(t["content"])))

    def _symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The splitter's input symbol of every character, and where each character begins."""
        lead, at = code_points(data)
        classes = self.classes[lead]
        first = np.zeros(len(at) + 3, bool)
        first[np.searchsorted(at, offsets)] = True  # also one past the end
        symbols = classes.copy()
        space = np.flatnonzero(classes == SPACE)
        following = np.minimum(space + 1, len(at) - 1)
        last = ~first[space + 1] & (classes[following] != SPACE)
        symbols[space] = np.where(last, np.where(lead[space] == 32, LAST_BLANK, LAST_SPACE), INNER_SPACE)
        quote = np.flatnonzero(lead == 39)
        padded = np.concatenate([lead, [0, 0]])
        one, two = padded[quote + 1], padded[quote + 2]
        inside = ~first[quote + 1]
        short = inside & np.isin(one, [*b"stmd"])
        pair = inside & ~first[quote + 2] & np.isin(one << 8 | two, [int.from_bytes(x) for x in (b"re", b"ve", b"ll")])
        symbols[quote[short]] = SHORT
        symbols[quote[pair]] = LONG
        symbols[first[:len(at)]] += N_SYMBOLS
        return symbols, at

    def _begins(self, symbols: np.ndarray) -> np.ndarray:
        """Whether a pre-token begins at each character."""
        n_chunks = -(-len(symbols) // CHUNK)
        grid = np.zeros(n_chunks * CHUNK, np.uint8)
        grid[:len(symbols)] = symbols
        grid = np.ascontiguousarray(grid.reshape(n_chunks, CHUNK).T)
        flat, width = self.table.reshape(-1), np.uint8(2 * N_SYMBOLS)
        maps = np.tile(np.arange(8, dtype=np.uint8), (n_chunks, 1))
        for column in grid:
            maps = flat[(maps & 7) * width + column[:, None]]
        maps &= 7
        reach = 1
        while reach < n_chunks:  # maps[i] becomes the effect of chunks 0..i
            maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].copy(), axis=1)
            reach *= 2
        state = np.concatenate([[np.uint8(START)], maps[:-1, START]]).astype(np.uint8)
        begins = np.empty(grid.shape, bool)
        for k, column in enumerate(grid):
            state = flat[(state & 7) * width + column]
            begins[k] = state > 7
        return begins.T.reshape(-1)[:len(symbols)]

    def _count_plain(self, texts: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(len(texts), np.int64)
        symbols, at = self._symbols(data, offsets)
        start = at[self._begins(symbols)]
        end = np.append(start[1:], len(data))
        _, first, which = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        content, count = data.tobytes(), self.bpe.count
        counts = np.array([count(content[a:b]) for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)],
                          np.int64)
        sums = np.concatenate([[0], np.cumsum(counts[which])])
        return np.diff(sums[np.searchsorted(start, offsets)])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of every text; a null text has none."""
        texts = pc.fill_null(texts, "")
        if not self.added or not pc.any(pc.match_substring_regex(texts, self.added)).as_py():
            return self._count_plain(texts)
        parts = pc.split_pattern_regex(texts, self.added)
        n_parts = np.diff(parts.offsets.to_numpy())
        sums = np.concatenate([[0], np.cumsum(self._count_plain(parts.flatten()))])
        ends = np.cumsum(n_parts)
        return sums[ends] - sums[ends - n_parts] + n_parts - 1


def count_tokens(docs: DataFrame, tokenizer_file: str, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Size of every document: ``row`` (a struct of the columns ``keep``, all by default),
    ``n_bytes`` in UTF-8 and ``n_tokens``. A null text has neither.
    """
    counter = Shared(docs.sparkSession, TokenCounter(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch["text"], SHARD_BYTES):
                part = batch.slice(a, b - a)
                _, offsets = text_bytes(part["text"])
                yield pa.RecordBatch.from_arrays([part["row"], pa.array(np.diff(offsets)),
                                                  pa.array(counter.value.count(part["text"]))], ["row", "n_bytes", "n_tokens"])

    own = [docs[f"`{c}`"] for c in (docs.columns if keep is None else keep)]
    source = docs.select(F.struct(*own).alias("row"), docs[f"`{text}`"].alias("text"))
    return source.mapInArrow(run, f"row {source.schema['row'].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer_dir`` holds byte_bpe_50k.json and defaults to the environment's TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, path, keep=["doc_id"]).select(
        "row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
