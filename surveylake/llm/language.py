"""Identify the language of documents by cross-parsing.

For every language, a suffix automaton is built from a sample of labelled text. It follows a
document as long as the characters read so far occur somewhere in that sample; when they do not,
a phrase ends and the next begins. The more alike document and sample are, the longer and fewer the
phrases. The language with the fewest phrases, normalised by the size of its sample, wins.

Automata are dense tables, and each task walks pieces of many documents through all of them at
once. A phrase also ends where a piece ends, which adds the same to every language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylake.llm.shared import Shared
from surveylake.llm.words import blocks, code_points, text_bytes
from surveylake.sources.tables import read_table

SAMPLE_TEXTS = 16  # per language, whole
PIECE = 512
UNKNOWN = "und"
_WIDTH = 64  # symbols: 0 no letter, 1 letter that the language's sample lacks, 2 rare letter, 3.. frequent letters, 63 padding
_PADDING = 63
_NO_POINT = 0x110000  # stands for padding among code points


class SuffixAutomaton:
    """All substrings of a sequence as paths from state 0."""

    def __init__(self, symbols: list[int]):
        self.next: list[dict[int, int]] = [{}]
        self.link, length, last = [-1], [0], 0
        for symbol in symbols:
            new = len(self.next)
            self.next.append({})
            length.append(length[last] + 1)
            self.link.append(0)
            state = last
            while state >= 0 and symbol not in self.next[state]:
                self.next[state][symbol] = new
                state = self.link[state]
            if state >= 0:
                old = self.next[state][symbol]
                if length[old] == length[state] + 1:
                    self.link[new] = old
                else:
                    copy = len(self.next)
                    self.next.append(dict(self.next[old]))
                    length.append(length[state] + 1)
                    self.link.append(self.link[old])
                    self.link[old] = self.link[new] = copy
                    while state >= 0 and self.next[state].get(symbol) == old:
                        self.next[state][symbol] = copy
                        state = self.link[state]
            last = new


class LanguageModel:
    """Phrase counts of texts under each language's automaton."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        is_letter = np.zeros(_NO_POINT + 1, np.uint8)
        is_letter[[p for p in range(_NO_POINT) if chr(p).isalpha()]] = 1
        is_letter[_NO_POINT] = _PADDING
        self.symbols = np.repeat(is_letter[None], max(len(samples), 1), axis=0)
        tables, self.start, size = [], [], 0
        self.weight = np.zeros(len(self.languages))
        for i, language in enumerate(self.languages):
            text = "\n".join(samples[language])
            letters = Counter(c for c in text.lower() if c.isalpha())
            for rank, (letter, _) in enumerate(sorted(letters.items(), key=lambda x: (-x[1], x[0]))):
                for form in {letter, letter.upper()}:
                    if len(form) == 1:
                        self.symbols[i, ord(form)] = rank + 3 if rank + 3 < _PADDING else 2
            automaton = SuffixAutomaton(self.symbols[i, [ord(c) for c in text]].tolist())
            # Entry: next state times two, plus one if a phrase ends before this symbol.
            table = np.ones((len(automaton.next), _WIDTH), np.int32)
            for symbol, state in automaton.next[0].items():
                table[:, symbol] = 2 * state + 1
            for state, steps in enumerate(automaton.next):
                for symbol, to in steps.items():
                    table[state, symbol] = 2 * to
            table[:, _PADDING] = 2 * np.arange(len(table))
            tables.append(table + 2 * size)
            self.start.append(size)
            size += len(table)
            self.weight[i] = np.log2(len(text) + 2)
        self.table = np.concatenate(tables).reshape(-1) if tables else np.zeros(0, np.int32)

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of every text."""
        data, offsets = text_bytes(texts)
        points, at = code_points(data)
        bounds = np.searchsorted(at, offsets)
        letters = np.concatenate([[0], np.cumsum(self.symbols[0, points] > 0)])
        known = np.diff(letters[bounds]) > 0
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        n_pieces = -(-np.diff(bounds) // PIECE)
        text_of = np.repeat(np.arange(len(texts)), n_pieces)
        row = np.repeat(np.cumsum(n_pieces) - n_pieces, np.diff(bounds))
        place = np.arange(len(points)) - np.repeat(bounds[:-1], np.diff(bounds))
        grid = np.full((PIECE, len(text_of)), _NO_POINT, np.int32)
        grid[place % PIECE, row + place // PIECE] = points
        cost = np.ones((len(self.languages), len(texts)))
        for i, start in enumerate(self.start):
            state, phrases = np.full(len(text_of), start, np.int32), np.zeros(len(text_of), np.int32)
            for column in grid:
                state = self.table[state * _WIDTH + self.symbols[i, column]]
                phrases += state & 1
                state >>= 1
            cost[i] += np.bincount(text_of, phrases, len(texts))
        cost *= self.weight[:, None]
        best = np.argmin(cost, axis=0)
        ranked = np.sort(cost, axis=0)
        score = 1 - ranked[0] / ranked[1] if len(cost) > 1 else np.ones(len(texts))
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], np.where(known, score, 0.0)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit on up to ``SAMPLE_TEXTS`` whole texts per language.

    Of a few times as many different texts, picked by hash, those of middling length are taken, so that
    neither scraps nor single giants stand for a language. Rows without text or language are left out.
    """
    source = labelled.select(labelled[f"`{text}`"].alias("text"), labelled[f"`{lang}`"].alias("lang")).dropna()
    source = source.withColumn("hash", F.xxhash64("text"))
    counts = source.select("lang", "hash").distinct().groupBy("lang").count()
    chance = F.col("hash").bitwiseAND((1 << 53) - 1) / (1 << 53)
    picked = (source.join(F.broadcast(counts), "lang").filter(chance * F.col("count") < 4 * SAMPLE_TEXTS)
              .dropDuplicates(["lang", "hash"]))
    by_length = Window.partitionBy("lang").orderBy(F.length("text"), "hash")
    place = F.row_number().over(by_length) - F.floor((F.count("*").over(Window.partitionBy("lang")) - SAMPLE_TEXTS) / 2)
    middle = picked.withColumn("place", place).filter(F.col("place").between(1, SAMPLE_TEXTS))
    samples: dict[str, list[str]] = {}
    for row in middle.select("lang", "text").sort("lang", "place").collect():
        samples.setdefault(row.lang, []).append(row.text)
    return LanguageModel(samples)


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Language of every document: ``row`` (a struct of the columns ``keep``, all by default), ``lang_pred``
    and ``score`` (how far the second-best language is behind, 0 to 1).

    A text that is null or has no letter gets ``und`` and 0.
    """
    shared = Shared(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch["text"], 2 << 20):
                part = batch.slice(a, b - a)
                languages, scores = shared.value.identify(part["text"])
                yield pa.RecordBatch.from_arrays([part["row"], pa.array(languages, pa.string()), pa.array(scores)],
                                                 ["row", "lang_pred", "score"])

    own = [docs[f"`{c}`"] for c in (docs.columns if keep is None else keep)]
    source = docs.select(F.struct(*own).alias("row"), docs[f"`{text}`"].alias("text"))
    return source.mapInArrow(run, f"row {source.schema['row'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred and score.

    A fifth of the documents, chosen by a checksum of the id, is held out: nothing is learned from it.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_languages(docs.filter(~held_out))
    found = identify_language(docs.select("doc_id", "text"), model, keep=["doc_id"]).select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
