"""Spelling variants against an edit distance over all pairs. Words are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from surveylake.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts):
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    forms = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    return {w: (forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


def found_variants(table):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(table).collect()}


@pytest.mark.parametrize("part_words", [2048, 20])
def test_variants_of_many_similar_words(spark, monkeypatch, part_words):
    """Also when many words share a half and are dealt into parts."""
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    choice = random.Random(2)
    words = {"".join(choice.choice("abÿ") for _ in range(choice.randrange(5, 9))) for _ in range(400)}
    words |= {"x" * n for n in (5, 6, 7, 3000, 3001, 3003)} | {"x" * 1500 + "y" + "x" * 1500}
    counts = {w: choice.choice([3, 4, 7, 20, 50, 400]) for w in sorted(words)}
    assert found_variants(spark.createDataFrame(list(counts.items()), "word string, n long")) == plain_variants(counts)


def test_words_of_odd_texts(spark, odd_docs, no_docs):
    texts = [r.text for r in odd_docs.collect()] * 3 + ["Straße STRASSE Élan élan naïve×2"] * 3
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    plain = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    plain = {w: n for w, n in plain.items() if len(w) >= 5 and n >= 3}
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == plain
    assert found_variants(spelling.word_counts(docs)) == plain_variants(plain)
    assert found_variants(spelling.word_counts(no_docs)) == {}
