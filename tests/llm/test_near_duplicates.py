"""Near-duplicates are found whatever else the corpus holds. All texts are made up of numbered words."""

import collections
import random

import pyarrow as pa

from surveylake.llm import near_duplicates


def words(name, n):
    return " ".join(f"{name}w{i}" for i in range(n))


def grouped(spark, texts):
    """The sets of rows that share a group, without rows alone in theirs."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = collections.defaultdict(set)
    for r in near_duplicates.near_duplicates(docs).collect():
        groups[r.group].add(r.id)
    return sorted(sorted(g) for g in groups.values() if len(g) > 1)


def test_short_holders_of_a_passage_are_found_among_long_ones(spark):
    """Ten texts are 0.83 alike; 500 others hold the same passage and much more."""
    passage = words("passage", 200)
    texts = [f"{passage} {words(f'short{i}', 20)}" for i in range(10)]
    texts += [f"{passage} {words(f'long{i}', 100 + i % 200)}" for i in range(500)]
    assert grouped(spark, texts) == [list(range(10))]


def test_copies_made_of_common_runs_are_found(spark):
    """Two copies of each text are 0.83 alike; what they share is held by a third of all texts."""
    choice = random.Random(1)
    parts = [words(f"part{i}", 50) for i in range(12)]
    chosen = sorted({tuple(sorted(choice.sample(range(12), 4))) for _ in range(60)})
    texts = [" ".join([*(parts[p] for p in c), words(f"own{i}copy{k}", 20)]) for i, c in enumerate(chosen) for k in range(2)]
    assert grouped(spark, texts) == [[2 * i, 2 * i + 1] for i in range(len(chosen))]


def test_one_row_of_each_group_stays(spark):
    """Also when rows repeat an id, or have none."""
    a, b, c = (words(name, 30) for name in "abc")
    rows = [(1, a, "x"), (1, a, "y"), (2, a, "z"), (None, b, "x"), (None, b, "x"), (3, c, "x"), (None, c, "x"), (4, "", "x"), (4, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string")
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert collections.Counter((r.doc_id, r.text) for r in kept.collect()) == {(1, a): 1, (None, b): 1, (3, c): 1, (4, ""): 2}


def test_recall_over_all_pairs(spark):
    """At least nine in ten pairs of similarity 0.8 or more are together, by either similarity and also in one large
    family of edited copies. The exact way finds them all, and neither puts others together."""
    choice = random.Random(4)
    base = words("base", 120).split()
    texts = []
    for i in range(250):
        copy = list(base)
        for _ in range(choice.randrange(1, 8)):
            copy[choice.randrange(120)] = f"edit{i}n{choice.randrange(9)}"
        texts.append(" ".join(copy))
    common = [words(f"common{i}", 30) for i in range(4)]
    for i in range(60):
        own = words(f"own{i}", choice.randrange(20, 120))
        texts += [f"{choice.choice(common)} {own} {words(f'copy{i}n{k}', choice.randrange(1, 12))}" for k in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = near_duplicates.run_frequencies(docs)
    runs, bounds = near_duplicates.shingles(pa.array(texts))
    runs = [runs[a:b] for a, b in zip(bounds, bounds[1:])]
    near = [(a, b) for a in range(len(texts)) for b in range(a) if near_duplicates.similarity(runs[a], runs[b], weights) >= 0.8]
    exact = {r.id: r.group for r in near_duplicates.near_duplicates(docs, exact=True).collect()}
    assert len(near) > 500 and all(exact[a] == exact[b] for a, b in near)
    found = {r.id: r.group for r in near_duplicates.near_duplicates(docs).collect()}
    assert sum(found[a] == found[b] for a, b in near) >= 0.9 * len(near)
    assert all(len({exact[i] for i in found if found[i] == g}) == 1 for g in set(found.values()))
