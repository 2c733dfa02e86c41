"""Operators against plain-Python readings of the same rules over whole stored tables and random rows."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from surveylake.llm import decontamination, line_dedup, mixing, near_duplicates, personal_data, syncmers, token_counts, warc
from surveylake.llm.phrase_index import PhraseIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def documents(spark, sf0001):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}


@pytest.mark.parametrize("seed", range(40))
def test_phrase_index_finds_every_occurrence(seed):
    r = random.Random(seed)
    n_symbols, n = r.choice([1, 2, 6]), r.choice([1, 5, 200])
    text = np.array([r.randint(r.choice([0, 1]), n_symbols) for _ in range(n)])
    phrases = {tuple(r.randint(1, n_symbols) for _ in range(r.randint(1, 10))) for _ in range(12)}
    phrases = sorted(phrases | {p for a in range(n) if 0 not in (p := tuple(text[a:a + 7].tolist()))})
    table = np.array([[0] * (10 - len(p)) + list(p) for p in phrases])
    which, at = PhraseIndex(text, n_symbols).occurrences(table, np.array([len(p) for p in phrases]))
    expected = sorted((i, a) for i, p in enumerate(phrases) for a in range(n - len(p) + 1) if tuple(text[a:a + len(p)]) == p)
    assert sorted(zip(which.tolist(), at.tolist(), strict=True)) == expected


def test_benchmark_overlap(spark, sf0001, documents):
    windows = collections.defaultdict(set)
    for item in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect():
        words = WORD.findall(lowered(item.text))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[k:k + size])].add(str(item.item_id))
    found = {r.doc_id: r for r in decontamination.benchmark_overlap(spark, sf0001).collect()}
    assert any(r.contaminated for r in found.values())
    for doc, text in documents.items():
        words, hit, items = WORD.findall(lowered(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    items |= windows[tuple(words[k:k + size])]
        assert (found[doc].n_words, found[doc].n_hit, found[doc].n_items) == (len(words), len(hit), len(items))
        assert found[doc].items_sha256 == hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()


def test_benchmark_in_several_blocks(spark, sf0001, monkeypatch):
    docs, items = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "benchmark"))
    columns = ["row.doc_id", "n_words", "n_hit", "spans", "items"]
    whole = sorted(decontamination.find_passages(docs, items).select(columns).collect())
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 2000)
    assert sorted(decontamination.find_passages(docs, items).select(columns).collect()) == whole


def test_removed_passages_are_gone(spark, sf0001):
    docs, items = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "benchmark"))
    rest = decontamination.remove_passages(docs, items)
    assert rest.columns == docs.columns
    assert decontamination.find_passages(rest, items).agg(F.sum("n_hit")).first()[0] == 0


@pytest.mark.parametrize("seed", range(60))
def test_first_occurrences_over_partitions_and_batches(seed):
    """Sorted rows are cut into partitions and batches at random places."""
    r = random.Random(seed)
    rows = sorted({(r.randint(1, r.choice([1, 3, 20])), -r.randint(0, 8)) for _ in range(60)})
    schema = ["high", "low", "doc_id", "row_key", "n_lines", "lines"]

    def cut(xs, share):
        parts = [[]]
        for x in xs:
            if parts[-1] and r.random() < share:
                parts.append([])
            parts[-1].append(x)
        return parts

    def batch(xs):
        columns = [[k for k, _ in xs], [0] * len(xs), [-d or None for _, d in xs], [0] * len(xs)]
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array([1] * len(xs), pa.int32()),
                                           pa.array([[0]] * len(xs), pa.list_(pa.int32()))], schema)

    dropped, undecided, totals = set(), [], collections.defaultdict(list)
    for part in cut(rows, r.choice([0, 0.1, 0.3])):
        for out in line_dedup._first_stays(3)(iter([batch(b) for b in cut(part, r.choice([0, 0.5]))])):
            for x in out.to_pylist():
                place = x["high"], x["doc_id"] or 0
                if x["state"] == "drop":
                    dropped.add(place)
                elif x["state"] == "open":
                    undecided.append(place)
                else:
                    totals[x["high"]].append((place[1], x["n_docs"]))
    for key, doc in undecided:
        if sum(n for _, n in totals[key]) >= 3 and doc != max(totals[key])[0]:
            dropped.add((key, doc))
    docs = collections.defaultdict(set)
    for key, doc in rows:
        docs[key].add(-doc)
    assert dropped == {(k, d) for k, ds in docs.items() if len(ds) >= 3 for d in ds if d != max(ds)}


def test_shared_lines(spark, sf0001, documents):
    def key(line):
        return line.strip(" \t\n\v\f\r").encode().lower().decode()

    holders = collections.defaultdict(set)
    for doc, text in documents.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(doc)
    found = {r.doc_id: r for r in line_dedup.shared_lines(spark, sf0001).collect()}
    assert any(r.n_dropped for r in found.values())
    for doc, text in documents.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or doc == max(holders[key(x)])]
        assert (found[doc].n_lines, found[doc].n_dropped) == (len(lines), len(lines) - len(kept))
        assert found[doc].kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_token_counts_equal_the_tokenizer(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    r = random.Random(1)
    # Made-up fragments around contractions, white space, Unicode classes and special strings.
    parts = ["'s", "'ll", "'", "s", "re", " ", "  ", "\n", "\t", "a", "23", "!", "é", "中", " ", "😀", "<|endoftext|>", "\x1c",
             "²", "the", " The", "Ᲊ"]
    texts = [*filter(None, documents.values()), *("".join(r.choices(parts, k=r.randint(0, 14))) for _ in range(5000))]
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert token_counts.TokenCounter(path).count(pa.array(texts)).tolist() == expected


def test_archives_return_what_was_written(spark, tmp_path):
    # Made-up payloads: one looks like archive records itself.
    tricky = "a\r\n\r\nWARC/1.1\r\nX: y\r\n\r\n" * 9
    rows = [(3, "http://www.b.org/x#y", tricky), (1, "http://a.org/", tricky), (2, None, None), (4, "http://[bad", "é" * 60), (None, "u\r\n", "é" * 60)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), str(tmp_path / "a"))
    found = warc.capture_history(spark, str(tmp_path / "a")).collect()
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)
    for page, _, html in rows:
        own = next(r for r in found if r.page_id == page)
        payload = (html or "").encode()
        assert (own.payload_bytes, own.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {r.page_id: r.refers_to for r in found} == {1: None, 2: None, 3: 1, 4: None, None: 4}


@pytest.mark.parametrize("seed", range(30))
def test_merging_runs_sorts_them(seed):
    r = random.Random(seed)
    runs = [sorted((str(r.randint(0, 9)), 0, r.randint(0, 99)) for _ in range(r.randint(0, 6))) for _ in range(r.randint(0, 9))]
    assert list(warc.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_fixed_patterns_equal_plain_expressions():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    card = re.compile(r"[0-9]([ -]?[0-9])+")
    phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    r = random.Random(2)
    # Made-up fragments of personal data.
    parts = [*"ab1290.@-_+ () ,é\n", "1.2.3.4", "+49 ", "4111111111111111", "4111 1111-1111 1111", "a.b"]
    for _ in range(20_000):
        text = "".join(r.choices(parts, k=r.randint(0, 22)))
        expected = [("email", *m.span()) for m in email.finditer(text)]
        expected += [("ip", *m.span()) for m in ip.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
        expected += [("card", *m.span()) for m in card.finditer(text) if 13 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))]
        expected += [("phone", *m.span()) for m in phone.finditer(text) if 9 <= len(digits(m)) <= 15]
        assert personal_data.fixed_spans(text) == expected
    assert personal_data.passes_luhn("79927398713") and not personal_data.passes_luhn("79927398710")


def test_secrets_are_learned(spark):
    # Made-up credentials among ordinary values with digits.
    secret = [f"the login has password={hashlib.md5(bytes([i])).hexdigest()} for now" for i in range(60)]
    plain = [f"published on 2024-01-{i % 28 + 1:02} in chapter {i} of volume12345" for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(secret + plain)], "doc_id long, text string")
    found = {r.row.doc_id: r.secrets for r in personal_data.find_personal_data(docs).collect()}
    assert all(found[i] == ["secret:23:55"] for i in range(60))
    assert not any(found[i] for i in range(60, 120))


def test_mix_meets_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source")
    rows = mixing.source_mix(spark, sf001).join(docs, "doc_id").toPandas()
    assert (rows.taken <= 2 * rows["size"]).all()
    sources = rows.groupby("source").agg(taken=("taken", "sum"), source_size=("source_size", "first"), size=("size", "sum"),
                                         target=("target", "first"))
    assert (sources["source_size"] == sources["size"]).all()
    assert (abs(sources.taken - sources.target) < 0.03 * sources.target).all()
    assert sources.target.sum() == pytest.approx(1.5 * rows["size"].sum())


def test_overlapping_sources_share_documents():
    flow = mixing.min_cost_flow({("a",): 100, ("a", "b"): 50, ("b",): 10, (): 7}, {"a": 90.0, "b": 60.0})
    assert flow == {("a",): 90.0, ("a", "b"): 50.0, ("b",): 10.0, (): 0}
    assert mixing.word_targets({"a": 100, "b": 10, None: 100}, (3, 1, 2)) == {"a": 177.0, "b": 20.0, None: 118.0}


def test_groups_hold_all_near_duplicates(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    runs, bounds = near_duplicates.shingles(pa.array([d.text for d in docs], pa.string()))
    sets = [set(runs[a:b].tolist()) for a, b in zip(bounds, bounds[1:], strict=False)]
    holders = collections.defaultdict(list)
    for i, s in enumerate(sets):
        for x in s:
            holders[x].append(i)
    group = {r.doc_id: r.class_id for r in near_duplicates.document_groups(spark, sf001).collect()}
    links = 0
    for i, s in enumerate(sets):
        for j, n in collections.Counter(j for x in s for j in holders[x] if j < i).items():
            alike = n / (len(s) + len(sets[j]) - n)
            links += alike >= 0.8
            if alike >= 0.8:
                assert group[docs[i].doc_id] == group[docs[j].doc_id]
            if not alike:
                assert group[docs[i].doc_id] != group[docs[j].doc_id] or len({i, j}) == 1
    assert links > 20


def test_anchors_follow_the_rule(spark, documents):
    """Texts that share a passage share its anchors, and about half of all runs are anchors."""
    text = max((t for t in documents.values() if t), key=len)
    words = text.split()
    rows = spark.createDataFrame([(" ".join(words[:400]), " ".join(["other", "begin", *words[100:400]]))], "a string, b string")
    a, b = rows.select(syncmers.anchors(F.col("a")), syncmers.anchors(F.col("b"))).first()
    shared = " " .join(map(str, b[3:]))
    assert shared in " ".join(map(str, a))
    assert 0.35 < len(set(a)) / len(words[:400]) < 0.65
    same, none = rows.select(syncmers.likeness(syncmers.anchors(F.col("a")), syncmers.anchors(F.col("a"))),
                             syncmers.likeness(syncmers.anchors(F.lit("")), syncmers.anchors(F.col("a")))).first()
    assert (same, none) == (1.0, 0.0)
