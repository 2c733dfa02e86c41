"""Learned operators on documents whose labels they did not see, and gradients against differences."""

import numpy as np
import pyarrow as pa

import corpus_pipeline
from surveylake.llm import language, toxicity
from surveylake.llm.gated_network import GatedNetwork, cut_windows


def test_language_of_held_out_documents(spark, sf001):
    truth = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect())
    found = [r for r in language.document_languages(spark, sf001).collect() if r.held_out]
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in found]) > 0.97


def test_toxic_words_are_learned(spark):
    random = np.random.default_rng(0)
    # Made-up texts; the label depends on one rare word.
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(900):
        text = random.choice(words, random.integers(20, 120)).tolist()
        if i % 3 == 0:
            for at in random.integers(0, len(text), 3):
                text[at] = "vile"
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.filter("doc_id < 600"), docs.filter("doc_id < 600"))
    kept = {r.doc_id for r in toxicity.without_toxic(docs.filter("doc_id >= 600"), model).collect()}
    clean = {i for i, _, label in rows[600:] if not label}
    assert len(kept & clean) > 0.95 * len(clean) and len(kept - clean) < 5


def test_gradients():
    windows = cut_windows(pa.array(["the cat sat on a mat", "dogs bark é", None, "a " * 70]))
    labels, net = np.array([1, 0, 1, 0, 0, 1, 1]), GatedNetwork(np.sort(windows.word_hash)[::2], 4, seed=1)
    net.parameters = {k: 2 * v.astype(float) for k, v in net.parameters.items()}

    def loss():
        z = net.logits(windows)
        return np.mean(np.log1p(np.exp(z)) - labels * z)

    for name, gradient in net.gradients(windows, labels).items():
        values, at = net.parameters[name].reshape(-1), np.argmax(np.abs(gradient))
        values[at] += 0.01
        above = loss()
        values[at] -= 0.02
        assert abs((above - loss()) / 0.02 - gradient.reshape(-1)[at]) < 1e-4, name
        values[at] += 0.01


def test_pipeline(spark, sf0001):
    result = corpus_pipeline.run(spark, sf0001)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert result.columns == [*docs.columns, "copies"]
    assert 0 < result.count() < docs.count()


def test_toxicity_of_held_out_stored_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = toxicity.document_toxicity(spark, folder).filter("held_out").join(labels, "doc_id")
    n = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert n[1, 1] >= 0.8 * (n[1, 1] + n.get((1, 0), 0))
    assert n[1, 1] >= 0.75 * (n[1, 1] + n.get((0, 1), 0))


def test_languages_of_many_letters(spark):
    random = np.random.default_rng(1)
    # Made-up languages: two use 500 signs each, half of them shared, and one has Latin letters and long texts.
    signs = {"aa": range(0x4E00, 0x4E00 + 500), "bb": range(0x4E00 + 250, 0x4E00 + 750), "cc": range(97, 123)}
    rows = [(i, "".join(map(chr, random.choice(signs[lang], 3000 if lang == "cc" else 80))), lang)
            for i in range(40) for lang in signs]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.filter("doc_id < 30"))
    found = language.identify_language(docs.filter("doc_id >= 30"), model, keep=["lang"]).collect()
    assert len(found) == 30 and all(r.row.lang == r.lang_pred for r in found)
