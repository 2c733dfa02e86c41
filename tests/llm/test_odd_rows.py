"""Every operator gives one row per document, whatever the rows, and an empty result for an empty table."""

import os

import pytest
from pyspark.sql import functions as F

from surveylake.llm import (decontamination, language, line_dedup, mixing, near_duplicates, personal_data, syncmers,
                            token_counts, toxicity, warc)

OPERATORS = {
    "passages": lambda d: decontamination.find_passages(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    "lines": line_dedup.drop_lines,
    "language": lambda d: language.identify_language(d, language.learn_languages(d)),
    "personal data": personal_data.find_personal_data,
    "tokens": lambda d: token_counts.count_tokens(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
    "near-duplicates": near_duplicates.near_duplicates,
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.learn_toxicity(
        d, d.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))),
    "mix": lambda d: mixing.mix_sources(d, F.array("source"), (3, 1, 2)),
    "fingerprints": lambda d: d.select("row", syncmers.anchors(F.col("text")).alias("anchors")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(odd_docs, no_docs, name):
    result = OPERATORS[name](odd_docs)
    rows = result.collect()
    assert len(rows) == odd_docs.count()
    assert len(result.columns) == len(set(result.columns))
    assert OPERATORS[name](no_docs).collect() == []


@pytest.mark.parametrize("change", [
    lambda d: decontamination.remove_passages(d, d.limit(0).withColumnRenamed("doc_id", "item_id")),
    line_dedup.without_shared_lines,
    near_duplicates.without_near_duplicates,
])
def test_filters_keep_columns_and_odd_rows(odd_docs, no_docs, change):
    kept = change(odd_docs)
    assert kept.dtypes == odd_docs.dtypes
    texts = [r.text for r in kept.collect()]
    assert None in texts and "" in texts and "!!! ..." in texts
    assert change(no_docs).collect() == []


def test_archives_of_nothing(spark, no_docs, tmp_path):
    pages = no_docs.select(F.col("doc_id").alias("page_id"), F.col("lang").alias("url"), F.col("text").alias("html"))
    warc.write_archives(pages, str(tmp_path / "none"))
    assert warc.capture_history(spark, str(tmp_path / "none")).collect() == []


def test_long_values_are_judged_whole():
    # Made-up values: only the last sign tells the second one from a key.
    key = "Ab3dE5gH" * 60
    votes = [next(personal_data._candidates(f"token={value} end", []))[2] % 3 for value in (key, key + "#x")]
    assert votes == [1, 2]
