"""Clean a corpus for training: drop toxic documents, shared lines, near-duplicates and benchmark
passages, then mix the sources to their target weights.

``STAGES`` are applied in order. Each takes (spark, docs, data_dir) and returns the documents it
keeps, with the columns it was given; the last adds how often each document is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.llm.decontamination import remove_passages
from surveylake.llm.line_dedup import without_shared_lines
from surveylake.llm.mixing import mix_sources
from surveylake.llm.near_duplicates import without_near_duplicates
from surveylake.llm.toxicity import learn_toxicity, without_toxic
from surveylake.session import fresh_path
from surveylake.sources.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` as the changed texts have it."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model trained on the stored labels does not find toxic."""
    return without_toxic(docs, learn_toxicity(docs, read_table(spark, data_dir, "labels")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines found in several documents stay in one; documents left without lines go."""
    return _recounted(without_shared_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the benchmark passages they held."""
    return _recounted(remove_passages(docs, read_table(spark, data_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents taken into the mix, with ``copies``, how often each is repeated."""
    mixed = mix_sources(docs, F.array("source"), SOURCE_WEIGHTS).filter("taken > 0")
    return mixed.select("row.*", (F.col("taken") / F.col("size")).cast("int").alias("copies"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read back."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
