"""The transformation models: staging, fact, and the starter models with their filters.

A model is a function from DataFrame to DataFrame; a dependency is a function call, so
Catalyst folds staging and fact into one projection over the raw scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.schema import STRING_COLUMNS

from surveylake.schema import FACT_RENAMES, RAW_COLUMNS


def staging(raw: DataFrame) -> DataFrame:
    """Every raw row and the 17 survey columns unchanged (storage columns such as event_date dropped)."""
    return raw.select(*RAW_COLUMNS)


def fact(stage: DataFrame) -> DataFrame:
    """The fact table: staging's rows with the 17 columns renamed, in raw order."""
    return stage.select(*[F.col(c).alias(FACT_RENAMES[c]) for c in RAW_COLUMNS])


def model_rows_of(model_rows: DataFrame, model: str) -> DataFrame:
    """The ``id`` rows of one starter model from the model_rows table."""
    return model_rows.where(F.col("model") == F.lit(model)).select("id")


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is present (repeats kept)."""
    return df.where(F.col(column).isNotNull())


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value``; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate relations by position, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out


def apply_answer_mappings(df: DataFrame, mappings: DataFrame) -> DataFrame:
    """Answers in the spelling that a data steward confirmed.

    ``mappings`` lists, by ``column_name``, which ``variant`` becomes which ``canonical`` (NULL: no
    answer); the highest ``mapping_id`` counts when a variant is listed again. The confirmed spellings
    are configuration, so they become part of the plan, and the rows are neither joined nor shuffled.
    """
    decided: dict[str, dict[str, str | None]] = {}
    for row in mappings.select("mapping_id", "column_name", "variant", "canonical").orderBy("mapping_id").collect():
        decided.setdefault(row.column_name, {})[row.variant] = row.canonical

    def mapped(name: str) -> Column:
        pairs = decided.get(name)
        if name not in STRING_COLUMNS or not pairs:
            return F.col(name)
        table = F.create_map(*(F.lit(x).cast("string") for pair in pairs.items() for x in pair))
        return F.when(F.col(name).isin(list(pairs)), table[F.col(name)]).otherwise(F.col(name)).alias(name)

    return df.select(*(mapped(c) for c in df.columns))
