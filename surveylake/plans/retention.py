"""Refresh the tables as new files land, and retire old versions so that storage does not grow with every run.

The versions are tables of one database, which keeps their files. Dropping a retired table removes them, and
only tables that the same call stored are ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.functions.timestamps import month_start
from surveylake.operators.models import fact, staging
from surveylake.plans.models import publish_staging
from surveylake.plans.snapshot import new_run_id
from surveylake.plans.tables import ensure_raw_table, publish_parts, quote, truncate_load
from surveylake.session import use_utc
from surveylake.sources import landing, split_csv

_STORED = ("snapshot", "raw", "fact")


def _store_version(rows: DataFrame, database: str, run_id: str) -> int:
    """Store snapshot, raw table and fact table of one refresh; returns the number of rows. Without rows, nothing stays."""
    spark = rows.sparkSession
    snapshot, raw, facts = (f"{database}.{kind}__{run_id}" for kind in _STORED)
    with split_csv.piece_by_piece(spark):
        rows.write.saveAsTable(quote(snapshot), format="parquet")
    stored = spark.table(quote(snapshot))
    count = stored.count()
    if count:
        ensure_raw_table(spark, raw)
        truncate_load(stored, raw)
        fact(staging(spark.table(quote(raw)))).write.saveAsTable(quote(facts), format="parquet")
    else:
        spark.sql(f"DROP TABLE {quote(snapshot)}")
    return count


def refresh_by_month(listing: DataFrame, database: str, keep: int = 2, incoming: str = landing.INCOMING) -> DataFrame:
    """One full refresh for each UTC month in which an input object was modified, with all objects up to its end.

    Each refresh publishes ``snapshot``, ``raw``, ``staging`` and ``fact`` of ``database``, an existing one. After
    that, versions older than the ``keep`` newest are dropped, so a refresh that fails retires nothing. A month without
    any record so far has no version. Returns per version: version, run_month, row_count and state (current,
    previous or retired).
    """
    if keep < 1:
        raise ValueError("the published version must be kept")
    spark = listing.sparkSession
    use_utc(spark)
    month = month_start(F.col("modification_time"))
    months = landing.selected_objects(listing, incoming).select(month.alias("month")).distinct().orderBy("month")
    versions = []
    for run_month in [r.month for r in months.collect()]:
        run_id = new_run_id()
        count = _store_version(split_csv.read_survey_csv(listing.where(month <= F.lit(run_month)), incoming), database, run_id)
        if not count:
            continue
        for kind in _STORED:
            publish_parts(spark, f"{database}.{kind}", [f"{database}.{kind}__{run_id}"])
        publish_staging(spark, f"{database}.raw", f"{database}.staging")
        versions.append((run_id, run_month, count))
        if len(versions) > keep:
            for kind in _STORED:
                spark.sql(f"DROP TABLE {quote(f'{database}.{kind}__{versions[-keep - 1][0]}')}")
    return _register(spark, [(month, count) for _, month, count in versions], keep)


def _register(spark: SparkSession, versions: list[tuple], keep: int) -> DataFrame:
    newest = len(versions)
    states = ["current" if i == newest else "previous" if i > newest - keep else "retired" for i in range(1, newest + 1)]
    return spark.createDataFrame([(i, *version, state) for i, (version, state) in enumerate(zip(versions, states, strict=True), 1)],
                                 "version bigint, run_month date, row_count bigint, state string")
