"""Warehouse jobs: load the snapshot into the day-partitioned raw table and build the models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.jobs import profiles
from surveylake.operators.feed import combined_responses
from surveylake.plans import corrections, increments, star, tables
from surveylake.plans.models import build_models
from surveylake.session import fresh_name, fresh_path, use_utc
from surveylake.sources.tables import read_feed, read_responses


def _load(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Load ``responses`` as the raw table under fresh names; returns (view name, root)."""
    use_utc(spark)
    root = fresh_path(spark, "raw")
    view = fresh_name("raw")
    tables.load_raw_table(read_responses(spark, data_dir), view, root)
    return view, root


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Parquet snapshot into the day-partitioned raw table, replacing its contents."""
    view, _ = _load(spark, data_dir)
    return spark.table(tables.quote(view))


def day_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """One week (2025-04-01 .. 2025-04-07) of the raw table, reading only those partitions."""
    view, _ = _load(spark, data_dir)
    return tables.day_range(spark.table(tables.quote(view)), dt.date(2025, 4, 1), dt.date(2025, 4, 7))


def partition_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per day partition of the raw table (the NULL day included).

    Counted over the rows as the load would partition them, without writing the table.
    """
    use_utc(spark)
    return tables.partition_day_counts(tables.with_event_date(read_responses(spark, data_dir)))


def model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table, publish the staging view and store the fact table."""
    view, root = _load(spark, data_dir)
    return build_models(spark, view, fresh_name("staging"), fresh_name("fact"),
                        f"{root}-fact")


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot, then add the arrived feed files to the raw table; returns the fact table."""
    view, root = _load(spark, data_dir)
    names = {"raw": view, "staging": fresh_name("staging"), "fact": fresh_name("fact")}
    return increments.incremental_refresh(read_feed(spark, data_dir), names, f"{root}-added")


def upload_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshot and feed, then take back the answers that uploader 07 delivered; returns the raw table."""
    use_utc(spark)
    feed, root = read_feed(spark, data_dir), fresh_path(spark, "raw")
    names = {k: fresh_name(k) for k in ("raw", "staging", "fact")}
    tables.load_raw_table(combined_responses(read_responses(spark, data_dir), feed), names["raw"], root)
    return corrections.recall_files(feed.where(F.col("file_name").contains("/upload-07-")), names, f"{root}-recalled")


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store respondents and daily facts; returns the facts with their respondents."""
    return star.star_schema_build(read_responses(spark, data_dir), fresh_name("respondents"), fresh_name("daily_facts"), fresh_path(spark, "star"))


# DuckDB SQL stating what each job above returns, over the stored tables registered as views.

_RAW = ('"Timestamp", Gender, Country, Occupation, self_employed, family_history, treatment, Days_Indoors, '
        'Growing_Stress, Changes_Habits, Mental_Health_History, Mood_Swings, Coping_Struggles, Work_Interest, '
        'Social_Weakness, mental_health_interview, care_options')

WAREHOUSE_LOAD_SQL = f"""
SELECT {_RAW}, CAST(("Timestamp" AT TIME ZONE 'UTC') AS DATE) AS event_date FROM responses
"""

DAY_RANGE_READ_SQL = f"""
SELECT * FROM ({WAREHOUSE_LOAD_SQL}) WHERE event_date BETWEEN DATE '2025-04-01' AND DATE '2025-04-07'
"""

PARTITION_DAY_COUNTS_SQL = """
SELECT CAST(("Timestamp" AT TIME ZONE 'UTC') AS DATE) AS event_date, count(*) AS row_count FROM responses GROUP BY 1
"""

MODEL_BUILD_SQL = """
SELECT "Timestamp" AS created_at, Gender AS gender, Country AS country, Occupation AS occupation, self_employed,
       family_history, treatment, Days_Indoors AS days_indoors, Growing_Stress AS growing_stress,
       Changes_Habits AS changes_habits, Mental_Health_History AS mental_health_history, Mood_Swings AS mood_swings,
       Coping_Struggles AS coping_struggles, Work_Interest AS work_interest, Social_Weakness AS social_weakness,
       mental_health_interview, care_options
FROM responses
"""

UPLOAD_RECALL_SQL = f"""
{WAREHOUSE_LOAD_SQL} UNION ALL {WAREHOUSE_LOAD_SQL.replace("FROM responses", "FROM response_feed")}
WHERE NOT contains(file_name, '/upload-07-')
"""

INCREMENTAL_REFRESH_SQL = MODEL_BUILD_SQL.replace("FROM responses", f"""
FROM (SELECT {_RAW} FROM responses UNION ALL SELECT {_RAW} FROM ({profiles.FEED_WITHOUT_RESENT_SQL}))
""")
