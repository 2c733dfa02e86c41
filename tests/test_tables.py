"""Raw table loads, model publishing and the refresh invariants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from surveylake.operators.models import fact, staging
from surveylake.plans import tables
from surveylake.plans.models import build_models
from surveylake.schema import FACT_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from surveylake.session import fresh_name


def _rows(spark, days, copies=1):
    rows = []
    for d in days:
        ts = None if d is None else dt.datetime(2025, 3, d, 12, 0)
        rows += [(ts, "Male", "Chile") + (None,) * 14] * copies
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_load_replaces_every_partition(spark, scratch):
    name = fresh_name("raw")
    first = _rows(spark, list(range(1, 31)) + [None], copies=2)
    tables.load_raw_table(first, name, scratch, run_id="a")
    assert spark.table(name).count() == 62
    tables.load_raw_table(first, name, scratch, run_id="b")
    assert spark.table(name).count() == 62, "a second load of the same snapshot must not double rows"
    smaller = _rows(spark, list(range(1, 11)))
    tables.load_raw_table(smaller, name, scratch, run_id="c")
    days = {r.event_date for r in spark.table(name).select("event_date").distinct().collect()}
    assert days == {dt.date(2025, 3, d) for d in range(1, 11)}


def test_null_day_is_kept(spark, scratch):
    name = fresh_name("raw")
    tables.load_raw_table(_rows(spark, [1, None, None]), name, scratch, run_id="a")
    counts = {r.event_date: r.row_count for r in tables.partition_day_counts(spark.table(name)).collect()}
    assert counts == {dt.date(2025, 3, 1): 1, None: 2}


def test_empty_snapshot_refused_and_old_rows_stay(spark, scratch):
    name = fresh_name("raw")
    tables.load_raw_table(_rows(spark, [1, 2]), name, scratch, run_id="a")
    with pytest.raises(tables.EmptySnapshotError):
        tables.load_raw_table(_rows(spark, []), name, scratch, run_id="b")
    assert spark.table(name).count() == 2


def test_failed_load_leaves_previous_version(spark, scratch):
    name = fresh_name("raw")
    tables.load_raw_table(_rows(spark, [1, 2, 3]), name, scratch, run_id="a")
    bad = _rows(spark, [4]).withColumn("Gender", F.raise_error(F.lit("broken input")).cast("string"))
    with pytest.raises(Exception):
        tables.load_raw_table(bad, name, scratch, run_id="b")
    assert spark.table(name).count() == 3


def test_create_twice_keeps_rows(spark, scratch):
    name = fresh_name("raw_version")
    tables.ensure_raw_table(spark, name, f"{scratch}/t")
    tables.truncate_load(_rows(spark, [1, 2]), name)
    tables.ensure_raw_table(spark, name, f"{scratch}/t")
    assert spark.table(name).count() == 2


def test_day_range_reads_only_its_partitions(spark, scratch):
    name = fresh_name("raw")
    tables.load_raw_table(_rows(spark, list(range(1, 31))), name, scratch, run_id="a")
    week = tables.day_range(spark.table(name), dt.date(2025, 3, 5), dt.date(2025, 3, 11))
    assert week.count() == 7
    plan = week._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_view_follows_reload_table_does_not(spark, scratch):
    raw, stg, fct = fresh_name("raw"), fresh_name("stg"), fresh_name("fct")
    tables.load_raw_table(_rows(spark, [1, 2]), raw, scratch, run_id="a")
    out = build_models(spark, raw, stg, fct, f"{scratch}/fact")
    assert out.columns == list(FACT_COLUMNS)
    tables.load_raw_table(_rows(spark, [1, 2, 3]), raw, scratch, run_id="b")
    assert spark.table(stg).count() == 3
    assert spark.table(fct).count() == 2
    assert spark.table(stg).columns == list(RAW_COLUMNS)


def test_fact_renames_keep_rows(spark):
    df = _rows(spark, [1, 1, None], copies=2)
    out = fact(staging(df.withColumn("event_date", F.lit(None).cast("date"))))
    assert out.columns == list(FACT_COLUMNS) and out.count() == 6
