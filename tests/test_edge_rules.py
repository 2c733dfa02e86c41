"""Rules at the edges: time zones after a space, line ends in numbers, empty tables. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from surveylake.functions.timestamps import parse_load_timestamp
from surveylake.operators import feed, landing, quality
from surveylake.plans import snapshot
from surveylake.schema import FEED_SCHEMA, RAW_COLUMNS
from surveylake.session import fresh_name
from surveylake.sources.landing import LISTING_SCHEMA, csv_records


def _listing(spark, text):
    return spark.createDataFrame([("landing/incoming/a.csv", dt.datetime(2025, 5, 1), len(text), bytearray(text.encode()))], LISTING_SCHEMA)


def test_both_forms_of_a_timestamp_take_a_zone(spark):
    texts = ["2025-03-01 10:00:00Z", "2025-03-01T10:00:00Z", "2025-03-01 15:30:00+05:30", "2025-03-01 10:00:00", "2025-03-01 10:00:00Z\n", "2025-03-01 10:00:00 Z"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_seconds(parse_load_timestamp(F.col("t"))).alias("s")).collect()
    instant = int(dt.datetime(2025, 3, 1, 10, tzinfo=dt.timezone.utc).timestamp())
    assert [r.s for r in rows] == [instant] * 4 + [None] * 2


def test_a_number_with_a_line_break_is_text(spark):
    records = csv_records(_listing(spark, 'a,b,c\n"12\n",1,"1.5\n"\n3,2,2.5\n'))
    assert {r.column_name: r.inferred_type for r in landing.csv_scan_inferred(records).collect()} == {"a": "string", "b": "bigint", "c": "string"}


def test_no_declared_checks_give_an_empty_report(spark):
    report = quality.run_declared_checks([], {})
    assert report.columns == ["check_id", "model", "column_name", "check_name", "failures", "passed"] and report.collect() == []


def test_resend_delay_is_cut_to_seconds(spark):
    at = dt.datetime(2025, 3, 1, 10, 0, 0, 900_000, tzinfo=dt.timezone.utc)
    rows = [(name, when, *[None] * len(RAW_COLUMNS)) for name, when in (("a.csv", at), ("a-resent.csv", at + dt.timedelta(seconds=4.3)))]
    assert [r.delay_seconds for r in feed.feed_resent_files(spark.createDataFrame(rows, FEED_SCHEMA)).collect()] == [4]


def test_raw_refresh_replaces_its_snapshot(spark, scratch):
    name = fresh_name("raw")
    for country in ("Chile", "Peru"):
        snapshot.raw_table_refresh(_listing(spark, f"{','.join(RAW_COLUMNS)}\n2025-03-01 10:00:00,Male,{country}\n"), scratch, name)
        assert [r.Country for r in spark.table(f"{name}_snapshot").collect()] == [country]
