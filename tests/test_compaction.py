"""Merging small files of the raw table. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from surveylake.plans import compaction, increments, tables
from surveylake.schema import FEED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from surveylake.session import fresh_name
from surveylake.streaming import feed

DAY = dt.datetime(2025, 3, 1, 10, tzinfo=dt.timezone.utc)


def _rows(country, *days):
    return [tuple((dict.fromkeys(RAW_COLUMNS) | {"Timestamp": None if d is None else DAY + dt.timedelta(days=d), "Country": country}).values())
            for d in days]


def _stored(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


def _content(spark, name):
    return sorted(map(repr, spark.table(name).collect()))


def test_small_files_are_merged_once(spark, scratch, monkeypatch):
    name, root = fresh_name("raw"), f"{scratch}/table root"
    tables.load_raw_table(spark.createDataFrame(_rows("Chile", 0, 0, 1, None), RAW_SCHEMA), name, root)
    part = tables.published_parts(spark, name)[0]
    for country in ("Peru", "Togo", "Peru"):
        tables.with_event_date(spark.createDataFrame(_rows(country, 0, 0), RAW_SCHEMA).coalesce(1)).write.insertInto(part)
    before = _content(spark, name)

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(compaction, "publish_parts", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            compaction.merge_small_files(spark, name, root)
    assert tables.published_parts(spark, name) == [part] and _content(spark, name) == before

    report = {r.event_date: tuple(r)[1:] for r in compaction.merge_small_files(spark, name, root).collect()}
    assert report == {DAY.date(): (8, 4, 1), DAY.date() + dt.timedelta(days=1): (1, 1, 1), None: (1, 1, 1)}
    assert _content(spark, name) == before
    stored = _stored(root)
    again = {r.event_date: tuple(r)[1:] for r in compaction.merge_small_files(spark, name, root).collect()}
    assert again == {d: (n, a, a) for d, (n, _, a) in report.items()} and _stored(root) == stored


def test_days_above_the_target_keep_several_files(spark, scratch):
    name = fresh_name("raw")
    tables.load_raw_table(spark.createDataFrame(_rows("Chile", 0), RAW_SCHEMA), name, scratch)
    part = tables.published_parts(spark, name)[0]
    for _ in range(5):
        tables.with_event_date(spark.createDataFrame(_rows("Peru", 0), RAW_SCHEMA).coalesce(1)).write.insertInto(part)
    size = max(os.path.getsize(f) for f in _stored(scratch) if f.endswith(".parquet"))
    [row] = compaction.merge_small_files(spark, name, scratch, target_bytes=3 * size).collect()
    assert (row.row_count, row.files_before) == (6, 6) and 1 <= row.files_after <= 2
    [again] = compaction.merge_small_files(spark, name, scratch, target_bytes=3 * size).collect()
    assert again.files_after == again.files_before == row.files_after


def test_merged_table_still_knows_its_feed_files(spark, scratch):
    name = fresh_name("raw")
    tables.load_raw_table(spark.createDataFrame(_rows("Chile", 0), RAW_SCHEMA), name, f"{scratch}/base")
    arrived = spark.createDataFrame([("a.csv", DAY, *r) for r in _rows("Togo", 0, None)], FEED_SCHEMA)
    assert increments.add_feed_files(arrived, name, f"{scratch}/added")
    compaction.merge_small_files(spark, name, scratch)
    assert len(tables.published_parts(spark, name)) == 1
    assert not increments.add_feed_files(arrived, name, f"{scratch}/added") and spark.table(name).count() == 3


def test_folders_that_the_stream_filled(spark, scratch):
    for i, days in enumerate([(0, None), (0, 1), (0,), (None,)]):
        spark.createDataFrame([(f"{i}.csv", DAY, *r) for r in _rows("Peru", *days)], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/inbox")
    feed.feed_stream_ingest(spark, f"{scratch}/inbox", scratch, 1)
    name = fresh_name("raw")
    before = sorted(map(repr, compaction.publish_ingested(spark, f"{scratch}/raw", name).collect()))
    report = {r.event_date: tuple(r)[1:] for r in compaction.merge_small_files(spark, name, scratch).collect()}
    assert report == {DAY.date(): (3, 3, 1), DAY.date() + dt.timedelta(days=1): (1, 1, 1), None: (2, 2, 1)}
    assert _content(spark, name) == before and len(before) == 6
