"""Loads of foreign Parquet files, repaired landing loads and retired versions. Files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from surveylake.plans import prefix, retention, snapshot, tables
from surveylake.schema import RAW_COLUMNS
from surveylake.session import fresh_name
from surveylake.sources import landing, split_csv
from tests import plain_landing


def _add(spark, folder, sql):
    spark.sql(sql).coalesce(1).write.mode("append").parquet(folder)


def test_prefix_files_bind_by_name(spark, scratch):
    folder, name = f"{scratch}/lake", fresh_name("raw")
    _add(spark, folder, "SELECT 'Chile' AS Country, TIMESTAMP '2025-03-01 10:00:00' AS `Timestamp`, 'x' AS extra")
    _add(spark, folder, "SELECT 7 AS extra, 'Male' AS gender, 'Peru' AS Country")
    (rows,) = [sorted(prefix.load_prefix(spark, folder, name, f"{scratch}/raw").collect(), key=lambda r: r.Country)]
    assert rows[0].__fields__ == [*RAW_COLUMNS, "event_date"]
    assert [(r.Country, r.Gender, r.care_options, r.event_date) for r in rows] == [
        ("Chile", None, None, dt.date(2025, 3, 1)), ("Peru", "Male", None, None)]

    _add(spark, folder, "SELECT 5 AS Gender")
    with pytest.raises(TypeError, match="Gender as int"):
        prefix.load_prefix(spark, folder, name, f"{scratch}/raw")
    assert spark.table(name).count() == 2


def test_prefix_without_parquet_files(spark, scratch):
    spark.createDataFrame([("x",)], "text string").write.text(f"{scratch}/texts")
    with pytest.raises(FileNotFoundError):
        prefix.read_prefix(spark, f"{scratch}/texts")


def _listing(spark, files):
    rows = [(f"landing/incoming/{name}", time, len(text), bytearray(text.encode())) for name, time, text in files]
    return spark.createDataFrame(rows, landing.LISTING_SCHEMA)


TIME = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)


def test_repaired_rows_follow_the_header(spark, scratch):
    listing = _listing(spark, [
        ("a.csv", TIME, "country, TIMESTAMP ,Gender,Country,Comments\nCHL,3/4/2025 9:05,Male,Peru,hello\n,2025-03-04 10:00:00,NA\n"),
        ("b.csv", TIME, "Gender\nFemale,Chile\nFemale\n"), ("empty.csv", TIME, "")])
    mappings = spark.createDataFrame([(1, "Country", "CHL", "Chile"), (2, "Gender", "NA", None)],
                                     "mapping_id bigint, column_name string, variant string, canonical string")
    rows = snapshot.repaired_snapshot(listing, mappings, scratch).collect()
    utc = [(r.Timestamp and r.Timestamp.astimezone(dt.timezone.utc).replace(tzinfo=None), r.Gender, r.Country) for r in rows]
    assert sorted(utc, key=repr) == sorted([
        (dt.datetime(2025, 3, 4, 9, 5), "Male", "Chile"), (dt.datetime(2025, 3, 4, 10), None, None),
        (None, "Female", None), (None, "Female", None)], key=repr)
    assert os.listdir(scratch) == ["repaired"]


def test_repaired_rows_equal_a_plain_reading(spark, sf0001, scratch):
    listing = spark.read.parquet(f"{sf0001}/landing_files.parquet")
    nothing = spark.createDataFrame([], "mapping_id bigint, column_name string, variant string, canonical string")
    expected = []
    for _, text in plain_landing.selected_texts([r.asDict() for r in listing.collect()]):
        header, *records = plain_landing.records(text) or [[]]
        names = [h.strip().lower() for h in header]
        for record in records:
            found = dict(reversed([(n, v or None) for n, v in zip(names, record, strict=False)]))
            time, *answers = (found.get(c.lower()) for c in RAW_COLUMNS)
            expected.append((plain_landing.load_timestamp(time) or plain_landing.us_timestamp(time), *answers))
    rows = [tuple(r) for r in snapshot.repaired_snapshot(listing, nothing, scratch).collect()]
    found = [(t and t.astimezone(dt.timezone.utc).replace(tzinfo=None), *answers) for t, *answers in rows]
    assert sorted(found, key=repr) == sorted(expected, key=repr) and found


def test_old_versions_are_retired(spark, scratch, monkeypatch):
    header = ",".join(RAW_COLUMNS) + "\n"
    months = [TIME + dt.timedelta(days=31 * i) for i in range(5)]
    listing = _listing(spark, [("empty.csv", months[0], header)] + [
        (f"{i}.csv", month, header + f"2025-03-0{i} 10:00:00,Male\n" * i) for i, month in enumerate(months[1:], 1)])
    database = fresh_name("refreshes")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/tables'")

    store, stored = retention._store_version, []

    def fail_at_last(*args):
        if len(stored) == 4:
            raise RuntimeError("stopped")
        stored.append(args)
        return store(*args)
    with monkeypatch.context() as patch:
        patch.setattr(retention, "_store_version", fail_at_last)
        with pytest.raises(RuntimeError, match="stopped"):
            retention.refresh_by_month(listing, database)
    assert [spark.table(f"{database}.{k}").count() for k in ("snapshot", "raw", "staging", "fact")] == [6] * 4
    old = set(os.listdir(f"{scratch}/tables"))
    assert len(old) == 6

    found = retention.refresh_by_month(listing, database).collect()
    assert [(r.version, r.run_month.month, r.row_count, r.state) for r in found] == [
        (1, 4, 1, "retired"), (2, 5, 3, "retired"), (3, 6, 6, "previous"), (4, 7, 10, "current")]
    assert [spark.table(f"{database}.{k}").count() for k in ("snapshot", "raw", "staging", "fact")] == [10] * 4
    left = set(os.listdir(f"{scratch}/tables"))
    assert old <= left and len(left - old) == 6, "versions of another run stay"
    assert tables.published_parts(spark, f"{database}.raw")[0].rsplit(".", 1)[-1].lower() in left


@pytest.mark.parametrize("load", ["snapshot", "repaired", "refreshes"])
def test_loads_hold_one_piece_at_a_time(spark, scratch, monkeypatch, load):
    def alone(step):
        def run(batches):
            for batch in batches:
                assert len(batch) == 1, "a worker got several files or pieces at once"
                yield from step(iter([batch]))
        return run
    cut, read = split_csv._cut, split_csv._read
    monkeypatch.setattr(split_csv, "_cut", lambda size: alone(cut(size)))
    monkeypatch.setattr(split_csv, "_reports", alone(split_csv._reports))
    monkeypatch.setattr(split_csv, "_read", lambda whole: alone(read(whole)))
    listing = _listing(spark, [(f"{i}.csv", TIME, ",".join(RAW_COLUMNS) + "\n2025-03-01 10:00:00,Male\n") for i in range(20)]).coalesce(1)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    if load == "snapshot":
        found = snapshot.lake_snapshot(listing, scratch).count()
    elif load == "repaired":
        nothing = spark.createDataFrame([], "mapping_id bigint, column_name string, variant string, canonical string")
        found = snapshot.repaired_snapshot(listing, nothing, scratch).count()
    else:
        database = fresh_name("refreshes")
        spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/tables'")
        found = retention.refresh_by_month(listing, database).first().row_count
    assert found == 20
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
