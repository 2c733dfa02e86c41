"""The daily refresh end to end: repeatable, shrinks with its input, and safe when input is missing."""

from __future__ import annotations

import datetime as dt

import pytest

from surveylake.operators.quality import DeclaredCheck
from surveylake.plans import snapshot
from surveylake.schema import FACT_COLUMNS, RAW_COLUMNS
from surveylake.session import fresh_name
from surveylake.sources import landing, split_csv

HEADER = ",".join(RAW_COLUMNS)


def _listing(spark, files):
    rows = [(p, dt.datetime(2025, 5, 1), len(c), bytearray(c.encode())) for p, c in files.items()]
    return spark.createDataFrame(rows, landing.LISTING_SCHEMA)


def _csv(*lines):
    return "\n".join([HEADER, *lines]) + "\n"


def test_refresh_invariants(spark, scratch):
    names = {"raw": fresh_name("raw"), "staging": fresh_name("stg"), "fact": fresh_name("fct")}
    checks = [DeclaredCheck(1, "responses", "Timestamp", "not_null", None),
              DeclaredCheck(2, "responses", "treatment", "accepted_values", "Yes|No")]
    full = _listing(spark, {
        "landing/incoming/a.csv": _csv("2025-03-01 10:00:00,Male,Chile,,,,Yes", "2025-03-01 10:00:00,Male,Chile,,,,Yes"),
        "landing/incoming/b.csv": _csv("2025-03-02T10:00:00Z,Female,Peru,,,,yes", ",Male,Peru"),
    })
    first = snapshot.full_refresh(full, scratch, names, checks=checks, run_id="r1")
    assert first.fact.columns == list(FACT_COLUMNS)
    assert first.fact.count() == 4
    report = {r.check_id: (r.failures, r.passed) for r in first.checks.collect()}
    assert report == {1: (1, False), 2: (1, False)}

    again = snapshot.full_refresh(full, scratch, names, run_id="r2")
    assert sorted(map(tuple, again.fact.collect()), key=repr) == sorted(map(tuple, first.fact.collect()), key=repr)

    smaller = _listing(spark, {"landing/incoming/b.csv": _csv("2025-03-02T10:00:00Z,Female,Peru,,,,yes")})
    third = snapshot.full_refresh(smaller, scratch, names, run_id="r3")
    assert [(r.country, r.treatment) for r in third.fact.collect()] == [("Peru", "yes")]
    assert spark.table(names["raw"]).count() == 1

    empty = _listing(spark, {"landing/incoming/readme.txt": "nothing here"})
    with pytest.raises(FileNotFoundError):
        snapshot.full_refresh(empty, scratch, names, run_id="r4")
    assert spark.table(names["fact"]).count() == 1
    assert spark.table(names["staging"]).count() == 1


def test_stopped_refresh_publishes_nothing(spark, scratch, monkeypatch):
    names = {k: fresh_name(k) for k in ("snapshot", "raw", "staging", "fact")}

    def upload(country):
        return _listing(spark, {"landing/incoming/a.csv": _csv(f"2025-03-01 10:00:00,Male,{country}")})

    def published():
        return [[r[0] for r in spark.table(names[k]).selectExpr("country").collect()] for k in names]

    checks = [DeclaredCheck(1, "responses", "Timestamp", "not_null", None)]
    snapshot.full_refresh(upload("Chile"), scratch, names, checks=checks, run_id="r1")
    assert published() == [["Chile"]] * 4
    for stage in ("load_raw_table", "build_models", "run_declared_checks"):
        def stop(*args, **options):
            raise RuntimeError("stopped")
        with monkeypatch.context() as patch:
            patch.setattr(snapshot, stage, stop)
            with pytest.raises(RuntimeError):
                snapshot.full_refresh(upload("Peru"), scratch, names, checks=checks, run_id=f"r_{stage}")
        assert published() == [["Chile"]] * 4
    snapshot.full_refresh(upload("Peru"), scratch, names, checks=checks, run_id="r3")
    assert published() == [["Peru"]] * 4


def test_named_snapshot_holds_one_run(spark, scratch):
    name = fresh_name("snapshot")
    for country in ("Chile", "Peru"):
        listing = _listing(spark, {"landing/incoming/a.csv": _csv(f"2025-03-01 10:00:00,Male,{country}")})
        snapshot.lake_snapshot(listing, scratch, name=name)
        assert [r.Country for r in spark.table(name).collect()] == [country]


def test_long_file_with_stray_quotes(spark, scratch):
    lines = [f'2025-03-01 10:00:00,Male,Chile,5" tall {i}' if i % 2 else f'2025-03-01 10:00:00,Male,"Pe""ru, {i}\n"' for i in range(200_000)]
    rows = split_csv.read_survey_csv(_listing(spark, {"landing/incoming/a.csv": _csv(*lines)}))
    assert rows.count() == 200_000
    assert rows.where("Occupation = '5\" tall 7'").count() == 1
    assert rows.where("startswith(Country, 'Pe\"ru, ')").count() == 100_000
