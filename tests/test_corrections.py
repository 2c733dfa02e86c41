"""Correcting single days of the published raw table. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from surveylake.plans import compaction, corrections, days, increments, tables
from surveylake.schema import FEED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from surveylake.session import fresh_name

START = dt.datetime(2025, 3, 1, 10, tzinfo=dt.timezone.utc)


def _at(day):
    return None if day is None else START + dt.timedelta(days=day)


def _row(country, day):
    return tuple((dict.fromkeys(RAW_COLUMNS) | {"Timestamp": _at(day), "Country": country}).values())


def _feed(spark, *rows):
    """Rows of (file name, day of arrival, country, day of the answer)."""
    return spark.createDataFrame([(name, _at(arrived), *_row(country, day)) for name, arrived, country, day in rows], FEED_SCHEMA)


def _loads(spark, *rows):
    return spark.createDataFrame([(None if day is None else _at(day).date(), _at(loaded)) for day, loaded in rows],
                                 "event_date date, loaded_at timestamp")


def _stored(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def _content(spark, name):
    return Counter((r.Country, r.event_date) for r in spark.table(name).collect())


def _stop(*_):
    raise RuntimeError("stopped")


def test_only_late_days_are_reloaded(spark, scratch, monkeypatch):
    name = fresh_name("raw")
    feed = _feed(spark, ("a", 1, "Chile", 0), ("a", 1, "Chile", 1), ("a", 1, "Peru", None), ("b", 3, "Togo", 0), ("b", 3, "Togo", 0),
                 ("b", 3, "Oman", 2), ("b", 3, "Fiji", None))
    loads = _loads(spark, (0, 2), (0, None), (1, 2), (None, 3))
    tables.load_raw_table(feed.where("Country not in ('Togo', 'Oman')").drop("file_name", "arrived_at"), name, f"{scratch}/base")
    before, files = _content(spark, name), _stored(f"{scratch}/base")
    with monkeypatch.context() as patch:
        patch.setattr(days, "publish_parts", _stop)
        with pytest.raises(RuntimeError, match="stopped"):
            corrections.reload_late_days(feed, loads, name, scratch)
    assert _content(spark, name) == before

    def reload(rows):
        return {r.event_date and (r.event_date - START.date()).days: tuple(r)[1:]
                for r in corrections.reload_late_days(rows, loads, name, scratch).collect()}
    assert reload(feed) == {0: (1, 3, True), 1: (1, 1, False), 2: (0, 1, True), None: (2, 2, False)}
    day = START.date()
    assert _content(spark, name) == before + Counter({("Togo", day): 2, ("Oman", day + dt.timedelta(days=2)): 1})
    assert _stored(f"{scratch}/base") == files
    parts = tables.published_parts(spark, name)
    assert reload(feed) == {0: (3, 3, False), 1: (1, 1, False), 2: (1, 1, False), None: (2, 2, False)}
    assert tables.published_parts(spark, name) == parts

    compaction.merge_small_files(spark, name, f"{scratch}/merged")
    later = feed.union(_feed(spark, ("c", 5, "Cuba", None)))
    assert reload(later) == {0: (3, 3, False), 1: (1, 1, False), 2: (1, 1, False), None: (2, 3, True)}


def test_a_recall_takes_back_each_row_once(spark, scratch, monkeypatch):
    names = {k: fresh_name(k) for k in ("raw", "staging", "fact")}
    tables.load_raw_table(spark.createDataFrame([_row("Chile", 0), _row("Chile", 0), _row("Peru", 1), _row("Peru", None)], RAW_SCHEMA),
                          names["raw"], f"{scratch}/base")
    good, wrong = ("good.csv", 1, "Chile", 0), [("wrong.csv", 1, "Chile", 0), ("wrong.csv", 1, "Chile", 0), ("wrong.csv", 1, "Togo", None)]
    feed = _feed(spark, good, *wrong)
    increments.incremental_refresh(feed, names, f"{scratch}/added")
    loaded, files = _content(spark, names["raw"]), _stored(f"{scratch}/base")
    with monkeypatch.context() as patch:
        patch.setattr(days, "publish_parts", _stop)
        with pytest.raises(RuntimeError, match="stopped"):
            corrections.recall_files(_feed(spark, *wrong), names, scratch)
    assert _content(spark, names["raw"]) == loaded

    expected = loaded - Counter({("Chile", START.date()): 2, ("Togo", None): 1})
    for _ in range(2):
        corrections.recall_files(_feed(spark, *wrong), names, scratch)
        assert _content(spark, names["raw"]) == expected
        assert Counter(r.country for r in spark.table(names["fact"]).collect()) == Counter(Chile=3, Peru=2)
    assert _stored(f"{scratch}/base") == files
    increments.incremental_refresh(feed, names, f"{scratch}/again")
    assert _content(spark, names["raw"]) == expected


def test_days_in_several_parts_stay_whole(spark, scratch):
    """The day that is not corrected lies in the first load and in both additions."""
    names = {k: fresh_name(k) for k in ("raw", "staging", "fact")}
    tables.load_raw_table(spark.createDataFrame([_row("Chile", 0), _row("Chile", 1)], RAW_SCHEMA), names["raw"], f"{scratch}/base")
    first, second = ("a.csv", 1, "Peru", 0), ("b.csv", 1, "Togo", 0)
    increments.incremental_refresh(_feed(spark, first), names, f"{scratch}/added")
    increments.incremental_refresh(_feed(spark, first, second, ("c.csv", 1, "Oman", 1)), names, f"{scratch}/added")
    corrections.recall_files(_feed(spark, ("c.csv", 1, "Oman", 1)), names, scratch)
    assert Counter(r.Country for r in spark.table(names["raw"]).collect()) == Counter(Chile=2, Peru=1, Togo=1)
    with pytest.raises(ValueError, match="file by file"):
        corrections.reload_late_days(_feed(spark, first), _loads(spark), names["raw"], scratch)


def test_nothing_is_recalled_without_files(spark, scratch):
    names = {k: fresh_name(k) for k in ("raw", "staging", "fact")}
    tables.load_raw_table(spark.createDataFrame([_row("Chile", 0)], RAW_SCHEMA), names["raw"], f"{scratch}/base")
    parts = tables.published_parts(spark, names["raw"])
    assert corrections.recall_files(_feed(spark, ("a.csv", 1, "Chile", 0)).where("false"), names, scratch).count() == 1
    assert tables.published_parts(spark, names["raw"]) == parts


def test_recall_gathers_days_in_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(corrections, "FILE_ROWS", 2)
    answers = spark.createDataFrame([_row(c, day) for c, day in [("Oman", 0)] * 3 + [("Chile", 0), ("Peru", 0), (None, None), (None, None)]], RAW_SCHEMA)
    wrong = spark.createDataFrame([_row("Oman", 0), _row(None, None), _row("Fiji", 0)], RAW_SCHEMA)
    left = corrections._without(tables.with_event_date(answers), tables.with_event_date(wrong))
    assert Counter(r.Country for r in left.collect()) == {"Oman": 2, "Chile": 1, "Peru": 1, None: 1}
    assert left._jdf.queryExecution().sparkPlan().toString().count("REPARTITION_BY_COL") == 1
    assert left._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange ") == 1
