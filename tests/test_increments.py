"""Adding feed files to the published tables, and the star schema. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from surveylake.plans import increments, star, tables
from surveylake.schema import FEED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from surveylake.session import fresh_name

DAY = dt.datetime(2025, 3, 1, 10, tzinfo=dt.timezone.utc)


def _row(country, stress="Yes", treatment="No", days=0):
    found = dict.fromkeys(RAW_COLUMNS) | {"Timestamp": None if days is None else DAY + dt.timedelta(days=days), "Gender": "Male",
                                          "Country": country, "Growing_Stress": stress, "treatment": treatment}
    return tuple(found.values())


def _feed(spark, files):
    return spark.createDataFrame([(name, DAY, *row) for name, rows in files.items() for row in rows], FEED_SCHEMA)


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_only_new_files_are_added(spark, scratch, monkeypatch):
    names = {k: fresh_name(k) for k in ("raw", "staging", "fact")}
    tables.load_raw_table(spark.createDataFrame([_row("Chile"), _row("Chile"), _row("Peru", days=None)], RAW_SCHEMA), names["raw"], f"{scratch}/base")
    before = _files(f"{scratch}/base")
    arrived = {"a.csv": [_row("Togo"), _row("Togo")], "a-resent.csv": [_row("Togo"), _row("Togo")], "b.csv": [_row("Chile", days=None)]}

    def countries(feed):
        fact = increments.incremental_refresh(feed, names, f"{scratch}/added")
        assert Counter(r.Country for r in spark.table(names["staging"]).collect()) == Counter(r.country for r in fact.collect())
        return Counter(r.country for r in fact.collect())

    first = Counter(Chile=3, Peru=1, Togo=2)
    assert countries(_feed(spark, arrived)) == first
    stored = _files(f"{scratch}/added/fact")
    assert countries(_feed(spark, arrived)) == first
    assert _files(f"{scratch}/added/fact") == stored

    arrived |= {"b-resent.csv": [_row("Oman")], "c.csv": [_row("Fiji")] * 3}
    publish = increments.publish_parts

    def stop_at(view):
        def run(spark, name, parts):
            if name == view:
                raise RuntimeError("stopped")
            return publish(spark, name, parts)
        return run

    for name in ("raw", "fact"):
        monkeypatch.setattr(increments, "publish_parts", stop_at(names[name]))
        with pytest.raises(RuntimeError):
            countries(_feed(spark, arrived))
        assert Counter(r.country for r in spark.table(names["fact"]).collect()) == first
    monkeypatch.setattr(increments, "publish_parts", publish)
    assert countries(_feed(spark, arrived)) == first + Counter(Oman=1, Fiji=3)
    assert _files(f"{scratch}/base") == before


def test_respondents_keep_their_keys(spark, scratch):
    dimension, facts = fresh_name("respondents"), fresh_name("facts")

    def build(rows):
        found = star.star_schema_build(spark.createDataFrame(rows, RAW_SCHEMA), dimension, facts, scratch).collect()
        assert len({r.respondent_key for r in found}) == len({(r.gender, r.country, r.occupation, r.self_employed) for r in found})
        return {r.country: r.respondent_key for r in found}, {
            (r.event_date, r.country): (r.respondents, r.stressed, r.treated, r.untreated) for r in found}

    rows = [_row("Chile"), _row("Chile", "No", "Yes"), _row("Chile", days=1), _row(None, days=None), _row("Peru", "yes")]
    keys, counts = build(rows)
    first, second = DAY.date(), DAY.date() + dt.timedelta(days=1)
    assert counts == {(first, "Chile"): (2, 1, 1, 1), (second, "Chile"): (1, 1, 0, 1), (None, None): (1, 1, 0, 1), (first, "Peru"): (1, 0, 0, 0)}
    assert build(rows) == (keys, counts)
    later, _ = build([*rows[1:], _row("Fiji"), _row("Togo")])
    assert keys.items() <= later.items() and len(set(later.values())) == 5
