"""Resent feed files: pairing, exact multiset comparison, and removal of exact re-deliveries."""

from __future__ import annotations

import datetime as dt

from surveylake.operators.feed import feed_resent_files, feed_without_resent
from surveylake.schema import FEED_SCHEMA

T0 = dt.datetime(2025, 3, 1, 9)


def _row(name, arrived, country, stress=None):
    return (name, arrived, dt.datetime(2025, 3, 1, 8), "Male", country) + (None,) * 5 + (stress,) + (None,) * 8


def test_chain_of_resent_files(spark):
    # Made-up uploads: b repeats all three deliveries exactly; c changes in the last one.
    rows = [_row(f"{name}{'-resent' * k}.csv", T0 + dt.timedelta(hours=k), "Peru", "No" if (name, k) == ("c", 2) else "Yes")
            for name in "bc" for k in range(3)]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    same = {r.resent_name: r.same_rows for r in feed_resent_files(feed).collect()}
    assert same == {"b-resent.csv": True, "b-resent-resent.csv": True, "c-resent.csv": True, "c-resent-resent.csv": False}
    assert sorted(r.file_name for r in feed_without_resent(feed).collect()) == ["b.csv", "c-resent-resent.csv", "c.csv"]


def test_resent_pairs_and_removal(spark):
    # Made-up uploads: one exact resend, one resend with a changed row, one orphan resend.
    rows = [
        _row("a.csv", T0, "Chile"), _row("a.csv", T0, "Chile"), _row("a.csv", T0, None),
        _row("a-resent.csv", T0 + dt.timedelta(hours=2), None), _row("a-resent.csv", T0 + dt.timedelta(hours=2), "Chile"),
        _row("a-resent.csv", T0 + dt.timedelta(hours=2), "Chile"),
        _row("b.csv", T0, "Peru", "Yes"), _row("b-resent.csv", T0 + dt.timedelta(days=1), "Peru", "No"),
        _row("c-resent.csv", T0, "Peru"),
    ]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    pairs = {r.resent_name: r for r in feed_resent_files(feed).collect()}
    assert set(pairs) == {"a-resent.csv", "b-resent.csv"}
    assert pairs["a-resent.csv"].same_rows and pairs["a-resent.csv"].delay_seconds == 7200
    assert (pairs["a-resent.csv"].original_rows, pairs["a-resent.csv"].resent_rows) == (3, 3)
    assert not pairs["b-resent.csv"].same_rows and pairs["b-resent.csv"].delay_seconds == 86400
    kept = sorted(r.file_name for r in feed_without_resent(feed).collect())
    assert kept == ["a.csv"] * 3 + ["b-resent.csv", "b.csv", "c-resent.csv"]
