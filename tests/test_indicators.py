"""Indicators and trends on a few answer sheets, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from surveylake.operators import indicators, trends

UTC = dt.timezone.utc

# Made-up sheets: (time, country, occupation, growing stress, treatment).
SHEETS = [
    (dt.datetime(2025, 3, 2, 23, 59, tzinfo=UTC), "Chile", "Student", "Yes", "No"),  # a Sunday
    (dt.datetime(2025, 3, 3, 0, 0, tzinfo=UTC), "Chile", "Student", "Yes", "Yes"),  # the Monday after
    (dt.datetime(2025, 3, 3, 9, 0, tzinfo=UTC), "Chile", None, "yes", "No"),
    (dt.datetime(2025, 3, 20, 9, 0, tzinfo=UTC), "Chile", None, "Yes", "No"),  # after a gap of two weeks
    (dt.datetime(2025, 3, 31, 23, 59, tzinfo=UTC), None, "Other", "No", "Yes"),
    (dt.datetime(2025, 4, 1, 0, 0, tzinfo=UTC), None, "Other", None, "Yes "),
    (None, None, "Student", "Yes ", "No"),
]


@pytest.fixture(scope="module")
def sheets(spark):
    return spark.createDataFrame(SHEETS, "Timestamp timestamp, Country string, Occupation string, Growing_Stress string, treatment string")


def _rows(frame):
    return {tuple(round(x, 6) if isinstance(x, float) else x for x in row) for row in frame.collect()}


def test_breakdown(sheets):
    assert _rows(indicators.indicator_breakdown(sheets)) == {
        ("Chile", "Yes", 3, 0.75), ("Chile", "yes", 1, 0.25),
        (None, "No", 1, 0.333333), (None, None, 1, 0.333333), (None, "Yes ", 1, 0.333333)}


def test_gap(sheets):
    assert _rows(indicators.treatment_gap(sheets)) == {
        ("Student", 3, 2, 1, 0.5), (None, 2, 1, 1, 1.0), ("Other", 2, 0, 0, None)}


def test_gap_interval(sheets):
    """For 2 of 3, the Wilson interval at z = 1.96 is 0.2077 to 0.9385."""
    found = {r.country: r for r in indicators.treatment_gap_confidence(sheets).collect()}
    assert (found["Chile"].stressed, found["Chile"].untreated) == (3, 2)
    assert found["Chile"].gap_low == pytest.approx(0.2077, abs=1e-4) and found["Chile"].gap_high == pytest.approx(0.9385, abs=1e-4)
    assert (found[None].stressed, found[None].gap_rate, found[None].gap_low, found[None].gap_high) == (0, None, None, None)


def test_daily_stress(sheets):
    day = dt.date
    assert _rows(trends.stress_trend(sheets)) == {
        (day(2025, 3, 2), 1, 1, 1.0, None), (day(2025, 3, 3), 2, 1, 0.5, -0.5), (day(2025, 3, 20), 1, 1, 1.0, 0.5),
        (day(2025, 3, 31), 1, 0, 0.0, -1.0), (day(2025, 4, 1), 1, 0, 0.0, 0.0)}


def test_weekly_stress(sheets):
    day = dt.date
    assert _rows(trends.stress_trend_weekly_by_country(sheets)) == {
        (day(2025, 2, 24), "Chile", 1, 1, 1.0, None), (day(2025, 3, 3), "Chile", 2, 1, 0.5, -0.5),
        (day(2025, 3, 17), "Chile", 1, 1, 1.0, 0.5), (day(2025, 3, 31), None, 2, 0, 0.0, None)}


def test_monthly_treatment(sheets):
    found = {(r[0], r[1]): r for r in trends.treatment_rate_monthly_by_country(sheets).collect()}
    assert set(found) == {(dt.date(2025, 3, 1), "Chile"), (dt.date(2025, 3, 1), None), (dt.date(2025, 4, 1), None)}
    assert found[dt.date(2025, 4, 1), None][-1] == -1.0


def test_rolling_window_begins_before_the_period(sheets):
    found = {r[0]: tuple(r)[1:3] for r in trends.rolling_stress_share(sheets, dt.date(2025, 3, 8), dt.date(2025, 3, 10)).collect()}
    assert found == {dt.date(2025, 3, 8): (3, 2), dt.date(2025, 3, 9): (2, 1), dt.date(2025, 3, 10): (0, 0)}
