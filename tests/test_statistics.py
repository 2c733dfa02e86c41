"""Sketch-based and model jobs against exact brute-force answers computed with pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from surveylake.jobs import analytics, profiles
from surveylake.operators import stats
from surveylake.schema import STRING_COLUMNS


@pytest.fixture(scope="module")
def responses_pd(sf001):
    return pd.read_parquet(f"{sf001}/responses.parquet")


@pytest.fixture(scope="module")
def feed_pd(sf001):
    return pd.read_parquet(f"{sf001}/response_feed.parquet")


def _key(v):
    return "<null>" if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_heavy_countries_bounds(spark, sf001, responses_pd):
    n = len(responses_pd)
    exact = responses_pd["Country"].value_counts(dropna=True)
    got = {r.country: r.estimated_rows for r in analytics.approx_heavy_countries(spark, sf001).collect()}
    for country, count in exact.items():
        if count >= 0.05 * n:
            assert country in got
        if count < 0.04 * n:
            assert country not in got
    for country, est in got.items():
        assert abs(est - exact[country]) <= 0.005 * n


def test_distinct_profiles_within_five_percent(spark, sf001, responses_pd):
    profiles_by_country: dict[str, set] = {}
    for row in responses_pd[list(STRING_COLUMNS)].itertuples(index=False, name=None):
        key = tuple(_key(v) for v in row)
        profiles_by_country.setdefault(key[1], set()).add(key)
    exact = {c: len(p) for c, p in profiles_by_country.items()}
    got = {_key(r.country): r.distinct_estimate for r in analytics.approx_distinct_profiles(spark, sf001).collect()}
    assert set(got) == set(exact)
    for country, true in exact.items():
        assert abs(got[country] - true) <= 0.05 * true, country


def _delays(feed_pd):
    d = feed_pd[feed_pd["Timestamp"].notna()].copy()
    d["delay"] = (d["arrived_at"] - d["Timestamp"]).dt.total_seconds()
    d["country"] = d["Country"].map(_key)
    return d


def test_exact_lateness_quantiles(spark, sf001, feed_pd):
    d = _delays(feed_pd)
    got = {_key(r.country): r for r in profiles.lateness_quantiles(spark, sf001).collect()}
    for country, g in d.groupby("country"):
        values = np.sort(g["delay"].to_numpy())
        n = len(values)
        row = got[country]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v == values[math.ceil(q * n) - 1]


def test_approx_lateness_rank_error(spark, sf001, feed_pd):
    d = _delays(feed_pd)
    got = {_key(r.country): r for r in profiles.approx_lateness_quantiles(spark, sf001).collect()}
    for country, g in d.groupby("country"):
        values = np.sort(g["delay"].to_numpy())
        n = len(values)
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[country].p50), (0.9, got[country].p90), (0.99, got[country].p99)):
            target = math.ceil(q * n)
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks) and any(abs(r - target) <= slack for r in ranks), (country, q)


def test_sampled_rate_within_bounds(spark, sf001, responses_pd):
    exact = responses_pd.assign(country=responses_pd["Country"].map(_key),
                                yes=responses_pd["treatment"] == "Yes").groupby("country")["yes"].mean()
    rows = analytics.sampled_treatment_rate(spark, sf001).collect()
    total = sum(r.sample_rows for r in rows)
    assert 0.005 * len(responses_pd) < total < 0.02 * len(responses_pd)
    for r in rows:
        p, m = exact[_key(r.country)], r.sample_rows
        assert abs(r.estimated_rate - p) <= 4 * math.sqrt(p * (1 - p) / m) + 1 / m


def test_chi_square_zero_rows(spark):
    df = spark.createDataFrame([("Maybe", "Yes")], "treatment string, Gender string")
    out = {r.column_name: r for r in stats.chi_square_association(df, columns=["Gender"]).collect()}
    assert out["Gender"].n == 0 and out["Gender"].statistic is None and out["Gender"].dof == 0


def test_association_of_ten_billion_rows(spark):
    # A 2 x 2 table with equal margins: chi-square = n * (difference of shares)^2.
    big = 10_000_000_000
    cells = [("a", v, t, int(big * share)) for v, t, share in
             [("x", "Yes", 0.3), ("x", "No", 0.2), ("y", "Yes", 0.2), ("y", "No", 0.3)]]
    row = stats.association_of_cells(spark.createDataFrame(cells, "column_name string, value string, _t string, o long"), ["a"]).first()
    assert (row.n, row.dof) == (big, 1)
    assert abs(row.statistic / (0.04 * big) - 1) < 1e-9
