"""Release, drift, weighting and levels against plain Python. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from surveylake.operators import levels, release
from surveylake.schema import RAW_COLUMNS, RAW_SCHEMA


def _table(spark, rows):
    return spark.createDataFrame([tuple((dict.fromkeys(RAW_COLUMNS) | r).values()) for r in rows], RAW_SCHEMA)


def test_release_of_groups_of_nine_and_ten(spark):
    groups = [(("Male", "Chile", "Student", "No"), 10), (("Male", "Chile", "Student", None), 9), (("Male", "Chile", None, None), 1),
              (("Male", "Peru", "Student", "No"), 9), ((None, None, "Student", "No"), 6), ((None, None, None, None), 5), ((None, None, "Other", "No"), 12)]
    table = _table(spark, [dict(zip(release.PERSONAL, g)) for g, n in groups for _ in range(n)])
    found = Counter((r.Gender, r.Country, r.Occupation, r.self_employed) for r in release.privacy_safe_release(table).collect())
    assert found == {groups[0][0]: 10, ("Male", "Chile", "*", "*"): 10, (None, None, "*", "*"): 11, groups[6][0]: 12}
    assert release.privacy_safe_release(table.limit(0)).collect() == []


def _least_total(n, hits):
    """Least total over all ways to cut the series."""
    best = None
    for cuts in range(1 << (len(n) - 1)):
        edges = [0, *(i + 1 for i in range(len(n) - 1) if cuts >> i & 1), len(n)]
        total = 3.0 * (len(edges) - 1)
        for a, b in zip(edges, edges[1:]):
            s = sum(hits[a:b]) / sum(n[a:b])
            total += sum(n[i] * (hits[i] / n[i] - s) ** 2 for i in range(a, b))
        best = min(best or (total, edges), (total, edges), key=lambda x: (round(x[0], 9), len(x[1])))
    return best[1][:-1]


def test_segments_against_all_cuts():
    choice = random.Random(1)
    for _ in range(30):
        n = [choice.randrange(1, 60) for _ in range(9)]
        hits = [choice.randrange(k + 1) for k in n]
        assert levels.segments(np.array(n, float), np.array(hits, float)) == _least_total(n, hits)


def test_planted_shift_is_found_and_level_series_stay_whole(spark):
    first = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows = []
    for day in range(40):
        for country, share in (("Chile", 3 if day < 25 else 8), (None, 5)):
            rows += [{"Timestamp": first + dt.timedelta(days=day), "Country": country, "Growing_Stress": "Yes" if i < share else "No"} for i in range(10)]
    found = levels.stress_change_points(_table(spark, [*rows, {"Country": "Peru", "Growing_Stress": "Yes"}])).collect()
    periods = {(r.country, r.first_date.isoformat()): (r.respondents, r.stressed_share, r.share_change) for r in found}
    assert periods == {("Chile", "2025-03-01"): (250, 0.3, None), ("Chile", "2025-03-26"): (150, 0.8, pytest.approx(0.5)), (None, "2025-03-01"): (400, 0.5, None)}
