"""Every job that has DuckDB SQL beside it returns the same rows as DuckDB running that SQL.

Jobs and their SQL are paired by name: ``treatment_gap`` and ``TREATMENT_GAP_SQL``.
"""

from __future__ import annotations

import pytest

from surveylake.jobs import analytics, profiles, quality, tables
from tests.compare import assert_same_rows

ORDERED = {"table_row_counts", "top_countries_by_gap"}


def _pairs():
    out = []
    for module in (analytics, profiles, quality, tables):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                out.append(pytest.param(getattr(module, job), getattr(module, name), job in ORDERED, id=job))
    return out


@pytest.mark.parametrize("job, sql, ordered", _pairs())
def test_job_matches_duckdb_sql(spark, sf001, job, sql, ordered):
    assert_same_rows(job(spark, sf001), sf001, sql, ordered=ordered)
