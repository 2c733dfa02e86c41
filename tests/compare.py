"""Compare a Spark result with DuckDB's answer to the same question, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("responses", "response_feed", "landing_files", "model_rows", "declared_checks", "partition_loads", "answer_mappings")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "as_integer_ratio"):
        return ("n", float(v))
    return ("s", v)


def _sort_key(row):
    return tuple((x[0], repr(round(x[1], 6)) if x[0] == "n" and not math.isnan(x[1]) else repr(x[1])) for x in row)


def _close(a, b) -> bool:
    if a[0] == "n" and b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False) -> None:
    names, expected = duckdb_rows(data_dir, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    exp = [tuple(_norm(v) for v in r) for r in expected]
    act = [tuple(_norm(v) for v in r) for r in got]
    assert len(act) == len(exp), (len(act), len(exp))
    if not ordered:
        exp.sort(key=_sort_key)
        act.sort(key=_sort_key)
    for a, e in zip(act, exp):
        assert len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e)), (a, e)
