"""Column assertions: ``unique``, ``not_null`` and ``accepted_values``.

A check returns its violations and passes when there are none. ``run_declared_checks``
evaluates a whole table of declared checks with one pass per target table: NULL counts come
from one aggregation, and unique / accepted-value checks from one value count over only the
columns that carry such checks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL value of ``column`` that occurs more than once (within ``by``)."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(*by, F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is NULL, repeats kept."""
    return df.where(F.col(column).isNull())


def accepted_set(accepted: str) -> list[str]:
    """The allowed values of an accepted_values check, written separated by ``|``."""
    return accepted.split("|")


def check_accepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Each non-NULL value outside ``accepted`` (compared exactly) with its number of rows."""
    col = F.col(column)
    return (df.where(col.isNotNull() & ~col.isin(list(accepted)))
            .groupBy(col.alias("value")).agg(F.count(F.lit(1)).alias("n_records")))


@dataclass(frozen=True)
class DeclaredCheck:
    check_id: int
    model: str
    column_name: str
    check_name: str
    accepted: str | None


CHECK_KINDS = ("unique", "not_null", "accepted_values")


def declared_checks(checks: DataFrame) -> list[DeclaredCheck]:
    """The declared checks as plan inputs. The declaration table is configuration (a fixed,
    small list of assertions), so it is read to the driver to shape the plans."""
    rows = checks.select("check_id", "model", "column_name", "check_name", "accepted").collect()
    out = [DeclaredCheck(int(r.check_id), r.model, r.column_name, r.check_name, r.accepted) for r in rows]
    for c in out:
        if c.check_name not in CHECK_KINDS:
            raise ValueError(f"check {c.check_id}: unknown check {c.check_name!r}")
    return out


@dataclass(frozen=True)
class CheckTarget:
    """What a check's ``model`` names: a DataFrame, optionally the rows of one model in a
    shared table (``group_column`` = model name)."""
    frame: DataFrame
    group_column: str | None = None


def _metrics_for_table(target: CheckTarget, checks: Sequence[DeclaredCheck]) -> DataFrame:
    """(model, check_id, failures) for all checks that point at one target table."""
    df = target.frame
    columns = set(df.columns)
    for c in checks:
        if c.column_name not in columns:
            raise ValueError(f"check {c.check_id}: column {c.column_name!r} not in {c.model!r}")
    group = F.col(target.group_column) if target.group_column else F.lit(checks[0].model)
    if target.group_column:
        wanted = sorted({c.model for c in checks})
        df = df.where(F.col(target.group_column).isin(wanted))
    parts: list[DataFrame] = []

    null_cols = sorted({c.column_name for c in checks if c.check_name == "not_null"})
    if null_cols:
        nulls = df.groupBy(group.alias("model")).agg(
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(null_cols)])
        stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(null_cols))
        nulls = nulls.selectExpr("model", f"stack({len(null_cols)}, {stack}) as (column_name, n)")
        parts.append(nulls.select("model", "column_name", F.lit("not_null").alias("check_name"),
                                  F.lit(None).cast("string").alias("accepted"), F.col("n").alias("failures")))

    value_checks = [c for c in checks if c.check_name in ("unique", "accepted_values")]
    value_cols = sorted({c.column_name for c in value_checks})
    if value_cols:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                    for c in value_cols]))
        counts = (df.select(group.alias("model"), pairs.alias("p"))
                  .where(F.col("p.value").isNotNull())
                  .groupBy("model", "p.column_name", "p.value").agg(F.count(F.lit(1)).alias("n")))
        spec = df.sparkSession.createDataFrame(
            [(c.model, c.column_name, c.check_name, c.accepted) for c in value_checks],
            "model string, column_name string, check_name string, accepted string").distinct()
        joined = counts.join(F.broadcast(spec), ["model", "column_name"])  # a few declared checks
        violates = (F.when(F.col("check_name") == "unique", F.col("n") > 1)
                    .otherwise(~F.array_contains(F.split(F.col("accepted"), r"\|", -1), F.col("value"))))
        parts.append(joined.groupBy("model", "column_name", "check_name", "accepted")
                     .agg(F.count_if(violates).alias("failures")))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_declared_checks(checks: Sequence[DeclaredCheck], targets: Mapping[str, CheckTarget],
                        default: CheckTarget | None = None) -> DataFrame:
    """One row per declared check: failures and whether it passed.

    ``targets`` maps model names to tables; any other model is looked up in ``default`` (a
    table shared by several models, told apart by its group column). A check on a missing
    column raises before any job runs. Without checks the report is empty.
    """
    spark = SparkSession.active()
    report = "check_id bigint, model string, column_name string, check_name string, failures bigint, passed boolean"
    if not checks:
        return spark.createDataFrame([], report)
    by_target: dict[int, tuple[CheckTarget, list[DeclaredCheck]]] = {}
    for c in checks:
        target = targets.get(c.model, default)
        if target is None:
            raise ValueError(f"check {c.check_id}: unknown model {c.model!r}")
        by_target.setdefault(id(target), (target, []))[1].append(c)
    metrics = None
    for target, group in by_target.values():
        m = _metrics_for_table(target, group)
        metrics = m if metrics is None else metrics.unionByName(m)
    spec = spark.createDataFrame(
        [(c.check_id, c.model, c.column_name, c.check_name, c.accepted) for c in checks],
        "check_id bigint, model string, column_name string, check_name string, accepted string")
    keys = [spec["model"] == metrics["model"], spec["column_name"] == metrics["column_name"],
            spec["check_name"] == metrics["check_name"], spec["accepted"].eqNullSafe(metrics["accepted"])]
    joined = spec.join(metrics, keys, "left")
    failures = F.coalesce(metrics["failures"], F.lit(0)).cast("bigint")
    return joined.select(spec["check_id"], spec["model"], spec["column_name"], spec["check_name"],
                         failures.alias("failures"), (failures == 0).alias("passed"))


def accepted_value_violations(checks: Sequence[DeclaredCheck], targets: Mapping[str, DataFrame]) -> DataFrame:
    """For every accepted_values check: each value outside its set with its rows.

    Checks on the same table share one scan: the checked columns are unpivoted together and
    counted once, then matched against each check's allowed set.
    """
    chosen = [c for c in checks if c.check_name == "accepted_values"]
    spark = next(iter(targets.values())).sparkSession
    out = None
    for model in sorted({c.model for c in chosen}):
        df = targets[model]
        mine = [c for c in chosen if c.model == model]
        for c in mine:
            if c.column_name not in df.columns:
                raise ValueError(f"check {c.check_id}: column {c.column_name!r} not in {model!r}")
        cols = sorted({c.column_name for c in mine})
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                    for c in cols]))
        counts = (df.select(pairs.alias("p")).where(F.col("p.value").isNotNull())
                  .groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("n_records")))
        spec = spark.createDataFrame([(c.check_id, c.column_name, c.accepted) for c in mine],
                                     "check_id bigint, column_name string, accepted string")
        bad = (counts.join(spec, "column_name")
               .where(~F.array_contains(F.split(F.col("accepted"), r"\|", -1), F.col("value")))
               .select("check_id", "value", "n_records"))
        out = bad if out is None else out.unionByName(bad)
    if out is None:
        return spark.createDataFrame([], "check_id bigint, value string, n_records bigint")
    return out


def id_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``unique`` and ``not_null`` on the id of each table: rows, failures (repeated ids, rows without
    one) and whether it passed. One aggregation per table; an empty table passes."""
    reports = []
    for name, table in tables.items():
        per_id = table.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        totals = per_id.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                            F.count_if((F.col("n") > 1) & F.col("id").isNotNull()).alias("repeated"),
                            F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("missing"))
        checks = F.inline(F.array(F.struct(F.lit("unique").alias("check_name"), F.col("repeated").alias("failures")),
                                  F.struct(F.lit("not_null").alias("check_name"), F.col("missing").alias("failures"))))
        reports.append(totals.select(F.lit(name).alias("model"), "row_count", checks))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out.select("model", "check_name", "row_count", "failures", (F.col("failures") == 0).alias("passed"))
