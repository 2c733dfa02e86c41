"""Exact answer tests and counting helpers.

Answers are compared exactly: ``yes``, ``Yes `` and NULL are not ``Yes``. A test on a NULL
answer is false, never NULL, so it can be counted directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def answer_is(column: str, value: str) -> Column:
    """True when ``column`` equals ``value`` exactly; false for other values and NULL."""
    return F.coalesce(F.col(column) == F.lit(value), F.lit(False))


def count_when(condition: Column) -> Column:
    """Rows of the group where ``condition`` holds (a BIGINT, 0 when none)."""
    return F.count_if(condition)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def stressed() -> Column:
    return answer_is("Growing_Stress", "Yes")


def untreated_stressed() -> Column:
    return answer_is("Growing_Stress", "Yes") & answer_is("treatment", "No")


def gap_counts() -> list[Column]:
    """respondents, stressed and untreated (stressed with treatment = No) of a group."""
    return [
        F.count(F.lit(1)).alias("respondents"),
        count_when(stressed()).alias("stressed"),
        count_when(untreated_stressed()).alias("untreated"),
    ]


def null_safe_key(column: str) -> Column:
    """A value that keeps NULL apart from every string, for hashing or sketching tuples."""
    return F.coalesce(F.concat(F.lit("v"), F.col(column)), F.lit("n"))
