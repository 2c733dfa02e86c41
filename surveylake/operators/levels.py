"""Dates on which a daily share shifts to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.functions.answers import count_when, stressed
from surveylake.functions.timestamps import utc_date

PENALTY = 3.0
LEVELS = ("country string, first_date date, last_date date, respondents bigint, stressed bigint, stressed_share double, "
          "share_change double")


def segments(n: np.ndarray, hits: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where each segment of a series begins, such that the sum of n * (share - segment's share)^2 over all days,
    plus ``penalty`` per segment, is least; on equal totals fewer segments."""
    share = hits / n
    rows, sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (n, hits, n * share * share))
    best, count, begin = [0.0], np.zeros(len(n) + 1, int), [0]
    for end in range(1, len(n) + 1):
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (rows[end] - rows[:end])
        total = np.array(best) + np.maximum(spread, 0) + penalty
        equal = np.flatnonzero(total <= total.min() + 1e-9)
        start = int(equal[np.argmin(count[equal])])
        best.append(float(total[start]))
        count[end] = count[start] + 1
        begin.append(start)
    found, end = [], len(n)
    while end:
        end = begin[end]
        found.append(end)
    return found[::-1]


def stress_change_points(responses: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Per country (NULL is one), the periods in which its share of stressed respondents keeps one level.

    Rows without a Timestamp are left out. Answers are counted per day first, so a country's series has one
    row per date however many people answered, and each series is cut by one task.
    """
    daily = responses.where(F.col("Timestamp").isNotNull()).groupBy(
        F.col("Country").alias("country"), utc_date(F.col("Timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), count_when(stressed()).alias("hits"))

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day", ignore_index=True)
        starts = segments(series["n"].to_numpy(float), series["hits"].to_numpy(float), penalty)
        which = np.searchsorted(starts, np.arange(len(series)), "right")
        out = series.groupby(which).agg(first_date=("day", "first"), last_date=("day", "last"), respondents=("n", "sum"), stressed=("hits", "sum"))
        out["stressed_share"] = out["stressed"] / out["respondents"]
        out["share_change"] = out["stressed_share"].diff()
        out.insert(0, "country", series["country"].iloc[0])
        return out

    found = daily.groupBy("country").applyInPandas(cut, LEVELS)
    return found.withColumn("share_change", F.nanvl("share_change", F.lit(None).cast("double")))
