"""Prepare survey rows for people outside: nobody stands out by a rare combination of personal details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.schema import STRING_COLUMNS

PERSONAL = ("Gender", "Country", "Occupation", "self_employed")
KEPT_LONGER = ("Gender", "Country")
MASK = "*"


def privacy_safe_release(responses: DataFrame, least: int = 10) -> DataFrame:
    """Survey rows without Timestamp in which every combination of personal values occurs ``least`` times.

    Rows whose combination is rarer get ``*`` for occupation and self-employment. If fewer than ``least``
    such rows then share gender and country, they are withheld. NULL is a value of its own. Only the rare
    combinations are joined to the rows; whether their rows may go out is known from their counts.
    """
    rare = (responses.groupBy(*PERSONAL).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < least))
    masked = rare.groupBy(*(F.col(c).alias(f"of_{c}") for c in KEPT_LONGER)).agg(F.sum("n").alias("rows"))
    found = rare.join(masked, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in KEPT_LONGER]).select(
        *(F.col(c).alias(f"_{c}") for c in PERSONAL), (F.col("rows") >= least).alias("_goes_out"))
    joined = responses.join(found, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PERSONAL], "left")
    rows = joined.where(F.col("_goes_out").isNull() | F.col("_goes_out"))
    hidden = {c: F.when(F.col("_goes_out"), F.lit(MASK)).otherwise(F.col(c)) for c in PERSONAL if c not in KEPT_LONGER}
    return rows.select(*(hidden.get(c, F.col(c)).alias(c) for c in STRING_COLUMNS))
