"""Indicator tables for dashboards: shares, gaps, cross tabs and rankings per group.

Every operator groups with Spark's hash aggregate, which combines map-side before the
shuffle, so a country that holds a third of the rows costs no more than any other. Windows
run only over the aggregated rows, which number groups, not respondents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylake.functions.answers import answer_is, count_when, gap_counts, ratio


def indicator_breakdown(df: DataFrame, dims: Sequence[str] = ("Country",), indicator: str = "Growing_Stress",
                        dim_names: Sequence[str] = ("country",), answer_name: str = "answer") -> DataFrame:
    """Respondents per dimension value and answer, and each answer's share of its group.

    NULL is a group of its own, both as a dimension value and as an answer.
    """
    keys = [F.col(d).alias(n) for d, n in zip(dims, dim_names)] + [F.col(indicator).alias(answer_name)]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("respondents"))
    group_total = F.sum("respondents").over(Window.partitionBy(*dim_names))
    return counts.withColumn("share", ratio(F.col("respondents"), group_total))


def indicator_rollup(df: DataFrame) -> DataFrame:
    """Treatment answers by country and gender, with per-country subtotals and a grand total.

    ``level`` tells subtotal rows (country, all) apart from rows whose data value is NULL.
    ``share`` is the group's rows over the rows of the same level, country and gender.
    """
    grouped = df.groupingSets(
        [["Country", "Gender", "treatment"], ["Country", "treatment"], ["treatment"]],
        "Country", "Gender", "treatment",
    ).agg(F.count(F.lit(1)).alias("respondents"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("country_gender"))
             .when(F.col("_gid") == 2, F.lit("country"))
             .otherwise(F.lit("all")))
    out = grouped.select(
        level.alias("level"),
        F.col("Country").alias("country"),
        F.col("Gender").alias("gender"),
        F.col("treatment"),
        F.col("respondents"),
    )
    total = F.sum("respondents").over(Window.partitionBy("level", "country", "gender"))
    return out.withColumn("share", ratio(F.col("respondents"), total))


def treatment_gap(df: DataFrame, dims: Sequence[str] = ("Occupation",),
                  dim_names: Sequence[str] | None = None) -> DataFrame:
    """Per group: respondents, stressed (Growing_Stress = Yes), untreated (stressed and
    treatment = No) and gap_rate = untreated / stressed (NULL when nobody is stressed)."""
    names = dim_names or [d.lower() for d in dims]
    out = df.groupBy(*[F.col(d).alias(n) for d, n in zip(dims, names)]).agg(*gap_counts())
    return out.withColumn("gap_rate", ratio(F.col("untreated"), F.col("stressed")))


def treatment_gap_confidence(df: DataFrame, z: float = 1.96) -> DataFrame:
    """Per country: stressed respondents, those of them without treatment, their share, and the
    bounds of its Wilson score interval (NULL when nobody is stressed)."""
    gap = df.groupBy(F.col("Country").alias("country")).agg(*gap_counts())
    n, k = F.col("stressed").cast("double"), F.col("untreated")
    p = ratio(k, F.col("stressed"))
    middle = p + z * z / (2 * n)
    reach = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    some = F.col("stressed") > 0
    low, high = (middle - reach) / (1 + z * z / n), (middle + reach) / (1 + z * z / n)
    return gap.select("country", "stressed", "untreated", p.alias("gap_rate"),
                      F.when(some, F.when(k == 0, 0.0).otherwise(low)).alias("gap_low"),
                      F.when(some, F.when(k == F.col("stressed"), 1.0).otherwise(high)).alias("gap_high"))


def family_history_lift(df: DataFrame) -> DataFrame:
    """Per country: treatment rate with and without a family history, and the difference."""
    with_h = answer_is("family_history", "Yes")
    without_h = answer_is("family_history", "No")
    treated = answer_is("treatment", "Yes")
    agg = df.groupBy(F.col("Country").alias("country")).agg(
        count_when(with_h).alias("with_history"),
        count_when(without_h).alias("without_history"),
        count_when(with_h & treated).alias("_treated_with"),
        count_when(without_h & treated).alias("_treated_without"),
    )
    rate_with = ratio(F.col("_treated_with"), F.col("with_history"))
    rate_without = ratio(F.col("_treated_without"), F.col("without_history"))
    return agg.select(
        "country", "with_history", "without_history",
        rate_with.alias("rate_with"), rate_without.alias("rate_without"),
        (rate_with - rate_without).alias("rate_difference"),
    )


def answer_crosstab(df: DataFrame, rows: str = "Mood_Swings", cols: str = "Coping_Struggles",
                    by: str = "Gender") -> DataFrame:
    """Contingency counts of two answers within each value of a third (NULL a value of its own)."""
    return df.groupBy(F.col(by).alias(by.lower()), F.col(rows).alias(rows.lower()),
                      F.col(cols).alias(cols.lower())).agg(F.count(F.lit(1)).alias("respondents"))


def indicator_pivot(df: DataFrame, indicator: str = "Growing_Stress",
                    answers: Sequence[str] = ("Yes", "No", "Maybe")) -> DataFrame:
    """One row per country: the share of each listed answer side by side, plus the rest.

    Built as conditional counts in one aggregation, so no pivot value scan is needed.
    """
    counts = [count_when(answer_is(indicator, a)).alias(f"_n_{i}") for i, a in enumerate(answers)]
    agg = df.groupBy(F.col("Country").alias("country")).agg(F.count(F.lit(1)).alias("respondents"), *counts)
    shares = [ratio(F.col(f"_n_{i}"), F.col("respondents")).alias(f"share_{a.lower()}") for i, a in enumerate(answers)]
    rest = F.col("respondents") - sum((F.col(f"_n_{i}") for i in range(len(answers))), F.lit(0))
    return agg.select("country", "respondents", *shares, ratio(rest, F.col("respondents")).alias("share_other"))


def top_countries_by_gap(df: DataFrame, min_stressed: int = 30, top: int = 10) -> DataFrame:
    """The countries with the highest gap rate among those with at least ``min_stressed``
    stressed respondents, ranked 1.. (ties broken by country name)."""
    gaps = treatment_gap(df.where(F.col("Country").isNotNull()), ["Country"], ["country"])
    order = [F.col("gap_rate").desc_nulls_last(), F.col("country").asc()]
    best = gaps.where(F.col("stressed") >= min_stressed).orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("rank", "country", "stressed", "untreated", "gap_rate")


def occupation_rank_within_country(df: DataFrame) -> DataFrame:
    """Within each country, occupations ranked (dense, 1 = highest) by their stressed share."""
    agg = (df.where(F.col("Country").isNotNull() & F.col("Occupation").isNotNull())
           .groupBy(F.col("Country").alias("country"), F.col("Occupation").alias("occupation"))
           .agg(F.count(F.lit(1)).alias("respondents"),
                count_when(answer_is("Growing_Stress", "Yes")).alias("_stressed")))
    share = agg.withColumn("stressed_share", ratio(F.col("_stressed"), F.col("respondents")))
    rank = F.dense_rank().over(Window.partitionBy("country").orderBy(F.col("stressed_share").desc()))
    return share.select("country", "occupation", "respondents", "stressed_share",
                        rank.cast("bigint").alias("stress_rank"))


def care_awareness_gap(df: DataFrame) -> DataFrame:
    """Per country: how many treated and untreated respondents know their care options."""
    treated = answer_is("treatment", "Yes")
    untreated = answer_is("treatment", "No")
    aware = answer_is("care_options", "Yes")
    agg = df.groupBy(F.col("Country").alias("country")).agg(
        count_when(treated).alias("treated"),
        count_when(untreated).alias("untreated"),
        count_when(treated & aware).alias("_aware_t"),
        count_when(untreated & aware).alias("_aware_u"),
    )
    return agg.select("country", "treated", "untreated",
                      ratio(F.col("_aware_t"), F.col("treated")).alias("aware_treated"),
                      ratio(F.col("_aware_u"), F.col("untreated")).alias("aware_untreated"))


def self_employed_comparison(df: DataFrame) -> DataFrame:
    """Treatment and stress rates per self_employed answer (NULL a group of its own)."""
    agg = df.groupBy("self_employed").agg(
        F.count(F.lit(1)).alias("respondents"),
        count_when(answer_is("treatment", "Yes")).alias("_treated"),
        count_when(answer_is("Growing_Stress", "Yes")).alias("_stressed"),
    )
    return agg.select("self_employed", "respondents",
                      ratio(F.col("_treated"), F.col("respondents")).alias("treated_share"),
                      ratio(F.col("_stressed"), F.col("respondents")).alias("stressed_share"))
