"""Indicators over time: daily, weekly and monthly shares, changes, rolling windows.

Each operator first aggregates the rows to one row per period (and group), then applies
``lag`` or a running sum over those few rows. Dates are UTC calendar dates; rows without a
Timestamp are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylake.functions.answers import answer_is, count_when, gap_counts, ratio
from surveylake.functions.timestamps import month_start, utc_date, week_start

_TS = "Timestamp"


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col(_TS).isNotNull())


def _change_from_previous(value: str, order: str, partition: tuple[str, ...] = ()) -> F.Column:
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    return F.col(value) - F.lag(value).over(w)


def stress_trend(df: DataFrame) -> DataFrame:
    """Per UTC date: respondents, stressed, their share, and its change from the previous date."""
    daily = (_dated(df).groupBy(utc_date(F.col(_TS)).alias("event_date"))
             .agg(F.count(F.lit(1)).alias("respondents"),
                  count_when(answer_is("Growing_Stress", "Yes")).alias("stressed")))
    daily = daily.withColumn("stressed_share", ratio(F.col("stressed"), F.col("respondents")))
    return daily.withColumn("share_change", _change_from_previous("stressed_share", "event_date"))


def stress_trend_weekly_by_country(df: DataFrame) -> DataFrame:
    """Per Monday-started week and country: stressed share and change from the country's
    previous week with data."""
    weekly = (_dated(df).groupBy(week_start(F.col(_TS)).alias("week_start"), F.col("Country").alias("country"))
              .agg(F.count(F.lit(1)).alias("respondents"),
                   count_when(answer_is("Growing_Stress", "Yes")).alias("stressed")))
    weekly = weekly.withColumn("stressed_share", ratio(F.col("stressed"), F.col("respondents")))
    return weekly.withColumn("share_change", _change_from_previous("stressed_share", "week_start", ("country",)))


def treatment_rate_monthly_by_country(df: DataFrame) -> DataFrame:
    """Per month and country: treated rate and change from the country's previous month."""
    monthly = (_dated(df).groupBy(month_start(F.col(_TS)).alias("month_start"), F.col("Country").alias("country"))
               .agg(F.count(F.lit(1)).alias("respondents"),
                    count_when(answer_is("treatment", "Yes")).alias("treated")))
    monthly = monthly.withColumn("treated_rate", ratio(F.col("treated"), F.col("respondents")))
    return monthly.withColumn("rate_change", _change_from_previous("treated_rate", "month_start", ("country",)))


def gap_trend_weekly(df: DataFrame) -> DataFrame:
    """Per week: the treatment gap over all respondents and its change from the previous week."""
    weekly = _dated(df).groupBy(week_start(F.col(_TS)).alias("week_start")).agg(*gap_counts())
    weekly = weekly.withColumn("gap_rate", ratio(F.col("untreated"), F.col("stressed")))
    return weekly.withColumn("gap_change", _change_from_previous("gap_rate", "week_start"))


def rolling_stress_share(df: DataFrame, first_day: dt.date, last_day: dt.date, days: int = 7) -> DataFrame:
    """For every date of [first_day, last_day]: rows and stressed rows of the trailing
    ``days``-day window (the date and the days before it) and their share.

    Each daily total is spread to the ``days`` dates whose window contains it, which turns the
    range condition into an equi-aggregation; dates without rows still get a row.
    """
    # A condition on the stored column, so that the scan skips what no window holds.
    begin = dt.datetime.combine(first_day - dt.timedelta(days=days - 1), dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    in_reach = df.where((F.col(_TS) >= F.lit(begin)) & (F.col(_TS) < F.lit(end)))
    daily = (in_reach.groupBy(utc_date(F.col(_TS)).alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), count_when(answer_is("Growing_Stress", "Yes")).alias("s")))
    spread = daily.select(F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), days - 1))).alias("event_date"),
                          "n", "s")
    lo, hi = F.lit(first_day), F.lit(last_day)
    windows = (spread.where(F.col("event_date").between(lo, hi))
               .groupBy("event_date").agg(F.sum("n").alias("wn"), F.sum("s").alias("ws")))
    spark = df.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("event_date"))
    joined = calendar.join(windows, "event_date", "left")
    return joined.select(
        "event_date",
        F.coalesce(F.col("wn"), F.lit(0)).cast("bigint").alias("window_respondents"),
        F.coalesce(F.col("ws"), F.lit(0)).cast("bigint").alias("window_stressed"),
        ratio(F.col("ws"), F.col("wn")).alias("window_share"),
    )


def response_volume_heatmap(df: DataFrame) -> DataFrame:
    """Respondents per (weekday 1 = Monday .. 7 = Sunday, UTC hour 0..23)."""
    ts = F.col(_TS)
    return (_dated(df).groupBy((F.weekday(ts) + 1).cast("bigint").alias("weekday"),
                               F.hour(ts).cast("bigint").alias("hour"))
            .agg(F.count(F.lit(1)).alias("respondents")))


def country_coverage(df: DataFrame) -> DataFrame:
    """Per country: respondents, first and last response time, and days with responses.

    Counting distinct days is done as a two-level aggregation (country and day, then
    country), so no per-country set of days is held in memory.
    """
    per_day = df.groupBy(F.col("Country").alias("country"), utc_date(F.col(_TS)).alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_TS).alias("_first"), F.max(_TS).alias("_last"))
    return per_day.groupBy("country").agg(
        F.sum("_n").cast("bigint").alias("respondents"),
        F.min("_first").alias("first_response"),
        F.max("_last").alias("last_response"),
        F.count("_day").alias("active_days"),
    )


def cumulative_respondents(df: DataFrame) -> DataFrame:
    """Daily respondents per country and the country's running total up to each date."""
    daily = (_dated(df).groupBy(F.col("Country").alias("country"), utc_date(F.col(_TS)).alias("event_date"))
             .agg(F.count(F.lit(1)).alias("daily")))
    w = Window.partitionBy("country").orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_total", F.sum("daily").over(w).cast("bigint"))


def out_of_period_rows(df: DataFrame, period_start: dt.datetime, period_end: dt.datetime) -> DataFrame:
    """Rows dated outside [period_start, period_end), counted per UTC calendar month."""
    ts = F.col(_TS)
    outside = _dated(df).where((ts < F.lit(period_start)) | (ts >= F.lit(period_end)))
    return outside.groupBy(month_start(ts).alias("month_start")).agg(F.count(F.lit(1)).alias("rows"))
