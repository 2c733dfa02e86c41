"""Dashboard and monitoring jobs over the survey snapshot (``responses``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from surveylake.operators import indicators, stats, trends
from surveylake.sources.tables import read_responses

# The survey's reporting period: answers dated 2025-03-01 up to, not including, 2025-05-31 UTC.
PERIOD_START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
PERIOD_END = dt.datetime(2025, 5, 31, tzinfo=dt.timezone.utc)


def indicator_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents per country and Growing_Stress answer, with the answer's share of its country."""
    return indicators.indicator_breakdown(read_responses(spark, data_dir))


def indicator_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment answers by country and gender with country subtotals and a grand total."""
    return indicators.indicator_rollup(read_responses(spark, data_dir))


def treatment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occupation: stressed respondents without treatment, and that gap as a rate."""
    return indicators.treatment_gap(read_responses(spark, data_dir), ["Occupation"], ["occupation"])


def treatment_gap_by_country_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The treatment gap per (country, gender)."""
    return indicators.treatment_gap(read_responses(spark, data_dir), ["Country", "Gender"], ["country", "gender"])


def treatment_gap_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The treatment gap per country with a 95% interval, so small countries are not over-read."""
    return indicators.treatment_gap_confidence(read_responses(spark, data_dir))


def family_history_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: treatment rate with and without family history, and the difference."""
    return indicators.family_history_lift(read_responses(spark, data_dir))


def answer_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mood swings against coping struggles, per gender."""
    return indicators.answer_crosstab(read_responses(spark, data_dir))


def indicator_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country with the shares of each Growing_Stress answer side by side."""
    return indicators.indicator_pivot(read_responses(spark, data_dir))


def chi_square_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square of each answer column against treatment."""
    return stats.chi_square_association(read_responses(spark, data_dir))


def top_countries_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with the highest gap rate among those with at least 30 stressed."""
    return indicators.top_countries_by_gap(read_responses(spark, data_dir))


def occupation_rank_within_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupations ranked by stressed share within each country."""
    return indicators.occupation_rank_within_country(read_responses(spark, data_dir))


def care_awareness_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: awareness of care options among treated and untreated respondents."""
    return indicators.care_awareness_gap(read_responses(spark, data_dir))


def self_employed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment and stress rates of self-employed respondents against the others."""
    return indicators.self_employed_comparison(read_responses(spark, data_dir))


def stress_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily stressed share and its change from the previous day with data."""
    return trends.stress_trend(read_responses(spark, data_dir))


def stress_trend_weekly_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly stressed share per country and its change from the country's previous week."""
    return trends.stress_trend_weekly_by_country(read_responses(spark, data_dir))


def rolling_stress_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing stressed share for each day of the reporting period."""
    last_day = (PERIOD_END - dt.timedelta(days=1)).date()
    return trends.rolling_stress_share(read_responses(spark, data_dir), PERIOD_START.date(), last_day)


def treatment_rate_monthly_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly treatment rate per country and its change from the previous month."""
    return trends.treatment_rate_monthly_by_country(read_responses(spark, data_dir))


def gap_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly treatment gap over all respondents and its change from the previous week."""
    return trends.gap_trend_weekly(read_responses(spark, data_dir))


def response_volume_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents by weekday and hour of day (UTC)."""
    return trends.response_volume_heatmap(read_responses(spark, data_dir))


def country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: first and last response and the number of days with responses."""
    return trends.country_coverage(read_responses(spark, data_dir))


def cumulative_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily respondents per country with a running total."""
    return trends.cumulative_respondents(read_responses(spark, data_dir))


def out_of_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers dated outside the reporting period, counted by month."""
    return trends.out_of_period_rows(read_responses(spark, data_dir), PERIOD_START, PERIOD_END)


def approx_distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: rows and a sketch estimate of distinct answer profiles."""
    return stats.approx_distinct_profiles(read_responses(spark, data_dir))


def approx_heavy_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries with at least about 5% of the answers, from a frequent-items sketch."""
    return stats.approx_heavy_countries(read_responses(spark, data_dir))


def sampled_treatment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's treatment rate estimated from a 1% random sample."""
    return stats.sampled_treatment_rate(read_responses(spark, data_dir))


# DuckDB SQL stating what each job above returns, over the stored tables registered as views.
# Times are turned into UTC wall-clock time before any date or hour is taken.

INDICATOR_BREAKDOWN_SQL = """
SELECT Country AS country, Growing_Stress AS answer, count(*) AS respondents,
       count(*) / sum(count(*)) OVER (PARTITION BY Country) AS share
FROM responses GROUP BY Country, Growing_Stress
"""

INDICATOR_ROLLUP_SQL = """
WITH g AS (
  SELECT 'country_gender' AS level, Country AS country, Gender AS gender, treatment, count(*) AS respondents
  FROM responses GROUP BY Country, Gender, treatment
  UNION ALL
  SELECT 'country', Country, NULL, treatment, count(*) FROM responses GROUP BY Country, treatment
  UNION ALL
  SELECT 'all', NULL, NULL, treatment, count(*) FROM responses GROUP BY treatment)
SELECT level, country, gender, treatment, respondents,
       respondents / sum(respondents) OVER (PARTITION BY level, country, gender) AS share
FROM g
"""

TREATMENT_GAP_SQL = """
SELECT Occupation AS occupation, count(*) AS respondents,
       count(*) FILTER (WHERE Growing_Stress = 'Yes') AS stressed,
       count(*) FILTER (WHERE Growing_Stress = 'Yes' AND treatment = 'No') AS untreated,
       CASE WHEN count(*) FILTER (WHERE Growing_Stress = 'Yes') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE Growing_Stress = 'Yes' AND treatment = 'No')::DOUBLE
                 / count(*) FILTER (WHERE Growing_Stress = 'Yes') END AS gap_rate
FROM responses GROUP BY Occupation
"""

TREATMENT_GAP_BY_COUNTRY_GENDER_SQL = """
SELECT Country AS country, Gender AS gender, count(*) AS respondents,
       count(*) FILTER (WHERE Growing_Stress = 'Yes') AS stressed,
       count(*) FILTER (WHERE Growing_Stress = 'Yes' AND treatment = 'No') AS untreated,
       CASE WHEN count(*) FILTER (WHERE Growing_Stress = 'Yes') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE Growing_Stress = 'Yes' AND treatment = 'No')::DOUBLE
                 / count(*) FILTER (WHERE Growing_Stress = 'Yes') END AS gap_rate
FROM responses GROUP BY Country, Gender
"""

FAMILY_HISTORY_LIFT_SQL = """
WITH c AS (
  SELECT Country AS country,
         count(*) FILTER (WHERE family_history = 'Yes') AS with_history,
         count(*) FILTER (WHERE family_history = 'No') AS without_history,
         count(*) FILTER (WHERE family_history = 'Yes' AND treatment = 'Yes') AS tw,
         count(*) FILTER (WHERE family_history = 'No' AND treatment = 'Yes') AS two
  FROM responses GROUP BY Country)
SELECT country, with_history, without_history,
       CASE WHEN with_history = 0 THEN NULL ELSE tw::DOUBLE / with_history END AS rate_with,
       CASE WHEN without_history = 0 THEN NULL ELSE two::DOUBLE / without_history END AS rate_without,
       CASE WHEN with_history = 0 OR without_history = 0 THEN NULL
            ELSE tw::DOUBLE / with_history - two::DOUBLE / without_history END AS rate_difference
FROM c
"""

ANSWER_CROSSTAB_SQL = """
SELECT Gender AS gender, Mood_Swings AS mood_swings, Coping_Struggles AS coping_struggles, count(*) AS respondents
FROM responses GROUP BY Gender, Mood_Swings, Coping_Struggles
"""

INDICATOR_PIVOT_SQL = """
SELECT Country AS country, count(*) AS respondents,
       count(*) FILTER (WHERE Growing_Stress = 'Yes')::DOUBLE / count(*) AS share_yes,
       count(*) FILTER (WHERE Growing_Stress = 'No')::DOUBLE / count(*) AS share_no,
       count(*) FILTER (WHERE Growing_Stress = 'Maybe')::DOUBLE / count(*) AS share_maybe,
       count(*) FILTER (WHERE Growing_Stress IS NULL OR Growing_Stress NOT IN ('Yes', 'No', 'Maybe'))::DOUBLE
         / count(*) AS share_other
FROM responses GROUP BY Country
"""

TOP_COUNTRIES_BY_GAP_SQL = """
WITH g AS (
  SELECT Country AS country, count(*) FILTER (WHERE Growing_Stress = 'Yes') AS stressed,
         count(*) FILTER (WHERE Growing_Stress = 'Yes' AND treatment = 'No') AS untreated
  FROM responses WHERE Country IS NOT NULL GROUP BY Country),
q AS (SELECT country, stressed, untreated, untreated::DOUBLE / stressed AS gap_rate FROM g WHERE stressed >= 30)
SELECT row_number() OVER (ORDER BY gap_rate DESC, country COLLATE "C" ASC) AS rank, country, stressed, untreated, gap_rate
FROM q ORDER BY rank LIMIT 10
"""

OCCUPATION_RANK_WITHIN_COUNTRY_SQL = """
WITH g AS (
  SELECT Country AS country, Occupation AS occupation, count(*) AS respondents,
         count(*) FILTER (WHERE Growing_Stress = 'Yes')::DOUBLE / count(*) AS stressed_share
  FROM responses WHERE Country IS NOT NULL AND Occupation IS NOT NULL GROUP BY Country, Occupation)
SELECT country, occupation, respondents, stressed_share,
       dense_rank() OVER (PARTITION BY country ORDER BY stressed_share DESC) AS stress_rank
FROM g
"""

CARE_AWARENESS_GAP_SQL = """
WITH c AS (
  SELECT Country AS country,
         count(*) FILTER (WHERE treatment = 'Yes') AS treated,
         count(*) FILTER (WHERE treatment = 'No') AS untreated,
         count(*) FILTER (WHERE treatment = 'Yes' AND care_options = 'Yes') AS aw_t,
         count(*) FILTER (WHERE treatment = 'No' AND care_options = 'Yes') AS aw_u
  FROM responses GROUP BY Country)
SELECT country, treated, untreated,
       CASE WHEN treated = 0 THEN NULL ELSE aw_t::DOUBLE / treated END AS aware_treated,
       CASE WHEN untreated = 0 THEN NULL ELSE aw_u::DOUBLE / untreated END AS aware_untreated
FROM c
"""

SELF_EMPLOYED_COMPARISON_SQL = """
SELECT self_employed, count(*) AS respondents,
       count(*) FILTER (WHERE treatment = 'Yes')::DOUBLE / count(*) AS treated_share,
       count(*) FILTER (WHERE Growing_Stress = 'Yes')::DOUBLE / count(*) AS stressed_share
FROM responses GROUP BY self_employed
"""

STRESS_TREND_SQL = """
WITH d AS (
  SELECT CAST(("Timestamp" AT TIME ZONE 'UTC') AS DATE) AS event_date, count(*) AS respondents,
         count(*) FILTER (WHERE Growing_Stress = 'Yes') AS stressed
  FROM responses WHERE "Timestamp" IS NOT NULL GROUP BY 1)
SELECT event_date, respondents, stressed, stressed::DOUBLE / respondents AS stressed_share,
       stressed::DOUBLE / respondents - lag(stressed::DOUBLE / respondents) OVER (ORDER BY event_date) AS share_change
FROM d
"""

STRESS_TREND_WEEKLY_BY_COUNTRY_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('week', ("Timestamp" AT TIME ZONE 'UTC')) AS DATE) AS week_start, Country AS country,
         count(*) AS respondents, count(*) FILTER (WHERE Growing_Stress = 'Yes') AS stressed
  FROM responses WHERE "Timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT week_start, country, respondents, stressed, stressed::DOUBLE / respondents AS stressed_share,
       stressed::DOUBLE / respondents
         - lag(stressed::DOUBLE / respondents) OVER (PARTITION BY country ORDER BY week_start) AS share_change
FROM d
"""

ROLLING_STRESS_SHARE_SQL = """
WITH d AS (
  SELECT CAST(("Timestamp" AT TIME ZONE 'UTC') AS DATE) AS day, count(*) AS n,
         count(*) FILTER (WHERE Growing_Stress = 'Yes') AS s
  FROM responses WHERE "Timestamp" IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(x AS DATE) AS event_date FROM range(DATE '2025-03-01', DATE '2025-05-31', INTERVAL 1 DAY) t(x))
SELECT cal.event_date, coalesce(sum(d.n), 0)::BIGINT AS window_respondents,
       coalesce(sum(d.s), 0)::BIGINT AS window_stressed,
       CASE WHEN coalesce(sum(d.n), 0) = 0 THEN NULL ELSE sum(d.s)::DOUBLE / sum(d.n) END AS window_share
FROM cal LEFT JOIN d ON d.day BETWEEN cal.event_date - 6 AND cal.event_date
GROUP BY cal.event_date
"""

TREATMENT_RATE_MONTHLY_BY_COUNTRY_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('month', ("Timestamp" AT TIME ZONE 'UTC')) AS DATE) AS month_start, Country AS country,
         count(*) AS respondents, count(*) FILTER (WHERE treatment = 'Yes') AS treated
  FROM responses WHERE "Timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT month_start, country, respondents, treated, treated::DOUBLE / respondents AS treated_rate,
       treated::DOUBLE / respondents
         - lag(treated::DOUBLE / respondents) OVER (PARTITION BY country ORDER BY month_start) AS rate_change
FROM d
"""

GAP_TREND_WEEKLY_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('week', ("Timestamp" AT TIME ZONE 'UTC')) AS DATE) AS week_start, count(*) AS respondents,
         count(*) FILTER (WHERE Growing_Stress = 'Yes') AS stressed,
         count(*) FILTER (WHERE Growing_Stress = 'Yes' AND treatment = 'No') AS untreated
  FROM responses WHERE "Timestamp" IS NOT NULL GROUP BY 1),
r AS (SELECT *, CASE WHEN stressed = 0 THEN NULL ELSE untreated::DOUBLE / stressed END AS gap_rate FROM d)
SELECT week_start, respondents, stressed, untreated, gap_rate,
       gap_rate - lag(gap_rate) OVER (ORDER BY week_start) AS gap_change
FROM r
"""

RESPONSE_VOLUME_HEATMAP_SQL = """
SELECT isodow(("Timestamp" AT TIME ZONE 'UTC'))::BIGINT AS weekday, hour(("Timestamp" AT TIME ZONE 'UTC'))::BIGINT AS hour,
       count(*) AS respondents
FROM responses WHERE "Timestamp" IS NOT NULL GROUP BY 1, 2
"""

COUNTRY_COVERAGE_SQL = """
SELECT Country AS country, count(*) AS respondents,
       min("Timestamp" AT TIME ZONE 'UTC') AS first_response, max("Timestamp" AT TIME ZONE 'UTC') AS last_response,
       count(DISTINCT CAST(("Timestamp" AT TIME ZONE 'UTC') AS DATE)) AS active_days
FROM responses GROUP BY Country
"""

CUMULATIVE_RESPONDENTS_SQL = """
WITH d AS (
  SELECT Country AS country, CAST(("Timestamp" AT TIME ZONE 'UTC') AS DATE) AS event_date, count(*) AS daily
  FROM responses WHERE "Timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT country, event_date, daily,
       sum(daily) OVER (PARTITION BY country ORDER BY event_date ROWS UNBOUNDED PRECEDING)::BIGINT AS running_total
FROM d
"""

OUT_OF_PERIOD_ROWS_SQL = """
SELECT CAST(date_trunc('month', ("Timestamp" AT TIME ZONE 'UTC')) AS DATE) AS month_start, count(*) AS rows
FROM responses
WHERE "Timestamp" IS NOT NULL
  AND (("Timestamp" AT TIME ZONE 'UTC') < TIMESTAMP '2025-03-01 00:00:00'
       OR ("Timestamp" AT TIME ZONE 'UTC') >= TIMESTAMP '2025-05-31 00:00:00')
GROUP BY 1
"""

CHI_SQUARE_ASSOCIATION_SQL = """
WITH base AS (SELECT * FROM responses WHERE treatment IN ('Yes', 'No')),
long AS (
  UNPIVOT (SELECT treatment, Gender, Country, Occupation, self_employed, family_history, Days_Indoors, Growing_Stress,
                  Changes_Habits, Mental_Health_History, Mood_Swings, Coping_Struggles, Work_Interest,
                  Social_Weakness, mental_health_interview, care_options FROM base)
  ON Gender, Country, Occupation, self_employed, family_history, Days_Indoors, Growing_Stress, Changes_Habits,
     Mental_Health_History, Mood_Swings, Coping_Struggles, Work_Interest, Social_Weakness,
     mental_health_interview, care_options
  INTO NAME column_name VALUE value),
cells AS (SELECT column_name, value, treatment, count(*) AS o FROM long GROUP BY 1, 2, 3),
vals AS (SELECT column_name, value, sum(o) AS r FROM cells GROUP BY 1, 2),
cls AS (SELECT column_name, treatment, sum(o) AS c FROM cells GROUP BY 1, 2),
tot AS (SELECT column_name, sum(o) AS n, count(DISTINCT value) AS nv, count(DISTINCT treatment) AS nt
        FROM cells GROUP BY 1),
grid AS (SELECT v.column_name, v.value, c.treatment, v.r, c.c FROM vals v JOIN cls c USING (column_name)),
stat AS (
  SELECT g.column_name, sum(power(coalesce(x.o, 0) - g.r * g.c::DOUBLE / t.n, 2) / (g.r * g.c::DOUBLE / t.n)) AS statistic
  FROM grid g JOIN tot t USING (column_name)
  LEFT JOIN cells x ON x.column_name = g.column_name AND x.value = g.value AND x.treatment = g.treatment
  GROUP BY 1),
names AS (SELECT unnest(['Gender', 'Country', 'Occupation', 'self_employed', 'family_history', 'Days_Indoors',
                         'Growing_Stress', 'Changes_Habits', 'Mental_Health_History', 'Mood_Swings',
                         'Coping_Struggles', 'Work_Interest', 'Social_Weakness', 'mental_health_interview',
                         'care_options']) AS column_name)
SELECT names.column_name, coalesce(t.n, 0)::BIGINT AS n, s.statistic,
       coalesce((t.nv - 1) * (t.nt - 1), 0)::BIGINT AS dof
FROM names LEFT JOIN tot t USING (column_name) LEFT JOIN stat s USING (column_name)
"""

TREATMENT_GAP_CONFIDENCE_SQL = """
WITH gap AS (
  SELECT Country AS country, count(*) FILTER (Growing_Stress = 'Yes') AS stressed,
         count(*) FILTER (Growing_Stress = 'Yes' AND treatment = 'No') AS untreated
  FROM responses GROUP BY 1),
share AS (SELECT *, untreated / nullif(stressed, 0)::DOUBLE AS p, nullif(stressed, 0)::DOUBLE AS n FROM gap)
SELECT country, stressed, untreated, p AS gap_rate,
       CASE WHEN n IS NULL THEN NULL WHEN untreated = 0 THEN 0
            ELSE (p + 3.8416 / (2 * n) - 1.96 * sqrt(p * (1 - p) / n + 3.8416 / (4 * n * n))) / (1 + 3.8416 / n) END AS gap_low,
       CASE WHEN n IS NULL THEN NULL WHEN untreated = stressed THEN 1
            ELSE (p + 3.8416 / (2 * n) + 1.96 * sqrt(p * (1 - p) / n + 3.8416 / (4 * n * n))) / (1 + 3.8416 / n) END AS gap_high
FROM share
"""
