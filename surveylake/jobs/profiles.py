"""Profiling jobs: counts, schema, value domains, duplicates, NULLs, feed comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveylake.operators import drift, feed, models, profile, release, stats
from surveylake.sources.tables import read_feed, read_responses, read_table, table_path

STORED_TABLES = ("responses", "response_feed", "landing_files", "model_rows", "declared_checks")


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fact(models.staging(read_responses(spark, data_dir)))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the fact table, the load's sanity check."""
    return profile.row_count(_fact(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset's stored tables with their row counts, largest first."""
    return profile.table_row_counts({t: read_table(spark, data_dir, t) for t in STORED_TABLES})


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table's columns with position, type and NULL count, in one pass."""
    return profile.column_profile(_fact(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of the fact table."""
    return profile.preview(_fact(spark, data_dir))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct value of each answer column with its count."""
    return profile.value_frequencies(read_responses(spark, data_dir))


def answer_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer values equal apart from case, surrounding white space or Unicode form."""
    return profile.answer_variants(read_responses(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical survey rows with their number of copies."""
    return profile.duplicate_rows(read_responses(spark, data_dir))


def null_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and answer column: rows and NULLs."""
    return profile.null_rate_by_day(read_responses(spark, data_dir))


def snapshot_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored snapshot's schema against the declared survey schema."""
    return profile.snapshot_schema_check(spark, table_path(data_dir, "responses"))


def combined_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot and all feed rows as one survey relation."""
    return feed.combined_responses(read_responses(spark, data_dir), read_feed(spark, data_dir))


def late_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day partitions that miss feed rows which arrived after their last load."""
    return feed.late_feed_reconciliation(read_feed(spark, data_dir), read_table(spark, data_dir, "partition_loads"))


def dashboard_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long arrived answers wait until a load brings them to the dashboards, per arrival day."""
    return feed.dashboard_delay(read_feed(spark, data_dir), read_table(spark, data_dir, "partition_loads"))


def feed_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed files delivered twice, and whether the second delivery repeats the first."""
    return feed.feed_resent_files(read_feed(spark, data_dir))


def feed_without_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with exact re-deliveries of a file removed, so counts stop doubling resends."""
    return feed.feed_without_resent(read_feed(spark, data_dir))


def lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact arrival-delay percentiles per country."""
    return stats.lateness_quantiles(read_feed(spark, data_dir))


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-delay percentiles per country from quantile sketches."""
    return stats.approx_lateness_quantiles(read_feed(spark, data_dir))


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the feed's answers are from the snapshot's, per column."""
    return drift.feed_drift_report(read_responses(spark, data_dir), read_feed(spark, data_dir))


def feed_weighted_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's treatment gap, as counted and as if its respondents were composed like the snapshot's."""
    return drift.feed_weighted_gap(read_responses(spark, data_dir), read_feed(spark, data_dir))


def privacy_safe_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey without rare combinations of personal details."""
    return release.privacy_safe_release(read_responses(spark, data_dir))


# DuckDB SQL stating what each job above returns, over the stored tables registered as views.

_ANSWER_COLUMNS = ("Gender, Country, Occupation, self_employed, family_history, treatment, Days_Indoors, "
                   "Growing_Stress, Changes_Habits, Mental_Health_History, Mood_Swings, Coping_Struggles, "
                   "Work_Interest, Social_Weakness, mental_health_interview, care_options")
_ALL_COLUMNS = '"Timestamp", ' + _ANSWER_COLUMNS

ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM responses"

TABLE_ROW_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'responses' AS table_name, count(*) AS row_count FROM responses
  UNION ALL SELECT 'response_feed', count(*) FROM response_feed
  UNION ALL SELECT 'landing_files', count(*) FROM landing_files
  UNION ALL SELECT 'model_rows', count(*) FROM model_rows
  UNION ALL SELECT 'declared_checks', count(*) FROM declared_checks)
ORDER BY row_count DESC, table_name
"""

VALUE_FREQUENCIES_SQL = f"""
SELECT column_name, value, count(*) AS n_records
FROM (SELECT * FROM (SELECT {_ANSWER_COLUMNS} FROM responses) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_ANSWER_COLUMNS}
     )))
GROUP BY 1, 2
"""

DUPLICATE_ROWS_SQL = f"""
SELECT {_ALL_COLUMNS}, count(*) AS copies FROM responses GROUP BY ALL HAVING count(*) >= 2
"""

NULL_RATE_BY_DAY_SQL = f"""
WITH d AS (SELECT CAST(("Timestamp" AT TIME ZONE 'UTC') AS DATE) AS event_date, * FROM responses
           WHERE "Timestamp" IS NOT NULL),
long AS (SELECT * FROM (SELECT event_date, {_ANSWER_COLUMNS} FROM d) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_ANSWER_COLUMNS}
        )))
SELECT event_date, column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_count
FROM long GROUP BY 1, 2
"""

COMBINED_RESPONSES_SQL = f"""
SELECT {_ALL_COLUMNS} FROM responses UNION ALL SELECT {_ALL_COLUMNS} FROM response_feed
"""

FEED_RESENT_FILES_SQL = f"""
WITH files AS (SELECT file_name, count(*) AS n, min(arrived_at) AS at FROM response_feed GROUP BY 1),
pairs AS (
  SELECT o.file_name AS original_name, r.file_name AS resent_name, o.n AS original_rows, r.n AS resent_rows,
         (epoch_us(r.at) - epoch_us(o.at)) // 1000000 AS delay_seconds
  FROM files r JOIN files o ON r.file_name LIKE '%-resent.csv'
   AND o.file_name = left(r.file_name, length(r.file_name) - 11) || '.csv'),
o_rows AS (SELECT p.resent_name, {_ALL_COLUMNS}, count(*) AS k FROM response_feed f
           JOIN pairs p ON f.file_name = p.original_name GROUP BY ALL),
r_rows AS (SELECT p.resent_name, {_ALL_COLUMNS}, count(*) AS k FROM response_feed f
           JOIN pairs p ON f.file_name = p.resent_name GROUP BY ALL),
diff AS (SELECT resent_name FROM (SELECT * FROM o_rows EXCEPT ALL SELECT * FROM r_rows)
         UNION SELECT resent_name FROM (SELECT * FROM r_rows EXCEPT ALL SELECT * FROM o_rows))
SELECT original_name, resent_name, original_rows, resent_rows,
       resent_name NOT IN (SELECT resent_name FROM diff) AS same_rows, delay_seconds
FROM pairs
"""

FEED_WITHOUT_RESENT_SQL = f"""
WITH resent AS ({FEED_RESENT_FILES_SQL})
SELECT * FROM response_feed
WHERE file_name NOT IN (SELECT resent_name FROM resent WHERE same_rows)
"""

LATENESS_QUANTILES_SQL = """
WITH d AS (SELECT Country AS country, (epoch_us(arrived_at) - epoch_us("Timestamp")) / 1e6 AS delay
           FROM response_feed WHERE "Timestamp" IS NOT NULL)
SELECT country, count(*) AS n,
       quantile_disc(delay, 0.5) AS p50, quantile_disc(delay, 0.9) AS p90, quantile_disc(delay, 0.99) AS p99
FROM d GROUP BY country
"""

LATE_FEED_RECONCILIATION_SQL = """
WITH last AS (SELECT event_date AS day, max(loaded_at) AS last_loaded_at FROM partition_loads GROUP BY 1),
feed AS (SELECT CAST(("Timestamp" AT TIME ZONE 'UTC') AS DATE) AS event_date, arrived_at, file_name FROM response_feed)
SELECT event_date, last_loaded_at, count(*) AS late_rows, count(DISTINCT file_name) AS late_files
FROM feed LEFT JOIN last ON event_date IS NOT DISTINCT FROM day
WHERE last_loaded_at IS NULL OR arrived_at > last_loaded_at GROUP BY 1, 2
"""

DASHBOARD_DELAY_SQL = """
WITH feed AS (SELECT CAST(("Timestamp" AT TIME ZONE 'UTC') AS DATE) AS day, arrived_at FROM response_feed),
next AS (SELECT f.day, f.arrived_at, min(loaded_at) AS seen_at FROM (SELECT DISTINCT * FROM feed) f
         LEFT JOIN partition_loads l ON l.event_date IS NOT DISTINCT FROM f.day AND loaded_at >= f.arrived_at GROUP BY 1, 2),
waits AS (SELECT CAST((f.arrived_at AT TIME ZONE 'UTC') AS DATE) AS arrival_date,
                 (epoch_us(seen_at) - epoch_us(f.arrived_at)) / 1e6 AS delay
          FROM feed f JOIN next n ON f.day IS NOT DISTINCT FROM n.day AND f.arrived_at = n.arrived_at)
SELECT arrival_date, count(*) AS feed_rows, count(delay) AS visible_rows, quantile_disc(delay, 0.5) AS p50,
       quantile_disc(delay, 0.9) AS p90, max(delay) AS longest
FROM waits GROUP BY 1
"""

FEED_DRIFT_REPORT_SQL = f"""
WITH old AS (SELECT c, v FROM responses UNPIVOT INCLUDE NULLS (v FOR c IN ({_ANSWER_COLUMNS}))),
new AS (SELECT c, v FROM response_feed UNPIVOT INCLUDE NULLS (v FOR c IN ({_ANSWER_COLUMNS}))),
counts AS (SELECT c, v, count(*) FILTER (WHERE side = 0) AS a, count(*) FILTER (WHERE side = 1) AS b
           FROM (SELECT *, 0 AS side FROM old UNION ALL SELECT *, 1 FROM new) GROUP BY c, v)
SELECT c AS column_name,
       sum(abs(a / (SELECT count(*) FROM responses) - b / (SELECT count(*) FROM response_feed))) / 2 AS distance,
       count(*) FILTER (WHERE a = 0) AS unseen_values, coalesce(sum(b) FILTER (WHERE a = 0), 0)::BIGINT AS unseen_rows
FROM counts GROUP BY c
"""

PRIVACY_SAFE_RELEASE_SQL = """
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY Gender, Country, Occupation, self_employed) AS same FROM responses),
masked AS (SELECT * EXCLUDE ("Timestamp") REPLACE (
             CASE WHEN same < 10 THEN '*' ELSE Occupation END AS Occupation,
             CASE WHEN same < 10 THEN '*' ELSE self_employed END AS self_employed) FROM counted),
again AS (SELECT *, count(*) OVER (PARTITION BY Gender, Country, same < 10) AS group_rows FROM masked)
SELECT * EXCLUDE (same, group_rows) FROM again WHERE same >= 10 OR group_rows >= 10
"""
