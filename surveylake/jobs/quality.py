"""Data-quality jobs: the starter models' assertions and the declared checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveylake.operators import models, quality
from surveylake.plans.tables import materialize_table
from surveylake.sources.tables import read_responses, read_table


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each starter-model id that occurs more than once within its model."""
    rows = read_table(spark, data_dir, "model_rows")
    return quality.check_unique(rows, "id", by=["model"]).select("model", "value", "n_records")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each starter-model row whose id is missing."""
    return quality.check_not_null(read_table(spark, data_dir, "model_rows"), "id").select("model", "id")


def first_model_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first starter model with its optional non-NULL filter on."""
    first = models.model_rows_of(read_table(spark, data_dir, "model_rows"), "first_model")
    return models.filter_not_null(first, "id")


def second_model_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second starter model (the first model's rows with id 1), stored as a table."""
    first = models.model_rows_of(read_table(spark, data_dir, "model_rows"), "first_model")
    return materialize_table(models.filter_equals(first, "id", 1), "second_model")


def starter_models_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the first starter model, build the second from it, and check both for unique, non-NULL ids."""
    first = materialize_table(models.model_rows_of(read_table(spark, data_dir, "model_rows"), "first_model"), "first_model")
    second = materialize_table(models.filter_equals(first, "id", 1), "second_model")
    return quality.id_checks({"first_model": first, "second_model": second})


def answer_mapping_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey with answers in the spelling that a data steward confirmed."""
    return models.apply_answer_mappings(read_responses(spark, data_dir), read_table(spark, data_dir, "answer_mappings"))


def _targets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"responses": read_table(spark, data_dir, "responses"),
            "response_feed": read_table(spark, data_dir, "response_feed")}


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each declared accepted-values check, every value outside its set and its rows."""
    checks = quality.declared_checks(read_table(spark, data_dir, "declared_checks"))
    return quality.accepted_value_violations(checks, _targets(spark, data_dir))


def declared_check_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared check with its failures and whether it passed."""
    checks = quality.declared_checks(read_table(spark, data_dir, "declared_checks"))
    targets = {k: quality.CheckTarget(v) for k, v in _targets(spark, data_dir).items()}
    starter = quality.CheckTarget(read_table(spark, data_dir, "model_rows"), group_column="model")
    return quality.run_declared_checks(checks, targets, default=starter)


# DuckDB SQL stating what each job above returns, over the stored tables registered as views.

CHECK_UNIQUE_SQL = """
SELECT model, id AS value, count(*) AS n_records FROM model_rows
WHERE id IS NOT NULL GROUP BY model, id HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = "SELECT model, id FROM model_rows WHERE id IS NULL"

FIRST_MODEL_NOT_NULL_SQL = "SELECT id FROM model_rows WHERE model = 'first_model' AND id IS NOT NULL"

SECOND_MODEL_FILTER_SQL = "SELECT id FROM model_rows WHERE model = 'first_model' AND id = 1"

_ANSWERS = ("Gender, Country, Occupation, self_employed, family_history, treatment, Days_Indoors, Growing_Stress, "
            "Changes_Habits, Mental_Health_History, Mood_Swings, Coping_Struggles, Work_Interest, Social_Weakness, "
            "mental_health_interview, care_options")

CHECK_ACCEPTED_VALUES_SQL = f"""
WITH long AS (
  SELECT 'responses' AS model, column_name, value
  FROM (SELECT {_ANSWERS} FROM responses) UNPIVOT (value FOR column_name IN ({_ANSWERS}))
  UNION ALL
  SELECT 'response_feed', column_name, value
  FROM (SELECT {_ANSWERS} FROM response_feed) UNPIVOT (value FOR column_name IN ({_ANSWERS})))
SELECT c.check_id, l.value, count(*) AS n_records
FROM declared_checks c JOIN long l ON l.model = c.model AND l.column_name = c.column_name
WHERE c.check_name = 'accepted_values' AND l.value IS NOT NULL
  AND NOT list_contains(string_split(c.accepted, '|'), l.value)
GROUP BY 1, 2
"""

DECLARED_CHECK_RUN_SQL = f"""
WITH long AS (
  SELECT 'responses' AS model, column_name, value
  FROM (SELECT CAST("Timestamp" AS VARCHAR) AS "Timestamp", {_ANSWERS} FROM responses)
       UNPIVOT INCLUDE NULLS (value FOR column_name IN ("Timestamp", {_ANSWERS}))
  UNION ALL
  SELECT 'response_feed', column_name, value
  FROM (SELECT CAST("Timestamp" AS VARCHAR) AS "Timestamp", {_ANSWERS} FROM response_feed)
       UNPIVOT INCLUDE NULLS (value FOR column_name IN ("Timestamp", {_ANSWERS}))
  UNION ALL
  SELECT model, 'id', CAST(id AS VARCHAR) FROM model_rows),
counts AS (SELECT model, column_name, value, count(*) AS n FROM long GROUP BY ALL),
f AS (
  SELECT c.check_id, c.model, c.column_name, c.check_name,
         coalesce(CASE c.check_name
           WHEN 'not_null' THEN sum(k.n) FILTER (WHERE k.value IS NULL)
           WHEN 'unique' THEN count(*) FILTER (WHERE k.value IS NOT NULL AND k.n > 1)
           ELSE count(*) FILTER (WHERE k.value IS NOT NULL
                                 AND NOT list_contains(string_split(c.accepted, '|'), k.value)) END, 0)::BIGINT
           AS failures
  FROM declared_checks c LEFT JOIN counts k ON k.model = c.model AND k.column_name = c.column_name
  GROUP BY c.check_id, c.model, c.column_name, c.check_name, c.accepted)
SELECT *, failures = 0 AS passed FROM f
"""

STARTER_MODELS_BUILD_SQL = """
WITH models AS (
  SELECT 'first_model' AS model, id FROM model_rows WHERE model = 'first_model'
  UNION ALL SELECT 'second_model', id FROM model_rows WHERE model = 'first_model' AND id = 1),
counts AS (SELECT model, id, count(*) AS n FROM models GROUP BY 1, 2),
found AS (
  SELECT m.model, coalesce(sum(n), 0)::BIGINT AS row_count, count(*) FILTER (n > 1 AND id IS NOT NULL) AS repeated,
         coalesce(sum(n) FILTER (id IS NULL AND n IS NOT NULL), 0)::BIGINT AS missing
  FROM (VALUES ('first_model'), ('second_model')) m(model) LEFT JOIN counts c ON m.model = c.model GROUP BY 1)
SELECT model, 'unique' AS check_name, row_count, repeated AS failures, repeated = 0 AS passed FROM found
UNION ALL SELECT model, 'not_null', row_count, missing, missing = 0 FROM found
"""
