"""The survey as a star: who answered, and how many of them answered what on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.functions.answers import answer_is, count_when, stressed, untreated_stressed
from surveylake.functions.timestamps import utc_date
from surveylake.plans.snapshot import new_run_id
from surveylake.plans.tables import materialize_table, publish_parts, published_parts, quote
from surveylake.schema import EVENT_DATE, FACT_RENAMES
from surveylake.session import use_utc

RESPONDENT_COLUMNS = ("Gender", "Country", "Occupation", "self_employed")
_NAMES = tuple(FACT_RENAMES[c] for c in RESPONDENT_COLUMNS)
RESPONDENT_KEY = "respondent_key"


def _same_respondent(a: DataFrame, b: DataFrame):
    return [a[c].eqNullSafe(b[c]) for c in _NAMES]


def add_respondents(respondents: DataFrame, dimension: str, root: str, run_id: str) -> DataFrame:
    """Give every new respondent a key and return the dimension.

    Respondents with a key keep it: new ones are stored as a further part of the dimension. Their keys
    follow the largest so far and are dealt out by each task on its own, so they are unique but have gaps.
    """
    spark = respondents.sparkSession
    parts, first = published_parts(spark, dimension), 0
    if parts:
        known = spark.table(quote(dimension))
        respondents = respondents.join(known, _same_respondent(respondents, known), "left_anti")
        first = (known.agg(F.max(RESPONDENT_KEY)).first()[0] or 0) + 1
    keyed = respondents.select((F.monotonically_increasing_id() + first).alias(RESPONDENT_KEY), *_NAMES)
    part = f"{dimension}__{run_id}"
    added = materialize_table(keyed, part, f"{root}/respondents/{run_id}")
    return spark.table(quote(dimension)) if parts and added.isEmpty() else publish_parts(spark, dimension, [*parts, part])


def star_schema_build(responses: DataFrame, dimension: str, facts: str, root: str, run_id: str | None = None) -> DataFrame:
    """Store the respondent dimension and the daily fact table, and return the facts with the dimension joined.

    The dimension has one row per distinct gender, country, occupation and self-employment (NULL a value of
    its own); the facts one row per UTC day (NULL without a time) and respondent. ``dimension`` and ``facts``
    are catalog names. Both keep their last version when a run stops.
    """
    spark = responses.sparkSession
    use_utc(spark)
    root, run_id = root.rstrip("/"), run_id or new_run_id()
    counts = responses.groupBy(utc_date(F.col("Timestamp")).alias(EVENT_DATE), *RESPONDENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("respondents"), count_when(stressed()).alias("stressed"),
        count_when(answer_is("treatment", "Yes")).alias("treated"), count_when(untreated_stressed()).alias("untreated"))
    # The answers are read once; everything after works on these counts.
    counts = materialize_table(counts.withColumnsRenamed(dict(zip(RESPONDENT_COLUMNS, _NAMES, strict=True))),
                               f"{facts}_counts__{run_id}", f"{root}/counts/{run_id}")
    respondents = add_respondents(counts.select(*_NAMES).distinct(), dimension, root, run_id)
    keyed = counts.join(respondents, _same_respondent(counts, respondents)).select(
        EVENT_DATE, RESPONDENT_KEY, "respondents", "stressed", "treated", "untreated")
    part = f"{facts}__{run_id}"
    materialize_table(keyed, part, f"{root}/facts/{run_id}")
    return publish_parts(spark, facts, [part]).join(respondents, RESPONDENT_KEY).select(
        EVENT_DATE, RESPONDENT_KEY, *_NAMES, "respondents", "stressed", "treated", "untreated")
