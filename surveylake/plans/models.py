"""Publish the transformation models: staging as a view, the fact table as a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveylake.operators.models import fact, staging
from surveylake.plans.tables import materialize_table, publish_view, quote
from surveylake.schema import RAW_COLUMNS


def publish_staging(spark: SparkSession, raw_view: str, staging_view: str) -> DataFrame:
    """Publish the staging view: the survey columns of the raw table, following its reloads."""
    cols = ", ".join(f"`{c}`" for c in RAW_COLUMNS)
    return publish_view(spark, staging_view, f"SELECT {cols} FROM {quote(raw_view)}")


def build_models(spark: SparkSession, raw_view: str, staging_view: str, fact_table: str,
                 fact_location: str) -> DataFrame:
    """Publish ``staging_view`` over the raw table and rebuild ``fact_table`` from it.

    The view is SQL over the raw view, so it follows later reloads; the fact table is a
    stored copy and changes only when this runs again.
    """
    stage = publish_staging(spark, raw_view, staging_view)
    return materialize_table(fact(staging(stage)), fact_table, fact_location)
