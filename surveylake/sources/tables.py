"""Read the stored tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveylake.schema import RAW_COLUMNS
from surveylake.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``, read as stored (column pruning and filters reach the scan)."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey snapshot with the 17 survey columns in load order."""
    return read_table(spark, data_dir, "responses").select(*RAW_COLUMNS)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arriving feed as one batch: file_name, arrived_at and the 17 survey columns."""
    return read_table(spark, data_dir, "response_feed")
