"""Load all Parquet files below a lake prefix into the raw table, also files that other tools wrote."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from surveylake.operators.profile import file_schemas
from surveylake.plans.tables import load_raw_table
from surveylake.schema import RAW_SCHEMA
from surveylake.session import use_utc


def _stored_schemas(spark: SparkSession, prefix: str) -> list[T.StructType]:
    """Schemas that together have every column of the files with every type.

    One distributed job reads and merges all footers. It needs one type for each column, so only where types differ
    are the files looked at one by one.
    """
    try:
        return [spark.read.option("pathGlobFilter", "*.parquet").option("mergeSchema", "true").parquet(prefix).schema]
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        return file_schemas(spark, f"{prefix.rstrip('/')}/*.parquet")


def read_prefix(spark: SparkSession, prefix: str) -> DataFrame:
    """The survey rows of every ``.parquet`` file directly below ``prefix``.

    Columns bind by name, whatever their order or case. One that a file lacks is NULL there, and others than the
    survey's are dropped. Raises FileNotFoundError when no file matches, and TypeError when one stores a survey
    column under another type. As everywhere in Spark, names that begin with ``_`` or ``.`` are hidden.
    """
    use_utc(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(prefix)
    if files.select("path").isEmpty():
        raise FileNotFoundError(f"no .parquet file below {prefix}")
    declared = {f.name.lower(): f.dataType for f in RAW_SCHEMA.fields}
    for field in (f for schema in _stored_schemas(spark, prefix) for f in schema.fields):
        if declared.get(field.name.lower(), field.dataType) != field.dataType:
            raise TypeError(f"a file below {prefix} stores {field.name} as {field.dataType.simpleString()}")
    return spark.read.option("pathGlobFilter", "*.parquet").schema(RAW_SCHEMA).parquet(prefix)


def load_prefix(spark: SparkSession, prefix: str, name: str, root: str) -> DataFrame:
    """Replace the contents of raw table ``name`` with all rows below ``prefix``; a failed load changes nothing."""
    return load_raw_table(read_prefix(spark, prefix), name, root)
