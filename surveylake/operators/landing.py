"""Reports over the landing files, computed before (or instead of) a load.

All reports work on parsed files (one row per CSV text with its records) or on the records
themselves; per-file figures come from array sizes, so no shuffle is needed to count a
file's records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.functions.timestamps import is_us_form, parse_load_timestamp, repair_timestamp
from surveylake.schema import RAW_COLUMNS
from surveylake.sources.landing import header_fields

MISSING_TEXTS = ("NA", "N/A", "NaN", "null", "NULL")
BOOLEAN_TEXTS = ("True", "False", "true", "false", "TRUE", "FALSE")
INTEGER_SHAPE = r"^[+-]?[0-9]+\z"
DECIMAL_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _raw_names() -> Column:
    return F.array(*[F.lit(c) for c in RAW_COLUMNS])


def landing_verification(files: DataFrame) -> DataFrame:
    """Per CSV file: data records after the header (blank lines not counted) and the number
    of fields in its own header line."""
    return files.select(
        "file_name",
        F.greatest(F.size("records") - 1, F.lit(0)).cast("bigint").alias("n_rows"),
        F.size(header_fields(files)).cast("bigint").alias("n_columns"),
    )


def header_drift_report(files: DataFrame) -> DataFrame:
    """Per CSV file: header width, survey columns it lacks (raw order), names that are not
    survey columns (header order), and whether it is exactly the survey header."""
    header = header_fields(files)
    raw = _raw_names()
    return files.select(
        "file_name",
        F.size(header).cast("bigint").alias("n_columns"),
        F.filter(raw, lambda c: ~F.array_contains(header, c)).alias("missing_columns"),
        F.filter(header, lambda h: ~F.array_contains(raw, h)).alias("extra_columns"),
        (header == raw).alias("same_order"),
    )


def timestamp_format_audit(records: DataFrame) -> DataFrame:
    """Per CSV file: how the Timestamp field is written and how many the load turns to NULL.

    ``ts_empty`` + ``ts_parsed`` + ``ts_us_form`` + ``ts_other`` = ``records``; a header-only
    file gives zeros. One aggregation over the records, grouped by file.
    """
    text = F.get(F.col("fields"), 0)
    data = F.coalesce(F.col("record_number") > 0, F.lit(False))
    empty = text.isNull()
    parsed = parse_load_timestamp(text).isNotNull()
    us = is_us_form(text)
    return records.groupBy("source_path", "file_name").agg(
        F.count_if(data).alias("records"),
        F.count_if(data & empty).alias("ts_empty"),
        F.count_if(data & ~empty & parsed).alias("ts_parsed"),
        F.count_if(data & ~empty & ~parsed & us).alias("ts_us_form"),
        F.count_if(data & ~empty & ~parsed & ~us).alias("ts_other"),
    ).drop("source_path")


def timestamp_repair(records: DataFrame) -> DataFrame:
    """Each distinct non-empty Timestamp text with the load's value, the repaired value (the
    month/day/year form also accepted) and its number of records."""
    text = F.get(F.col("fields"), 0)
    texts = (records.where(F.col("record_number") > 0).select(text.alias("ts_text"))
             .where(F.col("ts_text").isNotNull())
             .groupBy("ts_text").agg(F.count(F.lit(1)).alias("n_records")))
    return texts.select("ts_text", parse_load_timestamp(F.col("ts_text")).alias("reference_value"),
                        repair_timestamp(F.col("ts_text")).alias("repaired_value"), "n_records")


def rejection_reason() -> Column:
    """Why a data record is rejected by the strict load, or NULL when it is clean.

    First match wins: ``header`` (the file's header is not the survey header),
    ``field_count`` (not exactly 17 fields), ``timestamp`` (non-empty text the load cannot read).
    """
    fields = F.col("fields")
    ts = F.get(fields, 0)
    return (F.when(~F.col("header_ok"), F.lit("header"))
            .when(F.size(fields) != len(RAW_COLUMNS), F.lit("field_count"))
            .when(ts.isNotNull() & parse_load_timestamp(ts).isNull(), F.lit("timestamp")))


def strict_split(records: DataFrame) -> DataFrame:
    """Data records with ``reason`` (NULL for clean records) for the strict load."""
    return records.where(F.col("record_number") > 0).withColumn("reason", rejection_reason())


def csv_scan_inferred(records: DataFrame) -> DataFrame:
    """Per CSV file and header field: the type a schema inference gives the column.

    Missing values (empty, ``NA``, ``N/A``, ``NaN``, ``null``, ``NULL``) are skipped. A column
    is ``bigint`` when every other value is a 64-bit integer, else ``double`` when every value
    is a decimal number, else ``boolean`` when every value is a boolean word, else ``string``.
    A column with only missing values is ``double``; a file without data records has only
    ``string`` columns. Records bind by position; fields past the header are ignored.

    One hash aggregation per (file, position) over header and data fields together; the
    header name is kept as a one-element list, which keeps the aggregation hash-based.
    """
    cells = records.where(F.col("record_number").isNotNull()).select(
        "source_path", "file_name", "file_records", "header_width", "record_number",
        F.posexplode("fields").alias("pos", "v"))
    cells = cells.where(F.col("pos") < F.col("header_width"))
    v = F.col("v")
    is_data = F.col("record_number") > 0
    present = is_data & v.isNotNull() & ~v.isin(list(MISSING_TEXTS))
    is_int = v.rlike(INTEGER_SHAPE) & F.expr("try_cast(v as bigint)").isNotNull()
    is_dec = v.rlike(DECIMAL_SHAPE)
    is_bool = v.isin(list(BOOLEAN_TEXTS))
    agg = cells.groupBy("source_path", "file_name", "pos").agg(
        F.collect_list(F.when(~is_data, F.coalesce(v, F.lit("")))).alias("_header"),
        F.max("file_records").alias("_file_records"),
        F.count_if(present).alias("_present"),
        F.count_if(present & ~is_int).alias("_not_int"),
        F.count_if(present & ~is_dec).alias("_not_dec"),
        F.count_if(present & ~is_bool).alias("_not_bool"),
    )
    kind = (F.when(F.col("_file_records") <= 1, F.lit("string"))
            .when(F.col("_present") == 0, F.lit("double"))
            .when(F.col("_not_int") == 0, F.lit("bigint"))
            .when(F.col("_not_dec") == 0, F.lit("double"))
            .when(F.col("_not_bool") == 0, F.lit("boolean"))
            .otherwise(F.lit("string")))
    return agg.select("file_name", (F.col("pos") + 1).cast("bigint").alias("ordinal"),
                      F.get(F.col("_header"), 0).alias("column_name"), kind.alias("inferred_type"))
