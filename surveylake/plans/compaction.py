"""Merge the many small files that frequent appends leave in the day-partitioned raw table.

A run publishes a new version of the table. Days with files to merge are written anew; the partitions of
all other days point to the files that are there already. The view moves last, so a run that stops before leaves
the previous version as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylake.functions.packing import pack_texts, unpack_texts
from surveylake.plans.days import add_days, file_path, hand_on_lists, in_days
from surveylake.plans.snapshot import new_run_id
from surveylake.plans.tables import ensure_raw_table, publish_parts, published_parts, quote
from surveylake.schema import EVENT_DATE, RAW_COLUMNS
from surveylake.session import session_settings, use_utc

TARGET_BYTES = 128 << 20


def _with_files(spark: SparkSession, parts: list[str]) -> DataFrame:
    return reduce(DataFrame.unionByName, [spark.table(quote(p)).select(
        *RAW_COLUMNS, EVENT_DATE, file_path().alias("file"), F.col("_metadata.file_size").alias("bytes")) for p in parts])


def publish_ingested(spark: SparkSession, table_path: str, name: str) -> DataFrame:
    """Publish the day folders that the feed stream filled below ``table_path`` as raw table ``name``.

    Raises ValueError if the folders also hold rows of batches that never completed.
    """
    part = f"{name}__{new_run_id()}"
    rows = spark.read.parquet(table_path)
    days = rows.groupBy(EVENT_DATE).agg(F.min(F.regexp_extract(file_path(), "^(.*)/", 1)).alias("folder"),
                                        F.count(F.lit(1)).alias("rows")).collect()
    ensure_raw_table(spark, part, f"{table_path.rstrip('/')}-{part}")
    add_days(spark, part, {d[EVENT_DATE]: d.folder for d in days})
    if spark.table(quote(part)).count() != sum(d.rows for d in days):
        raise ValueError(f"{table_path} holds files of batches that never completed")
    return publish_parts(spark, name, [part])


def merge_small_files(spark: SparkSession, name: str, root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the files of each day of raw table ``name`` into files of about ``target_bytes``.

    Returns per day: event_date, row_count, files_before and files_after. Only one row per day passes through the
    driver. A run that finds nothing to merge writes nothing.
    """
    use_utc(spark)
    parts = published_parts(spark, name)
    rows = _with_files(spark, parts)
    files = rows.groupBy(EVENT_DATE, "file", "bytes").agg(F.count(F.lit(1)).alias("rows"))
    day = Window.partitionBy(EVENT_DATE)
    wanted = F.ceil(F.sum("bytes").over(day) / target_bytes)
    before = F.sum("bytes").over(day.orderBy("file")) - F.col("bytes")
    files = files.select("*", wanted.alias("wanted"), F.floor(before * wanted / F.sum("bytes").over(day)).alias("bin"))
    # Files that one earlier merge wrote stay, even if they came out smaller than expected.
    merge = F.regexp_extract("file", r"/merged-[^/]+/.*part-\d+-([0-9a-f-]{36})", 1)
    days = files.groupBy(EVENT_DATE).agg(
        F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("files_before"), F.max("wanted").alias("wanted"),
        F.min(F.regexp_extract("file", "^(.*)/", 1)).alias("folder"),
        F.count_distinct(F.regexp_extract("file", "^(.*)/", 1)).alias("folders"),
        ((F.count_distinct(merge) == 1) & (F.min(merge) != "")).alias("merged")).collect()
    small = [d[EVENT_DATE] for d in days if d.folders > 1 or (d.files_before > d.wanted and not d.merged)]
    after = {d[EVENT_DATE]: d.files_before for d in days}
    if small:
        run_id = new_run_id()
        version = f"{name}__{run_id}"
        ensure_raw_table(spark, version, f"{root.rstrip('/')}/merged-{run_id}")
        chosen = rows.where(in_days(small)).join(files.where(in_days(small)).select("file", "bin"), "file")
        with session_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
            packed = pack_texts(chosen.select(*RAW_COLUMNS, EVENT_DATE, "bin")).repartition(EVENT_DATE, "bin")
            unpack_texts(packed).select(*RAW_COLUMNS, EVENT_DATE).write.insertInto(quote(version))
        add_days(spark, version, {d[EVENT_DATE]: d.folder for d in days if d[EVENT_DATE] not in small})
        stored = _with_files(spark, [version]).groupBy(EVENT_DATE).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("file").alias("files")).collect()
        if {(d[EVENT_DATE], d.rows) for d in stored} != {(d[EVENT_DATE], d.row_count) for d in days}:
            raise RuntimeError(f"{version} differs from the published rows")
        after = {d[EVENT_DATE]: d.files for d in stored}
        hand_on_lists(spark, parts, version, f"{root.rstrip('/')}/merged-{run_id}")
        publish_parts(spark, name, [version])
    return spark.createDataFrame([(d[EVENT_DATE], d.row_count, d.files_before, after[d[EVENT_DATE]]) for d in days],
                                 f"{EVENT_DATE} date, row_count bigint, files_before bigint, files_after bigint")
