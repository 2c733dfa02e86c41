"""Streaming jobs over the feed: files of survey rows that land in an inbox over time.

The inbox is read with Spark's file source under the fixed feed schema, oldest files first,
so files are processed in arrival order. Progress (which files were read) and aggregation
state live in a checkpoint folder; a stopped job restarted on the same checkpoint resumes
after the last committed batch, and no file is counted twice.

Aggregating jobs keep their state in complete mode with no watermark: a late row (days after
its event time) still updates its day, so the drained result equals the batch result. Their
state is one row per group (day x country, hour x file, file), which grows with the number
of groups, not with the rows. After each batch the complete result is written to a new
``epoch=<batch>`` folder of the output; readers take the newest complete folder, so a batch
that fails half-way never hides the previous result.

The ingest job appends rows to a day-partitioned Parquet folder through the file sink, whose
commit log makes each batch's files visible exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.functions.answers import gap_counts
from surveylake.functions.timestamps import parse_load_timestamp, seconds_between, utc_date
from surveylake.operators.feed import feed_resent_files, file_signatures, original_name
from surveylake.schema import EVENT_DATE, FEED_SCHEMA, RAW_COLUMNS
from surveylake.session import session_settings, use_utc


def read_feed_stream(spark: SparkSession, inbox: str, max_files_per_trigger: int | None = None,
                     file_format: str = "parquet") -> DataFrame:
    """The inbox as a stream of feed rows (file_name, arrived_at and the 17 survey columns).

    Parquet inbox files carry file_name and arrived_at themselves. For CSV uploads
    (``file_format="csv"``) they are taken from each file's path and modification time, and the
    Timestamp follows the rule of the load (other text becomes NULL and the row is kept).
    """
    use_utc(spark)
    reader = spark.readStream.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_format == "csv":
        texts = ", ".join(f"`{c}` string" for c in RAW_COLUMNS)
        rows = reader.schema(texts).option("header", "true").option("escape", '"') \
            .option("multiLine", "true").option("enforceSchema", "true").csv(inbox)
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        return rows.select(path.alias("file_name"), F.col("_metadata.file_modification_time").alias("arrived_at"),
                           parse_load_timestamp(F.col("Timestamp")).alias("Timestamp"), *RAW_COLUMNS[1:])
    # Columns the inbox layout adds (such as a day folder's partition value) are dropped.
    return reader.schema(FEED_SCHEMA).format(file_format).load(inbox).select(*FEED_SCHEMA.fieldNames())


# --- aggregations (each works on a streaming or a batch DataFrame) -------------------------

def indicators_by_day(feed: DataFrame) -> DataFrame:
    """Treatment-gap counts per (UTC event date, country); rows without a Timestamp left out."""
    dated = feed.where(F.col("Timestamp").isNotNull())
    return dated.groupBy(utc_date(F.col("Timestamp")).alias("event_date"),
                         F.col("Country").alias("country")).agg(*gap_counts())


def late_arrivals(feed: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per UTC arrival date: rows, rows more than ``late_after_hours`` after their event time,
    and rows without an event time."""
    delay = seconds_between(F.col("arrived_at"), F.col("Timestamp"))
    late = F.col("Timestamp").isNotNull() & (delay > late_after_hours * 3600)
    return feed.groupBy(F.to_date("arrived_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("Timestamp").isNull()).alias("missing_time"))


def arrivals_by_hour_and_file(feed: DataFrame) -> DataFrame:
    """Rows per (arrival hour, file): the state behind the hourly throughput."""
    return feed.groupBy(F.date_trunc("hour", "arrived_at").alias("arrival_hour"), "file_name").agg(
        F.count(F.lit(1)).alias("rows"))


def arrival_volume(per_file: DataFrame) -> DataFrame:
    """Files and rows arriving per UTC hour, from the per (hour, file) counts."""
    return per_file.groupBy("arrival_hour").agg(F.count(F.lit(1)).alias("files"),
                                                F.sum("rows").cast("bigint").alias("rows"))


def file_stats(feed: DataFrame) -> DataFrame:
    """Per file: arrival time, rows, event-time range and rows without an event time."""
    return feed.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("rows"),
        F.min("Timestamp").alias("first_event"),
        F.max("Timestamp").alias("last_event"),
        F.count_if(F.col("Timestamp").isNull()).alias("null_timestamps"))


def raw_rows(feed: DataFrame) -> DataFrame:
    """Feed rows as raw-table rows: the 17 survey columns and their UTC event date."""
    return feed.select(*RAW_COLUMNS, utc_date(F.col("Timestamp")).alias(EVENT_DATE))


# --- running the streams -------------------------------------------------------------------

def _publish_each_batch(output: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/epoch={batch_id}")
    return write


def latest_result(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete result a publishing stream wrote to ``output``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(output)
    fs = path.getFileSystem(conf)
    epochs = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("epoch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            epochs.append(int(name.split("=", 1)[1]))
    if not epochs:
        raise FileNotFoundError(f"no complete result in {output}")
    return spark.read.parquet(f"{output}/epoch={max(epochs)}")


def _state_partitions(spark: SparkSession, state_partitions: int | None) -> dict[str, str]:
    # The number of state-store partitions is fixed when a query first starts. The state here
    # is one row per group, so the cluster's core count is plenty; a session default sized for
    # row shuffles would add a state file per partition per micro-batch for nothing.
    return {"spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism)}


def run_complete(aggregate: DataFrame, output: str, checkpoint: str, until_drained: bool = True,
                 state_partitions: int | None = None):
    """Run a streaming aggregation in complete mode, publishing the result after each batch.

    With ``until_drained`` the query processes everything available and stops (a scheduled
    run); otherwise it keeps running and the handle is returned.
    """
    spark = aggregate.sparkSession
    writer = (aggregate.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_publish_each_batch(output)))
    if until_drained:
        writer = writer.trigger(availableNow=True)
    with session_settings(spark, _state_partitions(spark, state_partitions)):
        query = writer.start()
        if until_drained:
            query.awaitTermination()
    return query


def run_ingest(feed: DataFrame, table_path: str, checkpoint: str, until_drained: bool = True):
    """Append feed rows to the day-partitioned raw folder ``table_path``, exactly once."""
    writer = (raw_rows(feed).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .partitionBy(EVENT_DATE))
    if until_drained:
        writer = writer.trigger(availableNow=True)
    query = writer.start(table_path)
    if until_drained:
        query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The raw rows the ingest committed (the file sink's log hides files of failed batches)."""
    return spark.read.parquet(table_path).select(*RAW_COLUMNS, EVENT_DATE)


def run_guard(feed: DataFrame, root: str, until_drained: bool = True):
    """Keep arriving feed rows below ``root``, with a small signature of each batch's part of each file.

    Each batch has folders of its own, which a repeated batch writes anew, so no row is lost or doubled.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = f"{root}/rows/batch={batch_id}"
        batch.write.mode("overwrite").parquet(rows)
        stored = batch.sparkSession.read.schema(FEED_SCHEMA).parquet(rows)
        file_signatures(stored).write.mode("overwrite").parquet(f"{root}/signatures/batch={batch_id}")

    writer = feed.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(write)
    if until_drained:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_drained:
        query.awaitTermination()
    return query


def read_guarded(spark: SparkSession, root: str) -> DataFrame:
    """The rows kept so far, without those of resent files that repeat their original exactly.

    Signatures tell which resent files may be repeats, whenever their originals came. Only the rows of
    those pairs are then compared.
    """
    rows = spark.read.schema(FEED_SCHEMA).parquet(f"{root}/rows").select(*FEED_SCHEMA.fieldNames())
    files = spark.read.parquet(f"{root}/signatures").groupBy("file_name").agg(
        F.sum("rows").alias("rows"), F.sum("signature").alias("signature"))
    resent = files.select(F.col("file_name").alias("resent_name"), original_name(F.col("file_name")).alias("file_name"),
                          "rows", "signature")
    alike = resent.join(files, ["file_name", "rows", "signature"]).select(F.explode(F.array("file_name", "resent_name")).alias("file_name"))
    repeats = feed_resent_files(rows.join(alike, "file_name", "left_semi")).where("same_rows")
    return rows.join(repeats.select(F.col("resent_name").alias("file_name")), "file_name", "left_anti")


def live_resent_guard(spark: SparkSession, inbox: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the inbox and return the feed without exact repeats of files delivered twice."""
    run_guard(read_feed_stream(spark, inbox, max_files_per_trigger), root)
    return read_guarded(spark, root)


def live_indicators(spark: SparkSession, inbox: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the inbox into the per-day treatment-gap counts and return the published result."""
    stream = read_feed_stream(spark, inbox, max_files_per_trigger)
    run_complete(indicators_by_day(stream), f"{root}/result", f"{root}/checkpoint")
    return latest_result(spark, f"{root}/result")


def live_late_arrivals(spark: SparkSession, inbox: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the inbox into the per-arrival-day lateness counts and return them."""
    stream = read_feed_stream(spark, inbox, max_files_per_trigger)
    run_complete(late_arrivals(stream), f"{root}/result", f"{root}/checkpoint")
    return latest_result(spark, f"{root}/result")


def live_arrival_volume(spark: SparkSession, inbox: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the inbox into hourly file and row arrivals and return them."""
    stream = read_feed_stream(spark, inbox, max_files_per_trigger)
    run_complete(arrivals_by_hour_and_file(stream), f"{root}/result", f"{root}/checkpoint")
    return arrival_volume(latest_result(spark, f"{root}/result"))


def live_file_stats(spark: SparkSession, inbox: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the inbox into per-file size and event-time range and return them."""
    stream = read_feed_stream(spark, inbox, max_files_per_trigger)
    run_complete(file_stats(stream), f"{root}/result", f"{root}/checkpoint")
    return latest_result(spark, f"{root}/result")


def feed_stream_ingest(spark: SparkSession, inbox: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the inbox into the day-partitioned raw folder and return its rows."""
    stream = read_feed_stream(spark, inbox, max_files_per_trigger)
    run_ingest(stream, f"{root}/raw", f"{root}/checkpoint")
    return read_ingested(spark, f"{root}/raw")
