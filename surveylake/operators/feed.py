"""Batch views of the arriving feed: resent files and the combined survey relation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveylake.functions.timestamps import seconds_between, utc_date
from surveylake.schema import RAW_COLUMNS

RESENT_SUFFIX = "-resent.csv"


def combined_responses(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """The snapshot and every feed row stacked, survey columns matched by name, no dedup."""
    return snapshot.select(*RAW_COLUMNS).unionByName(feed.select(*RAW_COLUMNS))


def original_name(name: Column) -> Column:
    """The name of the file that a ``-resent.csv`` file repeats; NULL for other files."""
    return F.when(name.endswith(RESENT_SUFFIX), F.concat(F.left(name, F.length(name) - len(RESENT_SUFFIX)), F.lit(".csv")))


def file_signatures(feed: DataFrame) -> DataFrame:
    """Per file: its row count and an order-free sum over its rows. Signatures of parts of a file add up.

    Files with equal rows have equal signatures. Other files may, so equal ones remain to be compared.
    """
    return feed.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"),
                                         F.sum(F.xxhash64(*RAW_COLUMNS).cast("decimal(20,0)")).alias("signature"))


def feed_resent_files(feed: DataFrame) -> DataFrame:
    """Files delivered again under ``<name>-resent.csv``, and whether the second delivery
    holds the same multiset of survey rows as the first.

    Rows of both deliveries are counted per (pair, row) in one aggregation (NULL equal to
    NULL), so the comparison is exact and distributed; only files that form a pair take part.
    """
    name = F.col("file_name")
    files = feed.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"), F.min("arrived_at").alias("arrived_at"))
    resent = files.where(name.endswith(RESENT_SUFFIX)).select(
        F.col("file_name").alias("resent_name"), original_name(name).alias("original_name"),
        F.col("rows").alias("resent_rows"), F.col("arrived_at").alias("_resent_at"))
    original = files.select(F.col("file_name").alias("original_name"), F.col("rows").alias("original_rows"),
                            F.col("arrived_at").alias("_original_at"))
    pairs = resent.join(original, "original_name")

    # A file may be the resent one of one pair and the original of another.
    sides = pairs.select("resent_name", F.explode(F.array(
        F.struct(F.col("resent_name").alias("file_name"), F.lit(True).alias("_is_resent")),
        F.struct(F.col("original_name").alias("file_name"), F.lit(False).alias("_is_resent")))).alias("_side"))
    tagged = (feed.join(sides.select("resent_name", "_side.*"), "file_name")
              .select("resent_name", "_is_resent", *RAW_COLUMNS))
    per_row = tagged.groupBy("resent_name", *RAW_COLUMNS).agg(
        F.count_if(F.col("_is_resent")).alias("_nr"), F.count_if(~F.col("_is_resent")).alias("_no"))
    same = per_row.groupBy("resent_name").agg(F.bool_and(F.col("_nr") == F.col("_no")).alias("same_rows"))

    out = pairs.join(same, "resent_name", "left")
    return out.select(
        "original_name", "resent_name", "original_rows", "resent_rows",
        F.coalesce(F.col("same_rows"), F.lit(True)).alias("same_rows"),
        F.floor(seconds_between(F.col("_resent_at"), F.col("_original_at"))).alias("delay_seconds"),
    )


def late_feed_reconciliation(feed: DataFrame, loads: DataFrame) -> DataFrame:
    """Per day partition: feed rows and files that arrived after its last successful load.

    A partition that was never loaded, or only by loads that failed, misses all its feed rows. The
    loads are reduced to one row per day before the join.
    """
    last = loads.groupBy(F.col("event_date").alias("_day")).agg(F.max("loaded_at").alias("last_loaded_at"))
    rows = feed.select(utc_date(F.col("Timestamp")).alias("event_date"), "arrived_at", "file_name")
    joined = rows.join(last, F.col("event_date").eqNullSafe(F.col("_day")), "left")
    late = joined.where(F.col("last_loaded_at").isNull() | (F.col("arrived_at") > F.col("last_loaded_at")))
    return late.groupBy("event_date", "last_loaded_at").agg(
        F.count(F.lit(1)).alias("late_rows"), F.count_distinct("file_name").alias("late_files"))


def dashboard_delay(feed: DataFrame, loads: DataFrame) -> DataFrame:
    """Per arrival day: how long its rows waited until a load of their day partition made them visible.

    A row becomes visible with the first load of its partition (NULL partition included) that is not before its
    arrival. ``p50`` and ``p90`` are the smallest delays within which that share of the visible rows appeared.
    Rows that arrived together for one partition are counted before anything is put in order.
    """
    arrived = feed.groupBy(utc_date(F.col("Timestamp")).alias("event_date"), F.col("arrived_at").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    done = loads.where(F.col("loaded_at").isNotNull()).select("event_date", F.col("loaded_at").alias("at")).distinct()
    both = arrived.withColumn("load", F.lit(None).cast("timestamp")).unionByName(done.withColumns({"n": F.lit(0), "load": F.col("at")}))
    # From the latest time back, the smallest load so far is the next one. Equal times count as seen.
    visible = F.min("load").over(Window.partitionBy("event_date").orderBy(F.desc("at")))
    waits = (both.withColumn("delay", seconds_between(visible, F.col("at"))).where("n > 0")
             .groupBy(utc_date(F.col("at")).alias("arrival_date"), "delay").agg(F.sum("n").alias("n")))
    day = Window.partitionBy("arrival_date")
    seen = F.when(F.col("delay").isNotNull(), F.col("n"))
    waits = waits.withColumns({"seen": F.coalesce(F.sum(seen).over(day), F.lit(0)), "up_to": F.sum(seen).over(day.orderBy("delay"))})
    return waits.groupBy("arrival_date").agg(
        F.sum("n").alias("feed_rows"), F.max("seen").alias("visible_rows"),
        *(F.min(F.when(F.col("up_to") * 100 >= F.col("seen") * q, F.col("delay"))).alias(f"p{q}") for q in (50, 90)),
        F.max("delay").alias("longest"))


def feed_without_resent(feed: DataFrame) -> DataFrame:
    """The feed without the rows of resent files that repeat their original exactly.

    A resent file whose rows differ from the original's is kept: it may carry corrections.
    Rows are dropped by file with an anti join against the (small) list of redundant resent
    files, so no row is compared twice.
    """
    redundant = (feed_resent_files(feed).where(F.col("same_rows"))
                 .select(F.col("resent_name").alias("file_name")))
    return feed.join(redundant, "file_name", "left_anti")
