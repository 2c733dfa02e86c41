"""Correct the published raw table day by day: bring in late answers, take back wrong ones.

Both jobs rewrite only the days concerned and note what they did beside the rows, so a second run does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.functions.packing import PACKED, pack_texts, unpack_texts
from surveylake.functions.timestamps import utc_date
from surveylake.operators.feed import late_feed_reconciliation
from surveylake.plans.days import in_days, listed, replace_days
from surveylake.plans.increments import follow_raw_table
from surveylake.plans.snapshot import new_run_id
from surveylake.plans.tables import partition_day_counts, published_parts, quote, with_event_date
from surveylake.schema import EVENT_DATE, RAW_COLUMNS
from surveylake.session import use_utc


def _parts(df: DataFrame, name: str) -> list[str]:
    use_utc(df.sparkSession)
    parts = published_parts(df.sparkSession, name)
    if not parts:
        raise ValueError(f"{name} is not published; load it first")
    return parts


def reload_late_days(feed: DataFrame, loads: DataFrame, name: str, root: str) -> DataFrame:
    """Replace each day of raw table ``name`` that misses late answers by all rows that ``feed`` has for it.

    ``loads`` tells when days were loaded (event_date, loaded_at). A reload counts as a load at the time
    of the newest arrival that it read. The table must hold feed rows only, and not be filled by file: other rows of a
    reloaded day would be lost. Returns per day of the feed: event_date, rows_before, rows_after and reloaded.
    """
    spark = feed.sparkSession
    parts = _parts(feed, name)
    if listed(spark, parts, "files") is not None:
        raise ValueError(f"{name} is filled file by file; add its missing files instead")
    reloads = listed(spark, parts, "loads")
    known = loads.select(EVENT_DATE, "loaded_at")
    late = late_feed_reconciliation(feed, known if reloads is None else known.unionByName(reloads))
    days = [r[EVENT_DATE] for r in late.select(EVENT_DATE).collect()]

    before = partition_day_counts(spark.table(quote(name)))
    arrived = feed.groupBy(utc_date(F.col("Timestamp")).alias(EVENT_DATE)).agg(F.max("arrived_at").alias("loaded_at"))
    if days:
        replace_days(with_event_date(feed).where(in_days(days)), days, name, root, {"loads": arrived.where(in_days(days))})
    after = partition_day_counts(spark.table(quote(name)))

    none = F.lit(0).cast("bigint")
    sides = (before.select(EVENT_DATE, F.col("row_count").alias("was"), none.alias("is"), F.lit(False).alias("fed"))
             .union(after.select(EVENT_DATE, none, "row_count", F.lit(False)))
             .union(arrived.select(EVENT_DATE, none, none, F.lit(True))))
    return (sides.groupBy(EVENT_DATE).agg(F.sum("was").alias("rows_before"), F.sum("is").alias("rows_after"), F.bool_or("fed").alias("fed"))
            .where("fed").select(EVENT_DATE, "rows_before", "rows_after", in_days(days).alias("reloaded")))


FILE_ROWS = 500_000


def _without(stored: DataFrame, wrong: DataFrame) -> DataFrame:
    """``stored`` less one equal row for each row of ``wrong``, gathered by day in a single shuffle.

    Equal rows meet in one of a day's slots, whose number follows the largest day, and a slot is written by one task.
    """
    largest = partition_day_counts(stored).agg(F.max("row_count")).first()[0] or 0
    key = [EVENT_DATE, "slot", "Timestamp", *PACKED]
    slot = F.pmod(F.xxhash64("Timestamp", *PACKED), F.lit(largest // FILE_ROWS + 1)).alias("slot")
    sides = [pack_texts(df.select(*RAW_COLUMNS, EVENT_DATE)).select("*", slot, F.lit(n).alias("n")) for df, n in ((stored, 1), (wrong, -1))]
    left = sides[0].unionByName(sides[1]).repartition(EVENT_DATE, "slot").groupBy(*key).agg(F.sum("n").alias("n")).where("n > 0")
    copies = left.select(EVENT_DATE, "Timestamp", *PACKED, F.explode(F.sequence(F.lit(1), F.col("n"))))
    return unpack_texts(copies.sortWithinPartitions(EVENT_DATE).drop("col"))


def recall_files(wrong: DataFrame, names: dict[str, str], root: str) -> DataFrame:
    """Take the rows of wrong feed files out of the published tables; returns the raw table.

    ``wrong`` has ``file_name`` and the survey columns. Each of its rows removes one equal row (NULL equal to
    NULL) of its day, so equal answers from elsewhere stay in their number. The raw table must hold the files'
    rows, since it doesn't tell whose they are. ``names`` maps ``raw``, ``staging`` and ``fact`` to catalog names.
    """
    spark = wrong.sparkSession
    root, run_id = root.rstrip("/"), new_run_id()
    recalled = listed(spark, _parts(wrong, names["raw"]), "recalled")
    if recalled is not None:
        wrong = wrong.join(recalled, "file_name", "left_anti")
    rows = with_event_date(wrong)
    days = [r[EVENT_DATE] for r in rows.select(EVENT_DATE).distinct().collect()]
    if days:
        stored = spark.table(quote(names["raw"])).where(in_days(days))
        replace_days(_without(stored, rows), days, names["raw"], f"{root}/raw", {"recalled": wrong.select("file_name").distinct()},
                     run_id, gathered=True)
    follow_raw_table(spark, names, root, run_id)
    return spark.table(quote(names["raw"]))
