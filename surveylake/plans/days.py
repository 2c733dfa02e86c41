"""Single days of the published raw table: find their stored files, and replace some days but not the others.

A new version of the table holds the replaced days anew. Its other partitions point to the files that are
there already. The view moves last, so a run that stops before leaves the previous version as it was.

What a version holds may be noted in lists beside it: the feed ``files`` added, the ``loads`` of single days, and
the files ``recalled``. They belong to the version, so rows and lists are published together.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.plans.snapshot import new_run_id
from surveylake.plans.tables import ensure_raw_table, gather_days, materialize_table, publish_parts, published_parts, quote
from surveylake.schema import EVENT_DATE, RAW_COLUMNS
from surveylake.session import session_settings

LISTS = ("files", "loads", "recalled")


def file_path() -> Column:
    """The path of the file that a row is stored in."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def in_days(days: list[dt.date | None]) -> Column:
    """Whether a row belongs to one of ``days``; None is the day of rows without a Timestamp."""
    known = F.coalesce(F.col(EVENT_DATE).isin([d for d in days if d is not None]), F.lit(False))
    return known | F.col(EVENT_DATE).isNull() if None in days else known


def add_days(spark: SparkSession, table: str, folders: dict[dt.date | None, str]) -> None:
    """Let day partitions of ``table`` point to folders that exist already."""
    days = [f"PARTITION ({EVENT_DATE} = {'NULL' if day is None else repr(str(day))}) LOCATION '{folder}'"
            for day, folder in folders.items()]
    if days:
        spark.sql(f"ALTER TABLE {quote(table)} ADD {' '.join(days)}")


def listed(spark: SparkSession, parts: list[str], kind: str) -> DataFrame | None:
    """The list of one kind for all ``parts`` of a raw table; None if there is none."""
    found = [spark.table(quote(f"{p}_{kind}")) for p in parts if spark.catalog.tableExists(f"{p}_{kind}")]
    return reduce(DataFrame.unionByName, found) if found else None


def hand_on_lists(spark: SparkSession, parts: list[str], version: str, folder: str,
                  new: dict[str, DataFrame] | None = None) -> None:
    """Store the lists of ``parts``, with the ``new`` entries, for the version that takes their place."""
    for kind in LISTS:
        found = [x for x in (listed(spark, parts, kind), (new or {}).get(kind)) if x is not None]
        if found:
            materialize_table(reduce(DataFrame.unionByName, found), f"{version}_{kind}", f"{folder}-{kind}")


def replace_days(rows: DataFrame, days: list[dt.date | None], name: str, root: str,
                 new: dict[str, DataFrame] | None = None, run_id: str | None = None, gathered: bool = False) -> DataFrame:
    """Publish raw table ``name`` with ``rows`` as all that ``days`` hold, and the other days as they are.

    ``rows`` have the columns of the raw table and belong to ``days``. ``new`` has entries for the version's lists.
    ``gathered`` rows lie together by day already and are written as they come.
    A day that lies in several folders keeps them all: its second folder goes to a second table, and so on.
    """
    spark = rows.sparkSession
    parts = published_parts(spark, name)
    folders: dict[dt.date | None, list[str]] = {}
    for part in parts:
        stored = spark.table(quote(part)).groupBy(EVENT_DATE).agg(F.min(F.regexp_extract(file_path(), "^(.*)/", 1)).alias("folder"))
        for day in stored.collect():
            if day[EVENT_DATE] not in days:
                folders.setdefault(day[EVENT_DATE], []).append(day.folder)
    run_id = run_id or new_run_id()
    folder = f"{root.rstrip('/')}/days-{run_id}"
    versions = [f"{name}__{run_id}" + (f"_{i}" if i else "") for i in range(max(map(len, folders.values()), default=1))]
    for i, version in enumerate(versions):
        ensure_raw_table(spark, version, f"{folder}-{i}")
        if i == 0:
            with session_settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
                (rows.select(*RAW_COLUMNS, EVENT_DATE) if gathered else gather_days(rows)).write.insertInto(quote(version))
        add_days(spark, version, {day: found[i] for day, found in folders.items() if i < len(found)})
    hand_on_lists(spark, parts, versions[0], folder, new)
    return publish_parts(spark, name, versions)
