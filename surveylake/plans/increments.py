"""Bring arrived feed files into the published tables between full refreshes.

Added rows are a part of their own beside the rows that are already there: nothing is loaded anew. With each
part goes the list of files that it holds. The raw view names its parts, so rows and list appear together
when the view moves, and a run that stops earlier has added nothing. The next run then adds the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveylake.operators.feed import feed_without_resent
from surveylake.operators.models import fact, staging
from surveylake.plans.days import listed
from surveylake.plans.models import publish_staging
from surveylake.plans.snapshot import new_run_id
from surveylake.plans.tables import ensure_raw_table, materialize_table, publish_parts, published_parts, quote, truncate_load
from surveylake.session import use_utc


def add_feed_files(feed: DataFrame, raw_name: str, root: str, run_id: str | None = None) -> bool:
    """Add the files of ``feed`` that the raw table lacks, each whole; returns whether there were any.

    ``feed`` holds all files of the inbox, also those added before, so that a file delivered twice is
    recognised: a resent file that repeats its original exactly is left out. So are files that were recalled.
    """
    spark = feed.sparkSession
    use_utc(spark)
    parts = published_parts(spark, raw_name)
    if not parts:
        raise ValueError(f"{raw_name} is not published; load it first")
    new = feed_without_resent(feed).select("file_name").distinct()
    for kind in ("files", "recalled"):
        known = listed(spark, parts, kind)
        if known is not None:
            new = new.join(known, "file_name", "left_anti")
    run_id = run_id or new_run_id()
    part, folder = f"{raw_name}__{run_id}", f"{root.rstrip('/')}/{run_id}"
    files = materialize_table(new, f"{part}_files", f"{folder}-files")
    if files.isEmpty():
        return False
    ensure_raw_table(spark, part, folder)
    truncate_load(feed.join(files, "file_name", "left_semi"), part)
    publish_parts(spark, raw_name, [*parts, part])
    return True


def follow_raw_table(spark: SparkSession, names: dict[str, str], root: str, run_id: str) -> DataFrame:
    """Bring the staging view and the stored fact table to the state of the raw table; returns the fact table.

    The fact table is stored anew for each state of the raw table, and its view moves when it is complete.
    """
    stage = publish_staging(spark, names["raw"], names["staging"])
    newest = published_parts(spark, names["raw"])[-1].rsplit("__", 1)[-1]
    stored = f"{names['fact']}__{newest}"
    if published_parts(spark, names["fact"]) != [stored]:
        materialize_table(fact(staging(stage)), stored, f"{root}/fact/{run_id}")
        publish_parts(spark, names["fact"], [stored])
    return spark.table(quote(names["fact"]))


def incremental_refresh(feed: DataFrame, names: dict[str, str], root: str, run_id: str | None = None) -> DataFrame:
    """Add new feed files to the raw table and bring the models up to date; returns the fact table.

    ``names`` maps ``raw``, ``staging`` and ``fact`` to catalog names. A run without new files stores
    nothing, unless an earlier one stopped before the fact table was complete.
    """
    root, run_id = root.rstrip("/"), run_id or new_run_id()
    add_feed_files(feed, names["raw"], f"{root}/raw", run_id)
    return follow_raw_table(feed.sparkSession, names, root, run_id)
