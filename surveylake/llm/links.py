"""Links between rows: results kept for later steps, buckets read whole, and groups of connected rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.session import fresh_path, session_settings


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back, so that later steps do not repeat its work.

    Nothing reads the shuffle files of a finished step again, so Spark drops them at once.
    """
    path = fresh_path(frame.sparkSession, name)
    with session_settings(frame.sparkSession, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """``key`` and ``group`` (the smallest key it is connected with) for every end of a link (a, b).

    Every round, each key takes the smallest group among its neighbours and then that group's own
    group, so the number of rounds grows with the logarithm of the longest chain.
    """
    edges = links.select(F.col("a").alias("key"), F.col("b").alias("other")).union(links.select("b", "a"))
    groups = stored(edges.groupBy("key").agg(F.least("key", F.min("other")).alias("group")), "groups")
    while True:
        near = edges.join(groups.toDF("other", "theirs"), "other").groupBy("key").agg(F.min("theirs").alias("theirs"))
        moved = groups.join(near, "key").select("key", "group", F.least("group", "theirs").alias("next"))
        jumped = moved.join(groups.toDF("next", "further"), "next").select(
            "key", "group", F.least("next", "further").alias("next"))
        moved = stored(jumped, "groups")
        groups = moved.select("key", F.col("next").alias("group"))
        if not moved.filter(F.col("group") != F.col("next")).limit(1).count():
            return groups


def whole_buckets(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Sorted rows in pieces that never cut through the rows with one value of ``column``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        if held and batch[column][-1] != held[-1][column][-1]:
            values = batch[column].to_numpy()
            cut = int(np.append(0, np.flatnonzero(values[1:] != values[:-1]) + 1)[-1])
            yield pa.Table.from_batches([*held, batch[:cut]]).combine_chunks()
            held = [batch[cut:]]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
