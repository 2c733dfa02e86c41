"""Catalog tables and views: the day-partitioned raw table, its loads, and model publishing.

The raw table is published as a view over a versioned, day-partitioned Parquet table. A
load writes a complete new version, checks it, and only then repoints the view, so a failed
or stopped load leaves the previous version readable, and no row of an earlier load (or of
a day the new snapshot lacks) can show through. Loading the same run again overwrites the
same version, so a rerun completes an interrupted one and never doubles rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.functions.packing import pack_texts, unpack_texts
from surveylake.functions.timestamps import utc_date
from surveylake.schema import EVENT_DATE, RAW_COLUMNS, RAW_TABLE_SCHEMA
from surveylake.session import fresh_name, fresh_path, session_settings, use_utc


_PARTS = "surveylake.parts"


class EmptySnapshotError(ValueError):
    """A load was given no rows; loading it would empty the table."""


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _ddl_columns() -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in RAW_TABLE_SCHEMA.fields)


def ensure_raw_table(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the raw table, partitioned by the UTC day of Timestamp, unless it exists.

    An existing table and its rows are left alone. Rows without a Timestamp go to the NULL
    day partition. Without a location, the files lie in the table's database and go when it is dropped.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} ({_ddl_columns()}) USING parquet "
              f"PARTITIONED BY ({EVENT_DATE})" + (f" LOCATION '{location}'" if location else ""))


def with_event_date(snapshot: DataFrame) -> DataFrame:
    """The 17 survey columns in table order plus ``event_date``, the UTC date of Timestamp."""
    return snapshot.select(*RAW_COLUMNS, utc_date(F.col("Timestamp")).alias(EVENT_DATE))


def gather_days(rows: DataFrame) -> DataFrame:
    """Rows of the raw table with each day's rows together in few tasks, ready to be written.

    Answers travel packed, and each task puts its rows in order of days while they are.
    """
    packed = pack_texts(rows.select(*RAW_COLUMNS, EVENT_DATE)).hint("rebalance", EVENT_DATE)
    return unpack_texts(packed.sortWithinPartitions(EVENT_DATE)).select(*RAW_COLUMNS, EVENT_DATE)


def truncate_load(snapshot: DataFrame, name: str) -> None:
    """Replace every partition of table ``name`` with ``snapshot``'s rows.

    The overwrite is static, so days missing from the snapshot disappear. An empty snapshot
    is refused. Rows are rebalanced by day before the write so each day gets few files of a
    bounded size; adaptive execution splits a day that holds a large share of the rows. Small
    shuffle partitions are not merged for this write: one task per merged partition would
    write every day folder of it one after another.
    """
    spark = snapshot.sparkSession
    if snapshot.limit(1).count() == 0:
        raise EmptySnapshotError(f"refusing to load an empty snapshot into {name}")
    rows = gather_days(with_event_date(snapshot))
    with session_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "static",
                                  "spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows.write.insertInto(quote(name), overwrite=True)


def publish_view(spark: SparkSession, view: str, sql_body: str) -> DataFrame:
    """Create or replace a stored view; it follows later reloads of its inputs."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote(view)} AS {sql_body}")
    return spark.table(view)


def publish_parts(spark: SparkSession, view: str, parts: list[str]) -> DataFrame:
    """Publish ``view`` as the rows of all ``parts`` (tables of equal columns) and remember their names.

    One catalog statement does both, so readers and later runs see either the old parts or the new ones.
    """
    body = " UNION ALL ".join(f"SELECT * FROM {quote(part)}" for part in parts)
    spark.sql(f"CREATE OR REPLACE VIEW {quote(view)} TBLPROPERTIES ('{_PARTS}' = '{','.join(parts)}') AS {body}")
    return spark.table(quote(view))


def published_parts(spark: SparkSession, view: str) -> list[str]:
    """The tables whose rows ``view`` shows; none when it is not published yet."""
    if not spark.catalog.tableExists(view):
        return []
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {quote(view)}").collect()}
    return properties[_PARTS].split(",") if _PARTS in properties else []


def load_raw_table(snapshot: DataFrame, name: str, root: str, run_id: str | None = None) -> DataFrame:
    """Load ``snapshot`` as a new version of the raw table and publish it as view ``name``.

    The version table ``<name>__<run_id>`` lives at ``<root>/<run_id>``; it is created if
    absent and all its partitions are replaced. The view moves to it only after the load job
    has committed (a failed task or job raises before that), so readers see either the old
    or the new version, never a mix.
    """
    spark = snapshot.sparkSession
    use_utc(spark)
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"{name}__{run_id}"
    ensure_raw_table(spark, version, f"{root.rstrip('/')}/{run_id}")
    truncate_load(snapshot, version)
    return publish_parts(spark, name, [version])


def materialize_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` (rebuilt whole) and return the stored table.

    Without a location, a fresh name and folder below the shared folder are used.
    """
    spark = df.sparkSession
    table = name if location else fresh_name(name)
    path = location or fresh_path(spark, name)
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(quote(table))
    return spark.table(quote(table))


def day_range(raw: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Rows of the raw table whose event_date lies in [first_day, last_day].

    The predicate is on the partition column, so only those days' folders are listed and read.
    """
    return raw.where(F.col(EVENT_DATE).between(F.lit(first_day), F.lit(last_day)))


def partition_day_counts(raw: DataFrame) -> DataFrame:
    """Rows per day partition of the raw table, the NULL day included.

    Only the partition column is read: Parquet files need no column decoded for a count.
    """
    return raw.groupBy(EVENT_DATE).agg(F.count(F.lit(1)).alias("row_count"))
