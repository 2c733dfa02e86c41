"""The load flows: landing files to the Parquet lake snapshot, the raw table and the models.

Every flow writes each output to a new folder or table version and publishes it only after
it is complete, so a failed or stopped run leaves the previous outputs readable, and rerunning
the same run id completes it. Library code never deletes a folder it did not create in the
same run; superseded versions are left for a retention job.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.operators import landing as reports
from surveylake.operators.models import apply_answer_mappings
from surveylake.operators.quality import CheckTarget, DeclaredCheck, run_declared_checks
from surveylake.plans.models import build_models, publish_staging
from surveylake.plans.tables import load_raw_table, materialize_table, publish_parts, publish_view, published_parts, quote
from surveylake.schema import RAW_COLUMNS, RAW_SCHEMA
from surveylake.session import use_utc
from surveylake.sources import landing, split_csv


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def write_snapshot(rows: DataFrame, uri: str) -> DataFrame:
    """Replace ``uri`` with an unpartitioned Parquet snapshot of ``rows`` and read it back
    under the declared schema (a stored column of another type fails the read)."""
    rows.select(*RAW_COLUMNS).write.mode("overwrite").parquet(uri)
    return rows.sparkSession.read.schema(RAW_SCHEMA).parquet(uri)


def lake_snapshot(listing: DataFrame, lake_root: str, run_id: str | None = None,
                  incoming: str = landing.INCOMING, name: str | None = None) -> DataFrame:
    """Read every landing CSV and zipped CSV under the fixed schema into a new snapshot version.

    Raises FileNotFoundError when there is no CSV input. The snapshot of run ``run_id`` is
    ``<lake_root>/snapshot/run=<run_id>``; writing the same run again replaces it whole.
    With ``name``, the catalog view of that name moves to the new version once it is complete, so
    it always holds one run's rows, and a failed run leaves the previous ones.
    """
    use_utc(listing.sparkSession)
    landing.require_inputs(listing, incoming)
    run_id = run_id or new_run_id()
    uri = f"{lake_root.rstrip('/')}/snapshot/run={run_id}"
    with split_csv.piece_by_piece(listing.sparkSession):
        rows = write_snapshot(split_csv.read_survey_csv(listing, incoming), uri)
    return publish_view(listing.sparkSession, name, f"SELECT * FROM parquet.`{uri}`") if name else rows


def repaired_snapshot(listing: DataFrame, mappings: DataFrame, lake_root: str, run_id: str | None = None,
                      incoming: str = landing.INCOMING) -> DataFrame:
    """The landing rows with columns bound by name, month/day/year times read and confirmed spellings applied.

    They are stored as a snapshot of their own, ``<lake_root>/repaired/run=<run_id>``.
    """
    use_utc(listing.sparkSession)
    landing.require_inputs(listing, incoming)
    rows = landing.bind_by_name(split_csv.read_records(split_csv.listing_pieces(listing, incoming)))
    with split_csv.piece_by_piece(listing.sparkSession):
        return write_snapshot(apply_answer_mappings(rows, mappings), f"{lake_root.rstrip('/')}/repaired/run={run_id or new_run_id()}")


@dataclass
class StrictLoad:
    snapshot: DataFrame
    quarantine: DataFrame


def strict_csv_load(listing: DataFrame, lake_root: str, run_id: str | None = None,
                    incoming: str = landing.INCOMING) -> StrictLoad:
    """Load only clean records; every rejected record goes to a quarantine table with its reason.

    Records are parsed once: the checked records are written once, partitioned by whether they
    were rejected, and both outputs are read from that single write.
    """
    spark = listing.sparkSession
    use_utc(spark)
    landing.require_inputs(listing, incoming)
    run_id = run_id or new_run_id()
    root = f"{lake_root.rstrip('/')}/strict/run={run_id}"
    checked = reports.strict_split(landing.csv_records(listing, incoming))
    staged = checked.select("file_name", "record_number", "reason", "fields")
    staged.write.mode("overwrite").parquet(f"{root}/checked")
    stored = spark.read.parquet(f"{root}/checked")
    clean = landing.bind_raw(stored.where(F.col("reason").isNull()).select("record_number", "fields"))
    snapshot = write_snapshot(clean, f"{root}/snapshot")
    quarantine = stored.where(F.col("reason").isNotNull()).select("file_name", "record_number", "reason")
    return StrictLoad(snapshot, materialize_table(quarantine, f"quarantine_{run_id}", f"{root}/quarantine"))


def raw_table_refresh(listing: DataFrame, lake_root: str, raw_name: str, run_id: str | None = None,
                      incoming: str = landing.INCOMING) -> DataFrame:
    """Landing files to a new lake snapshot, then to a new version of the raw table.

    The snapshot is published as ``<raw_name>_snapshot`` in place of the previous one. The raw view moves to the new version only when it is complete; with no input file the
    run fails before anything is written.
    """
    run_id = run_id or new_run_id()
    snapshot = lake_snapshot(listing, lake_root, run_id, incoming, name=f"{raw_name}_snapshot")
    return load_raw_table(snapshot, raw_name, f"{lake_root.rstrip('/')}/raw", run_id)


@dataclass
class RefreshResult:
    fact: DataFrame
    checks: DataFrame | None


def full_refresh(listing: DataFrame, lake_root: str, names: dict[str, str],
                 checks: list[DeclaredCheck] | None = None, extra_targets: dict[str, CheckTarget] | None = None,
                 other_models: CheckTarget | None = None, run_id: str | None = None,
                 incoming: str = landing.INCOMING) -> RefreshResult:
    """Daily end-to-end refresh: snapshot, raw table, staging view, fact table, checks.

    ``names`` maps ``raw``, ``staging`` and ``fact`` (and ``snapshot``, if it is wanted) to catalog
    names. Everything is first built under names of its own (``<name>_next``): the snapshot, the raw
    table, the fact table and the report of the declared checks, which run against the new raw
    and fact tables, ``extra_targets`` and, for any other model, ``other_models``. Only then do the
    published names move, so a run that stops before leaves all of them at the previous version.
    """
    spark = listing.sparkSession
    run_id = run_id or new_run_id()
    root = lake_root.rstrip("/")
    coming = {k: f"{name}_next" for k, name in names.items()}
    stored_fact = f"{names['fact']}__{run_id}"
    raw = load_raw_table(lake_snapshot(listing, root, run_id, incoming), coming["raw"], f"{root}/raw", run_id)
    fact = build_models(spark, coming["raw"], coming["staging"], stored_fact, f"{root}/fact/run={run_id}")
    report = None
    if checks:
        targets = {"responses": CheckTarget(raw.select(*RAW_COLUMNS)), names["fact"]: CheckTarget(fact)}
        targets.update(extra_targets or {})
        report = materialize_table(run_declared_checks(checks, targets, default=other_models), f"{names['fact']}_checks",
                                   f"{root}/checks/run={run_id}")
    if "snapshot" in names:
        publish_view(spark, names["snapshot"], f"SELECT * FROM parquet.`{root}/snapshot/run={run_id}`")
    publish_parts(spark, names["raw"], published_parts(spark, coming["raw"]))
    publish_staging(spark, names["raw"], names["staging"])
    return RefreshResult(publish_parts(spark, names["fact"], [stored_fact]), report)


def refresh_day_diff(current: DataFrame, incoming_rows: DataFrame) -> DataFrame:
    """Per UTC day (NULL day included): rows now and rows in the incoming load, and a status
    (``new``, ``dropped``, ``same`` or ``changed``)."""
    def per_day(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.to_date("Timestamp").alias(f"{name}_day")).agg(F.count(F.lit(1)).alias(name))
    now, new = per_day(current, "current_rows"), per_day(incoming_rows, "incoming_rows")
    joined = now.join(new, now["current_rows_day"].eqNullSafe(new["incoming_rows_day"]), "full_outer")
    joined = joined.withColumn("event_date", F.coalesce("current_rows_day", "incoming_rows_day"))
    cur = F.coalesce(F.col("current_rows"), F.lit(0)).cast("bigint")
    inc = F.coalesce(F.col("incoming_rows"), F.lit(0)).cast("bigint")
    status = (F.when(cur == 0, F.lit("new")).when(inc == 0, F.lit("dropped"))
              .when(cur == inc, F.lit("same")).otherwise(F.lit("changed")))
    return joined.select("event_date", cur.alias("current_rows"), inc.alias("incoming_rows"), status.alias("status"))


