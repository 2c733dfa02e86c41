"""Landing jobs: inspect the landing folder, load it strictly or leniently, refresh the tables.

The landing folder is given as the ``landing_files`` table, a binary listing of the stored
objects (path, modification_time, length, content), the shape ``read_landing`` returns for a
real folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.operators import landing as reports
from surveylake.operators.quality import CheckTarget, declared_checks
from surveylake.plans import retention, snapshot
from surveylake.session import fresh_name, fresh_path, use_utc
from surveylake.sources import landing, split_csv
from surveylake.sources.tables import read_feed, read_responses, read_table


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "landing_files")


def landing_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing object classified by suffix, with whether the load reads it."""
    return landing.classify(_listing(spark, data_dir))


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members of every zip archive with their unpacked sizes and whether they are CSV."""
    return landing.archive_members(_listing(spark, data_dir)).drop("content")


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landing CSV's header fields with the type inferred from the column's values."""
    return reports.csv_scan_inferred(landing.csv_records(_listing(spark, data_dir)))


def csv_split_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data record of the landing CSVs with the line on which it begins; large files are shared among workers."""
    listing = _listing(spark, data_dir)
    landing.require_inputs(listing)
    records = split_csv.read_records(split_csv.listing_pieces(listing))
    return records.where(F.col("record_number") > 0).select("file_name", "record_number", "first_line", "fields")


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landing CSV's header compared with the fixed 17-column schema."""
    files = landing.parse_files(landing.csv_inputs(_listing(spark, data_dir)))
    return reports.header_drift_report(files)


def timestamp_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing CSV, how Timestamp texts are written and how many the load drops."""
    return reports.timestamp_format_audit(landing.csv_records(_listing(spark, data_dir)))


def timestamp_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct Timestamp text with its loaded value and its repaired value."""
    return reports.timestamp_repair(landing.csv_records(_listing(spark, data_dir)))


def landing_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing CSV files with their data rows and columns; fails when there is none."""
    listing = _listing(spark, data_dir)
    landing.require_inputs(listing)
    return reports.landing_verification(landing.parse_files(landing.csv_inputs(listing)))


def strict_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load: clean records to the snapshot; returns the quarantine of rejected records."""
    return snapshot.strict_csv_load(_listing(spark, data_dir), fresh_path(spark, "lake")).quarantine


def lake_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing CSV and zipped CSV under the fixed schema, as a new Parquet snapshot."""
    return snapshot.lake_snapshot(_listing(spark, data_dir), fresh_path(spark, "lake"), name=fresh_name("snapshot"))


def repaired_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing rows with swapped columns, month/day/year times and odd spellings put right, as their own snapshot."""
    return snapshot.repaired_snapshot(_listing(spark, data_dir), read_table(spark, data_dir, "answer_mappings"), fresh_path(spark, "lake"))


def refresh_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh for each month of landed files, keeping the two newest versions; returns what became of each."""
    database = fresh_name("refreshes")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{fresh_path(spark, 'refreshes')}'")
    return retention.refresh_by_month(_listing(spark, data_dir), database)


def raw_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files to the snapshot to the day-partitioned raw table."""
    return snapshot.raw_table_refresh(_listing(spark, data_dir), fresh_path(spark, "lake"), fresh_name("raw"))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily end-to-end refresh; returns the published fact table."""
    listing = _listing(spark, data_dir)
    names = {k: fresh_name(k) for k in ("snapshot", "raw", "staging", "fact")}
    result = snapshot.full_refresh(
        listing, fresh_path(spark, "lake"), names, checks=declared_checks(read_table(spark, data_dir, "declared_checks")),
        extra_targets={"response_feed": CheckTarget(read_feed(spark, data_dir))},
        other_models=CheckTarget(read_table(spark, data_dir, "model_rows"), group_column="model"))
    return result.fact


def refresh_day_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: rows of the current snapshot against rows of the incoming landing files."""
    incoming = split_csv.read_survey_csv(_listing(spark, data_dir))
    return snapshot.refresh_day_diff(read_responses(spark, data_dir), incoming)
