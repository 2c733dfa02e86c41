"""The landing folder: listing, zip archives and RFC 4180 CSV text, read on the executors.

Input is a *landing listing*: one row per stored object with ``path``, ``modification_time``,
``length`` and ``content`` (binary), which is what ``spark.read.format("binaryFile")``
returns for a folder (see :func:`read_landing`).

The load reads the objects directly under the incoming folder whose name ends in ``.csv``
(case-sensitive; names starting with ``_`` included) and the ``.csv`` members of the ``.zip``
objects there. Archives are unpacked in Python on the executors, one archive per task and one
member per Arrow batch. Everything after that runs in the JVM: the text is cut into records
and fields by regular expressions that follow RFC 4180 (quoted fields may hold commas,
doubled quotes and line breaks; lines end in LF or CRLF), so no Python touches a record.

The reports here treat a file as one text in one task. Loads read through
:mod:`surveylake.sources.split_csv`, which shares large files among tasks.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.functions.timestamps import parse_load_timestamp, repair_timestamp
from surveylake.schema import RAW_COLUMNS

INCOMING = "landing/incoming"

# One CSV record: up to the next line break outside quoted fields. A quote opens a field only at
# its beginning, so a stray quote inside a text (5" tall) is text. Quoted fields may hold line breaks
# and doubled quotes. Possessive quantifiers keep matching from backtracking; the loop runs once per
# quoted field.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
RECORD_PATTERN = rf'((?:{_QUOTED})?+[^,\n]*+(?:,++(?:{_QUOTED})?+[^,\n]*+)*+)\n?'
# One field of a record: a comma, then a quoted field or a run without commas. A comma is
# put in front of each record, so every field (the empty first one too) has one.
FIELD_PATTERN = rf',((?:{_QUOTED})?+[^,]*+)'

LISTING_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
MEMBER_SCHEMA = "archive_path string, member_name string, uncompressed_bytes bigint, is_csv boolean, content binary"


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """List a landing folder (recursively) as a landing listing, without decoding anything."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path", "modificationTime", "length", "content")
            .withColumnRenamed("modificationTime", "modification_time"))


def file_name(path: Column) -> Column:
    """The last segment of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parent_folder(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def _with_kind(listing: DataFrame, incoming: str) -> DataFrame:
    path = F.col("path")
    kind = F.when(path.endswith(".csv"), "csv").when(path.endswith(".zip"), "zip").otherwise("other")
    parent = parent_folder(path)
    directly_under = (parent == F.lit(incoming)) | parent.endswith("/" + incoming)
    return listing.select("*", file_name(path).alias("file_name"), kind.alias("kind"),
                          ((kind != "other") & directly_under).alias("selected"))


def selected_objects(listing: DataFrame, incoming: str = INCOMING) -> DataFrame:
    """The objects that the load reads, with their file name and kind."""
    return _with_kind(listing, incoming).where("selected")


def classify(listing: DataFrame, incoming: str = INCOMING) -> DataFrame:
    """Every landing object with its file name, kind (csv, zip, other; suffix case-sensitive),
    whether the load reads it (a csv or zip directly under ``incoming``) and its size."""
    return _with_kind(listing.select("path", "length"), incoming).select(
        "path", "file_name", "kind", "selected", F.col("length").alias("bytes"))


def _unzip(with_content: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for info in archive.infolist():
                        if info.is_dir():
                            continue
                        data = archive.read(info) if with_content else None
                        yield pd.DataFrame({
                            "archive_path": [path],
                            "member_name": [info.filename],
                            "uncompressed_bytes": [info.file_size],
                            "is_csv": [info.filename.endswith(".csv")],
                            "content": [data],
                        })
    return run


def archive_members(listing: DataFrame, with_content: bool = False) -> DataFrame:
    """One row per member of every ``.zip`` object: name, unpacked size, whether it is a CSV.

    Directory entries are not members. Each archive is opened by one task; members are read
    one at a time and handed back one per batch, so memory stays at one archive plus one member.
    """
    zips = listing.where(F.col("path").endswith(".zip")).select("path", "content")
    return zips.mapInPandas(_unzip(with_content), MEMBER_SCHEMA)


def csv_inputs(listing: DataFrame, incoming: str = INCOMING, spread: int | None = None) -> DataFrame:
    """The CSV texts the load reads: (source_path, file_name, content).

    ``file_name`` is the object's last path segment, or the member name for a zip member.
    Parsing a text is CPU-bound and a text is never split, so the texts are hash-spread over
    ``spread`` tasks by file (default: the cluster's parallelism) before they are parsed; a
    listing that arrives in few partitions (few large row groups, or many small files packed
    together) would otherwise be parsed by few tasks.
    """
    chosen = selected_objects(listing, incoming)
    plain = chosen.where(F.col("kind") == "csv").select(
        F.col("path").alias("source_path"), "file_name", "content")
    members = (archive_members(chosen.where(F.col("kind") == "zip"), with_content=True)
               .where("is_csv")
               .select(F.col("archive_path").alias("source_path"), F.col("member_name").alias("file_name"),
                       "content"))
    tasks = spread or listing.sparkSession.sparkContext.defaultParallelism
    return plain.unionByName(members).repartition(tasks, "source_path", "file_name")


def require_inputs(listing: DataFrame, incoming: str = INCOMING) -> None:
    """Raise FileNotFoundError when the landing folder holds no CSV input at all.

    Plain CSV objects are found from the listing alone; archives are opened only when there
    is none.
    """
    chosen = _with_kind(listing.select("path", "content"), incoming).where("selected")
    if chosen.where(F.col("kind") == "csv").limit(1).count() > 0:
        return
    members = archive_members(chosen.where(F.col("kind") == "zip")).where("is_csv")
    if members.limit(1).count() == 0:
        raise FileNotFoundError(f"no CSV input directly under {incoming}")


def parse_files(inputs: DataFrame) -> DataFrame:
    """One row per CSV text: source_path, file_name and ``records``, its non-blank records.

    The bytes are read as UTF-8 and cut into records by :data:`RECORD_PATTERN`; a CR before
    the line break is dropped.
    """
    text = F.regexp_replace(F.col("content").cast("string"), "^\ufeff", "")
    records = F.filter(
        F.transform(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1), lambda r: F.regexp_replace(r, "\r$", "")),
        lambda r: r != F.lit(""))
    return inputs.select("source_path", "file_name", records.alias("records"))


def record_fields(record: Column) -> Column:
    """The fields of one record: quotes removed, doubled quotes undone, empty fields NULL."""
    return _dequote_all(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1))


def header_fields(files: DataFrame) -> Column:
    """The header names of a parsed file, exactly as written (an empty name stays an empty
    string); an empty array when the file has no line."""
    first = F.get(F.col("records"), 0)
    names = _dequote_all(F.regexp_extract_all(F.concat(F.lit(","), first), F.lit(FIELD_PATTERN), 1), keep_empty=True)
    return F.coalesce(names, F.array().cast("array<string>"))


def split_records(files: DataFrame) -> DataFrame:
    """One row per non-blank record of parsed files: file_name, record_number (0 = header,
    then 1, 2, ... for the data records) and ``fields``.

    Each row also carries its file's ``file_records`` (non-blank records, header included),
    ``header_width`` (fields in the header line) and ``header_ok`` (the header is exactly the
    17 survey names in order). A file without any
    line keeps one row with a NULL record_number, so per-file reports still list it.
    """
    header = header_fields(files)
    raw_names = F.array(*[F.lit(c) for c in RAW_COLUMNS])
    # The per-file figures come first: computed beside the explode, they would make every record's row
    # carry the whole file.
    per_file = files.select(
        "source_path", "file_name",
        F.size("records").alias("file_records"),
        F.size(header).alias("header_width"),
        F.coalesce(header == raw_names, F.lit(False)).alias("header_ok"), "records")
    per_file = per_file.select(
        "source_path", "file_name", "file_records", "header_width", "header_ok",
        F.posexplode_outer("records").alias("record_number", "record"))
    return per_file.select("source_path", "file_name", "file_records", "header_width", "header_ok",
                           F.col("record_number").cast("bigint"),
                           record_fields(F.col("record")).alias("fields"))


def _dequote_all(raw_fields: Column, keep_empty: bool = False) -> Column:
    """Strip the surrounding quotes of quoted fields and undouble inner quotes; empty fields
    become NULL unless ``keep_empty``."""
    def one(f: Column) -> Column:
        quoted = f.startswith('"') & (F.length(f) >= 2) & f.endswith('"')
        inner = F.substr(f, F.lit(2), F.length(f) - 2)
        value = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)
        return value if keep_empty else F.nullif(value, F.lit(""))
    return F.transform(raw_fields, one)


def csv_records(listing: DataFrame, incoming: str = INCOMING) -> DataFrame:
    """All records of all CSV inputs, header included (record_number 0)."""
    return split_records(parse_files(csv_inputs(listing, incoming)))


def bind_raw(records: DataFrame) -> DataFrame:
    """Data records bound by position to the 17 survey columns.

    Missing trailing fields are NULL and extra fields are dropped; the timestamp follows the
    load rule (other text becomes NULL and the row is kept).
    """
    fields = F.col("fields")
    cols = [parse_load_timestamp(F.get(fields, 0)).alias(RAW_COLUMNS[0])]
    cols += [F.get(fields, i).alias(c) for i, c in enumerate(RAW_COLUMNS) if i > 0]
    return records.where(F.col("record_number") > 0).select(*cols)


def bind_by_name(records: DataFrame) -> DataFrame:
    """Data records bound by their file's header to the 17 survey columns, with repaired timestamps.

    Header names match without regard to case and surrounding white space, the first of equal ones counts,
    and fields under other names or beyond the header are dropped. A column that header or record lacks is NULL.
    ``records`` may have any number of rows a file: Spark splits a large file's side of the join.
    """
    file = ["source_path", "file_name"]
    names = F.transform("fields", lambda f: F.lower(F.regexp_replace(f, r"(?U)^\s+|\s+\z", "")))
    at = F.array(*[F.array_position(names, F.lit(c.lower())).cast("int") - 1 for c in RAW_COLUMNS])
    headers = records.where(F.col("record_number") == 0).select(*file, at.alias("at"))
    bound = records.where(F.col("record_number") > 0).join(headers, file)
    cols = [F.get("fields", F.col("at")[i]) for i in range(len(RAW_COLUMNS))]
    return bound.select(repair_timestamp(cols[0]).alias(RAW_COLUMNS[0]), *(x.alias(c) for x, c in zip(cols[1:], RAW_COLUMNS[1:])))
