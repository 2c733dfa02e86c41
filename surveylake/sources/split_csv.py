"""CSV files too large for one worker: cut into pieces, read side by side, numbered as one file.

A piece ends with a line. Whether that line also ends a record depends on the quotes before it, so reading
takes two steps. First, each piece reports what it holds if it begins outside quotes and if it begins inside.
These short reports are chained in file order, which tells how each piece really begins, and how many records
and lines lie before it. Then every piece yields its records. One that runs over several pieces is put
together from its parts.

A quote that is never closed is text, as in :mod:`surveylake.sources.landing`. Quotes after it come in pairs, so
every later line ends a record.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from contextlib import AbstractContextManager
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylake.session import session_settings, use_utc
from surveylake.sources.landing import INCOMING, bind_raw, file_name, record_fields, selected_objects

PIECE_BYTES = 8 << 20
PIECE_SCHEMA = "source_path string, file_name string, member int, begin bigint, data binary"
_KEY = ["source_path", "file_name", "member", "begin"]
_BOM = b"\xef\xbb\xbf"

_INSIDE = rb'[^"]*+(?:""[^"]*+)*+'
_NEVER = rb"(?!)"


def _patterns(unclosed: bytes) -> tuple[re.Pattern[bytes], re.Pattern[bytes]]:
    """A record, and the rest of one that began in an earlier piece. Group 1 is the text without its line break.

    Group 2 is set if the rest stays in quotes up to the end of the piece, group 3 if a quote opened here does.
    """
    field = rb'(?:"' + _INSIDE + rb'(?:"|(?P<%s>' + unclosed + rb")))?+[^,\n]*+"
    more = rb"(?:,++" + field % b"open" + rb")*+)\n?"
    return (re.compile(rb"(" + field % b"first" + more),
            re.compile(rb"(" + _INSIDE + rb'(?:"|(?P<first>\Z))[^,\n]*+' + more))


_SPLIT, _AS_TEXT = _patterns(rb"\Z"), _patterns(_NEVER)


def _records(data: bytes, inside: bool, as_text: bool) -> Iterator[re.Match[bytes]]:
    """The records of a piece, blank ones included; the first is the rest of an earlier one if ``inside``."""
    record, rest = _AS_TEXT if as_text else _SPLIT
    at = 0
    if inside:
        found = rest.match(data)
        yield found
        at = found.end()
    while at < len(data):
        found = record.match(data, at)
        yield found
        at = found.end()


def _runs_on(found: re.Match[bytes]) -> bool:
    return found["first"] is not None or found["open"] is not None


def _report(data: bytes, inside: bool) -> dict[str, int | bool]:
    """What a piece holds for one way to begin: the records that begin in it (also if a quote left open is text),
    whether the last one runs on, and whether no quote closes at all."""
    begun, last, last_counts = 0, None, False
    for i, last in enumerate(_records(data, inside, False)):
        last_counts = not (inside and i == 0) and last[1] not in (b"", b"\r")
        begun += last_counts
    runs_on = last is not None and _runs_on(last)
    carried = runs_on and inside and last.start() == 0 and last["first"] is not None
    as_text = begun
    if runs_on and not carried:
        continued = inside and last.start() == 0
        again = islice(_records(data[last.start():], continued, True), int(continued), None)
        as_text += sum(r[1] not in (b"", b"\r") for r in again) - last_counts
    return {"begun": begun, "begun_as_text": as_text, "runs_on": runs_on, "carried": carried}


def _cut(piece_bytes: int):
    def pieces(path: str, name: str, member: int, file: io.BufferedIOBase) -> Iterator[pa.RecordBatch]:
        begin = 0
        while data := file.read(piece_bytes):
            data += file.readline()
            yield pa.RecordBatch.from_pydict({
                "source_path": [path], "file_name": [name], "member": pa.array([member], pa.int32()), "begin": [begin],
                "data": [data.removeprefix(_BOM) if begin == 0 else data]})
            begin += len(data)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                path, name = batch["path"][i].as_py(), batch["file_name"][i].as_py()
                content = pa.BufferReader(batch["content"][i].as_buffer())
                if not path.endswith(".zip"):
                    yield from pieces(path, name, 0, io.BufferedReader(content))
                    continue
                with zipfile.ZipFile(content) as archive:
                    for member, info in enumerate(archive.infolist()):
                        if info.filename.endswith(".csv"):
                            with archive.open(info) as file:
                                yield from pieces(path, info.filename, member, file)
    return run


def piece_by_piece(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this block, Spark hands files and pieces to Python one at a time.

    Otherwise it gathers them up to 64 MB, and a worker holds two such batches. Loads write what they read in this
    block, so a worker's memory depends on the largest file alone and not on how many there are.
    """
    return session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})


def listing_pieces(listing: DataFrame, incoming: str = INCOMING, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The CSV inputs of a landing listing, zip members included, in pieces of about ``piece_bytes``.

    Archives are unpacked piece by piece. An empty file has no piece.
    """
    chosen = selected_objects(listing, incoming).select("path", "file_name", "content")
    return chosen.mapInArrow(_cut(piece_bytes), PIECE_SCHEMA)


def folder_pieces(spark: SparkSession, folder: str, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The ``.csv`` files of a folder in pieces. No file is read as a whole, so their size has no limit.

    Spark shares each file out among tasks by byte range and hands its lines over in order.
    """
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.csv").text(folder)
    source = lines.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
                          F.col("value").cast("binary").alias("line"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def piece() -> pa.RecordBatch:
            data = b"".join(held)
            return pa.RecordBatch.from_pydict({"path": [key[0]], "begin": [begin],
                                               "data": [data.removeprefix(_BOM) if begin == 0 else data]})
        key, begin, size, held = None, 0, 0, []
        for batch in batches:
            for path, block, line in zip(*(batch[c].to_pylist() for c in ("path", "block", "line")), strict=True):
                if held and (key != (path, block) or size >= piece_bytes):
                    yield piece()
                    begin, size, held = begin + size, 0, []
                if key != (path, block):
                    key, begin = (path, block), block
                held.append(line + b"\n")
                size += len(line) + 1
        if held:
            yield piece()

    found = source.mapInArrow(run, "path string, begin bigint, data binary")
    return found.select(F.col("path").alias("source_path"), F.url_decode(F.replace(file_name(F.col("path")), F.lit("+"), F.lit("%2B")))
                        .alias("file_name"), F.lit(0).alias("member"), "begin", "data")


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report = pa.struct({"begun": pa.int64(), "begun_as_text": pa.int64(), "runs_on": pa.bool_(), "carried": pa.bool_()})
    for batch in batches:
        lines, outside, inside = [], [], []
        for piece in batch["data"]:
            data = piece.as_py()
            lines.append(data.count(b"\n"))
            outside.append(_report(data, False))
            inside.append(_report(data, True))
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in _KEY), pa.array(lines, pa.int64()), pa.array(outside, report), pa.array(inside, report)],
            [*_KEY, "lines", "outside", "inside"])


def _chain(pieces: DataFrame) -> DataFrame:
    """Per piece: whether it begins in quotes (``continued``), whether its last quote is text (``as_text``), whether
    its last record runs on, and the records and lines before it. Each file's reports pass through one window."""
    report = "struct<begun: bigint, begun_as_text: bigint, runs_on: boolean, carried: boolean>"
    found = pieces.mapInArrow(_reports, f"source_path string, file_name string, member int, begin bigint, lines bigint, "
                                        f"outside {report}, inside {report}")
    file = Window.partitionBy(*_KEY[:3])
    so_far = file.orderBy("begin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = file.orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    # A piece ends the same way however it begins, or passes its beginning on, or turns it round.
    turns = F.col("outside.runs_on") & ~F.col("inside.runs_on")
    found = found.withColumn("turns", F.count_if(turns).over(so_far))
    settled = F.when(F.col("outside.runs_on") == F.col("inside.runs_on"),
                     F.struct(F.col("outside.runs_on").cast("int").alias("open"), "turns"))
    found = found.withColumn("settled", F.last(settled, ignorenulls=True).over(so_far))
    found = found.withColumn("open_after", (F.coalesce(F.col("settled.open") - F.col("settled.turns"), F.lit(0)) + F.col("turns")) % 2 != 0)
    found = found.withColumn("continued", F.coalesce(F.lag("open_after").over(file.orderBy("begin")), F.lit(False)))
    opened = F.col("open_after") & ~(F.col("continued") & F.col("inside.carried"))
    found = found.withColumns({"last_opened": F.max(F.when(opened, F.col("begin"))).over(file),
                               "never_closed": F.max_by("open_after", "begin").over(file)})
    found = found.withColumns({
        "as_text": F.col("never_closed") & (F.col("begin") == F.col("last_opened")),
        "continued": F.col("continued") & ~(F.col("never_closed") & (F.col("begin") > F.col("last_opened")))})
    own = F.when(F.col("continued"), F.col("inside")).otherwise(F.col("outside"))
    begun = F.when(F.col("as_text"), own["begun_as_text"]).otherwise(own["begun"])
    return found.select(*_KEY, "continued", "as_text", (own["runs_on"] & ~F.col("as_text")).alias("runs_on"),
                        F.coalesce(F.sum(begun).over(before), F.lit(0)).alias("records_before"),
                        F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("lines_before"))


def _read(whole: bool):
    """Yield the records that lie in one piece, or the parts of those that don't."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch[c][i].as_py() for c in batch.schema.names}
                data, number, line, at = row["data"], row["records_before"] - 1, row["lines_before"] + 1, 0
                numbers, lines, texts = [], [], []
                for j, found in enumerate(_records(data, row["continued"], row["as_text"])):
                    line += data.count(b"\n", at, found.start())
                    at = found.start()
                    rest = row["continued"] and j == 0
                    if not rest and found[1] in (b"", b"\r"):
                        continue
                    number += not rest
                    if whole != (rest or _runs_on(found)):
                        numbers.append(number)
                        lines.append(line)
                        texts.append(found[1])
                same = [pa.array([row[c]] * len(numbers), batch[c].type) for c in _KEY]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(numbers, pa.int64()), pa.array(lines, pa.int64()), pa.array(texts, pa.binary())],
                    [*_KEY, "record_number", "first_line", "text"])
    return run


def read_records(pieces: DataFrame, tasks: int | None = None) -> DataFrame:
    """The non-blank records of files in pieces: source_path, file_name, record_number (0 for the header), first_line
    (from 1) and ``fields``, as many as the record has, empty ones NULL.

    Pieces are spread over ``tasks`` tasks (default: the cluster's parallelism), whatever file they belong to.
    """
    spread = pieces.repartition(tasks or pieces.sparkSession.sparkContext.defaultParallelism, *_KEY)
    placed = spread.join(_chain(spread).hint("shuffle_hash"), _KEY)
    schema = "source_path string, file_name string, member int, begin bigint, record_number bigint, first_line bigint, text binary"
    whole = placed.mapInArrow(_read(True), schema)
    parts = placed.where(F.col("continued") | F.col("runs_on")).mapInArrow(_read(False), schema)
    joined = parts.groupBy(*_KEY[:3], "record_number").agg(
        F.min("first_line").alias("first_line"),
        F.array_sort(F.collect_list(F.struct("begin", F.col("text").cast("string").alias("text")))).alias("parts"))
    columns = ["source_path", "file_name", "record_number", "first_line"]
    records = whole.select(*columns, F.col("text").cast("string").alias("text")).unionByName(
        joined.select(*columns, F.array_join("parts.text", "").alias("text")))
    return records.select(*columns, record_fields(F.regexp_replace("text", r"\r\z", "")).alias("fields"))


def read_survey_csv(listing: DataFrame, incoming: str = INCOMING) -> DataFrame:
    """The survey rows of every landing CSV and zipped CSV under the fixed schema."""
    use_utc(listing.sparkSession)
    return bind_raw(read_records(listing_pieces(listing, incoming)))
