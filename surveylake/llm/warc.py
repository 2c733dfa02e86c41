"""Archive web pages as WARC files and read them back as one ordered capture history.

Pages with equal payloads are stored once: the page with the smallest id keeps a ``response``
record, the others get ``revisit`` records that refer to it. Spark's text writer stores the
records, so archives commit like any other output and may live on any file system.

Reading turns every archive into a run of captures sorted by URL key and time. The runs are then
merged: Spark deals them out by key range, and each task merges its pieces with a loser tree.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.session import fresh_path
from surveylake.sources.tables import read_table

ARCHIVE_BYTES = 16 << 20
MIN_SHARED_BYTES = 100
END = "\r\n\r\n"
_CAPTURE = ("url_key string, captured_at timestamp, page_id long, url string, payload_bytes long, payload_digest string, "
            "record_type string, refers_to long, archive string, offset long")


def _record_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   captured_at: Column | None = None, min_shared_bytes: int = MIN_SHARED_BYTES) -> None:
    """Write one record per page to gzipped WARC files below ``path``.

    Payloads of at least ``min_shared_bytes`` are stored once. A null page is an empty payload; a page
    without an id is stored too and counts as larger than all ids; pages that share the smallest id of
    a payload all keep it. ``captured_at`` defaults to the time of the run.
    """
    source = pages.select(
        pages[f"`{page_id}`"].cast("long").alias("id"), pages[f"`{url}`"].alias("url"),
        F.coalesce(pages[f"`{html}`"], F.lit("")).alias("payload"),
        F.coalesce(*([] if captured_at is None else [captured_at]), F.current_timestamp()).alias("at"),
    ).withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    shared = (source.filter(F.col("size") >= min_shared_bytes).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
              .select(F.col("digest").alias("of"), "first"))
    count, total = source.agg(F.count("*"), F.sum("size")).first()
    per_file = max(1, ARCHIVE_BYTES * (count or 1) // ((total or 0) + 400 * (count or 1)))

    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), _record_name(F.col("id")),
        F.when(F.col("url").isNull(), "").otherwise(
            F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", "[\r\n]", "%0A"))),
        F.lit("\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp("at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), _record_name(F.col("first")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(END), block)
    (source.join(shared, F.col("digest") == F.col("of"), "left").select(record.alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", per_file).text(path))


def url_key(url: str | None) -> str:
    """Sort key of a URL: host parts in reverse, then path and query; no scheme, ``www.`` or fragment."""
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url or ""
    return ",".join(reversed(host.split("."))) + ")" + parts.path + ("?" + parts.query if parts.query else "")


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of every record of an uncompressed archive."""
    at = 0
    while at < len(archive):
        head = archive.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in archive[at:head].decode().split("\r\n")[1:])
        end = head + 4 + int(fields["Content-Length"])
        yield at, fields, archive[head + 4:end]
        at = end + 4


def _unzip(content: bytes) -> bytes:
    parts = []
    while content:
        stream = zlib.decompressobj(31)
        parts.append(stream.decompress(content))
        content = stream.unused_data
    return b"".join(parts)


def _page(name: str | None) -> int | None:
    return int(m[0]) if (m := re.search(r"-?\d+", name or "")) else None


def _sort_key(row: tuple) -> tuple:
    return row[0], row[1], row[2] is None, row[2] or 0


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def _schema() -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "timestamp": pa.timestamp("us", "UTC")}
    return pa.schema([(n, kinds[t]) for n, t in (c.split() for c in _CAPTURE.split(", "))])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted run of captures per archive."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            run = []
            for offset, fields, block in records(_unzip(content.as_py())):
                http, _, payload = block.partition(b"\r\n\r\n")
                size, digest = int(http.rsplit(b" ", 1)[1]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
                if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{path}: damaged record at {offset}")
                url = fields.get("WARC-Target-URI")
                at = datetime.strptime(fields["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
                run.append((url_key(url), at, _page(fields["WARC-Record-ID"]), url, size, digest, fields["WARC-Type"],
                            _page(fields.get("WARC-Refers-To")), path.rsplit("/", 1)[1], offset))
            yield _batch(sorted(run, key=_sort_key), _schema())


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs: a loser tree finds each next row with one comparison per level."""
    k = len(runs)
    at, losers = [0] * k, [-1] * k  # -1: not yet played, wins against all

    def later(a: int, b: int) -> bool:
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[a] == len(runs[a])
        return _sort_key(runs[a][at[a]]) > _sort_key(runs[b][at[b]])

    def play(player: int) -> None:
        node = (player + k) // 2
        while node:
            if player >= 0 and (losers[node] < 0 or later(player, losers[node])):
                player, losers[node] = losers[node], player
            node //= 2
        losers[0] = player

    for i in range(k):
        play(i)
    while k and at[losers[0]] < len(runs[losers[0]]):
        winner = losers[0]
        yield runs[winner][at[winner]]
        at[winner] += 1
        play(winner)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs that arrive one after another; a falling key begins the next run."""
    runs: list[list[tuple]] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not runs or _sort_key(row) < _sort_key(runs[-1][-1]):
                runs.append([])
            runs[-1].append(row)
    ready: list[tuple] = []
    for row in merge_runs(runs):
        ready.append(row)
        if len(ready) == 10_000:
            yield _batch(ready, _schema())
            ready = []
    if ready:
        yield _batch(ready, _schema())


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the archives below ``path``, ordered by URL key, time and page id."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    runs = fresh_path(spark, "capture-runs")
    files.mapInArrow(_read, _CAPTURE).write.parquet(runs)
    order = ["url_key", "captured_at", F.asc_nulls_last("page_id")]
    return spark.read.schema(_CAPTURE).parquet(runs).repartitionByRange(*order).mapInArrow(_merge, _CAPTURE)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all stored pages and return their capture history as the archives have it."""
    path = fresh_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return capture_history(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset")
