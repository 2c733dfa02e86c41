"""Drop lines that many documents share, keeping each in one document.

A line's key is the line without white space at its ends and with A-Z in lower case. Keys of at
least ``min_chars`` characters that occur in at least ``min_docs`` documents stay in the document
with the largest id only. Spark range-partitions the key hashes, largest document first, and each
task streams through its range: the first document of a key keeps its lines, later ones lose
theirs. A key so common that it fills several ranges is settled from one summary per range.

Only hashes and line numbers move; the outcome is a compressed bitmap of kept lines per document.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.session import fresh_path
from surveylake.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCS = 3
_SPACE = b" \t\n\x0b\x0c\r"
_KEYS = "high long, low long, doc_id long, row_key long, n_lines int, lines array<int>"
_DECIDED = _KEYS + ", state string, n_docs long"


def _line_keys(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lines = (text or "").encode().split(b"\n")
                own: dict[bytes, list[int]] = {}
                for i, line in enumerate(lines):
                    line = line.strip(_SPACE)
                    if len(line) >= min_chars and len(line.decode()) >= min_chars:
                        own.setdefault(xxhash.xxh3_128_digest(line.lower()), []).append(i)
                rows += [(*np.frombuffer(h, np.int64).tolist(), doc, key, len(lines), at) for h, at in own.items()]
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.int32(), pa.list_(pa.int32())], strict=True)],
                ["high", "low", "doc_id", "row_key", "n_lines", "lines"])
    return run


def _first_stays(min_docs: int):
    """Stream rows sorted by key and falling document; say which lose their lines.

    ``drop``: the row loses its lines. ``open``: the key may go on in another partition, so its
    totals are needed. ``total``: largest document and number of documents of such a key here.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = doc = largest = None
        rank, first_key, held = 0, True, None  # held: rows of this key that stay if too few documents follow

        def out(rows: pa.RecordBatch | pa.Table, state: str, n_docs: int = 0) -> Iterator[pa.RecordBatch]:
            for b in pa.Table.from_batches([rows]).to_batches() if isinstance(rows, pa.RecordBatch) else rows.to_batches():
                yield pa.RecordBatch.from_arrays(
                    [*b.columns, pa.array([state] * len(b)), pa.array([n_docs] * len(b), pa.int64())],
                    [*b.schema.names, "state", "n_docs"])

        for batch in batches:
            if not len(batch):
                continue
            high, low = batch["high"].to_numpy(), batch["low"].to_numpy()
            none = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
            ids = batch["doc_id"].fill_null(0).to_numpy()
            new_key = np.ones(len(batch), bool)
            new_key[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
            new_key[0] = key != (high[0], low[0])
            new_doc = new_key.copy()
            new_doc[1:] |= (ids[1:] != ids[:-1]) | (none[1:] != none[:-1])
            new_doc[0] |= doc != (ids[0], none[0])
            starts = np.flatnonzero(new_key)
            docs = np.cumsum(new_doc)
            run_of = np.searchsorted(starts, np.arange(len(batch)), "right") - 1
            ranks = docs - np.where(run_of >= 0, docs[starts[run_of]] - 1 if len(starts) else 0, -rank)
            edges = [0, *starts[starts > 0], len(batch)]
            run_ranks = ranks[np.array(edges[1:]) - 1]
            ends = np.repeat(run_ranks, np.diff(edges))

            if new_key[0] and key is not None:  # the held key ended with the last batch
                if first_key:
                    yield from out(largest, "total", rank)
                first_key, held = False, None
            head = edges[1] if first_key else 0
            if head:  # the partition's first key may have begun in an earlier partition
                yield from out(batch.slice(0, head), "open")
                if key is None:
                    largest = batch.slice(0, 1)
                if len(edges) > 2:
                    yield from out(largest, "total", int(ranks[head - 1]))
                    first_key = False
            last = edges[-2] if len(edges) > 2 or new_key[0] else 0
            if held is not None and ranks[edges[1] - 1] >= min_docs:
                yield from out(held, "drop")
                held = None
            at = np.arange(len(batch))
            gone = (at >= head) & (ranks > 1) & (ends >= min_docs)
            yield from out(batch.filter(pa.array(gone)), "drop")
            if last >= head and not first_key:
                wait = batch.filter(pa.array((at >= last) & (ranks > 1) & (ends < min_docs)))
                if new_key[last]:
                    held, largest = None, batch.slice(last, 1)
                if len(wait):
                    held = wait if held is None else pa.concat_batches([held, wait])
            key, doc, rank = (high[-1], low[-1]), (ids[-1], none[-1]), int(ranks[-1])
        if key is not None:
            yield from out(largest, "total", rank)
            if held is not None:
                yield from out(held, "open")
    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for n, dropped in zip(batch["n_lines"].to_pylist(), batch["dropped"].to_pylist(), strict=True):
            keep = np.ones(n, bool)
            keep[dropped] = False
            packed.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], pa.array(packed, pa.binary())],
                                         ["doc_id", "row_key", "keep"])


def line_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """A bitmap of kept lines for every document that loses lines.

    Returns ``doc_id``, ``row_key`` (hash of the text, which tells apart rows that share an id) and
    ``keep`` (see ``unpack``). Ids are whole numbers; rows that share one are one document, and rows
    without an id are together the document before all others. A null text is one empty line.
    """
    spark = docs.sparkSession
    source = docs.select(docs[f"`{doc_id}`"].cast("long").alias("doc_id"),
                         F.xxhash64(docs[f"`{text}`"]).alias("row_key"), docs[f"`{text}`"].alias("text"))
    # Written once: range partitioning reads its input twice.
    keys = fresh_path(spark, "line-keys")
    source.mapInArrow(_line_keys(min_chars), _KEYS).write.parquet(keys)
    decided = fresh_path(spark, "line-decisions")
    order = [F.col("high"), F.col("low"), F.desc_nulls_last("doc_id")]
    (spark.read.schema(_KEYS).parquet(keys).repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(_first_stays(min_docs), _DECIDED).write.parquet(decided))
    rows = spark.read.schema(_DECIDED).parquet(decided)
    totals = (rows.filter("state = 'total'").groupBy("high", "low")
              .agg(F.max("doc_id").alias("largest"), F.sum("n_docs").alias("docs")))
    # Two keys per partition at most.
    shared = F.broadcast(totals.filter(F.col("docs") >= min_docs))
    later = (rows.filter("state = 'open'").join(shared, ["high", "low"])
             .filter(~F.col("doc_id").eqNullSafe(F.col("largest"))).select(*rows.columns))
    dropped = (rows.filter("state = 'drop'").unionByName(later).groupBy("doc_id", "row_key")
               .agg(F.max("n_lines").alias("n_lines"), F.flatten(F.collect_list("lines")).alias("dropped")))
    return dropped.mapInArrow(_bitmaps, "doc_id long, row_key long, keep binary")


def unpack(bitmap: bytes | None, n_lines: int) -> list[bool]:
    """Whether each of ``n_lines`` lines stays; without a bitmap all do."""
    if bitmap is None:
        return [True] * n_lines
    return np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=n_lines).astype(bool).tolist()


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_lines, n_dropped = [], [], []
        for text, bitmap in zip(batch["text"].to_pylist(), batch["keep"].to_pylist(), strict=True):
            lines = (text or "").split("\n")
            stay = unpack(bitmap, len(lines))
            kept.append(text if bitmap is None else "\n".join(x for x, k in zip(lines, stay, strict=True) if k))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - sum(stay))
        hashes = [hashlib.sha256((x or "").encode()).hexdigest() for x in kept]
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()),
             pa.array(n_dropped, pa.int64()), pa.array(hashes)], ["row", "kept", "n_lines", "n_dropped", "kept_sha256"])


def drop_lines(docs: DataFrame, keep: list[str] | None = None, doc_id: str = "doc_id", text: str = "text",
               **limits) -> DataFrame:
    """Every document after line deduplication.

    Returns ``row`` (a struct of the columns ``keep``, all by default), ``kept`` (the text with its
    remaining lines), ``n_lines``, ``n_dropped`` and ``kept_sha256``.
    """
    bitmaps = line_bitmaps(docs, doc_id, text, **limits).withColumnsRenamed({"doc_id": "of", "row_key": "key"})
    own = [docs[f"`{c}`"] for c in (docs.columns if keep is None else keep)]
    source = docs.select(F.struct(*own).alias("row"), docs[f"`{text}`"].alias("text"),
                         docs[f"`{doc_id}`"].cast("long").alias("id"))
    joined = source.join(bitmaps, F.col("id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("key")), "left")
    return joined.select("row", "text", "keep").mapInArrow(
        _apply, f"row {source.schema['row'].dataType.simpleString()}, kept string, n_lines long, n_dropped long, "
                "kept_sha256 string")


def without_shared_lines(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with shared lines removed from the text column; columns stay as they are.

    A document that loses all its lines is dropped: other documents still hold every one of them.
    """
    result = drop_lines(docs, [c for c in docs.columns if c != text], text=text, **options).filter("n_dropped < n_lines")
    return result.select(*(F.col("kept").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of lines, how many it loses, and the SHA-256 of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_lines(docs, keep=["doc_id"]).select("row.doc_id", "n_lines", "n_dropped", "kept_sha256")
