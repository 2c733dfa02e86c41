"""Group documents whose SimHash fingerprints differ in few bits: balls that meet in the middle.

A fingerprint has a bit set when more than half of the document's runs of three words have it set in
their hash. Two fingerprints at a distance of two meet when both send out all variants at a distance of
one. For a third differing bit, every fingerprint does so three times, each time without one third of
its bits: a third that holds a difference can be left out, and what remains differs in two bits at most.
That makes 131 variants, where balls around whole fingerprints would need 2,081.

Equal fingerprints count once. The ones that share a variant lie in one task, which checks their distances
and reports as many links as connect them, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.llm.links import connected, stored
from surveylake.sources.tables import read_table

SHINGLE = 3
DISTANCE = 3
SEED = 42
_THIRDS = (range(0, 21), range(21, 42), range(42, 64))
_PART = 1 << 16


def fingerprint(text: bytes | None) -> int:
    """SimHash of a text; 0 when it has no words. A-Z count as a-z, words end at ASCII white space."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[k:] for k in range(SHINGLE)), strict=False)) if len(words) >= SHINGLE else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in runs), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _PART):
        ones += np.unpackbits(hashes[at:at + _PART].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits as a long) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py()) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return (docs.select(docs[f"`{doc_id}`"].cast("long").alias("id"), docs[f"`{text}`"].cast("binary").alias("text"))
            .mapInArrow(run, "id long, fingerprint long"))


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give rows joined by links (a, b) the smallest group among them; ``group`` points to its first row."""
    while len(a):
        a, b = group[a], group[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(further := group[group], group):
            group[:] = further


def bucket_links(bucket: np.ndarray, found: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a bucket that near ones connect. Rows are sorted by bucket.

    Each row is compared with the next, the one after and so on, until its bucket ends or is connected.
    """
    n = len(bucket)
    begins = np.r_[True, bucket[1:] != bucket[:-1]]
    first = np.maximum.accumulate(np.where(begins, np.arange(n), 0))
    group, at, lag, links = np.arange(n), np.arange(n), 0, [np.zeros((2, 0), found.dtype)]
    while len(at):
        lag += 1
        at = at[at + lag < n]
        at = at[first[at] == first[at + lag]]
        near = at[np.bitwise_count((found[at] ^ found[at + lag]).view(np.uint64)) <= distance]
        near = near[group[near] != group[near + lag]]
        if len(near):
            links.append(np.stack([found[near], found[near + lag]]))
            _merge(group, near, near + lag)
        if lag & (lag - 1) == 0:
            unconnected = np.zeros(n, bool)
            unconnected[first[group != first]] = True
            at = at[unconnected[first[at]]]
    a, b = np.concatenate(links, axis=1)
    return np.minimum(a, b), np.maximum(a, b)


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column ``fingerprint``, no repeats) that chains of at most
    ``DISTANCE`` differing bits connect."""
    variants = [(((1 << 64) - 1) ^ sum(1 << i for i in third), flip) for third in _THIRDS
                for flip in [0, *(1 << i for i in range(64) if i not in third)]]
    signed = [[int(np.uint64(x).view(np.int64)) for x in v] for v in variants]
    masks = F.explode(F.array(*(F.struct(F.lit(kept).alias("kept"), F.lit(flip).alias("flip")) for kept, flip in signed)))
    dealt = (distinct.select("fingerprint", masks.alias("m"))
             .select(F.col("fingerprint").bitwiseAND(F.col("m.kept")).bitwiseXOR(F.col("m.flip")).alias("bucket"), "fingerprint")
             .repartition("bucket").sortWithinPartitions("bucket", "fingerprint"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(parts: list[np.ndarray]) -> pa.RecordBatch:
            a, b = bucket_links(*np.concatenate(parts, axis=1), DISTANCE)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()])
            if held and len(rows[0]) and rows[0, -1] != held[-1][0, -1]:  # a bucket is complete when the next begins
                cut = np.searchsorted(rows[0], rows[0, -1])
                yield links([*held, rows[:, :cut]])
                held = [rows[:, cut:]]
            elif len(rows[0]):
                held.append(rows)
        if held:
            yield links(held)

    return dealt.mapInArrow(run, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` and ``component`` (the smallest id that links reach) of every document.

    Null, empty and blank texts have fingerprint 0. Documents without an id take part; their component is
    null only if no document in it has an id.
    """
    found = stored(fingerprints(docs, doc_id, text), "fingerprints")
    distinct = stored(found.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    groups = connected(stored(near_fingerprints(distinct), "links"))
    grouped = distinct.join(groups, F.col("fingerprint") == F.col("key"), "left").select(
        F.col("fingerprint").alias("of"), "least", F.coalesce("group", "fingerprint").alias("group"))
    least = grouped.groupBy("group").agg(F.min("least").alias("component"))
    return found.join(grouped.join(least, "group"), F.col("fingerprint") == F.col("of")).select("id", "fingerprint", "component")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: doc_id, fingerprint in hexadecimal, and component_id, the smallest doc_id it is linked with."""
    found = simhash_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
