"""Choose documents so that each source contributes its target share of words.

A document may belong to several sources. Documents are aggregated by their membership pattern,
and a minimum-cost flow routes the patterns' words to the sources' targets: the first copy of a
text is cheapest and every repetition costs more, so texts repeat only where a target needs it.
Within a pattern, documents are then taken in a seeded random order until its flow is reached.

The flow network has one node per source and per pattern that occurs, whatever the number of
documents; everything that touches documents runs in Spark.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylake.llm.words import blocks, text_bytes
from surveylake.session import fresh_path
from surveylake.sources.tables import read_table

SHARE = 1.5
MAX_COPIES = 2
_BINS = 12  # bits of each of the two histogram levels


def count_words(texts: pa.Array) -> np.ndarray:
    """Runs of characters other than space and U+0009 to U+000D in every text; 0 for a null text."""
    data, offsets = text_bytes(texts)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[offsets < len(data)]
    begins[edges] = inside[edges]
    return np.diff(np.searchsorted(np.flatnonzero(begins), offsets))


def _sizes(texts: pa.Array) -> pa.Array:
    return pa.array(np.concatenate([count_words(texts[a:b]) for a, b in blocks(texts, 4 << 20)] or [[]]), pa.int64())


def word_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float = SHARE,
                 max_copies: int = MAX_COPIES) -> dict[str | None, float]:
    """Target words of every source.

    Sources in code point order (null last) get ``weights`` in turn and share ``share`` times all
    words. No target exceeds ``max_copies`` times its source; the excess goes to the others by weight.
    """
    weight = {s: weights[i % len(weights)]
              for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, free, left = {}, set(sizes), share * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / total > max_copies * sizes[s]}
        if not full:
            return targets | {s: left * weight[s] / total for s in free}
        targets |= {s: float(max_copies * sizes[s]) for s in full}
        free -= full
        left -= sum(targets[s] for s in full)
    return targets


def min_cost_flow(patterns: dict[tuple, int], targets: dict[str | None, float],
                  max_copies: int = MAX_COPIES) -> dict[tuple, float]:
    """Words to take from each membership pattern, by successive cheapest augmenting paths."""
    number = {x: i + 2 for i, x in enumerate([*(("pattern", p) for p in patterns), *(("source", s) for s in targets)])}
    edges: list[list] = []  # to, capacity left, cost; edge i ^ 1 is the reverse of edge i
    out: list[list[int]] = [[] for _ in range(len(number) + 2)]

    def link(a: int, b: int, capacity: float, cost: int) -> None:
        out[a].append(len(edges))
        out[b].append(len(edges) + 1)
        edges.extend([[b, capacity, cost], [a, 0.0, -cost]])

    for pattern, size in patterns.items():
        for copy in range(max_copies):
            link(0, number["pattern", pattern], float(size), copy + 1)
        for source in set(pattern):
            link(number["pattern", pattern], number["source", source], float("inf"), 0)
    for source, target in targets.items():
        link(number["source", source], 1, target, 0)
    while True:
        cost, via, queue = {0: 0}, {}, deque([0])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                b, capacity, price = edges[e]
                if capacity > 1e-6 and cost[a] + price < cost.get(b, 1 << 60):
                    cost[b], via[b] = cost[a] + price, e
                    queue.append(b)
        if 1 not in cost:
            break
        path, node = [], 1
        while node:
            path.append(via[node])
            node = edges[via[node] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount
    return {p: sum(edges[e ^ 1][1] for e in out[number["pattern", p]] if not e % 2) for p in patterns}


def mix_sources(docs: DataFrame, sources: Column, weights: Sequence[float], doc_id: str = "doc_id", text: str = "text",
                keep: list[str] | None = None, share: float = SHARE, max_copies: int = MAX_COPIES,
                seed: int = 0) -> DataFrame:
    """How many words of every document the mix takes.

    ``sources`` is an array column of the sources a document belongs to; null is a source like others,
    and a document without sources is never taken. Returns ``row`` (a struct of the columns ``keep``,
    all by default), ``sources``, ``size`` (words), ``taken`` (words, repetitions counted), and arrays
    ``source_size`` and ``target`` in the order of ``sources``. The same input and seed give the same mix;
    rows that share id and text are taken together.
    """
    spark = docs.sparkSession
    own = [docs[f"`{c}`"] for c in (docs.columns if keep is None else keep)]
    # A random cell out of 2^24 orders the documents.
    cell = F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs[f"`{doc_id}`"], docs[f"`{text}`"]), 64 - 2 * _BINS)
    source = docs.select(F.struct(*own).alias("row"), sources.cast("array<string>").alias("sources"),
                         cell.alias("cell"), F.arrow_udf(_sizes, "long")(docs[f"`{text}`"]).alias("size"))
    source = source.withColumn("sources", F.coalesce("sources", F.array().cast("array<string>")))
    path = fresh_path(spark, "document-sizes")
    source.write.parquet(path)
    sized = spark.read.schema(source.schema).parquet(path)

    patterns = {tuple(r.sources): r.words for r in sized.groupBy("sources").agg(F.sum("size").alias("words")).collect()}
    sizes: dict[str | None, int] = {}
    for pattern, words in patterns.items():
        for s in set(pattern):
            sizes[s] = sizes.get(s, 0) + words
    targets = word_targets(sizes, weights, share, max_copies)
    plan = []
    for pattern, flow in min_cost_flow(patterns, targets, max_copies).items():
        copies = int(min(max_copies, (flow + 1e-3) // patterns[pattern])) if patterns[pattern] else 0
        plan.append((list(pattern), copies, max(0.0, flow - copies * patterns[pattern]),
                     [sizes[s] for s in pattern], [targets[s] for s in pattern]))
    quota = spark.createDataFrame(plan, "sources array<string>, copies int, rest double, source_size array<long>, "
                                        "target array<double>")

    # What is broadcast has one row per pattern, like the flow network above.
    # Take documents up to the cell in which the rest is reached: among 4,096 ranges of cells, then
    # within one. The document whose size comes nearest to what is still missing completes them.
    def reached(frame: DataFrame, level: Column, limits: DataFrame) -> DataFrame:
        bins = frame.groupBy("sources", level.alias("bin")).agg(F.sum("size").alias("words"))
        before = F.sum("words").over(Window.partitionBy("sources").orderBy("bin")) - F.col("words")
        return (bins.withColumn("before", before).join(F.broadcast(limits), "sources")
                .filter((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
                .select("sources", "bin", (F.col("rest") - F.col("before")).alias("rest")))

    ranges = reached(sized, F.shiftright("cell", _BINS), quota.select("sources", "rest")).withColumnRenamed("bin", "range")
    inside = sized.join(F.broadcast(ranges.select("sources", "range")), "sources").filter(F.shiftright("cell", _BINS) == F.col("range"))
    cuts = reached(inside, F.col("cell"), ranges.select("sources", "rest")).toDF("sources", "cut", "missing")
    off = F.abs(F.col("size") - F.col("missing"))
    last = (sized.join(F.broadcast(cuts), "sources").filter((F.col("cell") >= F.col("cut")) & (off < F.col("missing")))
            .groupBy("sources").agg(F.min_by(F.struct("cell", "size"), F.struct(off, "cell")).alias("last")))
    chosen = quota.join(cuts, "sources", "left").join(last, "sources", "left")
    once_more = F.coalesce((F.col("cell") < F.col("cut")) | (F.struct("cell", "size") == F.col("last")),
                           F.col("cell") < F.col("cut"), F.lit(False))
    return sized.join(F.broadcast(chosen), "sources").select(
        "row", "sources", "size", "source_size", "target",
        (F.col("size") * (F.col("copies") + once_more.cast("int"))).alias("taken"))


def source_mix(spark: SparkSession, data_dir: str, weights: Sequence[float] = (3, 1, 2)) -> DataFrame:
    """Per document: doc_id, size, source_size, target (words of its source) and taken (words in the mix)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mix = mix_sources(docs, F.array("source"), weights, keep=["doc_id"])
    return mix.select("row.doc_id", "size", F.col("source_size")[0].alias("source_size"),
                      F.col("target")[0].alias("target"), "taken")
