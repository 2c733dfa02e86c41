"""Statistics over answers and arrival delays: association tests, quantiles, sketches, samples.

Exact statistics aggregate first and finish over the small aggregated relation. The
approximate ones use Spark's mergeable sketches (HyperLogLog, frequent items, quantile
summaries): each task builds a sketch of bounded size and only sketches are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylake.functions.answers import answer_is, count_when, null_safe_key, ratio
from surveylake.functions.timestamps import seconds_between
from surveylake.schema import STRING_COLUMNS


def chi_square_association(df: DataFrame, target: str = "treatment", classes: Sequence[str] = ("Yes", "No"),
                           columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson chi-square of each answer column against ``target`` (restricted to ``classes``).

    Cells are counted in one pass over all columns. Observed cells add (o - e)^2 / e and the empty ones
    their e, which is n minus the e of the observed cells; all in floating point, so counts of any size fit.
    dof = (values - 1) * (target classes present - 1); with no rows the statistic is NULL.
    """
    cols = [c for c in (columns or STRING_COLUMNS) if c != target]
    base = df.where(F.col(target).isin(list(classes)))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]))
    cells = (base.select(F.col(target).alias("_t"), pairs.alias("p"))
             .where(F.col("p.value").isNotNull())
             .groupBy("p.column_name", "p.value", "_t").agg(F.count(F.lit(1)).alias("o")))
    return association_of_cells(cells, cols)


def association_of_cells(cells: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The statistics of counted cells: column_name, value, _t (target class) and o (rows)."""
    by_col = Window.partitionBy("column_name")
    cells = (cells
             .withColumn("row_total", F.sum("o").over(Window.partitionBy("column_name", "value")))
             .withColumn("col_total", F.sum("o").over(Window.partitionBy("column_name", "_t")))
             .withColumn("n", F.sum("o").over(by_col)))
    expected = F.col("row_total").cast("double") * F.col("col_total") / F.col("n")
    stats = cells.groupBy("column_name").agg(
        F.first("n").alias("n"),
        (F.sum(F.pow(F.col("o") - expected, 2) / expected) + F.greatest(F.first("n") - F.sum(expected), F.lit(0.0))).alias("statistic"),
        ((F.count_distinct("value") - 1) * (F.count_distinct("_t") - 1)).cast("bigint").alias("dof"),
    )
    names = cells.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(stats, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("n") > 0, F.col("statistic")).alias("statistic"),
        F.coalesce(F.col("dof"), F.lit(0)).cast("bigint").alias("dof"),
    )


def arrival_delays(feed: DataFrame) -> DataFrame:
    """Feed rows with an event time: country and delay = arrived_at - Timestamp in seconds."""
    return feed.where(F.col("Timestamp").isNotNull()).select(
        F.col("Country").alias("country"),
        seconds_between(F.col("arrived_at"), F.col("Timestamp")).alias("delay"))


def lateness_quantiles(feed: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Exact delay percentiles per country: the smallest delay d with at least q * n delays <= d.

    Delays are first counted per (country, delay) with a map-side combine. Running counts are
    then kept per country and hour of delay, so a country with very many distinct delays is
    spread over several tasks. The few totals per hour give each hour's offset within its
    country, and offset + running count is a delay's global cumulative count. The percentile is
    the first delay whose cumulative count reaches ceil(q * n).
    """
    counted = arrival_delays(feed).groupBy("country", "delay").agg(F.count(F.lit(1)).alias("k"))
    ranged = counted.withColumn("part", F.floor(F.col("delay") / 3600))
    running = Window.partitionBy("part", "country").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("local_cum", F.sum("k").over(running))
    totals = local.groupBy("country", "part").agg(F.sum("k").alias("part_rows"))
    before = Window.partitionBy("country").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals.withColumn("offset", F.coalesce(F.sum("part_rows").over(before), F.lit(0)))
               .withColumn("n", F.sum("part_rows").over(Window.partitionBy("country")))
               .select(F.col("country").alias("o_country"), F.col("part").alias("o_part"), "offset", "n"))
    joined = local.join(offsets, (F.col("part") == F.col("o_part")) & F.col("country").eqNullSafe(F.col("o_country")))
    cum = joined.select("country", "delay", (F.col("offset") + F.col("local_cum")).alias("cum"), "n")
    picks = []
    for q in quantiles:
        need = F.ceil(F.lit(q) * F.col("n"))
        picks.append(F.min(F.when(F.col("cum") >= need, F.col("delay"))).alias(f"p{int(round(q * 100))}"))
    return cum.groupBy("country").agg(F.max("n").cast("bigint").alias("n"), *picks)


def approx_lateness_quantiles(feed: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                              accuracy: int = 10_000) -> DataFrame:
    """Delay percentiles per country from mergeable quantile summaries (rank error 1/accuracy)."""
    delays = arrival_delays(feed)
    agg = delays.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay", list(quantiles), accuracy).alias("_q"))
    return agg.select("country", "n", *[F.col("_q")[i].alias(f"p{int(round(q * 100))}")
                                        for i, q in enumerate(quantiles)])


def approx_distinct_profiles(df: DataFrame, columns: Sequence[str] = STRING_COLUMNS, lg_k: int = 14) -> DataFrame:
    """Per country: exact rows and an HLL estimate of distinct answer profiles.

    A profile is the tuple of answers with NULL kept apart from every string; it is hashed to
    64 bits and fed to a HyperLogLog sketch (2^lg_k buckets, about 0.8% error at lg_k 14).
    """
    profile = F.xxhash64(*[null_safe_key(c) for c in columns])
    return df.groupBy(F.col("Country").alias("country")).agg(
        F.count(F.lit(1)).alias("respondents"),
        F.hll_sketch_estimate(F.hll_sketch_agg(profile, lg_k)).cast("double").alias("distinct_estimate"))


def approx_heavy_countries(df: DataFrame, min_share: float = 0.045, max_items: int = 4096) -> DataFrame:
    """Countries holding at least ``min_share`` of all rows, with approximate counts.

    A frequent-items sketch keeps at most ``max_items`` counters per task; its count error
    is a small fraction of the row total. The row total comes from the same single pass.
    """
    k = int(1 / min_share) + 2
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 F.expr(f"approx_top_k(Country, {k}, {max_items})").alias("_top"))
    items = agg.select("_n", F.explode("_top").alias("t"))
    return (items.where(F.col("t.item").isNotNull() & (F.col("t.count") >= F.lit(min_share) * F.col("_n")))
            .select(F.col("t.item").alias("country"), F.col("t.count").cast("bigint").alias("estimated_rows")))


def sampled_treatment_rate(df: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Each country's treatment rate estimated from a Bernoulli sample of the rows.

    ``sample`` without replacement draws each row independently inside its task, so only the
    sampled rows reach the aggregation.
    """
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    agg = sample.groupBy(F.col("Country").alias("country")).agg(
        F.count(F.lit(1)).alias("sample_rows"),
        count_when(answer_is("treatment", "Yes")).alias("_yes"))
    return agg.select("country", "sample_rows", ratio(F.col("_yes"), F.col("sample_rows")).alias("estimated_rate"))
