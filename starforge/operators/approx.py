"""Estimates with stated error: distinct counts, quantiles, samples and heavy hitters.

All are single aggregation passes with fixed-size per-group state (HyperLogLog
registers, quantile summaries) that merge across tasks, so a hot group costs
the same as any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of the HyperLogLog sketch (4,096 registers).
DISTINCT_RSD = 0.02
# Groups whose estimate falls below this are recounted exactly.
EXACT_BELOW = 200
# Tasks that share the values of one group.
TASKS_PER_GROUP = 4


def approx_distinct_per_group(df: DataFrame, group_cols: Sequence[str], column: str, name: str,
                              rsd: float = DISTINCT_RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Distinct ``column`` values per group: a HyperLogLog estimate, exact for small groups.

    Groups whose estimate is under ``exact_below`` are recounted exactly from
    their distinct (group, value) pairs, of which there are fewer than
    about ``exact_below`` per group, so the recount stays small.
    """
    g = list(group_cols)
    # a sketch takes kilobytes, so a task gets the values of some groups only; a hot group is shared by several tasks
    dealt = df.select(*g, column).repartition(*g, F.pmod(F.xxhash64(column), F.lit(TASKS_PER_GROUP)))
    est = dealt.groupBy(*g).agg(F.approx_count_distinct(column, rsd).alias("__est"))
    small = est.where(F.col("__est") < exact_below).select(*g)
    exact = (df.join(small, g, "left_semi").select(*g, column).distinct()
             .groupBy(*g).agg(F.count(F.lit(1)).alias("__exact")))
    out = est.join(exact, g, "left")
    return out.select(*g, F.coalesce("__exact", "__est").cast("long").alias(name))


def approx_quantiles(values: DataFrame, column: str, quantiles: Sequence[float], accuracy: int = 10_000,
                     value_name: str = "value") -> DataFrame:
    """One row per quantile with a value whose rank lies within ``1/accuracy`` of ``q * n``."""
    qs = [float(q) for q in quantiles]
    arr = values.agg(F.percentile_approx(column, qs, accuracy).alias("__vals"))
    return arr.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                                             F.col("__vals").alias(value_name))).alias("z")) \
        .select(F.col("z.quantile").alias("quantile"), F.col(f"z.{value_name}").alias(value_name))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the seed, the row and, for repeated rows, their number, so the same rows give the
    same sample however they are partitioned.  After a join on one of the columns the count of repeated
    rows needs no further shuffle.
    """
    block = 10_000  # copies are numbered in blocks, so no array grows with their count
    copies = df.groupBy(*df.columns).agg(F.count("*").alias("__copies"))
    blocks = copies.withColumn("__from", F.explode(F.sequence(F.lit(1), "__copies", F.lit(block))))
    numbered = blocks.withColumn("__copy", F.explode(F.sequence("__from", F.least("__copies", F.col("__from") + block - 1))))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *df.columns, "__copy"), 11) / F.lit(2.0 ** 53)
    return numbered.where(draw < fraction).select(*df.columns)


def frequent_values(df: DataFrame, column: str, min_share: float, share_name: str = "est_share") -> DataFrame:
    """Values of ``column`` (NULL excluded) holding at least ``min_share`` of the non-NULL rows.

    Counts aggregate per task before the shuffle; the shares are exact.
    """
    present = df.where(F.col(column).isNotNull())
    total = present.agg(F.count(F.lit(1))).scalar()
    counted = present.groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    share: Column = F.col("__n") / total
    return counted.where(share >= F.lit(min_share)).select(column, share.alias(share_name))


def frequent_value_sketches(df: DataFrame, period: str, column: str, tracked: int = 4096) -> DataFrame:
    """One row per ``period`` with a sketch of the most frequent non-NULL values of ``column``.

    A sketch has a fixed size and can be merged with those of other periods.  ``tracked`` is the number of
    values it may hold.
    """
    present = df.where(F.col(column).isNotNull())
    return present.groupBy(period).agg(F.expr(f"approx_top_k_accumulate(`{column}`, {tracked})").alias("sketch"), F.count("*").alias("rows"))


def top_values_of_span(sketches: DataFrame, column: str, k: int, count_name: str = "est_rows") -> DataFrame:
    """The ``k`` most frequent values over all given sketches, with estimated counts.

    As long as the span has no more distinct values than the sketches track, counts are exact; beyond, each is
    too high by at most 4 * rows / tracked.
    """
    # grouped by a constant: without a group, a task that holds no sketch would have to send an empty one, which fails
    merged = sketches.groupBy(F.lit("all")).agg(F.expr("approx_top_k_combine(sketch)").alias("sketch"))
    return merged.select(F.inline(F.expr(f"approx_top_k_estimate(sketch, {k})"))).toDF(column, count_name)
