"""Exact order statistics per key, without gathering a key's rows in one task.

Rows are first counted per ``(key, value)`` with map-side partial aggregation
(``value_counts``). ``values_at_ranks`` then finds, for every key, the value at
chosen ranks (for example ``ceil(n/2)`` for a lower median) on these counts:

1. running totals over coarse buckets ``value >> bits`` locate the bucket that
   holds each rank;
2. running totals inside that bucket locate the value.

Every group is bounded by the value range (at most ``2**bits`` distinct values
per bucket), never by the number of rows of a key, so a hot key does not
create a hot task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_of(fraction: float) -> Column:
    """Rank ``ceil(fraction * n)`` (at least 1), given a column ``_n``.

    The fraction is taken as an exact ratio and the ceiling is computed in
    integers, so no rounding error can move the rank at any ``n``.
    """
    ratio = Fraction(str(fraction)).limit_denominator(1_000_000)
    num, den = ratio.numerator, ratio.denominator
    return F.greatest(F.lit(1).cast("long"), F.expr(f"(_n * {num} + {den - 1}) div {den}"))


def value_counts(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key``, ``value`` and ``n_rows``: how often each key has each value."""
    return df.groupBy(key, value).agg(F.count(F.lit(1)).alias("n_rows"))


def values_at_ranks(
    counts: DataFrame,
    key: str,
    value: str,
    ranks: dict[str, Column],
    bits: int = 16,
) -> DataFrame:
    """One row per ``key``: ``n`` and, for each name in ``ranks``, the value
    at that 1-based rank in ascending order.

    ``counts`` comes from ``value_counts`` over an integral column; nulls are left
    out. ``ranks`` maps an output name to a rank expression over ``_n`` (the key's
    row count), e.g. ``{"median_ms": rank_of(0.5)}``.
    """
    fine = counts.filter(F.col(value).isNotNull()).withColumn("_b", F.shiftright(value, bits))
    upward = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    buckets = (
        fine.groupBy(key, "_b").agg(F.sum("n_rows").alias("_c"))
        .withColumn("_below", F.sum("_c").over(upward) - F.col("_c"))
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(key)))
    )
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), r.alias("rank")) for name, r in ranks.items()])
    rank = F.col("_t.rank") - F.col("_below")
    targets = (
        buckets.withColumn("_t", F.explode(wanted))
        .filter((rank > 0) & (rank <= F.col("_c")))
        .select(key, "_b", "_n", F.col("_t.name").alias("_name"), rank.alias("_r"))
    )
    inside = Window.partitionBy(key, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    fine = fine.withColumn("_upto", F.sum("n_rows").over(inside))
    picked = targets.join(fine, [key, "_b"]).filter(
        (F.col("_r") > F.col("_upto") - F.col("n_rows")) & (F.col("_r") <= F.col("_upto"))
    )
    return picked.groupBy(key).agg(
        F.first("_n").alias("n"), *[F.max(F.when(F.col("_name") == name, F.col(value))).alias(name) for name in ranks]
    )
