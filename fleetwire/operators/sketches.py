"""Approximate, bounded-memory summaries: distinct counts and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Theta sketch size: exact up to 2**14 = 16,384 distinct values, then about
# 1 / sqrt(16384) = 0.8% relative standard error.
THETA_LG_NOM_ENTRIES = 14


def approx_distinct(df: DataFrame, group: Column | str, value: str, out: str) -> DataFrame:
    """Estimated distinct ``value`` count per ``group`` from a theta sketch.

    The sketch skips empty strings, so string values are prefixed with one
    fixed character first; the mapping is one-to-one, so the empty string
    counts as a value like any other. Nulls are not counted.
    """
    v = F.col(value)
    if isinstance(df.schema[value].dataType, T.StringType):
        v = F.concat(F.lit("k"), v)
    sketch = F.theta_sketch_agg(v, THETA_LG_NOM_ENTRIES)
    return df.groupBy(group).agg(F.theta_sketch_estimate(sketch).cast("long").alias(out))


# Values that the heavy-hitter summary follows at once, in a task and in the merge.
# Its counts are then off by less than 0.0002 of all rows.
TRACKED_ITEMS = 32_768


def heavy_hitters(df: DataFrame, key: str, share: float, tolerance: float = 0.05) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their estimated share.

    One pass: every task keeps a frequent-items summary of fixed size, and the
    summaries are merged. Keys from ``share * (1 - tolerance)`` on are reported, so
    that an estimate slightly too low loses none. Rows without a key count towards
    all rows, but null is never reported.
    """
    least = share * (1 - tolerance)
    # No more keys than this can reach the least share; one more place for null.
    places = math.ceil(1 / least) + 1
    summary = df.agg(
        F.expr(f"approx_top_k(`{key}`, {places}, {TRACKED_ITEMS})").alias("_top"), F.count(F.lit(1)).alias("_rows")
    )
    found = summary.select(F.explode("_top").alias("_key"), "_rows")
    return found.select(
        F.col("_key.item").alias(key), (F.col("_key.count") / F.col("_rows")).alias("approx_share")
    ).filter(F.col(key).isNotNull() & (F.col("approx_share") >= least))
