"""Matching many stored topic filters against many topics, level by level.

Naively every topic is compared with every filter. Here the beginnings of all filters
(``fleet``, ``fleet/+``, ``fleet/+/+`` ...) form one table. Every topic walks down from its
first level: it may go on with the level's own name or with ``+``, or end with ``#``, and
only ways that are the beginning of some filter survive the join of each level. What
arrives at the end is the text of the filters that match. The joins grow with topics and
their matches, and nothing about the filters but their depth is read on the driver.

Messages are first reduced to one row per distinct topic (with row and
distinct-id counts, aggregated map-side), so the walk works on topics, not messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import topics as TP

def validate(subs: DataFrame) -> DataFrame:
    """Subscriptions with ``is_valid`` and ``reason`` for their filter."""
    reason = TP.filter_problem("topic_filter")
    return subs.select(
        "subscription_id", "client_id", "topic_filter", reason.isNull().alias("is_valid"), reason.alias("reason")
    )


def topic_stats(messages: DataFrame) -> DataFrame:
    """``topic, n_rows, n_ids`` per distinct topic (repeats in ``n_rows``)."""
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("message_id").alias("n_ids")
    )


def _next_ways(level: int) -> Column:
    """Where a topic's way ``_way`` (filter text so far, ended or not) can lead at ``level``."""
    levels, text = F.split("topic", "/"), F.col("_way.text")

    def way(name: Column, ended: bool) -> Column:
        return F.struct((name if level == 0 else F.concat_ws("/", text, name)).alias("text"), F.lit(ended).alias("ended"))

    name = F.get(levels, F.lit(level))
    by_name = F.when(name.isNotNull() & ~name.isin("+", "#"), way(name, False))
    rest = F.when(name.isNull(), F.struct(text.alias("text"), F.lit(True).alias("ended")))
    wild = [F.when(name.isNotNull(), way(F.lit("+"), False)), way(F.lit("#"), True)]
    if level == 0:  # a leading wildcard matches no topic of the broker's own
        wild = [F.when(~F.col("topic").startswith("$"), w) for w in wild]
    return F.when(F.col("_way.ended"), F.array("_way")).otherwise(F.array_compact(F.array(by_name, rest, *wild)))


def match_topics(stats: DataFrame, valid_subs: DataFrame) -> DataFrame:
    """``subscription_id`` with every matching row of ``stats``."""
    levels = F.split("topic_filter", "/")
    depth = valid_subs.agg(F.max(F.size(levels))).first()[0] or 0
    beginnings = F.transform(F.sequence(F.lit(1), F.size(levels)), lambda n: F.concat_ws("/", F.slice(levels, F.lit(1), n)))
    beginnings = valid_subs.select(F.explode(beginnings).alias("_beginning")).distinct()
    walk = stats.withColumn("_way", F.struct(F.lit("").alias("text"), F.lit(False).alias("ended")))
    for level in range(depth + 1):
        walk = walk.withColumn("_way", F.explode(_next_ways(level)))
        walk = walk.join(beginnings, F.col("_way.text") == F.col("_beginning"), "left_semi")
    filters = valid_subs.select("subscription_id", "topic_filter")
    return walk.filter("_way.ended").join(filters, F.col("_way.text") == F.col("topic_filter")).drop("_way", "topic_filter")
