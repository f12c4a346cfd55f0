"""Jobs on stored subscriptions: filter syntax and what each would receive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import subscriptions as SU
from ..sources.tables import read_table


def validate_topic_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscription with whether its filter is valid, and why not."""
    return SU.validate(read_table(spark, tables_dir, "subscriptions"))


def subscription_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages each valid subscription's filter would have received."""
    subs = SU.validate(read_table(spark, tables_dir, "subscriptions")).filter("is_valid")
    stats = SU.topic_stats(read_table(spark, tables_dir, "messages"))
    matched = SU.match_topics(stats, subs)
    per_sub = matched.groupBy("subscription_id").agg(F.sum("n_rows").alias("_n"))
    return subs.join(per_sub, "subscription_id", "left").select(
        "subscription_id", "client_id", "topic_filter", F.coalesce("_n", F.lit(0)).cast("long").alias("n")
    )


def client_delivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages each consumer would receive over all its valid filters.

    Each message id has one topic, so a client's distinct messages are the
    sum of distinct ids over the distinct topics any of its filters match.
    """
    subs = SU.validate(read_table(spark, tables_dir, "subscriptions")).filter("is_valid")
    stats = SU.topic_stats(read_table(spark, tables_dir, "messages"))
    matched = SU.match_topics(stats, subs)
    client_topics = matched.join(subs.select("subscription_id", "client_id"), "subscription_id").select(
        "client_id", "topic", "n_ids"
    ).distinct()
    per_client = client_topics.groupBy("client_id").agg(F.sum("n_ids").alias("_n"))
    filters = subs.groupBy("client_id").agg(F.count(F.lit(1)).alias("filters"))
    return filters.join(per_client, "client_id", "left").select(
        "client_id", "filters", F.coalesce("_n", F.lit(0)).cast("long").alias("n")
    )


# Each subscription with the reason its filter is rejected (null if valid),
# level by level: empty filter, a misplaced '#', a '+' sharing a level.
VALIDATED_SQL = """
    SELECT subscription_id, client_id, topic_filter, reason IS NULL AS is_valid, reason FROM (
        SELECT *, CASE
            WHEN topic_filter = '' THEN 'empty_filter'
            WHEN list_bool_or(list_transform(lv, lambda x, i: contains(x, '#') AND (x <> '#' OR i <> len(lv))))
                THEN 'hash_misplaced'
            WHEN list_bool_or(list_transform(lv, lambda x: contains(x, '+') AND x <> '+')) THEN 'plus_in_level'
            END AS reason
        FROM (SELECT *, string_split(topic_filter, '/') AS lv FROM subscriptions))
"""
# Does topic levels ``tl`` match filter levels ``fl``, level by level?
MATCH_SQL = """
    (CASE WHEN fl[-1] = '#' THEN len(tl) >= len(fl) - 1 ELSE len(tl) = len(fl) END)
    AND coalesce(list_bool_and(list_transform(fl, lambda x, i: x = '#' OR x = '+' OR x = tl[i])), true)
    AND NOT (fl[1] IN ('+', '#') AND starts_with(topic, '$'))
"""

REFERENCE_SQL = {
    "validate_topic_filters": VALIDATED_SQL,
    "subscription_message_counts": f"""
        SELECT subscription_id, client_id, topic_filter,
               coalesce(sum(CASE WHEN {MATCH_SQL} THEN n END), 0)::BIGINT AS n
        FROM (SELECT *, string_split(topic_filter, '/') AS fl FROM ({VALIDATED_SQL}) WHERE is_valid)
        CROSS JOIN (SELECT topic, string_split(topic, '/') AS tl, count(*) AS n FROM messages GROUP BY topic)
        GROUP BY ALL
    """,
    "client_delivery_counts": f"""
        WITH v AS (SELECT *, string_split(topic_filter, '/') AS fl FROM ({VALIDATED_SQL}) WHERE is_valid),
             m AS (SELECT DISTINCT message_id, topic, string_split(topic, '/') AS tl FROM messages)
        SELECT f.client_id, f.filters, coalesce(h.n, 0)::BIGINT AS n
        FROM (SELECT client_id, count(*) AS filters FROM v GROUP BY client_id) AS f
        LEFT JOIN (SELECT client_id, count(DISTINCT message_id) AS n FROM v JOIN m ON {MATCH_SQL}
                   GROUP BY client_id) AS h USING (client_id)
    """,
}
