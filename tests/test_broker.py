"""The broker connector over the spool client: publishing, receipts and the
subscription stream, on small rows built here."""

import sys
import tempfile

import pytest
from pyspark import cloudpickle

from fleetwire.functions.topics import topic_matches, topic_matches_filter
from fleetwire.operators.subscriptions import match_topics

cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Made-up outbound messages, with odd ones: an empty payload, invalid
# UTF-8, a missing QoS, a topic with an empty level and a repeated id.
ROWS = [
    (2, "ops/alerts/east", 0, b"TRK1,1700000000000,1"),
    (3, "ops/alerts/west", None, b""),
    (4, "fleet/east/TRK1/replay", 1, b"\xff\xfe broken"),
    (5, "fleet//TRK2/replay", 1, "café,1".encode()),
    (5, "fleet//TRK2/replay", 1, "café,1".encode()),
    (6, "other/topic", 0, b"x"),
] + [(i, f"ops/alerts/r{i % 3}", i % 2, f"line {i}".encode()) for i in range(7, 120)]


def _outbound(spark):
    return spark.createDataFrame(ROWS, "message_id long, topic string, qos int, payload binary")


def _spool():
    return tempfile.mkdtemp(prefix="spool-")


TOPICS = ["a", "a/b", "a/b/c", "a//c", "/a", "", "$SYS/a", "b/a", "a/b/", "A/b"]
FILTERS = ["a", "a/#", "#", "+", "+/+", "a/+", "a/+/c", "+/a", "$SYS/#", "a/b/+", "/+", "+/#"]


def test_python_matcher_agrees_with_column_matcher(spark):
    df = spark.createDataFrame([(t,) for t in TOPICS], "topic string")
    for f in FILTERS:
        spark_hits = {r.topic for r in df.filter(topic_matches("topic", f)).collect()}
        assert spark_hits == {t for t in TOPICS if topic_matches_filter(t, f)}, f


def test_stored_filters_are_matched_level_by_level(spark):
    topics = [*TOPICS, "a/+", "#", "a/#", "+/b", "//", "$SYS"]
    stats = spark.createDataFrame([(t, 1) for t in topics], "topic string, n_rows int")
    filters = FILTERS + ["a", "//", "a/b/c/d/#", "$SYS", "nothing/here"]
    subs = spark.createDataFrame(list(enumerate(filters)), "subscription_id long, topic_filter string")
    found = sorted((r.subscription_id, r.topic) for r in match_topics(stats, subs).collect())
    # Topics that hold wildcards are matched by wildcards only.
    want = [(i, t) for i, f in enumerate(filters) for t in topics if topic_matches_filter(t, f)]
    assert found == sorted(want)
    assert match_topics(stats, subs.limit(0)).count() == 0
