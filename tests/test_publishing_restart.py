"""Publishing jobs that are started again send what is new, and nothing twice."""

import os
from collections import Counter
from datetime import datetime, timezone

import pytest

from fleetwire.plans import delivery, live
from fleetwire.schemas import MESSAGES
from fleetwire.session import STATE_DIR_KEY


@pytest.fixture
def state_dir(spark, tmp_path):
    spark.conf.set(STATE_DIR_KEY, str(tmp_path / "state"))
    yield
    spark.conf.unset(STATE_DIR_KEY)


def track(i: int, device: str, ms: int, speed: int) -> tuple:
    payload = f"{device},{ms},1,High,1.5,2.5,3,4,{speed},5,".encode()
    at = datetime(2026, 3, 2, 7 + i // 60, i % 60, tzinfo=timezone.utc)
    return i, f"fleet/r1/{device}/track", 1, False, False, payload, at, None


def add(df, folder, name):
    """One more file of a table, as a growing table gets it."""
    df.coalesce(1).write.parquet(f"{folder}/new-{name}")
    part = next(f for f in os.listdir(f"{folder}/new-{name}") if f.endswith(".parquet"))
    os.link(f"{folder}/new-{name}/{part}", f"{folder}/{name}.parquet")


def test_outbox_stream(spark, tmp_path, state_dir):
    schema = "message_id long, topic string, qos int, line string, created_at timestamp"
    now = datetime.now(timezone.utc)
    folder = str(tmp_path)
    add(spark.createDataFrame([(i, "a", None, f"TIME {i}", now) for i in range(20)], schema), folder, "outbox")
    first = delivery.publish_outbox_stream(spark, folder).collect()
    assert len(first) == 20 == len(delivery.publish_outbox_stream(spark, folder).collect())
    add(spark.createDataFrame([(20, "a", 1, "", now), (21, "a", 1, None, now)], schema), folder, "outbox-2")
    sent = delivery.publish_outbox_stream(spark, folder).collect()
    assert sorted(r.message_id for r in sent) == list(range(21))


def test_replays(spark, tmp_path, state_dir):
    for n, rows in enumerate([range(10), range(5, 16), range(16)]):
        folder = str(tmp_path / f"tables-{n}")
        os.makedirs(folder)
        add(spark.createDataFrame([track(i, "A", 1_000 * i, 5) for i in rows], MESSAGES), folder, "messages")
        sent = live.replay_recorded_tracks(spark, folder).collect()
    assert sorted(r.message_id for r in sent) == list(range(16))


def test_speeding_alerts(spark, tmp_path, state_dir):
    folder = str(tmp_path)
    spark.createDataFrame([("A", "r1"), ("B", "r2")], "device_id string, region string").write.parquet(f"{folder}/devices.parquet")
    # Made-up reports; the last one's time does not fit 64 bits.
    add(spark.createDataFrame([track(1, "A", 600_000, 70), track(2, "A", 600_001, 80), track(3, "B", 0, 65)], MESSAGES), folder, "messages")
    assert [r.line for r in live.publish_speeding_alerts(spark, folder).collect()] == ["ALERT,600000,A,speed over limit"]
    late = [track(4, "A", 1_199_999, 90), track(5, "B", 5, 66), track(6, "B", 10**20, 90)]
    add(spark.createDataFrame(late, MESSAGES), folder, "messages-2")
    for _ in range(2):
        lines = Counter(r.line for r in live.publish_speeding_alerts(spark, folder).collect())
    assert lines == {"ALERT,600000,A,speed over limit": 1, "ALERT,0,B,speed over limit": 1}


@pytest.mark.parametrize("speed, alerts", [(70, 2), (60, 0)])
def test_speeding_alerts_of_a_table_in_parts(spark, tmp_path, speed, alerts):
    spark.createDataFrame([("A", "r1"), ("B", "r2")], "device_id string, region string").write.parquet(f"{tmp_path}/devices.parquet")
    rows = [track(1, "A", 600_000, speed), track(2, "B", 0, speed)]
    spark.createDataFrame(rows, MESSAGES).repartition(2).write.parquet(f"{tmp_path}/messages.parquet")
    assert live.publish_speeding_alerts(spark, str(tmp_path)).count() == alerts


@pytest.mark.parametrize("lines", [20, 0])
def test_outbox_stream_of_a_table_in_parts(spark, tmp_path, lines):
    rows = spark.range(lines).selectExpr("id AS message_id", "'a' AS topic", "1 AS qos", "'TIME' AS line", "now() AS created_at")
    rows.repartition(3).write.parquet(f"{tmp_path}/outbox.parquet")
    sent = delivery.publish_outbox_stream(spark, str(tmp_path)).collect()
    assert sorted(r.message_id for r in sent) == list(range(lines))
