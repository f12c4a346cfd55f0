"""Receiving loses and doubles nothing when tasks die, run twice or start again."""

import sys
import threading
import time
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from fleetwire.operators import tracks

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def message(i: int) -> dict:
    now = datetime(2026, 3, 2, 6, 0, i % 60, tzinfo=timezone.utc)
    return dict(message_id=i, topic=f"t/{i % 3}", qos=1, dup=False, retained=False, payload=b"%d" % i, received_at=now, received_by=None)


class Queue:
    """Made up for the test: a broker that delivers parts of two messages until they are confirmed."""

    confirmed: set = set()
    dies_after = None  # parts that a connection confirms before it breaks
    pause = None  # waited for before the second part is confirmed

    def __init__(self, options):
        self.left = self.dies_after

    def receive(self, filters, receiver, receivers, wait_s):
        for part in range(5):
            if str(part) not in self.confirmed:
                yield str(part), iter([message(2 * part), message(2 * part + 1)])

    def confirm(self, part):
        if self.left == 0:
            raise ConnectionError("broken")
        if self.left is not None:
            self.left -= 1
        if self.pause and part == "1":
            self.pause.wait()
        self.confirmed.add(part)

    def close(self):
        pass


def stored_ids(spark, folder) -> list[int]:
    return sorted(r.message_id for r in spark.read.parquet(str(folder)).collect())


def test_text_alone_decides_whether_a_track_is_valid(spark):
    # Made-up lines: numbers that fit the layout but not their types.
    lines = [
        (1, b"d,99999999999999999999,1,High,1,2,3,4,5,6"),
        (2, b"d,1700000000000,99999999999,High,1,2,3,4,5,6,,"),
        (3, b"d,1700000000000,1,High,1,2,3,4,5,x"),
    ]
    rows = tracks.parse_tracks(spark.createDataFrame(lines, "message_id long, payload binary")).orderBy("message_id").collect()
    assert [r.is_valid for r in rows] == [True, True, False]
    assert rows[0].track_time is None and rows[0].sensor == 1
    assert rows[1].track_time is not None and rows[1].sensor is None and rows[1].course_degree == 6
