"""The hand-over from stored to live messages counts every report once."""

from datetime import datetime, timezone

import pytest

from fleetwire.schemas import MESSAGES
from fleetwire.streaming import odometers


def reports(spark, ids):
    """Made-up reports of ``i`` feet; the sender time of some is late or does not fit 64 bits."""
    now = datetime(2026, 3, 2, tzinfo=timezone.utc)
    times = [1_000, 10**25, 5]
    rows = [
        (i, "fleet/r/d/track", 1, False, False, f"{'ab'[i % 2]},{times[i % 3] * (i + 1)},1,High,0,0,{i},0,0,0".encode(), now, None)
        for i in ids
    ]
    return spark.createDataFrame(rows, MESSAGES)


def test_nothing_counted_yet(spark, tmp_path):
    assert odometers.read_odometers(spark, str(tmp_path)).count() == 0
