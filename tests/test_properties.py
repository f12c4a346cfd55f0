"""Properties of the core operators against plain-Python brute force, on
random rows generated here."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetwire.functions import payloads as P

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
EPOCH = datetime(2026, 3, 2, tzinfo=timezone.utc)

# Keys include the empty string and repeats; times include exact window
# boundaries (multiples of 5 s) and repeated instants.
rows = st.lists(
    st.tuples(
        st.sampled_from(["", "TRK1", "TRK2", "trk1", "T,3"]),
        st.one_of(st.integers(0, 600_000), st.integers(0, 120).map(lambda k: k * 5000)),
    ),
    min_size=1,
    max_size=300,
)


def _frame(spark, data):
    return spark.createDataFrame(
        [(k, EPOCH + timedelta(milliseconds=ms)) for k, ms in data], "device_id string, received_at timestamp"
    )


def _end_ms(ts):
    return int((ts.replace(tzinfo=timezone.utc) - EPOCH).total_seconds() * 1000)


texts = st.lists(st.text(st.characters(exclude_categories=["Cs"]), max_size=40), min_size=1, max_size=50)


@SETTINGS
@given(texts)
def test_decode_inverts_encode(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    back = df.select("i", P.decode_payload(P.encode_utf8("line")).alias("line")).collect()
    assert sorted((r.i, r.line) for r in back) == list(enumerate(lines))


def _jdk_split(line):
    """The JDK's ``String.split(",")``: trailing empty fields dropped, and a
    line of only commas has no fields; the empty line is one empty field."""
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(st.lists(st.text(alphabet=",a b\né", max_size=12), min_size=1, max_size=80))
def test_split_follows_the_jdk_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = df.select(
        "i", P.split_fields("line").alias("f"), P.field_count("line").alias("n"), P.first_field("line").alias("k")
    ).collect()
    for r in got:
        want = _jdk_split(lines[r.i])
        assert list(r.f) == want, repr(lines[r.i])
        assert r.n == len(want)
        assert r.k == (want[0] if want else None)


@SETTINGS
@given(st.lists(st.text(alphabet="TIMERx,", max_size=20), min_size=1, max_size=50))
def test_stamp_replaces_every_token(spark, lines):
    at = F.lit("2026-03-02 12:00:00").cast("timestamp")
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = df.select("i", P.stamp_time("line", at).alias("s")).collect()
    assert sorted((r.i, r.s) for r in got) == [(i, s.replace("TIME", "1772452800000")) for i, s in enumerate(lines)]
