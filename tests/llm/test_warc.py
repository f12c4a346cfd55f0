import base64
import hashlib
import random
from collections import Counter

from fleetwire.llm import warc
from fleetwire.llm.merging import merge_runs
from tests.llm import corpus


def page_rows():
    html = [f"<p>{corpus.words(random.Random(i % 40), 30)}</p>" for i in range(120)]
    html += [None, "", "", "\r\n\r\n", "a\r\n", "a\r\n\r\nWARC/1.1\r\n\r\n", "b\n\r\n\r\n\r\n", "é" * 70_000, "\r", "x: y\r\n\r\nz"]
    rows = [(i, random.Random(i).choice(["http://a.example/x", f"https://www.B.example/{i}?q#f", "é", None, "u\r\nv"]), h) for i, h in enumerate(html)]
    return rows + [rows[3], (None, "http://a.example", html[0])]


def test_round_trip_and_revisits(spark, tmp_path):
    rows = page_rows()
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(4)
    found = warc.archive_report(spark, corpus.write_tables(tmp_path, pages=pages)).collect()
    first = {}
    for i, _, h in rows:
        if i is not None:
            first[h or ""] = min(i, first.get(h or "", i))
    expected = []
    for i, _, h in rows:
        data, holder = (h or "").encode(), first[h or ""]
        again = i is not None and i != holder
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((i, len(data), digest, "revisit" if again else "response", holder if again else None))
    assert Counter(tuple(r)[:5] for r in found) == Counter(expected)
    order = [(r.url_key, r.captured_at, -1 if r.page_id is None else r.page_id) for r in found]
    assert order == sorted(order)


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.archive_report(spark, corpus.write_tables(tmp_path, pages=pages)).count() == 0


def test_loser_tree_merges_any_runs():
    rng = random.Random(2)
    for k in range(0, 9):
        runs = [sorted(rng.randrange(50) for _ in range(rng.randrange(12))) for _ in range(k)]
        assert list(merge_runs([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_url_key():
    assert warc.url_key("http://www.Blog.example.com/a/B?c=1#top") == "com,example,blog)/a/B?c=1"
    assert warc.url_key("") == ")/"
