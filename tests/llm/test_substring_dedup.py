import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetwire.llm import substring_dedup
from tests.llm import corpus


def brute_force(rows, size):
    seen = Counter()
    for i, t in rows:
        data = (t or "").encode() if i is not None else b""
        seen.update(data[s : s + size] for s in range(len(data) - size + 1))
    out = []
    for i, t in rows:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - size + 1 if i is not None else 0):
            if seen[data[s : s + size]] > 1:
                gone[s : s + size] = b"\1" * size
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return Counter(out)


def overlapping_rows():
    """Passages of all lengths around the limit, cut and joined so that partners overlap."""
    rng = random.Random(12)
    source = corpus.words(rng, 900)
    rows = []
    for i in range(120):
        parts = []
        for _ in range(rng.randint(1, 3)):
            a = rng.randrange(len(source) - 700)
            parts.append(source[a : a + rng.choice([380, 399, 400, 401, 420, 500, 690])] if i % 2 else corpus.words(rng, 60))
        rows.append((1000 + i, rng.choice(["", "é", "\n"]).join(parts)))
    return rows


@pytest.mark.parametrize("size", [400, 40])
def test_rows_equal_brute_force(spark, size):
    rows = [r for r in corpus.documents() if r[1] is None or len(r[1]) < 8000] + overlapping_rows()
    rows += [(3000, "ab" * 450), (3001, "z" * 401), (3002, "y" * 400), (3003, "日本" * 90)]
    found = substring_dedup.without_repeated_strings(corpus.frame(spark, rows), size).select("row.doc_id", "cut.*").collect()
    found = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found)
    assert found == brute_force(rows, size)


def test_report_and_empty_table(spark, tmp_path):
    rows = overlapping_rows()
    folder = corpus.write_tables(tmp_path / "a", documents=corpus.frame(spark, rows))
    assert Counter(map(tuple, substring_dedup.repeated_string_report(spark, folder).collect())) == brute_force(rows, 400)
    folder = corpus.write_tables(tmp_path / "b", documents=corpus.frame(spark, []))
    assert substring_dedup.repeated_string_report(spark, folder).count() == 0


def test_only_texts_with_repeats_are_cut(spark, monkeypatch):
    """Whole texts take no worker for a function that has nothing to remove."""
    kind = "struct<kept: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>"
    monkeypatch.setattr(substring_dedup, "_cut", lambda size: lambda *columns: F.raise_error(F.lit("nothing to cut")).cast(kind))
    rows = [(1, "é" + corpus.words(random.Random(5), 200)), (2, ""), (3, None), (None, "short")]
    found = substring_dedup.without_repeated_strings(corpus.frame(spark, rows)).select("row.doc_id", "cut.*").collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found) == brute_force(rows, 400)
