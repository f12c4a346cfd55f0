import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from fleetwire.llm import suffix_runs


def coded(strings, size):
    """A sorted run as prefix lengths and rests."""
    matrix = np.frombuffer(b"".join(strings), dtype=np.uint8).reshape(-1, size)
    order, shared = suffix_runs.sort_run(matrix)
    return [strings[i] for i in order], (shared, b"".join(strings[i][h:] for i, h in zip(order, shared)))


@pytest.mark.parametrize("k", [1, 2, 3, 7])
def test_merge_gives_order_and_shared_prefixes(k):
    rng = random.Random(k)
    size = 9
    runs = [[bytes(rng.choice(b"\0ab\xff") for _ in range(size)) if rng.random() < 0.8 else b"a" * size for _ in range(rng.randint(1, 60))] for _ in range(k)]
    plain, packed = zip(*(coded(r, size) for r in runs))
    merged = list(suffix_runs.merge_front_coded(list(packed), size))
    heads = [iter(r) for r in plain]
    found = [next(heads[run]) for run, _ in merged]
    assert found == sorted(s for r in runs for s in r)
    for (_, shared), a, b in zip(merged[1:], found, found[1:]):
        assert shared == next((i for i in range(size) if a[i] != b[i]), size)


def test_sorting_a_run_does_not_copy_it():
    strings = np.random.default_rng(3).integers(97, 99, size=(40_000, 400), dtype=np.uint8)
    tracemalloc.start()
    order, shared = suffix_runs.sort_run(strings)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < strings.nbytes / 2
    ordered = [strings[i].tobytes() for i in order]
    assert ordered == sorted(ordered)
    assert all(a[:n] == b[:n] and a[n] != b[n] for a, b, n in zip(ordered, ordered[1:], shared[1:]))


def test_no_runs():
    assert list(suffix_runs.merge_front_coded([], 5)) == []


@pytest.mark.parametrize("range_size", [10**6, 50])
def test_repeated_strings_equal_brute_force(spark, monkeypatch, range_size):
    """Also with many ranges and one string that is in most texts."""
    monkeypatch.setattr(suffix_runs, "RANGE_SUFFIXES", range_size)
    monkeypatch.setattr(suffix_runs, "RUN_SUFFIXES", 300)
    rng = random.Random(4)
    rows = [(i, i * 7, 10 * i, bytes(rng.choice(b"ab") for _ in range(rng.randint(12, 25))) if i % 3 else b"z" * 12, i % 5) for i in range(400)]
    texts = spark.createDataFrame(rows, "id bigint, body bigint, first int, text binary, near bigint")
    places = [(i, b, f + s, t[s : s + 12]) for i, b, f, t, _ in rows for s in range(len(t) - 11)]
    seen = Counter(p[3] for p in places)
    found = Counter(map(tuple, suffix_runs.repeated_strings(texts, 12).collect()))
    assert found == Counter(p[:3] for p in places if seen[p[3]] > 1)
    assert suffix_runs.repeated_strings(texts.limit(0), 12).count() == 0
