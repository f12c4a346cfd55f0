import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetwire.llm import simhash
from fleetwire.llm.components import connected_components
from tests.llm import corpus

WHITE = " \t\n\x0b\x0c\r"


def brute_print(text):
    plain = "".join(" " if c in WHITE else chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in plain.split(" ") if w]
    runs = [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(" ".join(r), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    """Smallest position reachable over links of four bits or fewer."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def near_copies(rows):
    rng = random.Random(3)
    out, base = list(rows), next(t for _, t in rows if t and len(t.split()) > 300)
    for i in range(30):
        words = base.split()
        for _ in range(1 + i % 3):
            words[rng.randrange(len(words))] = f"edit{i}"
        out.append((500 + i, " ".join(words)))
    return out


def test_report_equals_brute_force(spark, tmp_path):
    rows = near_copies(corpus.documents())
    found = simhash.near_duplicate_report(spark, corpus.write_tables(tmp_path, documents=corpus.frame(spark, rows))).collect()
    rows.sort(key=lambda r: float("inf") if r[0] is None else r[0])
    prints = [brute_print(t) for _, t in rows]
    expected = Counter((i, f"{p:016x}", rows[g][0]) for (i, _), p, g in zip(rows, prints, brute_groups(prints)))
    assert Counter(map(tuple, found)) == expected


@pytest.mark.parametrize("part_size", [20, 2048])
def test_dense_and_scattered_fingerprints(spark, monkeypatch, part_size):
    """A ball of near fingerprints, large enough for the index and for split buckets, among strangers."""
    monkeypatch.setattr(simhash, "PART_SIZE", part_size)
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(60)]
    prints = {c for c in centres}
    for k in range(300):
        p = centres[k % 3]
        for _ in range(rng.randint(1, 7)):
            p ^= 1 << rng.randrange(64)
        prints.add(p)
    prints = sorted(prints, key=lambda p: int(np.uint64(p).view(np.int64)))
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    groups = connected_components(simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print bigint")))
    found = {r.node: r.component for r in groups.collect()}
    assert [found.get(p, p) for p in signed] == [signed[g] for g in brute_groups(prints)]


def test_one_row_of_each_group_stays(spark):
    rows = near_copies(corpus.documents())
    docs = corpus.frame(spark, rows).withColumns({"root": F.lit(1), "print": F.lit("p"), "row": F.lit(2)})
    out = simhash.drop_near_duplicates(docs)
    assert out.schema.simpleString() == docs.schema.simpleString()
    kept = simhash.near_duplicate_groups(out)
    everything = simhash.near_duplicate_groups(docs)
    assert kept.count() == kept.select("root").distinct().count() == everything.select("root").distinct().count()
    ids = {r.component_id for r in everything.collect()}
    assert {r.doc_id for r in out.collect()} == ids


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(corpus.frame(spark, [])).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = connected_components(links).collect()
    assert len(found) == 199 and {r.component for r in found} == {0}
