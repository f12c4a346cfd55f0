"""The audit equals running the filters one after the other, in every order."""

import itertools
import re

from pyspark.sql import functions as F

from fleetwire.llm import filter_audit as fa
from tests.llm import corpus

# Made-up texts that fail different sets of filters.
DISTINCT = " ".join(f"word{i}" for i in range(120))
TEXTS = [
    DISTINCT, DISTINCT, DISTINCT + " $", DISTINCT.upper(), "short", "short", "SHORT & LOUD", "", None, None, " \t\n",
    "same " * 150, "same " * 150 + "|", "Same " * 30 + DISTINCT, "été\x1cà\x85b", DISTINCT, "A" + "b" * 9, "AA" + "b" * 9,
]


def fails(rows):
    """Per row, the letters of the filters it fails."""
    out = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        bad = "A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words))
        bad += "C" * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        bad += "E" * any((t or "") == text and i < doc_id for i, t, *_ in rows)
        out.append(bad)
    return out


def expected(rows, labels):
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    all_fails, result, shapley = fails(rows), {}, {}
    for part in {r[2] or "" for r in rows}:
        docs = [(r[0], bad) for r, bad in zip(rows, all_fails) if (r[2] or "") == part]
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                lost = [i for i, bad in left if f in bad]
                left = [(i, bad) for i, bad in left if f not in bad]
                shapley[part, f] = shapley.get((part, f), 0) + len(lost)
                failing = sum(f in bad for _, bad in docs)
                result[part, "".join(order), step] = (
                    len(left), len(lost), failing - len(lost), sum(bad == f for _, bad in docs),
                    len(good & set(lost)), len(toxic & set(lost)),
                )
    return {(p, o, s): (*counts, shapley[p, o[s - 1]]) for (p, o, s), counts in result.items()}


def run(spark, rows, labels):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n int, part int, failed int").repartition(4)
    out = fa.filter_audit(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int, lang string"))
    return {tuple(r)[:3]: tuple(r)[3:] for r in out.collect()}


def test_equals_filtering_in_every_order(spark):
    langs = ["en", None, "", "de", "en"]
    texts = TEXTS * 3 + [t for _, t in corpus.documents() if t]
    rows = [(1000 - 7 * i, t, langs[i % 5], i, 0, 0) for i, t in enumerate(texts)]
    labels = [(r[0], r[3] % 2, (r[3] // 2) % 2, "x") for r in rows[::2]] + [(1, None, None, "x"), (rows[1][0], None, 1, None)]
    found = run(spark, rows, labels)
    assert found == expected(rows, [r[:3] for r in labels])
    assert len(found) == 3 * 600


def test_rows_that_repeat_a_document_are_copies(spark):
    found = run(spark, [(4, DISTINCT, "en", 0, 0, 0)] * 3 + [(None, DISTINCT, "en", 0, 0, 0)], [(4, 1, 0, "x")])
    assert found["en", "EABCD", 1][:2] == (1, 3)


def test_empty_table(spark):
    docs = corpus.frame(spark, [])
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))
    assert fa.filter_audit(docs, labels).count() == 0
