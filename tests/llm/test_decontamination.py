import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from fleetwire.llm import decontamination
from tests.llm import corpus

LOWER = {c: c + 32 for c in range(65, 91)}


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force(rows, items):
    windows = {}
    for item, text in items:
        words = split(text)
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(item)
    out = []
    for doc, text in rows:
        words, hit, found = split(text), set(), set()
        for n in range(1, 11):
            for i in range(len(words) - n + 1):
                if w := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= w
        names = ",".join(sorted(map(str, found)))
        out.append((doc, len(words), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    return Counter(out)


def passages(rows):
    """Benchmark items cut from the documents, short ones and odd ones among them."""
    texts = [t for _, t in rows if t and len(t) > 400]
    items = [(i, t[3 * i : 3 * i + 150]) for i, t in enumerate(texts[:12])]
    items += [(50, "één ñandú"), (51, "X"), (52, None), (53, ""), (54, "?!"), (55, texts[0][:150].upper()), (55, "no such words here")]
    return items


def test_report_equals_brute_force(spark, tmp_path):
    rows = corpus.documents()
    items = passages(rows)
    folder = corpus.write_tables(
        tmp_path, documents=corpus.frame(spark, rows), benchmark=spark.createDataFrame(items, "item_id bigint, text string")
    )
    found = decontamination.benchmark_hit_report(spark, folder).collect()
    assert Counter(map(tuple, found)) == brute_force(rows, items)


def test_only_clean_documents_stay(spark):
    rows = corpus.documents()
    items = passages(rows)[:3]
    docs = corpus.frame(spark, rows).withColumns({"row": F.lit(1), "n_hit": F.lit(2), "items": F.lit(3)})
    out = decontamination.drop_contaminated(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert out.schema.simpleString() == docs.schema.simpleString()
    clean = Counter(k[0] for k, n in brute_force(rows, items).items() for _ in range(n) if not k[-1])
    assert Counter(r.doc_id for r in out.collect()) == clean


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    docs = corpus.frame(spark, corpus.documents())
    assert decontamination.drop_contaminated(docs, none).count() == docs.count()
    assert decontamination.drop_contaminated(docs.limit(0), none).count() == 0
