import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

from fleetwire.llm import quality_classifier, quality_rules
from tests.llm import corpus

WHITE = set(" \t\n\x0b\x0c\r")


def split(text):
    return "".join(" " if c in WHITE else c for c in text or "").split(" ")


def brute_counts(text):
    text = text or ""
    words = [w for w in split(text) if w]
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines, copies = set(), 0
    for line in text.split("\n"):
        if set(line) - WHITE:
            copies += line in lines
            lines.add(line)
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), copies, len(repeated), failed


def labelled_rows(n=400):
    """Made-up clean prose (quality 1) and symbol-ridden junk (quality 0), one row in three unlabelled."""
    rng = random.Random(5)
    docs, labels = [], []
    for i in range(n):
        text, bad = corpus.words(rng, rng.randint(30, 120)), i % 5 == 0
        docs.append((i, " ".join(w + rng.choice(["***", "%%%", "&&&"]) for w in text.split()) if bad else text + "."))
        if i % 3:
            labels.append((i, int(not bad), 0))
    return docs, labels


def tables(spark, folder, docs, labels):
    return corpus.write_tables(
        folder,
        documents=corpus.frame(spark, docs),
        labels=spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"),
    )


def test_rule_counts_equal_brute_force(spark, tmp_path):
    docs, labels = labelled_rows(60)
    odd = [(None if i is None else 1000 + i, t) for i, t in corpus.documents()] + [(5000, "a  b c d\x1ce | <x>\n" * 9)]
    folder = tables(spark, tmp_path, docs + odd, labels + [(3, None, None), (None, 1, 0)])
    found = quality_rules.quality_rule_report(spark, folder).collect()
    assert Counter(tuple(r)[:-1] for r in found) == Counter((i, *brute_counts(t)) for i, t in docs + odd)
    assert not any(r.kept and r.base_failed for r in found)


def test_rule_model_parts_good_from_bad(spark, tmp_path):
    docs, labels = labelled_rows()
    kept = {r.doc_id: r.kept for r in quality_rules.quality_rule_report(spark, tables(spark, tmp_path, docs, labels)).collect()}
    assert sum(kept[i] == bool(i % 5) for i, _ in docs) >= 0.98 * len(docs)


def test_classifier_on_held_out_documents(spark, tmp_path):
    docs, labels = labelled_rows()
    odd = [(9001, None), (9002, ""), (None, "x y"), (9003, "é")]
    rows = quality_classifier.quality_report(spark, tables(spark, tmp_path, docs + odd, labels)).collect()
    assert len(rows) == len(docs) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id < 9000]
    assert {r.doc_id for r in unseen} == {i for i, _ in docs if zlib.crc32(str(i).encode()) % 3 == 1}
    assert sum(r.predicted == bool(r.doc_id % 5) for r in unseen) >= 0.95 * len(unseen)


def test_held_out_labels_are_not_learned(spark):
    docs, labels = labelled_rows(150)
    frame = corpus.frame(spark, docs)
    turned = [(i, q if zlib.crc32(str(i).encode()) % 3 != 1 else 1 - q, t) for i, q, t in labels]
    a, b = (
        quality_classifier.fit(frame, spark.createDataFrame(x, "doc_id bigint, quality int, toxic int")) for x in (labels, turned)
    )
    assert (a == b).all()


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    docs = corpus.frame(spark, corpus.documents())
    assert quality_classifier.drop_low_quality(docs, none).count() == docs.count()
    assert quality_classifier.drop_low_quality(docs.limit(0), none).count() == 0


def test_real_labels(spark, data_root):
    """Nine in ten held-out documents are judged as their label says."""
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    rows = quality_classifier.quality_report(spark, folder).where("held_out").join(labels, "doc_id")
    assert rows.groupBy("quality").agg(right.alias("share")).agg(F.min("share")).first()[0] > 0.9
