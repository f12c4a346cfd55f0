import corpus_pipeline
from tests.llm import corpus
from tests.llm.test_quality import labelled_rows


def test_stages_keep_the_columns_and_clean_the_corpus(spark, tmp_path):
    docs, labels = labelled_rows()
    passage = docs[7][1]
    docs += [(1000, docs[1][1]), (1001, passage + " and more"), (1002, None), (1003, "")]
    tables = corpus.write_tables(
        tmp_path,
        documents=corpus.frame(spark, docs),
        labels=spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"),
        benchmark=spark.createDataFrame([(1, " ".join(passage.split()[:15]))], "item_id bigint, text string"),
    )
    out = corpus_pipeline.run(spark, tables)
    assert out.columns == [*spark.read.parquet(f"{tables}/documents.parquet").columns, "token_ids", "round_trip", "compared"]
    assert not out.filter("NOT compared").count()
    texts = {r.doc_id: r.text for r in out.collect()}
    # The copy's only line went, and at most one empty text stays for all of them.
    assert not texts.pop(1000, None) and len([t for t in texts.values() if not t]) <= 1
    kept = set(texts)
    good = {i for i, _ in labelled_rows()[0] if i % 5 and i != 7}
    assert len(kept & good) >= 0.95 * len(good)
    assert not kept & {7, 1001} and len([i for i in kept if i < 1000 and i % 5 == 0]) <= 4
