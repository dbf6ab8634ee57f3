"""The corpus pipeline over stored tables, null and repeated rows included."""

import pytest

import corpus_pipeline


def test_stages_leave_the_columns_and_drop_only_what_they_name(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    null = docs.selectExpr("doc_id", "cast(null as string) text", "lang", "source", "n_chars").limit(2)
    docs = docs.unionByName(null).unionByName(docs.limit(5))
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, root).cache()
        assert docs.columns == before.columns
        sizes.append(docs.count())
    assert sizes[0] == 1005 and sizes[1] < 1000 and docs.select("doc_id").distinct().count() == sizes[-1]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert tokens.count() == sizes[-1] and tokens.where("n_tokens = 0").count() == 0
    docs = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0


@pytest.mark.parametrize("lang", [None, "und"])
def test_documents_without_any_known_language_stay(spark, lang):
    texts = ["some words", "слово", "123 !?", "", None]
    docs = spark.createDataFrame([(i, t, lang) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1]
