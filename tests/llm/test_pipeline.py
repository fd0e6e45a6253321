"""The corpus pipeline from raw documents to sequences."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        after = stage(spark, docs, folder)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert after.dtypes == docs.dtypes
        after.write.parquet(f"{scratch}/{number}")
        before, docs = docs, spark.read.parquet(f"{scratch}/{number}")
        assert docs.select("doc_id").distinct().count() <= kept
        kept = docs.select("doc_id").distinct().count()
    assert docs.select("doc_id").distinct().count() == before.count() > 0


def test_copies_of_which_four_fifths_are_shared_go(spark):
    text = [f"w{i}" for i in range(250)]
    changed = [*text[:226], *(f"x{i}" for i in range(24))]
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(changed))], "doc_id bigint, text string")
    assert [row.doc_id for row in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()] == [1]


def test_no_documents(spark, odd_documents, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_documents.filter("false"), f"{data_dir}/sf0.001").count() == 0
