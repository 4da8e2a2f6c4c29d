"""The corpus pipeline from documents to token records."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, data_dir), "stage")
        assert docs.columns == columns, name
        if name != "source mix":
            assert 0 < docs.count() < before or name == "benchmark decontamination", name
            before = docs.count()
    spans = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert spans.count() == docs.count()


def test_run_on_odd_rows(spark, scratch_dir):
    docs = spark.createDataFrame([(1, None, None, None, 0), (None, "a b", "x", "s", 3), (2, "", "x", "s", 0),
                                  (2, "", "x", "s", 0), (3, "some words", "x", None, 9)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
