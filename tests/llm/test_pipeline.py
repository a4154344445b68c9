"""The corpus pipeline end to end on the small tables."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, sf01):
    folder = sf01.replace("sf0.01", "sf0.001")
    docs = before = corpus_pipeline.table(spark, folder, "documents")
    for _, apply in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(apply(spark, docs, folder), "test-stage")
        assert set(docs.columns) == set(before.columns)
        assert 0 < docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.count() >= docs.count()


def test_a_run_leaves_only_its_result_behind(spark, sf01):
    shared = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(shared))
    packed = corpus_pipeline.run(spark, sf01.replace("sf0.01", "sf0.001"))
    left = {f for f in set(os.listdir(shared)) - before if not f.startswith("rdd-")}
    assert len(left) == 1 and left.pop().startswith("packing-") and packed.count() > 0


def test_odd_documents_go_through_every_stage(spark, documents, no_documents, sf01, tmp_path):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for docs in (documents, no_documents):
        for _, apply in corpus_pipeline.STAGES:
            docs = corpus_pipeline.stage(apply(spark, docs, str(tmp_path)), "test-odd")
        assert docs.columns[0] == "doc_id"
