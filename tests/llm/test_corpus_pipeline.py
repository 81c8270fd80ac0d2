import corpus_pipeline
from tests.llm.corpora import frame, odd_rows


def test_stages_follow_each_other(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == docs.schema.names, name
        docs = spark.createDataFrame(kept.collect(), docs.schema).repartition(3)
        left = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert left and left <= ids, name
        ids = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r["doc_id"] for r in packed.collect()} == ids


def test_odd_rows(spark):
    docs = frame(spark, odd_rows())
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() > 0, name
        assert stage(spark, docs.limit(0), "").count() == 0, name
