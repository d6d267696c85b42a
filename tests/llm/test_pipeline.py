"""The corpus pipeline end to end."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = stage(spark, docs, tables).checkpoint()
        after = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and after <= before
        assert len(after) >= {"toxicity": 0.8, "line_dedup": 1.0, "near_dedup": 0.8, "mixing": 0.5}[name] * len(before)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.where("piece = 0").count() == docs.count()


def test_stages_run_on_odd_and_empty_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert corpus_pipeline.run(spark, odd).count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd).collect() == []
