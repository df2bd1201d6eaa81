"""The corpus pipeline on the sample documents."""

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_should(spark, data_root):
    source = f"{data_root}/odd"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, source).checkpoint()
        assert docs.columns == columns and 0 < docs.count() < n
        n = docs.count()
    assert docs.select("doc_id").distinct().count() == n


def test_run_returns_sharded_documents(spark, data_root):
    result = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert {"doc_id", "text", "shard", "slot"} <= set(result.columns)
    assert result.select("shard").distinct().count() == corpus_pipeline.SHARDS
