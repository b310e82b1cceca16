import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, folder), "pipeline-test")
        assert docs.columns == documents.columns and 0 < docs.count() <= before.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
