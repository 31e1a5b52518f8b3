import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sample_dir)
        assert kept.dtypes == docs.dtypes and 0.8 * docs.count() < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, sample_dir).count() > 100
