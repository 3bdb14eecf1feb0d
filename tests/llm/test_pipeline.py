import os

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert coded.count() == docs.count()
