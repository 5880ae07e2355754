import os

import corpus_pipeline


def test_each_stage_keeps_the_document_columns(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    before, sizes = docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, sf001)
        assert after.columns == docs.columns and [f.dataType for f in after.schema] == [f.dataType for f in docs.schema], name
        before = spark.createDataFrame(after.collect(), docs.schema)
        sizes.append(before.count())
    assert docs.count() > sizes[0] > sizes[1] == sizes[2] == sizes[3] > 0
    packed = corpus_pipeline.pack(spark, before, sf001)
    assert packed.select("doc_id").distinct().count() == sizes[-1]
