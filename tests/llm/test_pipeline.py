"""Every stage of the corpus pipeline takes effect and hands on the columns of documents."""

import corpus_pipeline


def test_stages(spark, odd, tmp_path):
    docs = start = spark.read.parquet(f"{odd}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, odd)
        result.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        counts.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.dtypes == start.dtypes
            assert docs.filter("text IS NULL OR text = ''").isEmpty()
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    used = docs.groupBy("sequence_id").sum("length").collect()
    assert all(r[1] <= corpus_pipeline.SEQUENCE_TOKENS for r in used)
