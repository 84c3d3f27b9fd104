"""The stages of the corpus pipeline on documents whose ids repeat or are null."""

import numpy as np

import corpus_pipeline


def test_documents_with_equal_or_null_ids_are_judged_each(spark, scratch_dir):
    """The texts are made-up words."""
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{w}" for w in rng.integers(0, 5000, 80)) for _ in range(6)]
    ids = [None, None, 7, 7, 8, None]
    rows = [*zip(ids, texts), (9, texts[4]), (7, "too short"), (None, "short too"), (None, texts[2])]
    docs = spark.createDataFrame([(k, t, "en", "web", 0) for k, t in rows],
                                 "doc_id long, text string, lang string, source string, pipeline_row int")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch_dir)
    kept = sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    assert kept == sorted(zip(ids, texts), key=str)
    assert {r.pipeline_row for r in docs.collect()} == {0}
    pieces = corpus_pipeline.pack(spark, docs, scratch_dir).collect()
    assert len({r.row_key for r in pieces}) == 6 and sorted({(r.row_key, r.doc_id) for r in pieces}, key=str)
    assert sum(r.length for r in pieces) == sum({r.row_key: r.doc_tokens for r in pieces}.values())


def test_no_documents(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
