"""The pipeline's stages on the generated documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_hand_on_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns, name
        rows = docs.count()
        assert 0 < rows and (rows <= before or name == "source mixture")
        before = rows
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}


def test_run_gives_full_sequences(spark, data_dir):
    rows = corpus_pipeline.run(spark, f"{data_dir}/sf0.001").collect()
    filled = {}
    for row in rows:
        filled[row.sequence_id] = filled.get(row.sequence_id, 0) + row.length
    assert max(filled.values()) <= 4096 and len(filled) <= -(-sum(filled.values()) // 4096) + 1
