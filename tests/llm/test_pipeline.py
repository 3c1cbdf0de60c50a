"""The whole pipeline, stage by stage."""

from __future__ import annotations

import os

import pyarrow as pa

import corpus_pipeline
from shopflat.llm.staging import staged


def test_python_gets_small_batches_where_asked(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])

    counted = spark.range(0, 2000, 1, 1).mapInArrow(sizes, "n long")
    small = [r.n for r in staged(counted, "batch-sizes", 300).collect()]
    assert max(small) <= 300 and sum(small) == 2000
    assert [r.n for r in staged(counted, "batch-sizes").collect()] == [2000]


def test_stages_keep_columns_and_pack_what_is_left(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, counts = sorted(docs.columns), [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, tables), "test-" + name.replace(" ", "-"))
        assert sorted(docs.columns) == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1] > counts[0] / 2
    packed = corpus_pipeline.pack_sequences(spark, docs, tables)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}
