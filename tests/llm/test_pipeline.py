"""The corpus pipeline: what each stage passes on."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from lakelayers.llm.stored import store


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, base), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.6 * counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base).toPandas()
    assert sorted(i for ids in packed.doc_ids for i in set(ids)) and {i for ids in packed.doc_ids for i in ids} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert packed.length.max() <= 2048 and all(len(np.frombuffer(x, "<u2")) == n for x, n in zip(packed.ids, packed.length))


def test_one_row_of_similar_ones_stays_whatever_its_id(spark):
    a, b, c, d = (" ".join(f"{k}{n * n}" for n in range(80)) for k in "abcd")
    rows = [(1, a), (2, a), (2, b), (None, c), (None, c), (5, d), (5, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted((r.text[0], r.doc_id) for r in got) == [("a", 1), ("b", 2), ("c", None), ("d", 5)]
