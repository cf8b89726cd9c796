"""Stages of the cleaning pipeline keep the columns of the documents, whatever they are called."""

import numpy as np

from corpus_pipeline import distinct_documents
from zoneflow.llm.quality import BUCKETS, QualityModel, accepted_documents

TEXT = " ".join(f"w{k}" for k in range(60))


def test_columns_of_any_name_come_back_unchanged(spark):
    rows = [(1, TEXT, 5, 0.25, "x"), (2, TEXT + " more", 6, 0.5, "y"), (3, "another text altogether", 7, 0.75, "z"), (3, "another text altogether", 7, 0.75, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row int, score double, `a.b` string")
    accepted = accepted_documents(docs, QualityModel(np.zeros(BUCKETS, np.float32), 1.0))
    assert sorted(map(tuple, accepted.collect())) == rows
    assert accepted_documents(docs, QualityModel(np.zeros(BUCKETS, np.float32), -1.0)).isEmpty()
    kept = distinct_documents(spark, accepted, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]
