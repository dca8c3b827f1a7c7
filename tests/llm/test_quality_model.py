"""The quality model: what it may learn from, and odd input."""

import zlib

import pytest
from pyspark.sql import functions as F

from tunelake.llm.jobs import quality_scores
from tunelake.llm.quality_model import score_documents, train
from tunelake.session import scratch_dir


def test_held_out_labels_change_no_score(spark, documents, sf001):
    """Turning round every label of the held-out third leaves all scores as they were."""
    folder = scratch_dir(spark, "test-labels")
    documents.write.parquet(f"{folder}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    labels.withColumn("quality", F.when(held, 1 - F.col("quality")).otherwise(F.col("quality"))).write.parquet(f"{folder}/labels.parquet")
    rows = quality_scores(spark, sf001).collect()
    assert {r.doc_id: r.score for r in rows} == {r.doc_id: r.score for r in quality_scores(spark, folder).collect()}
    assert len(rows) == documents.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


@pytest.mark.parametrize("qualities", [(0, 1), (1,), (0,), ()])
def test_odd_rows(spark, odd_docs, no_docs, qualities):
    """Nulls, empty and repeated texts, labels of one class or none, labels of unknown documents."""
    given = [(i, qualities[k % len(qualities)]) for k, i in enumerate((3, 5, 7, 8, 9, 11, 12, 99))] if qualities else []
    labels = spark.createDataFrame([*given, (None, 1), (10, None)], "doc_id bigint, quality int")
    model = train(odd_docs, labels)
    found = score_documents(odd_docs, model).collect()
    assert len(found) == odd_docs.count() and all(0 <= r.score <= 1 for r in found)
    if len(qualities) == 1:
        assert {r.score >= 0.5 for r in found} == {qualities[0] == 1}
    assert len({r.score for r in found if r.doc_id in (3, 5)}) == 1  # they have the same text
    assert score_documents(no_docs, train(no_docs, labels)).count() == 0
