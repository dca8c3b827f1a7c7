"""The stages that turn documents into training tokens."""

from corpus_pipeline import keep_one_of_each_group


def test_one_row_of_each_group_stays(spark, prose, odd_docs, no_docs):
    """Different texts without a doc_id or under the same one stay; repeated rows and copies go."""
    a, b, c, d, e = (prose(i, 60) for i in range(1, 6))
    rows = [(None, a), (None, a), (None, b), (7, c), (7, c), (7, d), (8, d), (None, d), (9, e), (3, e)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    found = [tuple(r) for r in keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted([(None, a), (None, b), (7, c), (7, d), (3, e)], key=str)
    kept = keep_one_of_each_group(spark, odd_docs, "")
    assert kept.schema == odd_docs.schema and kept.where("doc_id in (3, 5)").count() == 1
    assert keep_one_of_each_group(spark, no_docs, "").count() == 0
