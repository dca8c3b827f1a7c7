
from tunelake.llm.substrings import drop_repeated_passages


def expected(rows, depth=20):
    """Words and how many of them go, judged on the input by plain loops."""
    words = {i: (t or "").encode().split() for i, t in rows}
    seen, out = set(), {}
    for doc_id in sorted(words):
        own, gone = words[doc_id], set()
        for at in range(len(own) - depth + 1):
            passage = b" ".join(own[at : at + depth])
            if passage in seen:
                gone |= set(range(at, at + depth))
            seen.add(passage)
        out[doc_id] = (len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode())
    return out




def test_matches_plain_loops(documents):
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in drop_repeated_passages(documents.repartition(6)).collect()}
    assert found == expected(rows)


def test_planted_passages(spark, prose):
    """Copies in many partitions, a passage inside other text, one repeated in its own document, loops."""
    shared = prose(1, 60)
    rows = [(i, shared) for i in range(40)]
    rows += [(100 + i, f"{prose(10 + i, 9)} {' '.join(shared.split()[i : i + 25])} {prose(50 + i, 9)}") for i in range(30)]
    rows += [(200, prose(3, 30) + " " + prose(3, 30)), (201, "la " * 100), (202, "la " * 19), (203, " ".join(shared.split()[:19]))]
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)).collect()}
    assert found == expected(rows)


def test_repeated_rows_keep_their_text(spark, prose):
    """Rows that repeat doc_id and text, in one task and in several, are one document."""
    twice, nameless = prose(1, 30), prose(2, 30) + " " + prose(2, 30)
    rows = [(5, twice), (None, nameless)] * 4 + [(6, twice)]
    for parts in (1, 9):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(parts)
        found = sorted((r.doc_id or 0, r.n_removed, r.text) for r in drop_repeated_passages(docs).collect())
        assert found == [(0, 30, prose(2, 30))] * 4 + [(5, 0, twice)] * 4 + [(6, 30, "")]


def test_odd_rows(odd_docs, no_docs):
    found = drop_repeated_passages(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r.n_removed for r in found if r.doc_id == 5} == {40}  # doc 3 has the text first
    assert {r.n_removed for r in found if r.doc_id == 3} == {0}
    assert drop_repeated_passages(no_docs).count() == 0
