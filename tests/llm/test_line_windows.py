from tunelake.llm.line_windows import drop_repeated_lines


def expected(rows, length=3):
    """Plain loops over all documents in order."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        gone = set()
        for at in range(len(lines) - length + 1):
            run = tuple(lines[at : at + length])
            if "".join(run).strip(" \t\n\v\f\r"):
                if run in seen:
                    gone |= set(range(at, at + length))
                seen.setdefault(run, (doc_id, at))
        out[doc_id] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_matches_plain_loops(documents):
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    found = {r.doc_id: r.text for r in drop_repeated_lines(documents).collect()}
    want = expected(rows)
    assert found == want
    assert any(want[i] != t for i, t in rows)


def test_small_cases(spark):
    texts = {1: "a\nb\nc\nd", 2: "x\na\nb\nc\nd\ny", 3: "a\nb\nz", 4: "q\nq\nq\nq\nq\nr", 5: "\n\n\n\n", 6: None, 7: "a\nb\nc\nd"}
    found = {r.doc_id: (r.text, r.n_lines_removed) for r in drop_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()}
    assert found == {1: (texts[1], 0), 2: ("x\ny", 4), 3: (texts[3], 0), 4: ("q\nr", 4), 5: (texts[5], 0), 6: (None, 0), 7: ("", 4)}


def test_odd_rows(odd_docs, no_docs):
    found = drop_repeated_lines(odd_docs)
    assert found.count() == odd_docs.count()
    assert found.columns == [*odd_docs.columns, "n_lines", "n_lines_removed"]
    assert drop_repeated_lines(no_docs).count() == 0
