import numpy as np
from pyspark.sql import functions as F

from tunelake.llm.outliers import inverse, judge_documents, keep_ordinary, text_counts


def by_definition(text):
    words = text.encode().split()
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(8)}
    lines = [line for line in text.encode().split(b"\n")]
    copies = sum(bool(line.split()) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), len(b"".join(words).decode()), sum(text.count(c) for c in "#*$%&|<>"), copies, len(covered)


def test_counts_and_labelled_quality(spark, documents, sf001):
    rows = {r.doc_id: r for r in judge_documents(documents).collect()}
    for d in documents.collect():
        r = rows[d.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_definition(d.text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect() if not rows[r.doc_id].base_failed}
    kept = {q: [rows[i].kept for i, own in quality.items() if own == q] for q in (0, 1)}
    assert all(kept[1])
    assert sum(kept[0]) <= 0.2 * len(kept[0])


def test_each_source_is_judged_by_itself_whatever_its_size(spark):
    """Long texts are ordinary in one source and stand apart in another, both small, and one row more changes little."""
    draw = np.random.default_rng(8)
    text = lambda words: " ".join("".join(map(chr, draw.integers(97, 123, draw.integers(2, 9)))) for _ in range(words))
    rows = [(i, text(int(draw.integers(3000, 5000))), "en", "long") for i in range(60)]
    rows += [(100 + i, text(int(draw.integers(40, 60))), "en", "short") for i in range(99)] + [(300, text(4000), "en", "short")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    before, after = ({r.doc_id: r.distance for r in judge_documents(d).collect()} for d in (docs.where("doc_id <> 198"), docs))
    typical = np.median([d for i, d in after.items() if i < 100])
    assert after[300] > 4 * typical
    assert all(abs(after[i] - d) < 0.2 * d + 0.5 for i, d in before.items())


def test_odd_rows(odd_docs, no_docs):
    found = judge_documents(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert not any(r.kept for r in found if r.n_words < 20)
    kept = keep_ordinary(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == sum(r.kept for r in found)
    assert judge_documents(no_docs).count() == 0 == keep_ordinary(no_docs).count()
    assert text_counts(b"") == (0,) * 7


def test_matrix_inverse(spark):
    factors = np.random.default_rng(5).normal(size=(20, 7, 7))
    matrices = factors @ factors.transpose(0, 2, 1) + 0.01 * np.eye(7)
    rows = spark.createDataFrame([(i, m.ravel().tolist()) for i, m in enumerate(matrices)], "i int, m array<double>")
    for r in rows.select("i", inverse(F.col("m"), 7).alias("found")).collect():
        assert np.allclose(np.reshape(r.found, (7, 7)) @ matrices[r.i], np.eye(7), atol=1e-6)
