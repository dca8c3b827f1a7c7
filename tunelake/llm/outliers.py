"""Quality rules: plain text statistics, and documents that stand apart from their source.

Every text gets a few counts.  Texts that are too short or mostly repetition fail at once.  For
the others, the statistics of each language and source are described by a centre and a
covariance that outliers cannot pull much: a minimum covariance determinant fit that starts from the
medians and refits, a fixed number of times, to the three quarters of the documents that lie closest.  A document is rejected when
its Mahalanobis distance from its own group is too large.

A few documents say little about their source.  Each estimate is therefore a weighted mean of
what the source's own documents show and the estimate of its language, and the weight of the
source grows smoothly with its documents.

The fit runs as aggregations over a small table of statistics, so no group is ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.rows import DOCUMENT, id_column, identity, slices, window_hashes, whole_rows

SYMBOLS, SPACE = b"#*$%&|<>", b" \t\n\v\f\r"
CAPITALS = bytes(range(65, 91))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_twins"]
#: The transformed statistics, each with the spread below which differences mean nothing.
MEASURES = {"length": 1.0, "word_length": 0.25, "symbols": 0.4, "capitals": 0.5, "repeats": 0.25, "lines": 0.25, "twins": 0.15}
#: Share of a group that the fit must describe, and how often it is refitted.
CORE, REFITS = 0.75, 4
#: Squared distance beyond which a document is rejected.  One in a thousand normal documents lies
#: beyond it by their true covariance, about one in a hundred by that of the closest three quarters.
FARTHEST = 24.3
#: Parts in which a group meets its shape, so that one holding most documents is spread out.
SALTS = 32
#: How many documents of a source weigh as much as the estimate of its language: one for each
#: different entry of a covariance.
STEADY = len(MEASURES) * (len(MEASURES) + 1) // 2


def text_counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text.

    Repeated words are those in 8-word windows found twice or more, the first included; twins
    are words equal to the one before.
    """
    words = text.split()
    seen, copies = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            copies += 1
        elif line.strip():
            seen.add(line)
    repeated = 0
    if len(words) > 8:
        windows = window_hashes(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), 8)
        ordered = np.sort(windows)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            edges = np.zeros(len(words) + 1, np.int64)
            begins = np.flatnonzero(np.isin(windows, twice))
            edges[begins] += 1
            edges[begins + 8] -= 1
            repeated = int(np.count_nonzero(np.cumsum(edges[:-1])))
    chars = len(text.translate(None, SPACE).decode("utf-8", "replace"))
    without = lambda marks: len(text) - len(text.translate(None, marks))
    twins = sum(map(eq, words, words[1:]))
    return len(words), chars, without(SYMBOLS), copies, repeated, without(CAPITALS), twins


def count_texts(docs: DataFrame) -> DataFrame:
    """``_id``, ``_key``, ``lang``, ``source`` and ``COUNTS`` of every row; null texts count as empty."""
    rows = docs.select(
        *identity(), F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = np.array([text_counts(t) for t in batch.column("text").to_pylist()], np.int64)
            names = [*DOCUMENT, "lang", "source"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], *map(pa.array, counts.T)], [*names, *COUNTS])

    return rows.mapInArrow(run, "_id bigint, _key bigint, lang string, source string, " + ", ".join(f"{c} bigint" for c in COUNTS))


def _measures() -> dict[str, Column]:
    """The statistics on scales on which ordinary documents are roughly normal."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "length": F.log(words),
        "word_length": F.log(F.greatest(F.col("word_chars") / words, F.lit(0.1))),
        "symbols": F.log1p(20 * F.col("n_symbols") / words),
        "capitals": F.log1p(F.col("n_capitals") / words),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
        "lines": F.log1p(10 * F.col("n_dup_lines") / words),
        "twins": F.sqrt(F.col("n_twins") / words),
    }


def _squared_distance() -> Column:
    """Mahalanobis distance of ``x`` from ``centre`` by the inverse covariance ``inverse``, squared."""
    off = [F.get("x", F.lit(i)) - F.get("centre", F.lit(i)) for i in range(len(MEASURES))]
    terms = [
        (1 if i == j else 2) * F.get("inverse", F.lit(i * len(off) + j)) * off[i] * off[j]
        for i, j in combinations_with_replacement(range(len(off)), 2)
    ]
    return sum(terms[1:], terms[0])


def inverse(matrix: Column, size: int) -> Column:
    """Inverse of a positive definite matrix held row by row in one array, pivot after pivot."""

    def eliminate(m: Column, k: Column) -> Column:
        pivot = F.get(m, k * size + k)

        def cell(value: Column, at: Column) -> Column:
            column, row = at % size, at - at % size
            return (
                F.when((row == k * size) & (column == k), 1 / pivot)
                .when(row == k * size, value / pivot)
                .when(column == k, -value / pivot)
                .otherwise(value - F.get(m, row + k) * F.get(m, k * size + column) / pivot)
            )

        return F.transform(m, cell)

    return F.aggregate(F.sequence(F.lit(0), F.lit(size - 1)), matrix, eliminate)


def _meet(rows: DataFrame, per_group: DataFrame) -> DataFrame:
    """Join rows (with ``group`` and ``salt``) to the one row of their group."""
    salted = per_group.withColumn("salt", F.explode(F.array(*[F.lit(i) for i in range(SALTS)])))
    return rows.join(salted, ["group", "salt"])


def group_shapes(stats: DataFrame) -> DataFrame:
    """Robust ``centre`` and ``inverse`` covariance of ``x`` for each ``group`` (a string).

    Each group leans on the one named by ``wider``, which is among the groups and leans on itself.
    """
    size = range(len(MEASURES))
    pairs = list(combinations_with_replacement(size, 2))
    least = np.square(list(MEASURES.values())).tolist()
    # The covariance of the core, with the least spread added.
    matrix = F.array(*[
        F.get("spread", F.lit(pairs.index((min(i, j), max(i, j))))) + F.lit(least[i] if i == j else 0.0) for i in size for j in size
    ])
    # Start from medians and the smallest meaningful spread.
    start = np.diag(1 / np.array(least)).ravel().tolist()
    lean = lambda own, wide: F.zip_with(own, wide, lambda a, b: (F.col("rows") * a + STEADY * b) / (F.col("rows") + STEADY))
    shapes = stats.groupBy("group").agg(
        F.array(*[F.percentile_approx(F.get("x", F.lit(i)), 0.5, 1000) for i in size]).alias("centre")
    ).withColumn("inverse", F.array(*[F.lit(float(v)) for v in start]))
    for _ in range(REFITS):
        near = _meet(stats, shapes.checkpoint()).select("group", "wider", "salt", "x", _squared_distance().alias("distance"))
        limits = near.groupBy("group").agg(F.percentile_approx("distance", CORE, 1000).alias("limit"))
        core = _meet(near, limits).where(F.col("distance") <= F.col("limit"))
        spread = [F.covar_pop(F.get("x", F.lit(i)), F.get("x", F.lit(j))) for i, j in pairs]
        fitted = core.groupBy("group", "wider").agg(
            F.count(F.lit(1)).alias("rows"), F.array(*[F.avg(F.get("x", F.lit(i))) for i in size]).alias("centre"), F.array(*spread).alias("spread")
        ).checkpoint()
        wide = fitted.where("group = wider").select("wider", F.col("centre").alias("wide_centre"), F.col("spread").alias("wide_spread"))
        steadied = fitted.join(F.broadcast(wide), "wider").select(
            "group", lean(F.col("centre"), F.col("wide_centre")).alias("centre"), lean(F.col("spread"), F.col("wide_spread")).alias("spread")
        )
        shapes = steadied.select("group", "centre", inverse(matrix, len(size)).alias("inverse"))
    return shapes.checkpoint()


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row.

    Returns ``_id``, ``_key``, ``doc_id``, ``COUNTS``, ``base_failed`` (fewer than 20 words, or over 30 % of
    them repeated), ``distance`` (squared; null where base_failed) and ``kept``.  A null lang or source is
    a group of its own; null texts are empty and fail.
    """
    counted = count_texts(docs).checkpoint()
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = counted.where(~failed).withColumn("x", F.array(*_measures().values()))
    name = lambda *parts: F.to_json(F.array(*parts), {"ignoreNullFields": "false"})
    stats = stats.select(
        *counted.columns, "x", name("lang", "source").alias("group"), name("lang").alias("wider"), F.pmod("_key", F.lit(SALTS)).cast("int").alias("salt")
    )
    members = stats.select(F.explode(F.array("group", "wider")).alias("group"), "wider", "salt", "x")
    far = _meet(stats, group_shapes(members)).withColumn("distance", _squared_distance())
    rest = counted.where(failed).withColumn("distance", F.lit(None).cast("double"))
    return far.select(*rest.columns).union(rest).select(
        *DOCUMENT, id_column(), *COUNTS, failed.alias("base_failed"), "distance",
        F.coalesce(~failed & (F.col("distance") <= FARTHEST), F.lit(False)).alias("kept"),
    )


def keep_ordinary(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged."""
    kept = judge_documents(docs).where("kept").select(*DOCUMENT).distinct()
    return whole_rows(docs).join(kept, DOCUMENT, "left_semi").select("_row.*")
