"""Remove lines that repeat, as runs of consecutive lines, what stands earlier in the collection.

Every run of three consecutive lines is hashed.  A run found again, later in the same document
or in one with a larger doc_id, is marked, and the marked runs of a document are merged into
the stretches of lines to cut.  All of it is column expressions, one aggregation and two joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm.rows import DOCUMENT, identity, whole_rows


def _windows(lines: Column, length: int) -> Column:
    """Start and 128-bit hash of each run of ``length`` lines that holds a word."""
    starts = F.when(F.size(lines) >= length, F.sequence(F.lit(0), F.size(lines) - length)).otherwise(F.array().cast("array<int>"))
    run = lambda at: [F.get(lines, at + i) for i in range(length)]
    worded = F.filter(starts, lambda at: F.concat(*run(at)).rlike(r"[^\x20\x09-\x0D]"))
    return F.transform(
        worded, lambda at: F.struct(at.alias("at"), F.xxhash64(*run(at)).alias("h1"), F.xxhash64(F.lit(length), *run(at)).alias("h2"))
    )


def repeated_windows(docs: DataFrame, length: int = 3) -> DataFrame:
    """``_id``, ``_key`` and ``at`` (0-based first line) of each run that also occurs earlier."""
    # The lines are a column of their own: an expression would be split anew for every run.
    lines = docs.where("text is not null").select(*identity(), F.split("text", "\n").alias("lines"))
    runs = lines.select(*DOCUMENT, F.explode(_windows(F.col("lines"), length)).alias("run")).select(*DOCUMENT, "run.*")
    first = (
        runs.groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("times"), F.min(F.struct(*DOCUMENT, "at")).alias("first"))
        .where("times > 1")
        .drop("times")
    )
    return runs.join(first, ["h1", "h2"]).where(F.struct(*DOCUMENT, "at") != F.col("first")).select(*DOCUMENT, "at")


def drop_repeated_lines(docs: DataFrame, length: int = 3) -> DataFrame:
    """The documents with all later occurrences of repeated line runs cut from ``text``.

    Adds ``n_lines`` and ``n_lines_removed`` after the columns of ``docs`` (unless it has such
    columns, which then stay as they are).  Runs are judged on the input, not on what is left.
    Texts with fewer lines than ``length`` stay; null texts stay null; a text that repeats as a
    whole becomes empty.  Runs without any word are not compared.
    """
    marks = repeated_windows(docs, length).groupBy(*DOCUMENT).agg(F.array_sort(F.collect_set("at")).alias("_at"))
    at, last = F.col("_at"), F.size("_at") - 1
    starts = F.filter(at, lambda x, i: (i == 0) | (x > F.get(at, i - 1) + length))
    ends = F.transform(F.filter(at, lambda x, i: (i == last) | (F.get(at, i + 1) > x + length)), lambda x: x + length)
    marks = marks.select(*DOCUMENT, starts.alias("_starts"), ends.alias("_ends"))

    rows = whole_rows(docs).join(marks, DOCUMENT, "left").withColumn("_lines", F.split("_row.text", "\n"))
    lines, text = F.col("_lines"), F.col("_row.text")
    # The stretches kept: from each end (or the beginning) to the next start (or the last line).
    begin = F.concat(F.array(F.lit(0)), F.col("_ends"))
    until = F.concat(F.col("_starts"), F.array(F.size(lines)))
    kept = F.flatten(F.zip_with(begin, until, lambda a, b: F.slice(lines, a + 1, b - a)))
    removed = F.aggregate(F.zip_with("_ends", "_starts", lambda a, b: a - b), F.lit(0), lambda a, b: a + b)
    cut = F.when(F.col("_starts").isNull(), text).otherwise(F.array_join(kept, "\n"))
    own = [cut.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns]
    counts = {"n_lines": F.coalesce(F.size(F.when(text.isNotNull(), lines)), F.lit(0)), "n_lines_removed": F.coalesce(removed, F.lit(0))}
    return rows.select(*own, *[v.cast("bigint").alias(k) for k, v in counts.items() if k not in docs.columns])
