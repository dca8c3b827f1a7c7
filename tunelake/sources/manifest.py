"""Listing input files as a manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.sources.lines import input_files


def file_manifest(lines: DataFrame, prefix: str, storage_root: str, n: int | None = None) -> DataFrame:
    """One row per JSON file under ``prefix``: lines, UTF-8 bytes (each line plus a newline) and URL.

    With ``n`` only the first n files in path byte order are listed.
    """
    files = input_files(lines, prefix, [".json"]).groupBy("path").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
    )
    root = storage_root.rstrip("/") + "/"
    out = files.select("path", "line_count", "bytes", F.concat(F.lit(root), F.col("path")).alias("url"))
    if n is not None:
        out = out.orderBy("path").limit(n)
    return out
