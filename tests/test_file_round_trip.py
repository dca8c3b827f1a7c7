"""Reading real folders gives the same rows as reading the same files held as lines."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import normalized_rows
from tunelake.sources import parse_event_csv_lines, read_event_csv

SONG_COLUMNS = ["num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location", "artist_name",
                "song_id", "title", "duration", "year"]


def _materialise(lines_df, prefix: str, folder: str) -> None:
    """Write the stored lines of files under ``prefix`` as real files below ``folder``."""
    current, handle = None, None
    for r in lines_df.where(F.col("path").startswith(prefix)).orderBy("path", "line_no").toLocalIterator():
        if r["path"] != current:
            if handle:
                handle.close()
            current = r["path"]
            target = os.path.join(folder, current)
            os.makedirs(os.path.dirname(target), exist_ok=True)
            handle = open(target, "w", encoding="utf-8", newline="")
        handle.write(r["line"] + "\n")
    if handle:
        handle.close()


def test_event_csv_folder_equals_csv_lines(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "landing_files.parquet"))
    folder = tempfile.mkdtemp(prefix="tunelake-csv-")
    _materialise(lines, "landing/event_data/", folder)
    from_files = read_event_csv(spark, os.path.join(folder, "landing/event_data"))
    from_lines = parse_event_csv_lines(lines)
    assert from_lines.count() > 0
    assert normalized_rows(from_files.collect()) == normalized_rows(from_lines.collect())
