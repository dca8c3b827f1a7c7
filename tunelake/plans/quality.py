"""Data-quality checks.  Every check returns a DataFrame; raising on failure is a separate step."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.functions import blank_to_null
from tunelake.operators import union_all
from tunelake.schemas import REQUIRED


class QualityCheckFailed(RuntimeError):
    """Raised by a gate; ``report`` holds the rows that it was judged by."""

    def __init__(self, message: str, report: list):
        super().__init__(message)
        self.report = report


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its row count, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return union_all(*parts)


def has_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: whether it holds at least one row, reading at most one row of each."""
    parts = [
        df.select(F.lit(1).alias("_one")).limit(1).agg(F.count(F.lit(1)).alias("_n"))
        .select(F.lit(name).alias("table_name"), (F.col("_n") > 0).alias("has_rows"))
        for name, df in tables.items()
    ]
    return union_all(*parts)


def require_rows(report: DataFrame) -> DataFrame:
    """Raise when any table of a ``has_rows`` report is empty; otherwise return the report."""
    rows = report.collect()
    empty = sorted(r["table_name"] for r in rows if not r["has_rows"])
    if empty:
        raise QualityCheckFailed(f"tables without rows: {', '.join(empty)}", rows)
    return report.sparkSession.createDataFrame(rows, report.schema)


def null_audit(tables: Mapping[str, DataFrame], required: Mapping[str, list[str]] = REQUIRED) -> DataFrame:
    """Per (table, required column): the table's entries and the rows where the column is null.

    One aggregate pass per table, unpivoted to one row per column.
    """
    parts = []
    for name, df in tables.items():
        cols = required[name]
        agg = df.agg(
            F.count(F.lit(1)).alias("entries"),
            *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols],
        )
        stacked = agg.select(
            "entries",
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_count"))
                                for c in cols])).alias("_c"),
        )
        parts.append(stacked.select(
            F.lit(name).alias("table_name"), F.col("_c.column_name"), "entries", F.col("_c.null_count"),
        ))
    return union_all(*parts)


def quality_gate(report: DataFrame, fail_on_null: bool = False) -> DataFrame:
    """Fail when a table is empty or, with ``fail_on_null``, a required column holds nulls.

    The report is computed once, as a handful of rows, and returned or handed on with the error.
    """
    rows = report.collect()
    empty = sorted({r["table_name"] for r in rows if r["entries"] == 0})
    if empty:
        raise QualityCheckFailed(f"empty tables: {', '.join(empty)}", rows)
    if fail_on_null:
        bad = [f"{r['table_name']}.{r['column_name']}" for r in rows if r["null_count"] > 0]
        if bad:
            raise QualityCheckFailed(f"nulls in required columns: {', '.join(bad)}", rows)
    return report.sparkSession.createDataFrame(rows, report.schema)


def duplicate_artist_titles(catalog: DataFrame) -> DataFrame:
    """(artist_name, title) groups of the staged catalogue with more than one row, fewest first."""
    staged = catalog.select(blank_to_null("artist_name").alias("artist_name"), blank_to_null("title").alias("title"))
    return (
        staged.groupBy("artist_name", "title")
        .agg(F.count(F.lit(1)).alias("_rows"), F.count("title").alias("title_count"))
        .where(F.col("_rows") > 1)
        .select("artist_name", "title", "title_count")
        .orderBy("title_count")
    )


def missing_artist_locations(catalog: DataFrame, artists: DataFrame) -> DataFrame:
    """Artist count beside the song rows, and distinct artists, without a location."""
    missing = blank_to_null("artist_location").isNull()
    a = artists.agg(F.count(F.lit(1)).alias("all_artists"))
    s = catalog.agg(
        F.count_if(missing).alias("song_rows_without_location"),
        F.countDistinct(F.when(missing, F.col("artist_id"))).alias("artists_without_location"),
    )
    tagged = a.select("all_artists", F.lit(None).cast("bigint").alias("s1"), F.lit(None).cast("bigint").alias("s2"))
    tagged = tagged.unionByName(s.select(F.lit(None).cast("bigint").alias("all_artists"),
                                         F.col("song_rows_without_location").alias("s1"),
                                         F.col("artists_without_location").alias("s2")))
    return tagged.agg(
        F.max("all_artists").alias("all_artists"),
        F.max("s1").alias("song_rows_without_location"),
        F.max("s2").alias("artists_without_location"),
    )


def play_match_funnel(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events, plays, title-join pairs and plays with at least one title match.

    Pairs are counted without being formed: catalogue rows are counted per title, events per
    song, and the counts are joined, so no song or missing song is a large key.
    """
    per_title = catalog.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("_n"))
    is_play = F.coalesce(F.col("page") == "NextSong", F.lit(False))
    songs = events.groupBy(is_play.alias("play"), F.when(is_play, F.col("song")).alias("song")).agg(F.count(F.lit(1)).alias("n"))
    return songs.join(per_title, songs["song"] == per_title["title"], "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("all_events"),
        F.coalesce(F.sum(F.when(F.col("play"), F.col("n"))), F.lit(0)).alias("plays"),
        F.coalesce(F.sum(F.col("n") * F.col("_n")), F.lit(0)).alias("title_match_rows"),
        F.coalesce(F.sum(F.when(F.col("_n").isNotNull(), F.col("n"))), F.lit(0)).alias("matched_plays"),
    )


def orphan_keys(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-null key is missing from its dimension, one row per (row, dimension)."""
    keys = {"time": "start_time", "songs": "song_id", "artists": "artist_id", "users": "user_id"}
    parts = []
    for dim, key in keys.items():
        d = dims[dim].select(F.col(key).alias("_k"))
        f = fact.select("songplay_id", key).where(F.col(key).isNotNull())
        missing = f.join(d, f[key] == d["_k"], "left_anti")
        text = F.date_format(key, "yyyy-MM-dd HH:mm:ss.SSS") if key == "start_time" else F.col(key).cast("string")
        parts.append(missing.select("songplay_id", F.lit(dim).alias("dimension"), text.alias("key_value")))
    return union_all(*parts)


def catalog_duplicate_keys(catalog: DataFrame) -> DataFrame:
    """Song ids on more than one catalogue row, with row count and distinct variants (src_file ignored)."""
    cols = [c for c in catalog.columns if c != "src_file"]
    per_variant = catalog.where(F.col("song_id").isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_variant.groupBy("song_id")
        .agg(F.sum("_n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("occurrences") > 1)
    )


def duration_facts_by_year(catalog: DataFrame) -> DataFrame:
    """Max, min and mean duration per release year over distinct (song_id, year, duration)."""
    songs = (
        catalog.where(F.col("song_id").isNotNull() & F.col("title").isNotNull())
        .select("song_id", "year", "duration")
        .distinct()
    )
    return songs.groupBy("year").agg(
        F.max("duration").alias("max_duration"),
        F.min("duration").alias("min_duration"),
        F.avg("duration").alias("average_duration"),
    )


def column_statistics(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, exact distinct non-null values and, for text, the longest value.

    Each column is its own single-distinct aggregate, so on columnar input every branch
    reads one column and combines map-side; one aggregate with many distinct counts
    would instead copy every row once per column.
    """
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    parts = []
    for c in df.columns:
        col = F.col(c)
        longest = F.max(F.length(col)) if c in string_cols else F.lit(None)
        parts.append(df.select(c).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(col.isNull()).alias("null_count"),
            F.countDistinct(col).alias("distinct_count"),
            longest.cast("int").alias("max_length"),
        ).select(F.lit(c).alias("column_name"), "row_count", "null_count", "distinct_count", "max_length"))
    return union_all(*parts)


__all__ = [
    "QualityCheckFailed", "catalog_duplicate_keys", "column_statistics", "duplicate_artist_titles",
    "duration_facts_by_year", "has_rows", "missing_artist_locations", "null_audit", "orphan_keys",
    "play_match_funnel", "quality_gate", "require_rows", "table_counts",
]
