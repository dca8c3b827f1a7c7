"""The warehouse build: stage, fill the star tables, remove repeated rows, refresh statistics.

Staging reads blank text as null.  The fact pairs every play with every staged song row
of the same title and artist name (fan-out kept); ``users``, ``songs`` and ``artists``
are filled with one row per source row and then reduced to their distinct rows, rows
with a null key staying as they are.  Tables live in one catalog database; each run
appends one row per timed step to an append-only run log.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunelake.functions import blank_to_null, calendar_parts, to_int
from tunelake.operators import remove_duplicates, surrogate_id
from tunelake.plans.star import PLAY_PAGE
from tunelake.plans.store import TableStore

STAGING = ("staging_events", "staging_songs")
ANALYTICS = ("songplays", "users", "songs", "artists", "time")
DEDUPED = {"users": ["user_id"], "songs": ["song_id"], "artists": ["artist_id"]}

# Step names of the run log, in execution order.
STEP_NAMES = [
    "Loading songs from S3",
    "Loading events from S3",
    "Vacuum staging",
    "Insert from staging",
    "Remove duplicates",
    "Vacuum analytics",
]

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_no", T.IntegerType(), False),
    T.StructField("step_no", T.IntegerType(), False),
    T.StructField("step", T.StringType(), False),
    T.StructField("runtime", T.DoubleType(), False),
])


def stage(df: DataFrame) -> DataFrame:
    """Blank text becomes null in every string column."""
    return df.select(*[
        blank_to_null(c).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes
    ])


def fill_tables(staged_events: DataFrame, staged_songs: DataFrame) -> dict[str, DataFrame]:
    """The five star tables as filled from staging, before repeated rows are removed."""
    plays = staged_events.where(F.col("page") == PLAY_PAGE)
    s = staged_songs
    songplays = plays.join(
        s.where(F.col("artist_id").isNotNull()).select("title", "artist_name", "song_id", "artist_id"),
        (plays["song"] == F.col("title")) & (plays["artist"] == F.col("artist_name")),
    ).select(
        F.timestamp_millis("ts").alias("start_time"), to_int("userId").alias("user_id"), "level", "song_id",
        "artist_id", F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
    )
    users = plays.where(F.col("firstName").isNotNull() & F.col("lastName").isNotNull()).select(
        to_int("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level",
    )
    songs = s.where(F.col("song_id").isNotNull() & F.col("title").isNotNull()).select(
        "song_id", "title", "artist_id", "year", "duration"
    )
    # Artists of song rows whose title was played.  The pairs with each play are not
    # formed: repeating a row per play only adds copies that de-duplication removes.
    played = plays.where(F.col("song").isNotNull()).select(F.col("song").alias("_title")).distinct()
    artist_src = s.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
    artists = artist_src.join(played, artist_src["title"] == played["_title"], "left_semi").select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
    )
    time_ = plays.where(F.col("ts").isNotNull()).select(F.timestamp_millis("ts").alias("start_time")).distinct()
    time_ = time_.select("start_time", *calendar_parts("start_time", "sun0"))
    return {"songplays": surrogate_id(songplays), "users": users, "songs": songs, "artists": artists, "time": time_}


def artist_pairs(staged_events: DataFrame, staged_songs: DataFrame) -> int:
    """Pairs of a named artist's song row and a play of its title: the artists fill before copies go.

    Each title's plays are counted first, so no pair is formed.
    """
    plays = staged_events.where(F.col("page") == PLAY_PAGE).groupBy(F.col("song").alias("title")).agg(F.count(F.lit(1)).alias("plays"))
    songs = staged_songs.where("artist_id is not null and artist_name is not null").groupBy("title").agg(F.count(F.lit(1)).alias("songs"))
    return songs.join(plays, "title").agg(F.sum(F.col("songs") * F.col("plays"))).first()[0] or 0


def warehouse_tables(events: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """All seven warehouse tables after de-duplication, as lazy DataFrames (nothing stored)."""
    se, ss = stage(events), stage(catalog)
    filled = fill_tables(se, ss)
    out = {"staging_events": events, "staging_songs": catalog}
    for name, df in filled.items():
        if name in DEDUPED:
            out[name] = remove_duplicates(df, DEDUPED[name])
        else:
            out[name] = df
    return out


@dataclass
class WarehouseRun:
    """What one build did: per-table action and count, removal figures and step timings."""

    run_no: int
    actions: dict[str, str] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)
    removed: dict[str, tuple[int, int]] = field(default_factory=dict)
    steps: list[tuple[int, str, float]] = field(default_factory=list)


class Warehouse(TableStore):
    """A catalog database holding staging, star and run-log tables."""

    def next_run_no(self) -> int:
        if not self.exists("run_log"):
            return 1
        last = self.spark.table(self.name("run_log")).agg(F.max("run_no")).first()[0]
        return (last or 0) + 1

    def append_run_log(self, run: WarehouseRun) -> None:
        rows = [(run.run_no, no, step, float(secs)) for no, step, secs in run.steps]
        self.write(self.spark.createDataFrame(rows, RUN_LOG_SCHEMA), "run_log", "append")

    def build(self, events: DataFrame, catalog: DataFrame) -> WarehouseRun:
        """Run the six steps; stage only into empty staging, reset analytics that hold rows."""
        run = WarehouseRun(self.next_run_no())

        def timed(step_no: int, fn) -> None:
            t0 = time.perf_counter()
            fn()
            run.steps.append((step_no, STEP_NAMES[step_no - 1], max(time.perf_counter() - t0, 1e-9)))

        def load_staging(table: str, df: DataFrame) -> None:
            if self.is_empty(table):
                self.write(stage(df), table)
                run.actions[table] = "loaded"
            else:
                run.actions[table] = "skipped"

        timed(1, lambda: load_staging("staging_songs", catalog))
        timed(2, lambda: load_staging("staging_events", events))
        timed(3, lambda: [self.analyze(t) for t in STAGING])

        def insert() -> None:
            filled = fill_tables(self.spark.table(self.name("staging_events")),
                                 self.spark.table(self.name("staging_songs")))
            for table, df in filled.items():
                run.actions[table] = "reset" if not self.is_empty(table) else "filled"
                self.write(df, table)

        timed(4, insert)

        def dedupe() -> None:
            for table, keys in DEDUPED.items():
                before = self.count(table) if table != "artists" else artist_pairs(self.read("staging_events"), self.read("staging_songs"))
                self.replace_from_self(table, lambda df, k=keys: remove_duplicates(df, k))
                run.removed[table] = (before, self.count(table))

        timed(5, dedupe)
        timed(6, lambda: [self.analyze(t) for t in ANALYTICS])
        for table in STAGING + ANALYTICS:
            run.counts[table] = self.count(table)
        self.append_run_log(run)
        return run

    def run_log(self) -> DataFrame:
        return self.spark.table(self.name("run_log"))


def run_report(spark: SparkSession, runs: list[WarehouseRun]) -> DataFrame:
    """One row per (run, table): the action taken and the stored row count."""
    rows = [(r.run_no, t, r.actions[t], r.counts[t]) for r in runs for t in STAGING + ANALYTICS]
    return spark.createDataFrame(rows, "run_no int, table_name string, action string, row_count bigint")


def removal_rows(spark: SparkSession, run: WarehouseRun) -> DataFrame:
    """Rows before, after and removed for each de-duplicated table."""
    rows = [(t, b, b - a, a) for t, (b, a) in run.removed.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")
