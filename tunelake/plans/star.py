"""Builders of the star schema: ``songs``, ``artists``, ``users``, ``time`` and ``songplays``.

Inputs are the raw catalogue (one row per song JSON record, with ``src_file``) and the
raw listening log (one row per JSON line, camelCase keys, with ``src_file``).  A *play*
is a log row whose ``page`` is exactly ``NextSong``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.functions import blank_to_null, calendar_parts, epoch_ms_to_timestamp, to_int
from tunelake.operators import (
    keep_least,
    match_exact,
    match_like,
    match_title,
    match_title_artist,
    semi_join,
    sequential_id,
)
from tunelake.schemas import FACT_COLUMNS

PLAY_PAGE = "NextSong"

# Total order of fact rows used for sequential songplay ids.
FACT_ORDER = ["start_time", "session_id", "user_id", "song_id", "level", "artist_id", "location", "user_agent"]


def plays(events: DataFrame) -> DataFrame:
    """Log rows that are song plays."""
    return events.where(F.col("page") == PLAY_PAGE)


def with_user_id(events: DataFrame) -> DataFrame:
    """Add ``user_id``: ``userId`` read as an integer, null for '' or non-numeric text."""
    return events.withColumn("user_id", to_int("userId"))


# ---------------------------------------------------------------- dimensions from the catalogue


def build_songs(catalog: DataFrame) -> DataFrame:
    """One row per song_id among records with a song_id and title.

    When a song's records differ (re-releases), the record of the first file wins; the
    remaining columns break ties.  Text is kept as read and year 0 means unknown.
    """
    rows = catalog.where(F.col("song_id").isNotNull() & F.col("title").isNotNull()).select(
        "song_id", "src_file", "title", "artist_id", "year", "duration"
    )
    return keep_least(rows, ["song_id"], ["src_file"]).drop("src_file")


def artist_rows(catalog: DataFrame) -> DataFrame:
    """Catalogue records with an artist id and name, as artist tuples; blank locations are null."""
    return catalog.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull()).select(
        "artist_id",
        F.col("artist_name").alias("name"),
        blank_to_null("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
        "src_file",
        "title",
    )


def build_artists(catalog: DataFrame) -> DataFrame:
    """One row per artist_id; all attributes from the artist's record in the first file."""
    rows = artist_rows(catalog).drop("title")
    return keep_least(rows, ["artist_id"], ["src_file"]).drop("src_file")


def build_played_artists(catalog: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct artist tuples of catalogue songs whose title someone played, whoever the artist.

    An artist whose records differ (two locations) keeps one row per distinct tuple.
    """
    # Distinct titles first: a hit song's plays collapse map-side before the shuffle.
    played = plays(events).where(F.col("song").isNotNull()).select("song").distinct()
    rows = semi_join(artist_rows(catalog), played, "title", "song")
    return rows.drop("src_file", "title").distinct()


# ---------------------------------------------------------------- users


def user_rows(events: DataFrame, plays_only: bool = True, require_names: bool = True) -> DataFrame:
    """Log rows that identify a user; by default plays with a user id and both names."""
    rows = with_user_id(plays(events) if plays_only else events).where(F.col("user_id").isNotNull())
    if require_names:
        rows = rows.where(F.col("firstName").isNotNull() & F.col("lastName").isNotNull())
    return rows


def _play_order() -> list[Column]:
    return [F.col("ts"), F.col("sessionId"), F.col("itemInSession")]


def first_identity_struct() -> Column:
    """Earliest play (null ts first); ties to the smallest src_file, then 'paid'."""
    return F.struct(
        *_play_order(), F.col("src_file"), (F.col("level") != "paid").alias("_free"),
        F.col("firstName"), F.col("lastName"), F.col("gender"), F.col("level"),
    )


def latest_level_struct() -> Column:
    """Latest play; ties to the greatest src_file, then 'paid' over 'free'."""
    return F.struct(*_play_order(), F.col("src_file"), (F.col("level") == "paid").alias("_paid"), F.col("level"))


def user_summary(rows: DataFrame) -> DataFrame:
    """Per user: identity of the earliest row and level of the latest, in one aggregate."""
    return rows.groupBy("user_id").agg(
        F.min(first_identity_struct()).alias("_first"),
        F.max(latest_level_struct()).alias("_last"),
    )


def build_users(events: DataFrame, plays_only: bool = True, require_names: bool = True) -> DataFrame:
    """One row per user: first name, last name and gender from the first play, level from the latest."""
    return user_summary(user_rows(events, plays_only, require_names)).select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("_first.firstName").alias("first_name"),
        F.col("_first.lastName").alias("last_name"),
        F.col("_first.gender").alias("gender"),
        F.col("_last.level").alias("level"),
    )


def user_level_history(events: DataFrame) -> DataFrame:
    """Every distinct user tuple among plays, so a user who changed plan appears per level."""
    return user_rows(events).select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    ).distinct()


# ---------------------------------------------------------------- time


def play_times(events: DataFrame) -> DataFrame:
    """Distinct non-null play timestamps."""
    return (
        plays(events)
        .where(F.col("ts").isNotNull())
        .select(epoch_ms_to_timestamp("ts").alias("start_time"))
        .distinct()
    )


def build_time(events: DataFrame, convention: str = "mon0") -> DataFrame:
    """One calendar row per distinct play timestamp, all parts in UTC."""
    return calendar_rows(play_times(events), convention)


def calendar_rows(times: DataFrame, convention: str = "mon0") -> DataFrame:
    """The calendar row of each ``start_time``."""
    return times.select("start_time", *calendar_parts("start_time", convention))


# ---------------------------------------------------------------- fact


MATCHERS = {
    "title_artist": match_title_artist,
    "title": match_title,
    "like": match_like,
    "exact": match_exact,
}


def fact_candidates(events: DataFrame, catalog: DataFrame, match: str = "title_artist") -> DataFrame:
    """Plays paired with catalogue rows by the chosen matcher, shaped as fact rows (no id).

    ``title_artist`` keeps every hit (plays can fan out), ``exact`` gives one hit per play
    on title, artist and duration, ``title`` ignores the artist and ``like`` reads the
    catalogue values as LIKE patterns.
    """
    p = plays(events).select(
        "ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist", "length",
        "itemInSession",
    )
    matched = MATCHERS[match](p, catalog)
    return matched.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        to_int("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        "ts",
        "userId",
        "itemInSession",
    )


def required_fact_filter(match: str = "title_artist") -> Column:
    """The values a fact row must have; an exact match may name a song without an artist id."""
    needed = F.col("start_time").isNotNull() & F.col("user_id").isNotNull() & F.col("song_id").isNotNull()
    return needed if match == "exact" else needed & F.col("artist_id").isNotNull()


def songplay_rows(events: DataFrame, catalog: DataFrame, match: str = "title_artist") -> DataFrame:
    """Fact rows without ids: matched plays with every required value present."""
    cols = [c for c in FACT_COLUMNS if c != "songplay_id"]
    return fact_candidates(events, catalog, match).where(required_fact_filter(match)).select(*cols)


def number_songplays(rows: DataFrame, start: int = 1) -> DataFrame:
    """Number fact rows ``start``.. by start time, session, user and song, then the rest."""
    return sequential_id(rows, FACT_ORDER, "songplay_id", start).select(*FACT_COLUMNS)


def build_songplays(events: DataFrame, catalog: DataFrame, match: str = "title_artist") -> DataFrame:
    """The songplays fact, numbered 1..n in time order."""
    return number_songplays(songplay_rows(events, catalog, match))


def conform_fact(events: DataFrame, catalog: DataFrame, place: str, match: str = "title_artist") -> tuple[DataFrame, DataFrame]:
    """Store the fact's candidates below ``place``, accepted rows beside rejected ones, and return both.

    One join and one pass write the two.  ``reason`` lists a rejected row's missing required columns.
    """
    reason = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in ("start_time", "user_id", "song_id", "artist_id")])
    cand = fact_candidates(events, catalog, match).withColumn("reason", reason)
    cand.withColumn("rejected", ~required_fact_filter(match)).write.mode("overwrite").partitionBy("rejected").parquet(place)
    stored = events.sparkSession.read.schema(cand.schema.add("rejected", "boolean")).parquet(place)
    rejects = stored.where("rejected").select(
        "ts", "userId", F.col("session_id").alias("sessionId"), "itemInSession", "song_id", "artist_id", "reason")
    return stored.where("not rejected").select(*[c for c in FACT_COLUMNS if c != "songplay_id"]), rejects
