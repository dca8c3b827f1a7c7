"""Analytic queries over the log, the catalogue and the star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions import epoch_ms_to_timestamp, to_int, weekday_number
from tunelake.operators import anti_join, deal_out, keep_greatest, semi_join, sequential_id, top_k
from tunelake.plans.star import plays, with_user_id
from tunelake.session import scratch_dir

# Relative standard deviation of the listener estimate; 0.8% selects 2^14 registers,
# which keeps 5% error beyond six standard deviations: about one title in a billion.
LISTENER_RSD = 0.0082


# ---------------------------------------------------------------- key-addressed session tables


def event_extract(events: DataFrame) -> DataFrame:
    """Log rows that name an artist: the rows of the flat event extract."""
    return events.where(F.col("artist").isNotNull() & (F.col("artist") != ""))


def _latest_per_key(rows: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """The row kept per key is the greatest by ts (null lowest), src_file, userId, then the rest."""
    return keep_greatest(rows, keys, ["ts", "src_file", "userId"], columns)


def song_in_session(events: DataFrame) -> DataFrame:
    """Artist, title and length at each (session, item) position."""
    kept = _latest_per_key(event_extract(events), ["sessionId", "itemInSession"], ["sessionId", "itemInSession", "artist", "song", "length"])
    return kept.select(
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "artist",
        F.col("song").alias("song_title"),
        F.col("length").alias("song_length"),
    )


def session_playlist(events: DataFrame) -> DataFrame:
    """Per (session, user, item): artist, title and the user's name; read in item order."""
    rows = with_user_id(event_extract(events)).where(F.col("user_id").isNotNull())
    keys = ["sessionId", "user_id", "itemInSession"]
    kept = _latest_per_key(rows, keys, [*keys, "artist", "song", "firstName", "lastName"])
    return kept.select(
        F.col("sessionId").alias("session_id"),
        "user_id",
        F.col("itemInSession").alias("item_in_session"),
        "artist",
        F.col("song").alias("song_title"),
        F.col("firstName").alias("user_first"),
        F.col("lastName").alias("user_last"),
    )


def song_listeners(events: DataFrame) -> DataFrame:
    """Per (title, user): the user's first and last name; a lookup by title is a filter."""
    rows = with_user_id(event_extract(events)).where(F.col("song").isNotNull() & F.col("user_id").isNotNull())
    kept = _latest_per_key(rows, ["song", "user_id"], ["song", "user_id", "firstName", "lastName"])
    return kept.select(
        F.col("song").alias("song_title"),
        "user_id",
        F.col("firstName").alias("user_first"),
        F.col("lastName").alias("user_last"),
    )


def session_item_upsert(events: DataFrame) -> DataFrame:
    """One log row per (sessionId, itemInSession): the greatest by ts, src_file, userId, then the rest."""
    return _latest_per_key(events, ["sessionId", "itemInSession"])


# ---------------------------------------------------------------- lookups


def find_song(catalog: DataFrame, title_pattern: str, artist_pattern: str, duration: float | None = None) -> DataFrame:
    """Distinct (song_id, artist_id) whose title and artist name match LIKE patterns."""
    rows = catalog.where(
        F.col("song_id").isNotNull()
        & F.col("title").isNotNull()
        & F.col("title").like(title_pattern)
        & F.col("artist_name").like(artist_pattern)
    )
    if duration is not None:
        rows = rows.where(F.col("duration") == F.lit(float(duration)))
    return rows.select("song_id", "artist_id").distinct()


def title_pattern_search(catalog: DataFrame, pattern: str) -> DataFrame:
    """Distinct catalogue songs whose whole title matches a case-sensitive LIKE pattern."""
    return (
        catalog.where(F.col("title").like(pattern))
        .select("song_id", "title", "artist_id", "artist_name")
        .distinct()
    )


# ---------------------------------------------------------------- play counts


def top_songs(fact: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The k most played titles; different songs sharing a title count together."""
    joined = (
        fact.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
        .join(songs.select("song_id", "title", F.col("artist_id").alias("_song_artist")), "song_id")
        .join(artists.select(F.col("artist_id").alias("_song_artist")), "_song_artist")
    )
    played = joined.groupBy("title").agg(F.sum("plays").alias("played"))
    return top_k(played, "played", k, ["title"])


def plays_by_hour(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.hour("start_time").alias("hour"), "level").agg(F.count(F.lit(1)).alias("plays"))


def plays_by_weekday(fact: DataFrame) -> DataFrame:
    return fact.groupBy(weekday_number("start_time", "mon0").cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


def plays_by_artist(fact: DataFrame) -> DataFrame:
    return fact.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("user_id").alias("listeners"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )


def plays_by_location(fact: DataFrame) -> DataFrame:
    return fact.groupBy("location").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


def plays_by_user(fact: DataFrame) -> DataFrame:
    return fact.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
        F.countDistinct("session_id").alias("sessions"),
        F.countDistinct("song_id").alias("songs"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC day and level: play rows and distinct users who played anything."""
    p = with_user_id(plays(events)).where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    return p.groupBy(F.to_date(epoch_ms_to_timestamp("ts")).alias("play_date"), "level").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("users")
    )


def song_listener_counts_approx(events: DataFrame, rsd: float = LISTENER_RSD) -> DataFrame:
    """Per played title: exact play count and a HyperLogLog++ estimate of distinct listeners."""
    p = with_user_id(plays(events)).where(F.col("song").isNotNull() & F.col("user_id").isNotNull())
    return p.groupBy("song").agg(
        F.count(F.lit(1)).alias("plays"), F.approx_count_distinct("user_id", rsd).alias("listeners")
    )


def session_summary(events: DataFrame) -> DataFrame:
    """One line per (session, user): events, plays, first and last event and length in seconds."""
    rows = with_user_id(events).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    out = rows.groupBy(F.col("sessionId").alias("session_id"), "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == "NextSong").alias("plays"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.countDistinct("level").cast("int").alias("levels"),
    )
    return out.select(
        "session_id", "user_id", "events", "plays",
        epoch_ms_to_timestamp("_first").alias("first_event"),
        epoch_ms_to_timestamp("_last").alias("last_event"),
        ((F.col("_last") - F.col("_first")) / F.lit(1000.0)).alias("seconds"),
        "levels",
    )


def late_file_rows(events: DataFrame) -> DataFrame:
    """Per file date: rows, rows whose event day is earlier, the largest lateness and null-ts rows."""
    file_date = F.to_date(F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})", 1))
    event_date = F.to_date(epoch_ms_to_timestamp("ts"))
    rows = events.select(file_date.alias("file_date"), event_date.alias("_ed"), "ts")
    late = F.col("ts").isNotNull() & (F.col("_ed") < F.col("file_date"))
    return rows.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.max(F.when(late, F.datediff("file_date", "_ed"))), F.lit(0)).cast("int").alias("max_days_late"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
    )


# ---------------------------------------------------------------- joins against dimensions


EVENT_KEY_COLUMNS = ["ts", "userId", "sessionId", "itemInSession", "page", "level", "src_file"]


def known_user_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Log rows of users present in the users dimension; each row kept once."""
    e = events.withColumn("_uid", to_int("userId").cast("bigint"))
    return semi_join(e, users, "_uid", "user_id").select(*EVENT_KEY_COLUMNS)


def new_user_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Log rows of users absent from the users dimension; rows without a user id survive."""
    e = events.withColumn("_uid", to_int("userId").cast("bigint"))
    return anti_join(e, users, "_uid", "user_id").select(*EVENT_KEY_COLUMNS)


def songs_with_plays(songs: DataFrame, events: DataFrame) -> DataFrame:
    """Songs joined to plays of the same title, as fact-shaped rows (an inner join)."""
    p = plays(events).where(F.col("song").isNotNull())
    j = songs.join(p, songs["title"] == p["song"], "inner")
    return j.select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        to_int("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def songplays_denormalized(
    fact: DataFrame, songs: DataFrame, artists: DataFrame, users: DataFrame, time: DataFrame
) -> DataFrame:
    """The fact joined to song, the song's artist, user and time row; misses are dropped."""
    f = fact.select("songplay_id", "start_time", "user_id", "level", "song_id", "session_id", "location")
    s = songs.select("song_id", "title", F.col("artist_id").alias("artist_id"))
    a = artists.select("artist_id", F.col("name").alias("artist_name"))
    u = users.select("user_id", "first_name", "last_name")
    t = time.select("start_time", "hour", "weekday")
    j = f.join(s, "song_id").join(a, "artist_id").join(u, "user_id").join(t, "start_time")
    return j.select(
        "songplay_id", "start_time", "hour", "weekday", "user_id", "first_name", "last_name", "level",
        "song_id", "title", "artist_id", "artist_name", "session_id", "location",
    )


def event_log_dedupe(events: DataFrame) -> DataFrame:
    """Rows equal in every column but src_file collapse to one, carrying the smallest src_file."""
    cols = [c for c in events.columns if c != "src_file"]
    return deal_out(events, cols).groupBy(*cols).agg(F.min("src_file").alias("src_file")).select(*events.columns)


#: Pairs of songs that one task counts.
TASK_PAIRS = 1_000_000


def _heard_songs(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct (session_id, user_id, song) of a fact, and the songs that these numbers stand for.

    Songs are numbered in the order of their ids: numbers are smaller than ids and sort alike.
    """
    spark, folder = fact.sparkSession, scratch_dir(fact.sparkSession, "heard")
    fact.select("session_id", "user_id", "song_id").distinct().write.parquet(folder)
    heard = spark.read.parquet(folder)
    songs = sequential_id(heard.select("song_id").distinct(), ["song_id"], "song").withColumn("song", F.col("song").cast("int"))
    return heard.join(songs, "song_id").select("session_id", "user_id", "song"), songs


def _companions(heard: DataFrame, companions: int, part: int) -> DataFrame:
    """For each song the ``companions`` others that share most sessions with it.

    A session's songs are cut into parts of about ``part`` by hash, so a long session is dealt over
    many tasks.  Each song then takes the lists of songs heard with it to where it is counted; there
    are as many tasks as the pairs need, whatever the size of the lists.
    """
    spark = heard.sparkSession
    sessions = heard.groupBy("session_id", "user_id").agg(F.count(F.lit(1)).alias("songs"))
    pairs = sessions.agg(F.sum(F.col("songs").cast("double") * F.col("songs"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(pairs / TASK_PAIRS) + 1)
    key = F.struct("session_id", "user_id").alias("heard_in")
    sizes = sessions.select(key, F.ceil(F.col("songs") / part).cast("int").alias("parts"))
    dealt = heard.select(key, "song").join(sizes, "heard_in")
    lists = dealt.groupBy("heard_in", F.pmod(F.xxhash64("song"), F.col("parts")).cast("int").alias("part")).agg(F.collect_list("song").alias("others"))
    every = dealt.select("heard_in", "song", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    met = every.join(lists, ["heard_in", "part"]).select("song", "others").repartition(tasks, "song")
    found = met.select("song", F.explode("others").alias("other")).where("song <> other")
    shared = found.groupBy("song", "other").agg(F.count(F.lit(1)).alias("shared_sessions"))
    rank = F.row_number().over(Window.partitionBy("song").orderBy(F.desc("shared_sessions"), "other"))
    return shared.withColumn("position", rank).where(F.col("position") <= companions)


def songs_played_together(fact: DataFrame, companions: int = 10, part: int = 200) -> DataFrame:
    """For each song the songs that share most sessions with it, with both counts."""
    heard, songs = _heard_songs(fact)
    best = _companions(heard, companions, part)
    totals = heard.groupBy("song").agg(F.count(F.lit(1)).alias("song_sessions"))
    others = songs.select(F.col("song").alias("other"), F.col("song_id").alias("other_song_id"))
    return best.join(totals.join(songs, "song"), "song").join(others, "other").select(
        "song_id", "position", "other_song_id", "shared_sessions", "song_sessions")


def song_recommendations(fact: DataFrame, most: int = 10, companions: int = 10, part: int = 200) -> DataFrame:
    """For each user the songs they have not played that share most sessions with the songs they have.

    ``points`` adds up the shared sessions over all known songs that suggest a song, and
    ``because_song_id`` is the known song with the largest share.  Each known song brings its
    companions to the user as one list.
    """
    heard, songs = _heard_songs(fact)
    known = heard.select("user_id", "song").distinct()
    lists = _companions(heard, companions, part).groupBy("song").agg(F.collect_list(F.struct("other", "shared_sessions")).alias("suggests"))
    itself = F.array(F.struct(F.col("song").alias("other"), F.lit(None).cast("bigint").alias("shared_sessions")))
    taken = known.join(lists, "song").select("user_id", "song", "suggests")
    # Songs without companions suggest nothing, and no song suggests them.
    brought = taken.repartition("user_id").select("user_id", "song", F.inline(F.concat(itself, "suggests")))
    suggested = brought.groupBy("user_id", F.col("other").alias("suggestion")).agg(
        F.sum("shared_sessions").alias("points"), F.count_if(F.col("shared_sessions").isNull()).alias("plays"),
        F.min(F.when(F.col("shared_sessions").isNotNull(), F.struct(-F.col("shared_sessions"), "song")))["song"].alias("because"),
    ).where("plays = 0")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("points"), "suggestion"))
    best = suggested.withColumn("position", rank).where(F.col("position") <= most)
    named = lambda number, name: songs.select(F.col("song").alias(number), F.col("song_id").alias(name))
    return best.join(named("suggestion", "suggested_id"), "suggestion").join(named("because", "because_song_id"), "because").select(
        "user_id", "position", F.col("suggested_id").alias("song_id"), "points", "because_song_id")
