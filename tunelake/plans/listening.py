"""How people listen over time: trends, plan changes, idle stretches and returning listeners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.functions import epoch_ms_to_timestamp
from tunelake.operators import deal_out, match_title_artist
from tunelake.plans.star import plays, with_user_id


def _dated_plays(events: DataFrame) -> DataFrame:
    """Plays with a time and a user."""
    return with_user_id(plays(events)).where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())


def artist_daily_plays(events: DataFrame, catalog: DataFrame, days: int = 7) -> DataFrame:
    """Matched plays per artist and UTC day, with their sum over the ``days`` calendar days up to it.

    Plays are counted per song, artist and day before they meet the catalogue.
    """
    day = F.to_date(epoch_ms_to_timestamp("ts")).alias("play_date")
    counted = _dated_plays(events).groupBy("song", "artist", day).agg(F.count(F.lit(1)).alias("n"))
    matched = match_title_artist(counted, catalog).where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())
    daily = matched.groupBy("artist_id", "play_date").agg(F.sum("n").alias("plays"))
    recent = Window.partitionBy("artist_id").orderBy(F.unix_date("play_date")).rangeBetween(1 - days, 0)
    return daily.withColumn(f"plays_{days}d", F.sum("plays").over(recent))


def user_level_changes(events: DataFrame) -> DataFrame:
    """Each user's changes of level in time order, with the play that marks each change.

    Plays are compared with the one before within a user's day; only the first play of a day
    looks up how the user's previous day ended, so a very active user is spread over tasks.
    """
    play = F.struct("ts", "sessionId", "itemInSession", "level", "song", "artist").alias("play")
    rows = _dated_plays(events).select("user_id", F.to_date(epoch_ms_to_timestamp("ts")).alias("day"), play)
    last = rows.groupBy("user_id", "day").agg(F.max("play")["level"].alias("last"))
    ends = last.select("user_id", "day", F.lag("last").over(Window.partitionBy("user_id").orderBy("day")).alias("_ended"))
    before = F.lag("play.level").over(Window.partitionBy("user_id", "day").orderBy("play"))
    turns = rows.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != F.col("play.level")))
    changes = turns.join(ends, ["user_id", "day"]).withColumn("from_level", F.coalesce("_before", "_ended"))
    return changes.where(F.col("from_level") != F.col("play.level")).select(
        "user_id",
        F.row_number().over(Window.partitionBy("user_id").orderBy("play")).alias("change_no"),
        epoch_ms_to_timestamp("play.ts").alias("changed_at"),
        "from_level",
        F.col("play.level").alias("to_level"),
        F.col("play.sessionId").alias("session_id"),
        F.col("play.itemInSession").alias("item_in_session"),
        "play.song",
        "play.artist",
    )


def songplays_session_gaps(events: DataFrame) -> DataFrame:
    """Per session and user: milliseconds between consecutive plays, and the longest idle stretch.

    Plays at the same time count as one; of equally long stretches the earliest is named.
    """
    times = _dated_plays(events).groupBy(F.col("sessionId").alias("session_id"), "user_id").agg(
        F.array_sort(F.collect_set("ts")).alias("_times")
    )
    later, earlier = F.slice("_times", F.lit(2), F.size("_times") - 1), F.slice("_times", F.lit(1), F.size("_times") - 1)
    gaps = times.withColumn("gaps_ms", F.zip_with(later, earlier, lambda b, a: b - a))
    gaps = gaps.withColumn("longest_gap_ms", F.array_max("gaps_ms"))
    at = F.array_position("gaps_ms", F.col("longest_gap_ms")).cast("int")
    return gaps.withColumn("_at", at).select(
        "session_id", "user_id", F.size("_times").cast("bigint").alias("plays"), "gaps_ms", "longest_gap_ms",
        epoch_ms_to_timestamp(F.get("_times", F.col("_at") - 1)).alias("idle_from"),
        epoch_ms_to_timestamp(F.get("_times", F.col("_at"))).alias("idle_to"),
    )


def _loose(text: str) -> Column:
    """Text without regard to letter case and outer blanks."""
    return F.lower(F.btrim(text, F.lit(" \t")))


def unmatched_play_causes(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each song and artist that was played but is not in the catalogue, with the likely cause.

    ``missing value``: song or artist is null; ``spelling``: a record differs only in letter case or
    outer blanks (``song_id`` names it); ``artist``: the title exists under another artist;
    ``unknown title`` otherwise.
    """
    pairs = plays(events).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    missing = F.col("song").isNull() | F.col("artist").isNull()
    known = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"))
    unmatched = pairs.where(~missing).join(known, ["song", "artist"], "left_anti")

    records = catalog.where("title is not null").select(
        _loose("title").alias("_title"), _loose("artist_name").alias("_artist"), "song_id"
    )
    titles = records.select("_title").distinct().withColumn("_titled", F.lit(True))
    both = records.where("_artist is not null").groupBy("_title", "_artist").agg(F.min("song_id").alias("song_id"))
    found = (
        unmatched.withColumns({"_title": _loose("song"), "_artist": _loose("artist")})
        .join(titles, "_title", "left")
        .join(both.withColumn("_spelt", F.lit(True)), ["_title", "_artist"], "left")
    )
    cause = F.when(F.col("_spelt"), "spelling").when(F.col("_titled"), "artist").otherwise("unknown title")
    return found.select("song", "artist", "plays", cause.alias("cause"), "song_id").union(
        pairs.where(missing).select("song", "artist", "plays", F.lit("missing value"), F.lit(None).cast("string"))
    )


def listener_retention(events: DataFrame) -> DataFrame:
    """How many listeners of each starting week (from Monday, UTC) play again in later weeks."""
    week = F.to_date(F.date_trunc("week", epoch_ms_to_timestamp("ts"))).alias("week")
    weeks = _dated_plays(events).select("user_id", week).distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = cohorts.groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("listeners"))
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("listeners"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_size", size)


def station_daily_balance(trips: DataFrame) -> DataFrame:
    """Bikes leaving and reaching each station per UTC day, and arrivals minus departures so far."""
    once = trips.dropDuplicates(["trip_id"])
    side = lambda station, time, left, came: F.struct(
        F.col(station).alias("station_id"), F.to_date(time).alias("day"), F.lit(left).alias("left"), F.lit(came).alias("came")
    )
    moves = once.select(F.inline(F.array(side("from_station_id", "start_time", 1, 0), side("to_station_id", "end_time", 0, 1))))
    daily = moves.where("station_id is not null").groupBy("station_id", "day").agg(
        F.sum("left").alias("departures"), F.sum("came").alias("arrivals")
    )
    so_far = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))


DAY_MS, MINUTE_MS = 86_400_000, 60_000


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Per UTC day: plays begun, the most plays running at one moment, and the first such moment.

    Each play adds one when it begins and takes one away when it ends.  These changes are summed per
    millisecond, then added up within each minute, on top of what the minutes and days before leave
    running, so no task sorts more than the milliseconds of a minute.
    """
    timed = plays(events).where("ts is not null and length >= 1 and length < double('infinity')").drop("src_file")
    once = deal_out(timed).distinct()
    midnight = lambda at: (F.floor(at / DAY_MS) * DAY_MS).cast("bigint")
    # A play of over three thousand years outlasts any log, and its end still fits the number.
    end = F.col("ts") + F.floor(F.least("length", F.lit(1e11))).cast("bigint") * 1000
    step = lambda at, change, begun: F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(begun).alias("begun"))
    steps = once.select(F.inline(F.array(step(F.col("ts"), 1, 1), step(end, -1, 0), step(midnight(F.col("ts")), 0, 0))))
    moments = steps.groupBy("at").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun")).withColumns(
        {"day": F.floor(F.col("at") / DAY_MS), "minute": F.floor(F.col("at") / MINUTE_MS)}
    )

    minutes = moments.groupBy("day", "minute").agg(F.sum("change").alias("change"))
    days = minutes.groupBy("day").agg(F.sum("change").alias("change"))
    earlier = lambda window: F.coalesce(F.sum("change").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    by_day = days.select("day", earlier(Window.orderBy("day")).alias("from_days"))  # one row per day
    by_minute = minutes.select("day", "minute", earlier(Window.partitionBy("day").orderBy("minute")).alias("from_minutes"))
    in_minute = F.sum("change").over(Window.partitionBy("day", "minute").orderBy("at"))
    running = moments.withColumn("in_minute", in_minute).join(by_minute, ["day", "minute"]).join(by_day, "day")
    most = F.max(F.struct((F.col("from_days") + F.col("from_minutes") + F.col("in_minute")).alias("peak"), (-F.col("at")).alias("sooner")))
    return running.groupBy("day").agg(F.sum("begun").alias("plays"), most.alias("most")).where("plays > 0").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("play_date"), "plays", "most.peak", epoch_ms_to_timestamp(-F.col("most.sooner")).alias("peak_at")
    )
