"""Runnable jobs: each takes a session and the folder holding the input tables.

Inputs are Parquet tables named ``song_catalog``, ``listen_events``, ``landing_files``,
``user_dim_prior`` and ``bike_trips`` inside that folder.  Each job sets the session time
zone to UTC, reads only what it needs and returns a lazy DataFrame.  Jobs that store tables take
the folder as ``place`` and work on what an earlier run left there; without one they use a fresh
folder beside the session's checkpoints.  They return what they stored, read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators import (
    enrich_left,
    group_facts,
    insert_ignore,
    key_lookup,
    match_exact,
    match_like,
    match_title,
    match_title_artist,
    removal_report,
    remove_duplicates,
    surrogate_id,
    union_distinct,
    upsert_columns,
)
from tunelake.plans import listening, quality, queries, star
from tunelake.plans.user_state import user_batch
from tunelake.session import scratch_dir, use_utc
from tunelake.tables import read_table

PLAY_MATCH_COLUMNS = ["ts", "sessionId", "itemInSession", "userId", "src_file", "song", "artist", "song_id", "artist_id"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "listen_events")


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "song_catalog")


# ---------------------------------------------------------------- dimensions


def songs_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per catalogue song with title, artist, year and duration."""
    return star.build_songs(_catalog(spark, root))


def artists_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per named catalogue artist with location and coordinates."""
    return star.build_artists(_catalog(spark, root))


def played_artists_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct artist rows of catalogue songs whose title was played by anyone."""
    return star.build_played_artists(_catalog(spark, root), _events(spark, root))


def users_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per listening user: identity from the first play, level from the latest."""
    return star.build_users(_events(spark, root))


def user_level_history(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct user tuple among plays, one per level a user held."""
    return star.user_level_history(_events(spark, root))


def users_dimension_all_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per user seen on any page; only the id is required."""
    return star.build_users(_events(spark, root), plays_only=False, require_names=False)


def time_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One calendar row per distinct play timestamp."""
    return star.build_time(_events(spark, root))


def time_weekday_conventions(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct play timestamp with its weekday in the three numbering conventions."""
    from tunelake.functions import weekday_number

    t = star.play_times(_events(spark, root))
    return t.select(
        "start_time",
        weekday_number("start_time", "mon0").cast("int").alias("weekday_mon0"),
        weekday_number("start_time", "sun0").cast("int").alias("weekday_sun0"),
        weekday_number("start_time", "sun1").cast("int").alias("weekday_sun1"),
    )


# ---------------------------------------------------------------- facts


def songplays_fact(spark: SparkSession, root: str) -> DataFrame:
    """Plays matched on title and artist name, numbered 1..n in time order."""
    return star.build_songplays(_events(spark, root), _catalog(spark, root))


def songplays_exact_fact(spark: SparkSession, root: str) -> DataFrame:
    """Plays matched exactly on title, artist and duration, one row per play, numbered in time order."""
    return star.build_songplays(_events(spark, root), _catalog(spark, root), match="exact")


def songplay_surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    """The songplays rows with unique ids and no global order imposed."""
    return surrogate_id(star.songplay_rows(_events(spark, root), _catalog(spark, root)))


def fact_conform_rejects(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Matched candidates that break the fact's required-column rules, stored beside the accepted rows."""
    events, catalog = _events(spark, root), _catalog(spark, root)
    return star.conform_fact(events, catalog, place or scratch_dir(spark, "candidates"))[1]


# ---------------------------------------------------------------- matching


def _play_cols(events: DataFrame) -> DataFrame:
    return star.plays(events).select("ts", "sessionId", "itemInSession", "userId", "src_file", "song", "artist", "length")


def play_match_exact(spark: SparkSession, root: str) -> DataFrame:
    """Each play matched to one catalogue song on title, artist and exact duration."""
    p = _play_cols(_events(spark, root))
    return match_exact(p, _catalog(spark, root)).select(*PLAY_MATCH_COLUMNS)


def play_match_title_artist(spark: SparkSession, root: str) -> DataFrame:
    """Plays paired with every catalogue row of the same title and artist."""
    p = _play_cols(_events(spark, root))
    return match_title_artist(p, _catalog(spark, root)).select(*PLAY_MATCH_COLUMNS)


def play_match_title(spark: SparkSession, root: str) -> DataFrame:
    """Plays paired with every catalogue row of the same title."""
    p = _play_cols(_events(spark, root))
    return match_title(p, _catalog(spark, root)).select(*PLAY_MATCH_COLUMNS)


def play_match_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Plays paired with catalogue rows whose title and artist, as LIKE patterns, match."""
    p = _play_cols(_events(spark, root))
    return match_like(p, _catalog(spark, root)).select(*PLAY_MATCH_COLUMNS)


def play_enrich_left(spark: SparkSession, root: str) -> DataFrame:
    """Every play with the ids of its same-title catalogue rows, or null ids."""
    p = _play_cols(_events(spark, root))
    return enrich_left(p, _catalog(spark, root)).select(*PLAY_MATCH_COLUMNS)


def songs_with_plays(spark: SparkSession, root: str) -> DataFrame:
    """Songs dimension joined to plays by title, as fact-shaped rows."""
    return queries.songs_with_plays(star.build_songs(_catalog(spark, root)), _events(spark, root))


def songplays_denormalized(spark: SparkSession, root: str) -> DataFrame:
    """The fact joined to its song, artist, user and time rows in one wide table."""
    events, catalog = _events(spark, root), _catalog(spark, root)
    return queries.songplays_denormalized(
        star.build_songplays(events, catalog), star.build_songs(catalog), star.build_artists(catalog),
        star.build_users(events), star.build_time(events),
    )


def known_user_events(spark: SparkSession, root: str) -> DataFrame:
    """Log rows of users already in the users dimension."""
    return queries.known_user_events(_events(spark, root), _t(spark, root, "user_dim_prior"))


def new_user_events(spark: SparkSession, root: str) -> DataFrame:
    """Log rows of users not in the users dimension, and rows without a user."""
    return queries.new_user_events(_events(spark, root), _t(spark, root, "user_dim_prior"))


# ---------------------------------------------------------------- lookups and play counts


def title_pattern_search(spark: SparkSession, root: str, pattern: str = "%Rain%") -> DataFrame:
    """Catalogue songs whose title matches a case-sensitive LIKE pattern."""
    return queries.title_pattern_search(_catalog(spark, root), pattern)


def find_song(
    spark: SparkSession, root: str, title_pattern: str = "Neon%", artist_pattern: str = "DJ %",
    duration: float | None = None,
) -> DataFrame:
    """Song and artist ids by title and artist name patterns, optionally an exact duration."""
    return queries.find_song(_catalog(spark, root), title_pattern, artist_pattern, duration)


def top_songs(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played titles of the fact, songs sharing a title counted together."""
    events, catalog = _events(spark, root), _catalog(spark, root)
    return queries.top_songs(star.songplay_rows(events, catalog), star.build_songs(catalog), star.build_artists(catalog))


def _fact_rows(spark: SparkSession, root: str) -> DataFrame:
    return star.songplay_rows(_events(spark, root), _catalog(spark, root))


def plays_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Matched plays per hour of day and level."""
    return queries.plays_by_hour(_fact_rows(spark, root))


def plays_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Matched plays and distinct listeners per weekday (Monday 0)."""
    return queries.plays_by_weekday(_fact_rows(spark, root))


def plays_by_artist(spark: SparkSession, root: str) -> DataFrame:
    """Matched plays, listeners and first and last play per artist."""
    return queries.plays_by_artist(_fact_rows(spark, root))


def plays_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Per user: matched plays, paid plays, sessions, distinct songs, first and last play."""
    return queries.plays_by_user(_fact_rows(spark, root))


def plays_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Matched plays and listeners per listener location."""
    return queries.plays_by_location(_fact_rows(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per day and level: plays and distinct users who played anything."""
    return queries.daily_active_users(_events(spark, root))


def song_listener_counts_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per played title: exact plays and estimated distinct listeners."""
    return queries.song_listener_counts_approx(_events(spark, root))


# ---------------------------------------------------------------- listening over time


def artist_daily_plays(spark: SparkSession, root: str) -> DataFrame:
    """Matched plays per artist and day with the sum of the last seven days, to find trending artists."""
    return listening.artist_daily_plays(_events(spark, root), _catalog(spark, root))


def user_level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each user's changes between free and paid, with the play that marks each change."""
    return listening.user_level_changes(_events(spark, root))


def songplays_session_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between the plays of each session and its longest idle stretch."""
    return listening.songplays_session_gaps(_events(spark, root))


def unmatched_play_causes(spark: SparkSession, root: str) -> DataFrame:
    """Songs and artists played but missing from the catalogue, with the likely cause."""
    return listening.unmatched_play_causes(_events(spark, root), _catalog(spark, root))


def listener_retention(spark: SparkSession, root: str) -> DataFrame:
    """Listeners of each starting week who play again in the weeks after."""
    return listening.listener_retention(_events(spark, root))


def station_daily_balance(spark: SparkSession, root: str) -> DataFrame:
    """Bikes leaving and reaching each station per day with the running balance; fails without trips."""
    trips = _t(spark, root, "bike_trips")
    quality.require_rows(quality.has_rows({"bike_trips": trips}))
    return listening.station_daily_balance(trips)


def songs_played_together(spark: SparkSession, root: str) -> DataFrame:
    """For each song the ten songs most often heard in the same sessions."""
    return queries.songs_played_together(_fact_rows(spark, root))


def song_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten songs for each listener that they have not played yet."""
    return queries.song_recommendations(_fact_rows(spark, root))


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    """The most plays running at the same moment of each day."""
    return listening.peak_concurrent_plays(_t(spark, root, "listen_events"))


# ---------------------------------------------------------------- session tables and log clean-up


def song_in_session(spark: SparkSession, root: str, **position: int) -> DataFrame:
    """Artist, title and length at each session position, or at a given session_id and item_in_session."""
    return key_lookup(queries.song_in_session(_events(spark, root)), **position)


def session_playlist(spark: SparkSession, root: str) -> DataFrame:
    """Each user's session items with artist, title and the user's name."""
    return queries.session_playlist(_events(spark, root))


def song_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Users who played each title, one row per user."""
    return queries.song_listeners(_events(spark, root))


def session_item_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One log row per session position, a later row replacing an earlier one."""
    return queries.session_item_upsert(_events(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per user session with counts, first and last event and length."""
    return queries.session_summary(_events(spark, root))


def late_file_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per file date: rows belonging to earlier days, for backfilling."""
    return queries.late_file_rows(_events(spark, root))


def event_log_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """The log without repeated rows, each kept with its first file."""
    return queries.event_log_dedupe(_events(spark, root))


# ---------------------------------------------------------------- users merges


def _first_play_order() -> list:
    return ["ts", "sessionId", "itemInSession", "src_file", (F.col("level") != "paid"),
            "first_name", "last_name", "gender", "level"]


def users_insert_ignore(spark: SparkSession, root: str) -> DataFrame:
    """Insert users absent from the prior dimension, from each new user's first play."""
    target = _t(spark, root, "user_dim_prior")
    batch = user_batch(_events(spark, root))
    return insert_ignore(target, batch, ["user_id"], _first_play_order())


def merge_user_levels(target: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert users: insert unseen users from their first play, set every batch user's latest level."""
    batch = user_batch(events)
    return upsert_columns(
        target, batch, ["user_id"], ["level"],
        insert_order=_first_play_order(),
        update_order=["ts", "sessionId", "itemInSession", "src_file", (F.col("level") == "paid")],
    )


def users_level_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The prior users dimension after merging levels from the log."""
    return merge_user_levels(_t(spark, root, "user_dim_prior"), _events(spark, root))


# ---------------------------------------------------------------- quality


def star_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every staging and star table after a build."""
    events, catalog = _events(spark, root), _catalog(spark, root)
    return quality.table_counts({
        "staging_events": events,
        "staging_songs": catalog,
        "songplays": star.songplay_rows(events, catalog),
        "users": star.build_users(events),
        "songs": star.build_songs(catalog),
        "artists": star.build_artists(catalog),
        "time": star.build_time(events),
    })


def duplicate_artist_titles(spark: SparkSession, root: str) -> DataFrame:
    """Artist and title pairs repeated in the staged catalogue, fewest repeats first."""
    return quality.duplicate_artist_titles(_catalog(spark, root))


def missing_artist_locations(spark: SparkSession, root: str) -> DataFrame:
    """Artists beside the song rows and artists lacking a location."""
    catalog = _catalog(spark, root)
    return quality.missing_artist_locations(catalog, star.build_artists(catalog))


def play_match_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Events, plays, title-join rows and title-matched plays."""
    return quality.play_match_funnel(_events(spark, root), _catalog(spark, root))


def fact_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose time, song, artist or user is missing from its dimension."""
    events, catalog = _events(spark, root), _catalog(spark, root)
    return quality.orphan_keys(star.build_songplays(events, catalog), {
        "time": star.build_time(events), "songs": star.build_songs(catalog),
        "artists": star.build_artists(catalog), "users": star.build_users(events),
    })


def catalog_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Song ids on more than one catalogue row, with count and variants."""
    return quality.catalog_duplicate_keys(_catalog(spark, root))


def catalog_remove_duplicates(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """The catalogue with rows of repeated song ids reduced to their distinct set.

    The rows are stored as ``catalog``, beside ``removal_report``: the rows before, after and removed.
    """
    store = _store(spark, "catalog", place)
    catalog = _catalog(spark, root).drop("src_file")
    store.write(remove_duplicates(catalog, ["song_id"]), "catalog")
    store.write(removal_report(catalog, store.read("catalog"), "catalog"), "removal_report")
    return store.read("catalog")


def duration_facts_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Max, min and mean song duration per release year."""
    return quality.duration_facts_by_year(_catalog(spark, root))


def trip_duration_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Max, min and mean trip duration per start station."""
    return group_facts(_t(spark, root, "bike_trips"), "from_station_id", "tripduration")


def table_has_rows(spark: SparkSession, root: str, fail_on_empty: bool = False) -> DataFrame:
    """Whether each input table holds a row, reading at most one row of each."""
    names = ["listen_events", "song_catalog", "landing_files", "user_dim_prior", "bike_trips"]
    report = quality.has_rows({n: _t(spark, root, n) for n in names})
    return quality.require_rows(report) if fail_on_empty else report


def star_quality_gate(spark: SparkSession, root: str, fail_on_null: bool = False) -> DataFrame:
    """Null audit of the required columns of the five star tables; fails on an empty table."""
    events, catalog = _events(spark, root), _catalog(spark, root)
    report = quality.null_audit({
        "songs": star.build_songs(catalog),
        "artists": star.build_artists(catalog),
        "users": star.build_users(events),
        "time": star.build_time(events),
        "songplays": star.build_songplays(events, catalog),
    })
    return quality.quality_gate(report, fail_on_null)


def warehouse_counts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Table counts of the warehouse build: staged inputs, title-and-artist fact, de-duplicated dimensions."""
    from tunelake.plans.warehouse import warehouse_tables

    tables = warehouse_tables(events, catalog)
    return quality.table_counts(tables)


def _warehouse(spark: SparkSession, name: str, place: str | None):
    from tunelake.plans.warehouse import Warehouse

    location = place or scratch_dir(spark, name)
    return Warehouse(spark, _database_name(name, location), location)


def warehouse_star_build(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Stage, build with title-and-artist matching, remove repeats and report the stored tables' counts."""
    from tunelake.plans import warehouse

    run = _warehouse(spark, "warehouse", place).build(_events(spark, root), _catalog(spark, root))
    rows = [(t, run.counts[t]) for t in warehouse.STAGING + warehouse.ANALYTICS]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def warehouse_removed_rows(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Build the warehouse and report how many repeated rows went from users, songs and artists."""
    from tunelake.plans import warehouse

    run = _warehouse(spark, "warehouse", place).build(_events(spark, root), _catalog(spark, root))
    return warehouse.removal_rows(spark, run)


def staging_load_guard(spark: SparkSession, root: str) -> DataFrame:
    """Two builds in a row on the same input: staging is loaded once, analytics reset and refilled."""
    from tunelake.plans import warehouse

    events, catalog = _events(spark, root), _catalog(spark, root)
    wh = _warehouse(spark, "guard", None)
    runs = [wh.build(events, catalog), wh.build(events, catalog)]
    return warehouse.run_report(spark, runs)


def warehouse_step_runtimes(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """One more warehouse build, timed per step; the run log of all builds at that place."""
    wh = _warehouse(spark, "warehouse", place)
    wh.build(_events(spark, root), _catalog(spark, root))
    return wh.run_log()


def _database_name(prefix: str, location: str) -> str:
    """The same place always has the same database."""
    return f"tunelake_{prefix.replace('-', '_')}_{hashlib.md5(location.rstrip('/').encode()).hexdigest()[:12]}"


def bike_trip_summary(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Load trips, stop if there are none, and store max, min and mean duration per bike.

    The summary table is replaced on every run; the stored table is returned.
    """
    from tunelake.sinks import write_parquet

    trips = _t(spark, root, "bike_trips")
    quality.require_rows(quality.has_rows({"bike_trips": trips}))
    summary = group_facts(trips, "bikeid", "tripduration")
    path = place or scratch_dir(spark, "bike-summary")
    write_parquet(summary, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- sources over the landing folder


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "landing_files")


def song_json_tree_read(spark: SparkSession, root: str) -> DataFrame:
    """Every song JSON record under the song folder, read with the fixed schema."""
    from tunelake.sources import read_song_lines

    return read_song_lines(_landing(spark, root))


def song_json_stage_auto(spark: SparkSession, root: str) -> DataFrame:
    """Song JSON records staged with keys matched ignoring case and blanks as null."""
    from tunelake.sources import stage_song_lines

    return stage_song_lines(_landing(spark, root))


def log_json_stage_auto(spark: SparkSession, root: str) -> DataFrame:
    """Log JSON lines staged with keys matched ignoring case and blanks as null."""
    from tunelake.sources import stage_log_lines

    return stage_log_lines(_landing(spark, root))


def log_json_stage_paths(spark: SparkSession, root: str) -> DataFrame:
    """Log JSON lines staged through the fixed key mapping, with start_time from ts."""
    from tunelake.sources import stage_log_paths

    return stage_log_paths(_landing(spark, root))


def event_csv_read(spark: SparkSession, root: str) -> DataFrame:
    """All event CSV files, typed by column position."""
    from tunelake.sources import parse_event_csv_lines

    return parse_event_csv_lines(_landing(spark, root))


def landing_load_errors(spark: SparkSession, root: str) -> DataFrame:
    """Log input that staging rejects, by file, line and column."""
    from tunelake.sources import log_load_errors

    return log_load_errors(_landing(spark, root))


def log_json_schema_infer(spark: SparkSession, root: str) -> DataFrame:
    """The type each top-level log key implies across all records."""
    from tunelake.sources import infer_log_schema

    return infer_log_schema(_landing(spark, root))


def landing_file_manifest(
    spark: SparkSession, root: str, prefix: str = "landing/log_data/", n: int | None = None,
    storage_root: str = "s3://landing-bucket",
) -> DataFrame:
    """The JSON files under a prefix as a manifest, written as JSON and read back."""
    from tunelake.sources import file_manifest

    manifest = file_manifest(_landing(spark, root), prefix, storage_root, n)
    path = scratch_dir(spark, "manifest")
    manifest.repartition(1).write.mode("overwrite").json(path)
    return spark.read.schema(manifest.schema).json(path)


def song_file_list_load(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """Song records of an explicit list of files in one scan; by default every listed song file."""
    from tunelake.sources import file_manifest, read_song_files

    lines = _landing(spark, root)
    if paths is None:
        listed = file_manifest(lines, "landing/song_data/", "").select("path")
    else:
        listed = spark.createDataFrame([(p,) for p in paths], "path string")
    return read_song_files(lines, listed)


def log_batches_union(spark: SparkSession, root: str) -> DataFrame:
    """The stored log and the landing batch merged into one staged log without identical rows."""
    from tunelake.sources import stage_log_lines, stage_log_table

    stored = stage_log_table(_events(spark, root))
    batch = stage_log_lines(_landing(spark, root))
    return union_distinct(stored, batch)


def log_day_backfill(spark: SparkSession, root: str, run_dates: list[str] | None = None) -> DataFrame:
    """Load the landing log by run date into a staged table partitioned by date.

    Without dates the whole prefix is loaded, each file under its own date; then the
    latest date is loaded again, which replaces only that date's partition.  The stored
    table is returned.
    """
    from tunelake.plans.backfill import load_log_day

    lines = _landing(spark, root)
    target = scratch_dir(spark, "log-backfill")
    if run_dates:
        for d in run_dates:
            load_log_day(lines, target, d)
    else:
        load_log_day(lines, target, None)
        latest = spark.read.parquet(target).agg(F.max("run_date")).first()[0]
        if latest is not None:
            load_log_day(lines, target, latest.isoformat())
    return spark.read.parquet(target)


# ---------------------------------------------------------------- stored star schema


def _store(spark: SparkSession, prefix: str, place: str | None = None):
    from tunelake.plans.store import TableStore

    location = place or scratch_dir(spark, prefix)
    return TableStore(spark, _database_name(prefix, location), location)


def lake_star_build(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Rebuild the star schema as partitioned Parquet folders and return the stored songplays."""
    from tunelake.plans.loads import read_lake_table, write_lake

    out = place or scratch_dir(spark, "lake")
    write_lake(_events(spark, root), _catalog(spark, root), out)
    return read_lake_table(spark, out, "songplays")


def lake_user_erasure(spark: SparkSession, root: str, place: str | None = None, user_ids: list[int] | None = None) -> DataFrame:
    """Build the lake, erase users from it and report per table what went.

    By default those go who confirmed their cancellation.
    """
    from tunelake.plans.erasure import erase_users
    from tunelake.plans.loads import write_lake

    events, out = _events(spark, root), place or scratch_dir(spark, "lake")
    write_lake(events, _catalog(spark, root), out)
    if user_ids is None:
        users = star.with_user_id(events.where(F.col("page") == "Cancellation Confirmation")).select("user_id")
    else:
        users = spark.createDataFrame([(u,) for u in user_ids], "user_id bigint")
    return erase_users(events, out, users)


def landing_star_load(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Load the landing folder as a delivery into the star of catalogue and log; return the plays it adds."""
    from tunelake.plans.deliveries import load_delivery
    from tunelake.plans.loads import merge_batch, reset_star_tables

    store, catalog = _store(spark, "star", place), _catalog(spark, root)
    if store.is_empty("songplays"):
        reset_star_tables(store)
        merge_batch(store, _events(spark, root), catalog)
    return load_delivery(store, "landing", _landing(spark, root), catalog)


def dimension_load(spark: SparkSession, root: str, mode: str = "replace") -> DataFrame:
    """Load each built dimension into a fresh catalog database and report the row counts."""
    from tunelake.plans.loads import load_report, load_table

    events, catalog = _events(spark, root), _catalog(spark, root)
    store = _store(spark, "dims")
    dims = {"users": star.build_users(events), "songs": star.build_songs(catalog),
            "artists": star.build_artists(catalog), "time": star.build_time(events)}
    return load_report(spark, [load_table(store, name, rows, mode) for name, rows in dims.items()])


def fact_load(spark: SparkSession, root: str, mode: str = "replace") -> DataFrame:
    """Load the songplays fact into freshly reset star tables and report counts before and after."""
    from tunelake.plans.loads import load_report, load_table, reset_star_tables

    store = _store(spark, "facts")
    reset_star_tables(store)
    rows = star.build_songplays(_events(spark, root), _catalog(spark, root))
    return load_report(spark, [load_table(store, "songplays", rows, mode, if_missing="skip")])


def star_tables_reset(spark: SparkSession, root: str) -> DataFrame:
    """Drop and recreate the five star tables empty; users held the prior dimension before."""
    from tunelake.plans.loads import describe_tables, reset_star_tables

    store = _store(spark, "reset")
    store.write(_t(spark, root, "user_dim_prior"), "users")
    reset_star_tables(store)
    reset_star_tables(store)
    for t in ("users", "songs", "artists", "time", "songplays"):
        if not store.is_empty(t):
            raise RuntimeError(f"{t} is not empty after the reset")
    return describe_tables(store, ["users", "songs", "artists", "time", "songplays"])


def session_table_keyed_write(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Store the session-item table bucketed by session and sorted by item; return it read back."""
    from tunelake.plans.loads import write_keyed

    store = _store(spark, "keyed")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Dealt out by session once: that serves the choice of one row per item and the buckets.
    events = _events(spark, root).repartition(n, "sessionId")
    return write_keyed(store, queries.song_in_session(events), "song_in_session",
                       ["session_id"], ["item_in_session"], n, together=True)


def session_query_tables(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Build and store the three key-addressed query tables; report their keys and row counts."""
    from tunelake.plans.loads import write_keyed

    events = _events(spark, root)
    store = _store(spark, "query-tables")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    specs = [
        ("song_in_session", queries.song_in_session(events.repartition(n, "sessionId")), ["session_id"], ["item_in_session"]),
        ("session_playlist", queries.session_playlist(events), ["session_id", "user_id"], ["item_in_session"]),
        ("song_listeners", queries.song_listeners(events), ["song_title"], ["user_id"]),
    ]
    rows = []
    for name, df, part, clus in specs:
        stored = write_keyed(store, df, name, part, clus, n, together=name == "song_in_session")
        rows.append((name, ",".join(part), ",".join(clus), stored.count()))
    return spark.createDataFrame(rows, "table_name string, partition_key string, clustering_key string, row_count bigint")


def table_statistics_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Register the log as a catalog table, store its column statistics and report exact ones."""
    store = _store(spark, "stats")
    path = f"{root.rstrip('/')}/listen_events.parquet"
    spark.catalog.createTable(store.name("listen_events"), path=path, source="parquet")
    store.analyze("listen_events")
    return quality.column_statistics(store.read("listen_events"))


def songplays_relational_load(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Insert the fact into a relational table over JDBC (twice: the rerun adds nothing); read it back."""
    from tunelake.plans.loads import derby_memory_url, jdbc_insert_new

    target = url or derby_memory_url()
    rows = star.build_songplays(_events(spark, root), _catalog(spark, root))
    jdbc_insert_new(rows, target, "songplays", "songplay_id")
    return jdbc_insert_new(rows, target, "songplays", "songplay_id")


def event_extract_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the flat event extract as one quoted CSV and return it read back."""
    from tunelake.plans.loads import write_event_extract

    return write_event_extract(_events(spark, root), scratch_dir(spark, "extract"))


def songplays_idempotent_append(spark: SparkSession, root: str, first_load_until: str = "2018-11-30") -> DataFrame:
    """Two loads into one fact (files up to a date, then all, twice) without adding a play twice."""
    from tunelake.plans.loads import FILLED_KEY, append_new_plays, matched_play_rows, write_keyed

    file_date = F.to_date(F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})", 1))
    store = _store(spark, "append")
    # Matched once and stored by key, so that no load has to match or group the plays anew.
    rows = write_keyed(store, matched_play_rows(_events(spark, root), _catalog(spark, root)), "matched_plays",
                       FILLED_KEY, FILLED_KEY, int(spark.conf.get("spark.sql.shuffle.partitions")))
    append_new_plays(store, "songplays", rows.where(file_date <= F.lit(first_load_until).cast("date")))
    append_new_plays(store, "songplays", rows)
    append_new_plays(store, "songplays", rows)
    return store.read("songplays")


def songplays_month_rebuild(spark: SparkSession, root: str, year: int = 2018, month: int = 11) -> DataFrame:
    """Build the month-partitioned fact, rebuild one month in place and return that month."""
    from tunelake.plans.loads import rebuild_months
    from tunelake.schemas import FACT_COLUMNS

    events, catalog = _events(spark, root), _catalog(spark, root)
    target = scratch_dir(spark, "fact-months")
    rebuild_months(events, catalog, target, None)
    rebuild_months(events, catalog, target, [(year, month)])
    stored = spark.read.parquet(target).where((F.col("year") == year) & (F.col("month") == month))
    return stored.select(*FACT_COLUMNS, F.col("year").cast("int"), F.col("month").cast("int"))


def star_upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the catalogue and log into a star schema holding the prior users; return users."""
    from tunelake.plans.loads import merge_batch, reset_star_tables
    from tunelake.plans.user_state import store_users

    events, catalog = _events(spark, root), _catalog(spark, root)
    store = _store(spark, "merge")
    reset_star_tables(store)
    store_users(store, _t(spark, root, "user_dim_prior"))
    merge_batch(store, events, catalog)
    merge_batch(store, events, catalog)
    return store.read("users")


def quality_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The numbers behind the warehouse quality dashboard, one row per (panel, item)."""
    events, catalog = _events(spark, root), _catalog(spark, root)
    counts = warehouse_counts(events, catalog).select(
        F.lit("table_counts").alias("panel"), F.col("table_name").alias("item"), F.col("row_count").alias("value"))
    dup = quality.duplicate_artist_titles(catalog).select(
        F.lit("duplicate_titles").alias("panel"),
        F.concat_ws(" - ", F.coalesce("artist_name", F.lit("(none)")), F.coalesce("title", F.lit("(none)"))).alias("item"),
        F.col("title_count").alias("value"))
    loc = quality.missing_artist_locations(catalog, star.build_artists(catalog))
    loc = loc.select(F.lit("missing_locations").alias("panel"), F.explode(F.array(
        F.struct(F.lit("all_artists").alias("item"), F.col("all_artists").alias("value")),
        F.struct(F.lit("song_rows_without_location").alias("item"), F.col("song_rows_without_location").alias("value")),
        F.struct(F.lit("artists_without_location").alias("item"), F.col("artists_without_location").alias("value")),
    )).alias("s")).select("panel", "s.item", "s.value")
    fun = quality.play_match_funnel(events, catalog)
    fun = fun.select(F.lit("match_funnel").alias("panel"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(c).alias("value"))
        for c in ("all_events", "plays", "title_match_rows", "matched_plays")])).alias("s")).select("panel", "s.item", "s.value")
    top = queries.top_songs(star.songplay_rows(events, catalog), star.build_songs(catalog), star.build_artists(catalog))
    top = top.select(F.lit("top_songs").alias("panel"), F.col("title").alias("item"), F.col("played").alias("value"))
    return counts.unionByName(dup).unionByName(loc).unionByName(fun).unionByName(top)
