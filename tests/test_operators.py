"""Operators on small hand-built rows, including odd ones (nulls, repeats, wildcards)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from tunelake.operators import (
    insert_ignore,
    keep_greatest,
    match_exact,
    match_like,
    match_title,
    match_title_artist,
    remove_duplicates,
    sequential_id,
    upsert_columns,
)
from tunelake.plans import quality, star
from tunelake.plans.jobs import merge_user_levels

SONG_COLS = "song_id string, title string, artist_id string, artist_name string, duration double, " \
            "artist_location string, artist_latitude double, artist_longitude double, year int, src_file string"
SONGS = [
    ("S1", "Alpha", "A1", "Ann", 200.5, "Oslo", 1.0, 2.0, 2000, "f1"),
    ("S1", "Alpha", "A1", "Ann", 200.5, "Oslo", 1.0, 2.0, 2000, "f1"),
    ("S2", "Alpha", "A1", "Ann", 201.0, "Bergen", 1.0, 2.0, 2001, "f2"),
    ("S3", "Alpha", "A2", "Bob", 180.0, None, None, None, 0, "f3"),
    ("S4", "100%", "A2", "Bob", 90.0, None, None, None, 0, "f4"),
    ("S5", None, "A3", "Cy", 60.0, None, None, None, 0, "f5"),
    ("S6", "Ain't", "A4", None, 70.0, "Rome", None, None, 0, "f6"),
]
EVENT_COLS = "ts long, page string, userId string, firstName string, lastName string, gender string, " \
             "level string, sessionId int, itemInSession int, song string, artist string, length double, " \
             "location string, userAgent string, src_file string"
# Made-up listening events for the tests.
EVENTS = [
    (1541289600000, "NextSong", "1", "Al", "Xu", "M", "free", 10, 0, "Alpha", "Ann", 200.5, "X", "ua", "e1"),
    (1541376000123, "NextSong", "1", "Al", "Xu", "M", "paid", 11, 0, "Alpha", "Bob", 999.0, "X", "ua", "e1"),
    (1541376000123, "NextSong", "2", "Bo", None, "F", "free", 12, 0, "100% Pure", "Bob", 90.0, "Y", "ua", "e1"),
    (1541376060000, "Home", "", None, None, None, "free", 13, 0, None, None, None, None, None, "e1"),
    (1546214400000, "NextSong", "3", "Cat", "Yi", "F", "free", 14, 0, "Nope", "Ann", 1.0, "Z", "ua", "e2"),
    (1546214460000, "NextSong", "3", "Cat", "Yi", "F", "free", 14, 1, "alpha", "Ann", 200.5, "Z", "ua", "e2"),
    (1546214520000, "Home", "4", "Di", "Zo", "M", "paid", 15, 0, None, None, None, None, None, "e2"),
]


@pytest.fixture(scope="module")
def songs(spark):
    return spark.createDataFrame(SONGS, SONG_COLS)


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(EVENTS, EVENT_COLS)


def _plays(events):
    return star.plays(events).select("ts", "sessionId", "song", "artist", "length", "userId")


def test_exact_match_gives_one_hit_per_play(songs, events):
    rows = match_exact(_plays(events), songs).select("ts", "song_id").collect()
    assert [(r.ts, r.song_id) for r in rows] == [(1541289600000, "S1")]


def test_title_artist_match_keeps_fan_out(songs, events):
    rows = sorted((r.ts, r.song_id) for r in match_title_artist(_plays(events), songs).collect())
    assert rows == [(1541289600000, "S1"), (1541289600000, "S1"), (1541289600000, "S2"), (1541376000123, "S3")]


def test_title_match_ignores_artist(songs, events):
    assert match_title(_plays(events), songs).count() == 8


def test_pattern_match_adds_wildcard_titles(songs, events):
    like = sorted((r.ts, r.song_id) for r in match_like(_plays(events), songs).collect())
    equal = sorted((r.ts, r.song_id) for r in match_title_artist(_plays(events), songs).collect())
    assert like == sorted(equal + [(1541376000123, "S4")])


def test_pattern_match_equals_brute_force(spark):
    cat = spark.createDataFrame(
        [("S1", "a_c", "x%"), ("S2", "a\\", "y"), ("S3", "%", "_"), ("S4", "abc", "x1")],
        "song_id string, title string, artist_name string").withColumn("artist_id", F.col("song_id"))
    plays = spark.createDataFrame(
        [("abc", "x1"), ("a\\", "y"), ("zz", "q"), ("a_c", "x"), (None, "q")], "song string, artist string")
    got = sorted((r.song, r.artist, r.song_id) for r in match_like(plays, cat).collect())
    import fnmatch

    def like(v, p):
        return fnmatch.fnmatchcase(v, p.replace("[", "[[]").replace("%", "*").replace("_", "?"))

    expected = sorted((s, a, sid) for s, a in [("abc", "x1"), ("a\\", "y"), ("zz", "q"), ("a_c", "x")]
                      for sid, t, an in [("S1", "a_c", "x%"), ("S2", "a\\", "y"), ("S3", "%", "_"), ("S4", "abc", "x1")]
                      if like(s, t) and like(a, an))
    assert got == expected


def test_songs_and_artists_dimensions(songs):
    assert sorted(r.song_id for r in star.build_songs(songs).collect()) == ["S1", "S2", "S3", "S4", "S6"]
    assert sorted(r.artist_id for r in star.build_artists(songs).collect()) == ["A1", "A2", "A3"]


def test_played_artists_keep_each_distinct_tuple(songs, events):
    rows = sorted((r.artist_id, r.location) for r in star.build_played_artists(songs, events).collect())
    assert rows == [("A1", "Bergen"), ("A1", "Oslo"), ("A2", None)]


def test_users_first_identity_latest_level(events):
    rows = sorted((r.user_id, r.level) for r in star.build_users(events).collect())
    assert rows == [(1, "paid"), (3, "free")]
    hist = sorted((r.user_id, r.level) for r in star.user_level_history(events).collect())
    assert hist == [(1, "free"), (1, "paid"), (3, "free")]
    all_pages = sorted(r.user_id for r in star.build_users(events, plays_only=False, require_names=False).collect())
    assert all_pages == [1, 2, 3, 4]


def test_time_parts_and_weekday_conventions(events, spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    t = {r.start_time: r for r in star.build_time(events).collect()}
    assert len(t) == 4
    sunday = t[dt.datetime(2018, 11, 4, 0, 0)]
    assert sunday.weekday == 6
    dec31 = t[dt.datetime(2018, 12, 31, 0, 0)]
    assert (dec31.week, dec31.month, dec31.year) == (1, 12, 2018)


def test_sequential_id_equals_global_row_number(spark):
    rows = [(i % 7, f"k{i % 5}", None if i % 11 == 0 else i % 3) for i in range(500)] * 2
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(13)
    order = ["a", "b", "c"]
    got = sorted((r.songplay_id, r.a, r.b, r.c) for r in sequential_id(df, order, partitions=6).collect())
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    brute = sorted((r.n, r.a, r.b, r.c) for r in df.withColumn("n", F.row_number().over(w)).collect())
    assert [g[0] for g in got] == list(range(1, 1001))
    # identical rows may swap ids; compare each id's row values
    assert [g[1:] for g in got] == [b[1:] for b in brute]


def test_keep_greatest_nulls_lowest(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 5, "b"), (1, 5, "c"), (2, None, "x")], "k int, ts int, v string")
    got = {r.k: r.v for r in keep_greatest(df, ["k"], ["ts"]).collect()}
    assert got == {1: "c", 2: "x"}


def test_remove_duplicates_keeps_null_keys_and_variants(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 3), (None, 3)], "k string, v int")
    assert sorted(remove_duplicates(df, ["k"]).collect(), key=str) == sorted(
        [Row(k="a", v=1), Row(k="a", v=2), Row(k=None, v=3), Row(k=None, v=3)], key=str)


def test_insert_ignore_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old")], "id int, v string")
    batch = spark.createDataFrame([(1, "new", 1), (2, "b", 2), (2, "a", 1)], "id int, v string, o int")
    once = insert_ignore(target, batch, ["id"], ["o"])
    twice = insert_ignore(once, batch, ["id"], ["o"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [Row(id=1, v="old"), Row(id=2, v="a")]


def test_user_upsert_idempotent_and_batch_split_invariant(spark, events):
    target = spark.createDataFrame([(1, "Old", "Name", "M", "free"), (9, "Z", "Z", "F", "free")],
                                   "user_id bigint, first_name string, last_name string, gender string, level string")
    whole = merge_user_levels(target, events)
    again = merge_user_levels(whole, events)
    first = events.where(F.col("src_file") == "e1")
    second = events.where(F.col("src_file") == "e2")
    split = merge_user_levels(merge_user_levels(target, first), second)
    rows = sorted(whole.collect())
    assert rows == sorted(again.collect()) == sorted(split.collect())
    assert {r.user_id: (r.first_name, r.level) for r in rows} == {1: ("Old", "paid"), 3: ("Cat", "free"),
                                                                    9: ("Z", "free")}


def test_upsert_columns_updates_only_listed(spark):
    target = spark.createDataFrame([(1, "a", "x")], "id int, keep string, upd string")
    batch = spark.createDataFrame([(1, "b", "y", 2), (1, "c", "z", 1), (3, "d", "w", 1)],
                                  "id int, keep string, upd string, o int")
    got = sorted(upsert_columns(target, batch, ["id"], ["upd"], ["o"], ["o"]).collect())
    assert got == [Row(id=1, keep="a", upd="y"), Row(id=3, keep="d", upd="w")]


def test_duplicate_titles_and_missing_locations(spark, songs):
    dup = [(r.artist_name, r.title, r.title_count) for r in quality.duplicate_artist_titles(songs).collect()]
    assert dup == [("Ann", "Alpha", 3)]
    loc = quality.missing_artist_locations(songs, star.build_artists(songs)).first()
    assert loc.song_rows_without_location == 3


def test_match_funnel(songs, events):
    f = quality.play_match_funnel(events, songs).first()
    assert (f.all_events, f.plays, f.title_match_rows, f.matched_plays) == (7, 5, 8, 2)
