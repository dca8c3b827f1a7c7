"""What keeps the work of one task bounded when logs and catalogues grow."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunelake.operators import keep_greatest, match_like, sequential_id, union_distinct
from tunelake.plans import queries
from tunelake.schemas import LOG_RECORD
from tunelake.session import scratch_dir
from tunelake.streaming.log_stream import dedupe_batch


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _log(spark, rows: int):
    """Plays made up for the test."""
    known = {"page": F.lit("NextSong"), "artist": F.concat(F.lit("artist\n"), F.sha2(F.col("id").cast("string"), 512)), "ts": F.col("id"),
             "sessionId": F.col("id"), "itemInSession": F.lit(0), "userId": F.lit("7"), "song": F.sha2(F.col("id").cast("string"), 512)}
    return spark.range(rows).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LOG_RECORD.fields],
                                    F.lit("2018-11-01.json").alias("src_file"))


def test_numbering_keeps_no_uncompressed_copy_and_reads_single_columns(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("a"), F.lit("x" * 100).alias("wide"))
    numbered = sequential_id(rows, ["a"], "n", partitions=4)
    assert [r.n for r in numbered.orderBy("a").collect()] == list(range(1, 1001))
    assert "wide" not in _plan(numbered.select("n", "a"))


def test_pairs_of_songs_are_counted_by_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(queries, "TASK_PAIRS", 100)
    fact = spark.range(60).select((F.col("id") % 2).cast("int").alias("session_id"), F.lit(1).alias("user_id"),
                                  F.format_string("S%02d", F.col("id")).alias("song_id"))
    together = queries.songs_played_together(fact, part=7)
    assert f"{60 * 30 // 100 + 1}), REPARTITION_BY_NUM" in _plan(together)
    got = {(r.song_id, r.position): r for r in together.collect()}
    assert len(got) == 600 and all(r.shared_sessions == 1 and r.song_sessions == 1 for r in got.values())
    assert [got["S00", k].other_song_id for k in range(1, 11)] == [f"S{n:02d}" for n in range(2, 22, 2)]


def test_the_latest_row_carries_only_columns_that_can_decide(spark):
    path = scratch_dir(spark, "log")
    _log(spark, 10).write.parquet(path)
    assert "userAgent" not in _plan(queries.song_in_session(spark.read.parquet(path)))
    rows = spark.createDataFrame([(1, 5, "a", "x"), (1, 5, "b", "y"), (1, 4, "c", "z"), (2, None, None, "w")], "k int, ts int, v string, w string")
    assert sorted(map(tuple, keep_greatest(rows, ["k"], ["ts"], ["k", "v"]).collect())) == [(1, "b"), (2, None)]


def test_distinct_rows_are_dealt_out_before_they_are_compared(spark):
    rows = spark.createDataFrame([("a", 0.0), ("a", -0.0), ("a", None), ("b", 1.0), ("b", 1.0)], "t string, d double")
    both = union_distinct(rows, rows)
    assert both.count() == 3
    plan = _plan(both)
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan[plan.index("Exchange"):]


def test_plays_are_joined_once_whatever_kinds_of_patterns_there_are(spark):
    path = scratch_dir(spark, "plays")
    plays = [("ab", "x", 1), ("ab", "x", 2), ("cd", "x%", 3), (None, "x", 4)]
    spark.createDataFrame(plays, "song string, artist string, ts int").write.parquet(path)
    catalog = spark.createDataFrame([("ab", "x", "S1"), ("ab", "x", "S1"), ("a_", "x", "S2"), ("cd", "x%", "S3"), ("%b", "%", "S4"), (None, "x", "S5")],
                                    "title string, artist_name string, song_id string")
    found = match_like(spark.read.parquet(path), catalog, ["song_id"])
    assert _plan(found).count("ts:int") == 1
    assert sorted((r.ts, r.song_id) for r in found.collect()) == [
        (1, "S1"), (1, "S1"), (1, "S2"), (1, "S4"), (2, "S1"), (2, "S1"), (2, "S2"), (2, "S4"), (3, "S3")]


def test_equal_rows_are_looked_for_on_their_own_dates_only(spark):
    out, day = scratch_dir(spark, "deduped"), 86_400_000

    def batch(*days, file):
        log = _log(spark, 1).drop("ts", "src_file")
        return log.crossJoin(spark.createDataFrame([(d * day if d is not None else None,) for d in days], "ts bigint")).withColumn("src_file", F.lit(file))

    dedupe_batch(batch(1, 1, 20, None, file="b"), out)
    # A file made up to be unreadable: a batch without rows of that date must not open it.
    spark.createDataFrame([("no table",)], "value string").coalesce(1).write.text(f"{out}/event_date=1970-01-11")
    dedupe_batch(batch(1, 20, 21, None, file="a"), out)
    dates = [f"{out}/event_date={d}" for d in ("1970-01-02", "1970-01-21", "1970-01-22", "__HIVE_DEFAULT_PARTITION__")]
    assert sorted((r.ts or 0, r.src_file) for r in spark.read.parquet(*dates).collect()) == [(0, "b"), (day, "b"), (20 * day, "b"), (21 * day, "a")]


def test_rows_to_number_are_chosen_where_they_are_ordered(spark):
    rows = spark.createDataFrame([(1, "b"), (1, "a"), (None, "c"), (2, "d"), (2, "d")], "k int, v string")
    seen = []

    def choose(df):
        kept = df.groupBy("k").agg(F.min("v").alias("v"))
        seen.append(_plan(kept))
        return kept

    numbered = sequential_id(rows, ["k"], "n", partitions=3, choose=choose)
    assert sorted((r.n, r.k, r.v) for r in numbered.collect()) == [(1, None, "c"), (2, 1, "a"), (3, 2, "d")]
    assert seen[0].count("Exchange") == 1

