"""Jobs whose output has open values, checked by properties instead of exact rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunelake.plans import jobs, star
from tunelake.session import scratch_dir

FACT_VALUES = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


def test_surrogate_ids_unique_over_the_fact_rows(spark, sf001):
    ids = jobs.songplay_surrogate_ids(spark, sf001)
    fact = jobs.songplays_fact(spark, sf001)
    assert ids.select("songplay_id").distinct().count() == ids.count()
    assert ids.where(F.col("songplay_id").isNull()).count() == 0
    assert ids.select(*FACT_VALUES).exceptAll(fact.select(*FACT_VALUES)).count() == 0
    assert fact.select(*FACT_VALUES).exceptAll(ids.select(*FACT_VALUES)).count() == 0


def test_listener_estimate_within_five_percent(spark, sf001):
    approx = jobs.song_listener_counts_approx(spark, sf001)
    events = spark.read.parquet(f"{sf001}/listen_events.parquet")
    p = star.with_user_id(star.plays(events)).where(F.col("song").isNotNull() & F.col("user_id").isNotNull())
    exact = p.groupBy("song").agg(F.count(F.lit(1)).alias("plays_x"), F.countDistinct("user_id").alias("exact"))
    rows = approx.join(exact, "song", "full_outer").collect()
    assert all(r.plays == r.plays_x for r in rows)
    for r in rows:
        lo, hi = int(r.exact * 0.95), -(-r.exact * 105 // 100)
        assert lo <= r.listeners <= hi, (r.song, r.listeners, r.exact)
        if r.exact == 1:
            assert r.listeners == 1


def test_warehouse_run_log_appends(spark, sf0001):
    from tunelake.plans.warehouse import STEP_NAMES, Warehouse

    events = spark.read.parquet(f"{sf0001}/listen_events.parquet")
    catalog = spark.read.parquet(f"{sf0001}/song_catalog.parquet")
    location = scratch_dir(spark, "runlog-test")
    wh = Warehouse(spark, "tunelake_runlog_test", location)
    wh.build(events, catalog)
    wh.build(events, catalog)
    log = sorted((r.run_no, r.step_no, r.step, r.runtime) for r in wh.run_log().collect())
    assert [(r[0], r[1], r[2]) for r in log] == [(n, i + 1, s) for n in (1, 2) for i, s in enumerate(STEP_NAMES)]
    assert all(r[3] > 0 for r in log)


def test_idempotent_append_and_month_rebuild(spark, sf001):
    fact = jobs.songplays_idempotent_append(spark, sf001)
    assert fact.select("songplay_id").distinct().count() == fact.count()
    month = jobs.songplays_month_rebuild(spark, sf001, 2018, 12)
    expected = jobs.songplays_fact(spark, sf001).where(
        (F.year("start_time") == 2018) & (F.month("start_time") == 12)).select(*FACT_VALUES)
    assert month.select(*FACT_VALUES).exceptAll(expected).count() == 0
    assert expected.exceptAll(month.select(*FACT_VALUES)).count() == 0
    assert month.select("songplay_id").distinct().count() == month.count()


def test_row_upsert_later_row_wins_in_any_split(spark):
    from tunelake.operators import upsert_rows

    cols = "sessionId int, itemInSession int, ts long, song string"
    rows = [(14, 0, 1546214400000, "Nope"), (14, 0, 1546214460000, "alpha"), (15, 0, 5, "x")]
    empty = spark.createDataFrame([], cols)
    whole = upsert_rows(empty, spark.createDataFrame(rows, cols), ["sessionId", "itemInSession"], ["ts"])
    split = upsert_rows(
        upsert_rows(empty, spark.createDataFrame(rows[1:], cols), ["sessionId", "itemInSession"], ["ts"]),
        spark.createDataFrame(rows[:1], cols), ["sessionId", "itemInSession"], ["ts"])
    assert sorted(whole.collect()) == sorted(split.collect())
    assert {(r.sessionId, r.song) for r in whole.collect()} == {(14, "alpha"), (15, "x")}
