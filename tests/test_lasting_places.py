"""Jobs that store tables, run again at the same place."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_for, normalized_rows
from tunelake.plans import deliveries, jobs, quality
from tunelake.plans.sql import _DELIVERED_PLAYS
from tunelake.session import scratch_dir

STAR = ("songs", "artists", "users", "time", "songplays")


def contents(store, tables=STAR):
    return {t: normalized_rows(store.read(t).collect()) for t in tables}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_a_delivery_is_loaded_once(spark, data_root, size, monkeypatch):
    """The first try stops after the songs; the second completes it; the third changes nothing."""
    root, place = os.path.join(data_root, size), scratch_dir(spark, "star-test")
    merge = deliveries.merge_batch

    def stop(store, events, catalog, known):
        merge(store, events.limit(0), catalog, known)
        raise RuntimeError("stopped")

    monkeypatch.setattr(deliveries, "merge_batch", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.landing_star_load(spark, root, place)
    monkeypatch.setattr(deliveries, "merge_batch", merge)
    store = jobs._store(spark, "star", place)
    with pytest.raises(RuntimeError, match="complete the stopped delivery 'landing'"):
        deliveries.load_delivery(store, "next", None, None)
    added = jobs.landing_star_load(spark, root, place)
    assert_same(added.drop("songplay_id"), duckdb_for(root), _DELIVERED_PLAYS)
    ids = store.read("songplays").select("songplay_id")
    assert ids.distinct().count() == ids.count() == ids.where("songplay_id is not null").count()
    before = contents(store, (*STAR, "deliveries", "rejected_input"))
    assert normalized_rows(jobs.landing_star_load(spark, root, place).collect()) == normalized_rows(added.collect())
    rejected = jobs.landing_load_errors(spark, root).select("path", "line_no").distinct().count()
    assert contents(store, before) == before and store.read("deliveries").where("complete").first().rejected_lines == rejected


def test_the_warehouse_is_built_again_in_place(spark, sf0001):
    """Same figures, one more run in the log, and whole time and fact rows."""
    place = scratch_dir(spark, "warehouse-test")
    first, second = (normalized_rows(jobs.warehouse_removed_rows(spark, sf0001, place).collect()) for _ in range(2))
    assert first == second
    assert {r.run_no for r in jobs.warehouse_step_runtimes(spark, sf0001, place).collect()} == {1, 2, 3}
    warehouse = jobs._warehouse(spark, "warehouse", place)
    assert warehouse.read("time").columns == ["start_time", "hour", "day", "week", "month", "year", "weekday"]
    assert warehouse.read("time").where(F.col("weekday") != F.dayofweek("start_time") - 1).isEmpty()
    ids = warehouse.read("songplays").select("songplay_id")
    assert ids.distinct().count() == ids.count() > 0


def test_rejects_stand_beside_accepted_rows(spark, sf0001):
    """Together they are the candidates."""
    from tunelake.plans import star

    events, catalog = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("listen_events", "song_catalog"))
    accepted, rejects = star.conform_fact(events, catalog, scratch_dir(spark, "conform-test"))
    assert accepted.count() + rejects.count() == star.fact_candidates(events, catalog).count()
    assert normalized_rows(accepted.collect()) == normalized_rows(star.songplay_rows(events, catalog).collect())


def test_a_failing_gate_hands_on_its_report(spark):
    report = spark.createDataFrame([("users", "user_id", 3, 1), ("time", "start_time", 2, 0)], "table_name string, column_name string, entries int, null_count int")
    with pytest.raises(quality.QualityCheckFailed, match="users.user_id") as failed:
        quality.quality_gate(report, fail_on_null=True)
    assert [r.null_count for r in failed.value.report] == [1, 0]
    assert quality.quality_gate(report).collect() == report.collect()


def test_long_sessions_are_counted_in_parts(spark):
    """Parts of three songs give what whole sessions give."""
    from tunelake.plans.queries import songs_played_together

    fact = spark.createDataFrame([(s if s else None, 1, f"s{i}") for s in range(4) for i in range(0, 40, s + 1)], "session_id int, user_id int, song_id string")
    whole, parts = (normalized_rows(songs_played_together(fact, part=n).collect()) for n in (1000, 3))
    assert whole == parts and len(whole) == 400
