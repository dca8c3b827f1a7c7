"""Physical plans stay inside the JVM and use equi-joins; filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from tunelake.plans import jobs

LAZY_JOBS = [
    "songs_dimension", "artists_dimension", "played_artists_dimension", "users_dimension", "user_level_history",
    "time_dimension", "play_match_exact", "play_match_title_artist", "play_match_title", "play_enrich_left",
    "songs_with_plays", "known_user_events", "new_user_events", "top_songs", "plays_by_hour", "plays_by_user",
    "daily_active_users", "song_in_session", "session_playlist", "song_listeners", "session_item_upsert",
    "session_summary", "late_file_rows", "event_log_dedupe", "users_insert_ignore", "users_level_upsert",
    "duplicate_artist_titles", "play_match_funnel", "catalog_duplicate_keys", "log_json_stage_auto",
    "landing_load_errors", "log_json_schema_infer", "event_csv_read", "song_listener_counts_approx",
]

PLAY_JOBS = ["users_dimension", "time_dimension", "play_match_title_artist", "top_songs", "daily_active_users"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS + ["play_match_pattern"])
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_only_equi_joins(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("name", PLAY_JOBS)
def test_play_filter_reaches_the_scan(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(page,NextSong)" in plan
