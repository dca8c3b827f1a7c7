"""Every job with reference SQL returns exactly the rows that SQL returns in DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duckdb_for
from tunelake.plans import jobs
from tunelake.plans.sql import reference_sql

CASES = sorted(reference_sql().items())


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_for(sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, con, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, con, sql)


ODD_CASES = [
    "artists_dimension", "catalog_duplicate_keys", "catalog_remove_duplicates", "duplicate_artist_titles",
    "event_log_dedupe", "fact_orphan_keys", "known_user_events", "landing_load_errors", "late_file_rows",
    "log_json_stage_auto", "new_user_events", "play_match_exact", "play_match_pattern", "session_item_upsert",
    "session_playlist", "session_summary", "song_in_session", "song_listeners", "songplays_exact_fact",
    "songplays_fact", "songs_dimension", "time_dimension", "users_dimension", "users_insert_ignore",
    "users_level_upsert", "artist_daily_plays", "listener_retention", "songplays_session_gaps",
    "station_daily_balance", "unmatched_play_causes", "user_level_changes",
    "peak_concurrent_plays", "song_recommendations",
]


@pytest.fixture(scope="module")
def odd_root(data_root):
    import os

    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_root, name):
    df = getattr(jobs, name)(spark, odd_root)
    assert_same(df, duckdb_for(odd_root), reference_sql()[name])
