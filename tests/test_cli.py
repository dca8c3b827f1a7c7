"""The command line lists every job and runs one."""

from tunelake.__main__ import job_names, main


def test_job_names_cover_the_jobs():
    names = job_names()
    assert "top_songs" in names and "lake_star_build" in names
    assert "merge_user_levels" not in names and len(names) >= 70


def test_runs_a_job_to_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "top")
    main(["top_songs", sf0001, "--output", out])
    assert spark.read.parquet(out).count() == 10


def test_asks_a_query_of_the_result(spark, sf0001, tmp_path):
    """The result is a view; the rows kept are the first in the stated order."""
    out = str(tmp_path / "asked")
    main(["songs_dimension", sf0001, "--sql", "SELECT year, count(*) AS songs FROM result GROUP BY year", "--order-by", "year", "--rows", "3", "--output", out])
    years = [r.year for r in spark.read.parquet(f"{sf0001}/song_catalog.parquet").where("song_id is not null and title is not null").select("year").distinct().collect()]
    found = sorted((r.year is not None, r.year or 0) for r in spark.read.parquet(out).collect())
    assert found == sorted((y is not None, y or 0) for y in years)[:3]


def test_looks_up_one_position(spark, sf0001):
    from tunelake.plans import jobs

    row = jobs.song_in_session(spark, sf0001).first()
    assert jobs.song_in_session(spark, sf0001, session_id=row.session_id, item_in_session=row.item_in_session).collect() == [row]
