"""Test that the ratings stream bounds its number of state keys, since each key costs a call into Python."""

from foresift import streaming
from foresift.streaming.sql import STREAM_MOVIE_RATING_STATS_SQL
from tests.support import assert_tables_equal, run_sql, write_tables


def test_bucketed_state_bounds_key_count_and_keeps_first_ratings_per_user(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("foresift.streaming.ratings._STATE_BUCKETS", 3)
    monkeypatch.setattr("foresift.streaming.runner.STATE_SETTINGS", {})
    ratings = [
        (-n, n % 50, n % 4, None if n % 7 == 0 else n % 9 / 2, 0) for n in range(400)
    ]
    data_dir = write_tables(tmp_path / "data", ratings=ratings)
    output_dir = str(tmp_path / "output")
    assert_tables_equal(
        streaming.stream_movie_rating_stats(spark, data_dir, output_dir),
        run_sql(STREAM_MOVIE_RATING_STATS_SQL, data_dir),
    )
    assert (
        spark.read.format("statestore")
        .load(f"{output_dir}/progress/movie_rating_stats")
        .count()
        == 3
    )
