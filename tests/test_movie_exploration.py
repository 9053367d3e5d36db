"""Test that EDA panels built from user and movie aggregates match counts computed directly from the ratings."""

import pytest

from foresift.plans.movies import exploration, movie_eda_report
from foresift.plans.movies.sql import MOVIE_EDA_REPORT_SQL
from foresift.sources.storage import materialize
from foresift.sources.workspace import Workspace
from tests.support import (
    NAN,
    assert_tables_equal,
    run_sql,
    count_shuffled_rows,
    write_tables,
)


def test_ratings_are_shuffled_once_for_cleaning_and_once_for_all_panels(
    spark, tmp_path, monkeypatch
):
    shuffled_row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialized_df

    monkeypatch.setattr(exploration, "materialize", materialize_spy)
    monkeypatch.setattr(Workspace, "save", lambda self, name, df: materialize_spy(df))
    ratings = [(n, n // 3, n % 10, 1.0 + n % 4, n * 10_000) for n in range(6000)]
    movies = [(n, n, f"Film {n} (2000)", "Drama|War") for n in range(10)]
    data_dir = write_tables(tmp_path, ratings=ratings, movies=movies, movie_tags=[])
    assert_tables_equal(
        movie_eda_report(spark, data_dir), run_sql(MOVIE_EDA_REPORT_SQL, data_dir)
    )
    assert len(ratings) < sum(shuffled_row_counts) < 2.2 * len(ratings)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_handles_nulls_duplicates_and_unknown_movies(
    spark, tmp_path, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("nothing_fits_broadcast")
    movie_genres = [
        (1, "War|War|war| War"),
        (1, "Later"),
        (2, None),
        (3, "(no genres listed)"),
        (4, "|War"),
        (9, "Unrated"),
    ]
    invalid_ratings = [
        (None, 1, 4.0, 0),
        (1, None, 4.0, 0),
        (2, 1, None, 0),
        (3, 1, NAN, 0),
        (4, 1, 4.0, None),
    ]
    boundary_ratings = [
        (7, 1, 3.96, -1),
        (7, 4, 4.04, -2),
        (8, 1, 0.0, 0),
        (8, 2, -1.0, 0),
    ]
    valid_ratings = [
        (user, movie, 0.5 * user, movie * 20_000_000)
        for user in range(1, 7)
        for movie in range(1, user + 1)
    ]
    tags = [
        (1, 1, " Fun"),
        (1, 1, "fun"),
        (None, 2, "FUN"),
        (2, None, "fun"),
        (None, None, " "),
        (3, 3, None),
    ]
    data_dir = write_tables(
        tmp_path,
        movies=[
            (n, movie, None, genres) for n, (movie, genres) in enumerate(movie_genres)
        ],
        ratings=[
            (n, *row)
            for n, row in enumerate(
                invalid_ratings + boundary_ratings + valid_ratings + valid_ratings
            )
        ],
        movie_tags=[(n, *row) for n, row in enumerate(tags)],
    )
    assert_tables_equal(
        movie_eda_report(spark, data_dir), run_sql(MOVIE_EDA_REPORT_SQL, data_dir)
    )


def test_empty_tables_produce_no_buckets(spark, empty):
    assert_tables_equal(
        movie_eda_report(spark, empty), run_sql(MOVIE_EDA_REPORT_SQL, empty)
    )
