"""Test that exact neighbour search shuffles raw rating rows and builds vectors only for the users it visits."""

import re

import numpy as np
import pytest

from foresift.operators import user_cf
from foresift.plans.movies.neighborhood import _read_positive_ratings
from foresift.plans.movies.sql import USER_NEIGHBORS_SQL
from foresift.sources.storage import materialize
from tests.support import NAN, assert_tables_equal, run_sql, write_tables


def assert_exact_neighbors(spark, output_dir, ratings, block_rows):
    data_dir = write_tables(
        output_dir,
        ratings=[(row_id, *rating, 1) for row_id, rating in enumerate(ratings)],
    )
    neighbors_df = user_cf.find_corated_neighbors(
        _read_positive_ratings(spark, data_dir), block_rows=block_rows
    )
    assert_tables_equal(
        neighbors_df.withColumnRenamed("neighbor_id", "neighbor_user_id"),
        run_sql(USER_NEIGHBORS_SQL, data_dir),
    )


def test_first_pass_shuffles_raw_ratings_and_scales_partition_count(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("foresift.sources.storage.ROWS_PER_TASK", 1000)
    ratings_df = materialize(
        spark.range(900).selectExpr(
            "id DIV 3 AS user_id", "id % 7 AS movie_id", "3D AS rating"
        )
    )
    result_df = user_cf._search_highest_id_raters(ratings_df, k=4, depth=10)
    result_df.explain("formatted")
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out) == ["3"]
    assert result_df.rdd.getNumPartitions() == 9


def test_skips_vectors_for_remaining_ranges_once_all_users_are_resolved(
    spark, tmp_path, monkeypatch
):
    vector_dfs = []
    original_rating_vectors = user_cf._rating_vectors

    def rating_vectors_spy(ratings, by_id):
        vector_dfs.append(original_rating_vectors(ratings, by_id))
        return vector_dfs[-1]

    monkeypatch.setattr(user_cf, "_rating_vectors", rating_vectors_spy)
    # User 0 rates differently from the 20 highest user IDs, so the search must extend just below those IDs.
    ratings = (
        [(user, 1, 3.0) for user in range(1000)]
        + [(user, 2, 5.0) for user in range(980, 1000)]
        + [(0, 2, 1.0)]
    )
    assert_exact_neighbors(spark, tmp_path, ratings, block_rows=50)
    assert sorted(
        row.id for vectors_df in vector_dfs for row in vectors_df.collect()
    ) == [0, *range(950, 1000)]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_range_search_handles_id_gaps_identical_users_and_invalid_rows(
    spark, tmp_path, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("nothing_fits_broadcast")
    rng = np.random.default_rng(3)
    users = [-(2**63), *range(-90, 90, 3), 2**63 - 1]
    invalid_ratings = [
        (None, 1, 4.0),
        (3, None, 4.0),
        (6, 1, None),
        (9, 1, NAN),
        (12, 1, 0.0),
        (15, 1, -2.0),
    ]
    identical_ratings = [
        (user, movie, movie + 1.0) for user in users[1::3] for movie in range(5)
    ]
    random_ratings = [
        (user, movie, rng.integers(1, 11) / 2) for user in users for movie in range(5)
    ]
    disjoint_ratings = [(user, 1000 + user, 4.0) for user in range(-89, 90, 9)]
    assert_exact_neighbors(
        spark,
        tmp_path,
        invalid_ratings
        + identical_ratings
        + random_ratings
        + disjoint_ratings
        + random_ratings,
        block_rows=20,
    )
