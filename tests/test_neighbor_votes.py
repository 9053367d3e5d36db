"""Test that neighbour votes are generated and aggregated in the same task, and that task count scales with votes."""

import pytest

from foresift.operators.user_cf import predict_from_neighbors, top_recommendations
from foresift.sources.storage import create_small_dataframe
from tests.support import collect_sorted_rows, count_shuffled_rows

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double"
NEIGHBORS_SCHEMA = "user_id bigint, neighbor_id bigint, similarity double"


def predict_with_skewed_neighbor(spark):
    """Predict from 5,000 votes: user 0 has 50 ratings and is the neighbour of 100 users with one rating each."""
    ratings = [(0, movie, 4.0) for movie in range(50)] + [
        (user, 0, 3.0) for user in range(1, 101)
    ]
    neighbors = [(user, 0, 1.0) for user in range(1, 101)]
    return predict_from_neighbors(
        create_small_dataframe(spark, ratings, RATINGS_SCHEMA),
        create_small_dataframe(spark, neighbors, NEIGHBORS_SCHEMA),
    )


def test_only_neighbors_and_own_ratings_are_shuffled(spark):
    recommendations_df = top_recommendations(predict_with_skewed_neighbor(spark), 2)
    assert collect_sorted_rows(recommendations_df) == [
        (user, movie, 1, 4.0, movie) for user in range(1, 101) for movie in (1, 2)
    ]
    assert count_shuffled_rows(recommendations_df) == 100 + 150


def test_partition_count_scales_with_vote_count(spark, monkeypatch):
    monkeypatch.setattr("foresift.sources.storage.ROWS_PER_TASK", 500)
    assert predict_with_skewed_neighbor(spark).rdd.getNumPartitions() == 11


@pytest.mark.parametrize("broadcasts", [True, False])
def test_handles_null_duplicate_and_missing_rows(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("nothing_fits_broadcast")
    valid_ratings = [
        (1, 10, 5.0),
        (2, 10, 1.0),
        (2, 11, 2.0),
        (2, 11, 2.0),
        (3, 11, 4.5),
    ]
    ratings_df = create_small_dataframe(
        spark,
        [*valid_ratings, (2, 12, None), (3, None, 3.0), (None, 13, 1.0)],
        RATINGS_SCHEMA,
    )
    neighbors = [
        (1, 2, 1.0),
        (1, 3, 0.5),
        (1, None, 1.0),
        (1, 99, 1.0),
        (None, 1, 1.0),
        (4, 1, None),
    ]
    predictions_df = predict_from_neighbors(
        ratings_df, create_small_dataframe(spark, neighbors, NEIGHBORS_SCHEMA)
    )
    assert collect_sorted_rows(predictions_df) == [
        (None, 10, 1, 5.0),
        (1, None, 1, 3.0),
        (1, 11, 3, 2.5),
    ]
    assert (
        collect_sorted_rows(
            predict_from_neighbors(
                ratings_df, create_small_dataframe(spark, [], NEIGHBORS_SCHEMA)
            )
        )
        == []
    )
