"""Tests for the approximate jobs, using synthetic tables too large for the exact-search fast path."""

import numpy as np
import pytest

from foresift.operators import neighbors
from foresift.plans import fraud, movies
from foresift.sources.tables import COMPONENTS
from foresift.sources.workspace import Workspace
from tests.support import write_tables

FRAUDS, LEGITIMATE = 3000, 7000


@pytest.fixture
def exact_queries(monkeypatch):
    """Record the number of query vectors passed to each exact nearest-neighbor search."""
    query_counts = []
    original_nearest = neighbors.nearest

    def nearest_spy(vectors, measure, k, queries=None):
        query_counts.append((vectors if queries is None else queries).count())
        return original_nearest(vectors, measure, k, queries)

    monkeypatch.setattr(neighbors, "nearest", nearest_spy)
    return query_counts


@pytest.fixture(scope="module")
def payments(spark, tmp_path_factory):
    """Write synthetic transactions and return the data directory and pairwise distances between fraud rows."""
    points = np.random.default_rng(0).normal(
        size=(FRAUDS + LEGITIMATE, len(COMPONENTS))
    )
    rows = [
        (row_id, 0.0, *point, 1.0, int(row_id < FRAUDS))
        for row_id, point in enumerate(points.tolist())
    ]
    distances = np.stack(
        [np.linalg.norm(points[:FRAUDS] - point, axis=1) for point in points[:FRAUDS]]
    )
    return (
        write_tables(tmp_path_factory.mktemp("payments"), card_transactions=rows),
        distances,
    )


def test_approx_fraud_neighbors_are_close_to_exact(spark, payments, exact_queries):
    data_dir, distances = payments
    approx = fraud.fraud_neighbors_approx(spark, data_dir).toPandas()
    np.testing.assert_allclose(
        approx.distance, distances[approx.row_id, approx.neighbor_row_id]
    )
    assert len(approx) == 5 * FRAUDS and max(exact_queries) < FRAUDS / 5
    assert 1 < approx.distance.sum() / np.sort(distances)[:, 1:6].sum() <= 1.1


def test_approx_smote_balances_classes_using_near_neighbors(
    spark, payments, exact_queries, tmp_path
):
    data_dir, distances = payments
    synthetic = fraud.smote_oversample_approx(spark, data_dir, str(tmp_path)).toPandas()
    assert len(synthetic) == LEGITIMATE - FRAUDS and max(exact_queries) < FRAUDS / 5
    assert (
        Workspace(spark, str(tmp_path)).load("balanced_training_set").count()
        == 2 * LEGITIMATE
    )
    pairs = synthetic[["parent_row_id", "neighbor_row_id"]].drop_duplicates()
    distance_bounds = np.sort(distances)[
        pairs.parent_row_id, 5 - pairs.groupby("parent_row_id").cumcount()
    ]
    assert (
        0
        < distances[pairs.parent_row_id, pairs.neighbor_row_id].sum()
        <= 1.1 * distance_bounds.sum()
    )


def test_approx_content_neighbors_are_close_to_exact(spark, tmp_path, exact_queries):
    n_movies, rng = 1200, np.random.default_rng(1)
    movie_genres = (
        "|".join(f"word{n}" for n in rng.integers(0, 200, 6)) for _ in range(n_movies)
    )
    data_dir = write_tables(
        tmp_path,
        movies=[(i, i, "Title", genres) for i, genres in enumerate(movie_genres)],
        ratings=[
            (i, i // n_movies, i % n_movies, 3.0, 0) for i in range(50 * n_movies)
        ],
        movie_tags=[],
        stop_words=[],
    )
    approx = movies.content_neighbors_approx(spark, data_dir).toPandas()
    exact = movies.content_neighbors(spark, data_dir).toPandas()
    assert (
        len(approx) == len(exact) == 10 * n_movies and max(exact_queries) < n_movies / 2
    )
    assert 0.9 <= approx.similarity.sum() / exact.similarity.sum() < 1
