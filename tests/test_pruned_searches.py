"""Test pruned similarity searches for correctness against brute force and for pruning effectiveness."""

import numpy as np
import pyarrow as pa
import pytest

from foresift.operators.arrays import SparseRows
from foresift.operators.corated import CoRatedSearch
from foresift.operators.rating_bitmaps import RatingBitmaps
from foresift.operators.threshold_join import count_cosine_links
from foresift.operators.tiles import SearchCost
from tests.support import collect_sorted_rows
from tests.test_neighbors import (
    brute_force_top_k,
    distances,
    normalize_rows,
    make_vectors_df,
)


def make_payment_features(num_rows):
    """Generate 30 features: 28 Gaussian with decreasing variance, one long-tailed and one hour of day."""
    rng = np.random.default_rng(num_rows)
    components = rng.normal(size=(num_rows, 28)) * np.geomspace(3, 0.4, 28)
    return np.column_stack(
        [components, rng.lognormal(size=num_rows), rng.uniform(0, 24, num_rows)]
    )


def corated_cosines(ratings):
    norms = np.sqrt(ratings**2 @ np.sign(ratings).T)
    return ratings @ ratings.T / np.maximum(norms * norms.T, 1e-9)


def make_random_ratings(n_users, n_movies, density, seed=0, steps=5):
    rng = np.random.default_rng(seed)
    return (
        rng.integers(1, steps + 1, (n_users, n_movies))
        * 5
        / steps
        * (rng.random((n_users, n_movies)) < density)
    )


@pytest.mark.parametrize("steps", [2, 10, 1000])
@pytest.mark.parametrize("bar", [-np.inf, 0.9, 0.995, 1.0])
def test_bitmaps_never_prune_candidates_that_meet_threshold(steps, bar):
    ratings = make_random_ratings(300, 12, 0.35, steps=steps)
    users, movies = np.nonzero(ratings)
    vectors = SparseRows(
        pa.table(
            {
                "terms": [*map(np.flatnonzero, ratings)],
                "weights": [r[r > 0] for r in ratings],
            }
        )
    )
    index = RatingBitmaps(300, users, movies, vectors.weights, vectors.weights)
    rows = np.arange(300)
    candidates = index.contenders(vectors, rows, np.full(300, bar), rows % 2 == 0)
    enough_overlap = np.sign(ratings) @ np.sign(ratings).T > (rows % 2)[:, None]
    assert (
        candidates[enough_overlap & (corated_cosines(ratings).round(9) >= bar)].all()
        and not candidates[~enough_overlap].any()
    )
    assert bar < 1 or candidates[1::2].sum() < 0.6 * enough_overlap[1::2].sum()


def assert_exact_neighbors(search, spark, ratings):
    actual = search.nearest(make_vectors_df(spark, ratings).filter("size(terms) > 0"))
    cosines = corated_cosines(ratings)
    overlap = np.sign(ratings) @ np.sign(ratings).T
    top_k = brute_force_top_k(np.where(cosines > 0, cosines, -np.inf), search.k)
    expected = [
        (row, rank, neighbor, cosines[row, neighbor], overlap[row, neighbor])
        for row, rank, neighbor in top_k
    ]
    assert (
        collect_sorted_rows(
            actual.select("id", "neighbor_rank", "neighbor_id", "score", "shared")
        )
        == expected
    )


@pytest.mark.parametrize("density", [0.03, 0.4])
def test_unrounded_neighbors_are_exact_with_duplicate_and_proportional_vectors(
    spark, density
):
    ratings = make_random_ratings(900, 60, density)
    ratings[::3] = ratings[0]
    ratings[1:60:3] = np.sign(ratings[1]) * (np.arange(20) % 5 + 1)[:, None]
    assert_exact_neighbors(CoRatedSearch(4, block_rows=400), spark, ratings)


def test_bitmaps_prune_most_pairs_in_dense_matrix_with_a_few_sparse_users(spark):
    ratings = make_random_ratings(1500, 120, 0.4)
    cost = SearchCost(spark)
    ratings[::60] = 3 * np.eye(25, 120)
    assert_exact_neighbors(CoRatedSearch(4, cost=cost), spark, ratings)
    assert 0 < cost.compared.value < 0.1 * 1500**2


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("structure", ["separate-catalogues", "movies-that-all-rated"])
def test_block_index_prunes_tiles_before_shuffle(spark, structure):
    ratings = make_random_ratings(
        1280, 40, 0.5 if structure == "separate-catalogues" else 0.01
    )
    cost = SearchCost(spark)
    if structure == "separate-catalogues":
        ratings *= np.arange(40) // 8 == (np.arange(1280) % 5)[:, None]
    else:
        ratings[:, :3] = make_random_ratings(1280, 3, 1, seed=1)
    assert_exact_neighbors(CoRatedSearch(2, block_rows=20, cost=cost), spark, ratings)
    assert 0 < cost.shuffled.value < 0.4 * 1280**2


def check_link_counts(spark, matrix, threshold, **options):
    """Check link counts of unit vectors, where row i represents 1 + i % 3 copies; return the linked pair count."""
    vectors_df = make_vectors_df(spark, matrix).selectExpr("*", "1 + id % 3 AS copies")
    links = ((matrix @ matrix.T).round(9) >= threshold) & ~np.eye(
        len(matrix), dtype=bool
    )
    expected = zip(
        range(len(matrix)), links.sum(axis=1), links @ (1 + np.arange(len(matrix)) % 3)
    )
    assert collect_sorted_rows(
        count_cosine_links(vectors_df, threshold, **options)
    ) == [row for row in expected if row[1]]
    return links.sum() // 2


@pytest.mark.parametrize(
    ("threshold", "block_terms"), [(0.5, 2**17), (0.5, 1500), (0.9, 1500), (1.0, 1500)]
)
def test_link_counts_match_brute_force_with_hot_term_and_cosines_at_threshold(
    spark, threshold, block_terms
):
    rng = np.random.default_rng(2)
    counts = rng.integers(1, 3, (900, 200)) * (
        rng.random((900, 200)) < np.r_[0.4, np.full(199, 0.015)]
    )
    counts[:6] = [
        np.isin(np.arange(200), terms)
        for terms in ([0], [0], [0, 1, 2, 3], [0, 1], [1, 2], [])
    ]
    assert check_link_counts(
        spark, normalize_rows(counts.astype(float)), threshold, block_terms=block_terms
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_pairs_sharing_only_a_genre_term_are_pruned(spark):
    matrix = np.zeros((1000, 502))
    cost = SearchCost(spark)
    rows = np.arange(1000)
    matrix[rows, rows // 2], matrix[rows, 500 + rows // 500] = 0.8, 0.6
    assert (
        check_link_counts(spark, matrix, 0.5, block_terms=1000, cost=cost)
        == cost.compared.value
        == 500
    )
    assert cost.shuffled.value < 0.1 * 1000**2
