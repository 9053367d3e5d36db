"""Test nearest-neighbour search and oversampling against brute-force results."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from foresift.operators import neighbors, user_cf
from foresift.operators.arrays import top_k_per_row, to_lists
from foresift.operators.measures import CoRatedCosine, Euclidean, SparseCosine
from foresift.operators.tiles import SearchCost
from foresift.sources.storage import materialize, create_small_dataframe
from tests.support import collect_sorted_rows


def make_vectors_df(spark, matrix):
    nonzero_indices = [np.flatnonzero(row) for row in matrix]
    columns = {
        "id": np.arange(len(matrix)),
        "tie": np.arange(len(matrix)),
        "vector": to_lists(matrix),
        "terms": pa.array(nonzero_indices, pa.list_(pa.int32())),
        "weights": pa.array(
            [row[terms] for row, terms in zip(matrix, nonzero_indices)],
            pa.list_(pa.float64()),
        ),
    }
    return materialize(spark.createDataFrame(pa.table(columns)))


def distances(points):
    return np.stack([np.linalg.norm(points - point, axis=1) for point in points])


def normalize_rows(matrix):
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def corated_cosines(ratings):
    cosines = np.zeros((len(ratings), len(ratings)))
    for (i, a), (j, b) in combinations(enumerate(ratings), 2):
        corated_mask = (a > 0) & (b > 0)
        if corated_mask.any():
            cosines[i, j] = cosines[j, i] = (
                a[corated_mask]
                @ b[corated_mask]
                / (
                    np.sqrt(a[corated_mask] @ a[corated_mask])
                    * np.sqrt(b[corated_mask] @ b[corated_mask])
                )
            )
    return cosines


def brute_force_top_k(scores, k):
    """Return (row, rank, column) for each row's top k finite off-diagonal scores, breaking ties by lowest column."""
    top_k = []
    for row, row_scores in enumerate(scores):
        columns = [
            c
            for c in np.argsort(-row_scores, kind="stable")
            if c != row and np.isfinite(row_scores[c])
        ]
        top_k += [(row, rank, column) for rank, column in enumerate(columns[:k], 1)]
    return top_k


def with_small_blocks(measure):
    return type("SmallBlocks", (measure,), {"block_rows": 25})


def test_euclidean_neighbors_with_duplicates_and_distant_cluster(spark):
    points = np.random.default_rng(0).normal(size=(90, 6))
    points[:30] = points[0]
    points[80:, 0] += 1e9
    actual = collect_sorted_rows(
        neighbors.nearest(
            make_vectors_df(spark, points), with_small_blocks(Euclidean), 5
        )
    )
    true_distances = distances(points)
    assert [row[:3] for row in actual] == brute_force_top_k(-true_distances.round(9), 5)
    assert [row[3] for row in actual] == pytest.approx(
        [true_distances[row[0], row[2]] for row in actual], abs=1e-12
    )


def test_respects_per_query_search_depth(spark):
    points = np.random.default_rng(10).normal(size=(80, 3))
    vectors_df = make_vectors_df(spark, points)
    expected = brute_force_top_k(-distances(points), 60)
    queries_df = vectors_df.selectExpr("*", "if(id = 7, 60, 2) AS depth")
    actual = collect_sorted_rows(
        neighbors.nearest(vectors_df, with_small_blocks(Euclidean), 60, queries_df)
    )
    assert [row[:3] for row in actual] == [
        row for row in expected if row[0] == 7 or row[1] <= 2
    ]


@pytest.mark.parametrize("k", [3, 40, 99])
def test_top_k_per_row_breaks_ties_by_lowest_column_index(k):
    scores = np.random.default_rng(k).choice([-np.inf, 0, 1, 2], (20, 70))
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    row_indices, col_indices, *_ = top_k_per_row(scores.copy(), k)
    assert list(zip(row_indices, col_indices)) == [
        (r, c) for r in range(20) for c in order[r] if np.isfinite(scores[r, c])
    ]


def test_cosine_neighbors_with_duplicate_and_empty_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = normalize_rows(rng.random((70, 40)) * (rng.random((70, 40)) < 0.06))
    matrix[10:14], matrix[20] = matrix[9], 0
    actual = collect_sorted_rows(
        neighbors.nearest(
            make_vectors_df(spark, matrix), with_small_blocks(SparseCosine), 12
        )
    )
    assert [row[:3] for row in actual] == brute_force_top_k(
        (matrix @ matrix.T).round(9), 12
    )


def test_corated_cosine_neighbors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    ratings = rng.integers(1, 6, (70, 15)) * (rng.random((70, 15)) < 0.2).astype(float)
    cosines = corated_cosines(ratings)
    actual = collect_sorted_rows(
        neighbors.nearest(
            make_vectors_df(spark, ratings), with_small_blocks(CoRatedCosine), 4
        )
    )
    assert [row[:3] for row in actual] == brute_force_top_k(
        np.where(cosines > 0, cosines, -np.inf), 4
    )


def check_approximate(neighbor_rows, true_scores, k):
    """Assert that each vector has k distinct, correctly scored neighbours other than itself. Return the score sum."""
    ids, ranks, neighbor_ids, scores = map(np.array, zip(*neighbor_rows))
    assert ranks.tolist() == list(range(1, k + 1)) * len(true_scores)
    assert (
        len(set(zip(ids, neighbor_ids))) == len(neighbor_rows)
        and (ids != neighbor_ids).all()
    )
    np.testing.assert_allclose(scores, true_scores[ids, neighbor_ids], atol=1e-12)
    return scores.sum()


def test_approximate_euclidean_neighbors(spark):
    points = np.random.default_rng(3).normal(size=(2400, 12))
    points[:800] = points[0]
    vectors_df = make_vectors_df(spark, points)
    true_distances = distances(points)
    neighbors_df = neighbors.approximate_nearest_neighbors(
        vectors_df, Euclidean, 5, neighbors.build_cross_polytope_key(vectors_df, 12), 64
    )
    exact_total = np.sort(true_distances, axis=1)[:, 1:6].sum()
    assert (
        exact_total
        < check_approximate(collect_sorted_rows(neighbors_df), true_distances, 5)
        <= 1.1 * exact_total
    )


def test_ineffective_sort_keys_are_logged_and_trigger_partial_exact_search(
    spark, caplog
):
    points = np.random.default_rng(13).normal(size=(350, 12))
    true_distances = distances(points)
    neighbors_df = neighbors.approximate_nearest_neighbors(
        make_vectors_df(spark, points),
        Euclidean,
        5,
        lambda ordering_index: ordering_index,
        64,
        0.03,
    )
    exact_total = np.sort(true_distances, axis=1)[:, 1:6].sum()
    assert (
        1.01 * exact_total
        < check_approximate(collect_sorted_rows(neighbors_df), true_distances, 5)
        <= 1.03 * exact_total
    )
    assert 0 < caplog.text.count("miss the tolerance") < 8


def test_approximate_cosine_neighbors_are_accurate_and_deterministic(spark):
    rng = np.random.default_rng(4)
    matrix = normalize_rows(
        rng.exponential(size=(1500, 300)) * (rng.random((1500, 300)) < 0.02)
    )
    vectors_df = make_vectors_df(spark, matrix)
    true_similarities = matrix @ matrix.T * (1 - np.eye(1500))
    actual, actual_repartitioned = (
        collect_sorted_rows(
            neighbors.approximate_nearest_neighbors(
                df, SparseCosine, 10, neighbors.heavy_term_key, 48
            )
        )
        for df in (vectors_df, vectors_df.repartition(3))
    )
    exact_total = np.sort(true_similarities, axis=1)[:, -10:].sum()
    assert actual == actual_repartitioned
    assert (
        0.9 * exact_total
        <= check_approximate(actual, true_similarities, 10)
        < exact_total
    )


def make_ratings_df(spark, matrix):
    users, movies = np.nonzero(matrix)
    return materialize(
        spark.createDataFrame(
            pa.table(
                {"user_id": -users, "movie_id": movies, "rating": matrix[users, movies]}
            )
        )
    )


def test_search_prunes_resolved_users_to_limit_pair_comparisons(spark):
    rng = np.random.default_rng(11)
    rated_mask = (
        rng.random((4000, 400))
        < rng.uniform(0.3, 2, (4000, 1)) / np.arange(1, 401) ** 0.4
    )
    matrix = rng.integers(1, 11, rated_mask.shape) / 2 * rated_mask
    costs = [SearchCost(spark) for _ in range(3)]
    ratings_df = make_ratings_df(spark, matrix)
    norms = np.sqrt(matrix**2 @ rated_mask.T)
    cosines = (matrix @ matrix.T / np.maximum(norms * norms.T, 0.25)).round(9)
    exact_pdf = user_cf.find_corated_neighbors(ratings_df, cost=costs[0]).toPandas()
    actual = sorted(
        zip(-exact_pdf.user_id, exact_pdf.neighbor_rank, -exact_pdf.neighbor_id)
    )
    np.fill_diagonal(cosines, 0)
    expected_neighbors = np.argsort(-cosines, axis=1, kind="stable")[:, :4]
    assert actual == [
        (user, rank, neighbor)
        for user in range(4000)
        for rank, neighbor in enumerate(expected_neighbors[user], 1)
    ]
    user_cf.find_corated_neighbors(ratings_df, block_rows=640, cost=costs[1])
    early_stop_pdf = user_cf.find_corated_neighbors(
        ratings_df, proven_share=0.95, block_rows=640, cost=costs[2]
    ).toPandas()
    single_range_ratio, multi_range_ratio, early_stop_ratio = (
        cost.compared.value / 4000**2 for cost in costs
    )
    assert (
        single_range_ratio < 0.33
        and multi_range_ratio < 0.5
        and 0 < costs[2].shuffled.value < 0.7 * costs[1].shuffled.value
    )
    assert early_stop_ratio < multi_range_ratio
    assert (
        early_stop_pdf.similarity
        >= early_stop_pdf.user_id.map(exact_pdf.groupby("user_id").similarity.min())
    ).mean() >= 0.95


@pytest.mark.parametrize(
    "density", [0.04, 0.8], ids=["one-blockbuster", "dense-and-hardly-any-ties"]
)
def test_user_neighbors_are_exact(spark, density):
    rng = np.random.default_rng(5)
    rated_mask = rng.random((420, 25)) < np.r_[0.85, np.full(24, density)]
    rated_mask[::100] = True
    matrix = rng.integers(1, 11, rated_mask.shape) / 2 * rated_mask
    cosines = corated_cosines(matrix).round(9)
    neighbors_df = user_cf.find_corated_neighbors(
        make_ratings_df(spark, matrix), k=2, block_rows=40
    ).selectExpr("-user_id", "neighbor_rank", "-neighbor_id")
    assert collect_sorted_rows(neighbors_df) == brute_force_top_k(
        np.where(cosines > 0, cosines, -np.inf), 2
    )


def test_user_neighbors_are_exact_with_many_identical_users(spark):
    matrix = np.random.default_rng(8).integers(1, 11, (1500, 4)) / 2
    matrix[:1100] = matrix[0]
    neighbors_df = user_cf.find_corated_neighbors(make_ratings_df(spark, matrix), k=2)
    cosines = (normalize_rows(matrix) @ normalize_rows(matrix).T).round(9)
    assert collect_sorted_rows(
        neighbors_df.selectExpr("-user_id", "neighbor_rank", "-neighbor_id")
    ) == brute_force_top_k(cosines, 2)


def test_early_stopping_meets_recall_target(spark):
    rng = np.random.default_rng(6)
    rated_mask = rng.random((300, 60)) < np.r_[0.85, np.full(59, 0.04)]
    rated_mask[::60] = True
    matrix = rng.integers(1, 11, rated_mask.shape) / 2 * rated_mask
    cosines = corated_cosines(matrix).round(9)
    expected = brute_force_top_k(np.where(cosines > 0, cosines, -np.inf), 4)
    min_similarity_by_user = {
        user: cosines[user, neighbor] for user, _, neighbor in expected
    }
    actual = collect_sorted_rows(
        user_cf.find_corated_neighbors(
            make_ratings_df(spark, matrix), proven_share=0.95
        )
    )
    assert sorted((-user, rank) for user, rank, *_ in actual) == [
        row[:2] for row in expected
    ]
    for user, _, neighbor, corated_count, similarity in actual:
        assert (corated_count, similarity) == (
            (rated_mask[-user] & rated_mask[-neighbor]).sum(),
            cosines[-user, -neighbor],
        )
    assert (
        np.mean(
            [
                similarity >= min_similarity_by_user[-user]
                for user, *_, similarity in actual
            ]
        )
        >= 0.95
    )


def make_labelled_points(spark, majority_count, minority_count):
    points = np.random.default_rng(7).normal(size=(majority_count + minority_count, 2))
    rows = [
        (row_id, *map(float, point), int(row_id < minority_count))
        for row_id, point in enumerate(points)
    ]
    return points, create_small_dataframe(
        spark, rows, "id bigint, a double, b double, y int"
    )
