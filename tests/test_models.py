"""Test model fitting, scoring and explanations against NumPy reference implementations."""

import math
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from foresift.operators import classifiers, linear, metrics
from foresift.operators.arrays import RepeatedScan, sum_over_batches
from foresift.operators.trees import LEAF
from foresift.session import run_concurrently
from foresift.sources.storage import materialize, create_small_dataframe
from tests.support import collect_sorted_rows

FEATURES = ["a", "b", "c", "d"]


def make_training_df(spark, x, y):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(y)), **dict(zip(FEATURES, x.T.copy())), "y": y})
    )


def add_intercept(x):
    return np.column_stack([np.ones(len(x)), x])


def test_tree_aggregation_combines_partial_sums(spark):
    total = sum_over_batches(
        spark.range(0, 100, 1, 7),
        lambda batch: batch["id"].to_numpy().sum(),
        (2,),
        fan_in=2,
    )
    assert total.tolist() == [4950, 4950]


@pytest.mark.parametrize("fan_in", [2, 256])
def test_repeated_scan_sums_concurrent_calls_independently(spark, fan_in):
    scan = RepeatedScan(spark.range(0, 100, 1, 3), fan_in)
    calls = [
        partial(scan.sum, partial(np.sum, initial=start), (1,)) for start in range(4)
    ]
    totals = [calls[0](), *run_concurrently(spark, *calls[1:])]
    assert [total.item() for total in totals] == [
        4950 + 3 * start for start in range(4)
    ]


@pytest.mark.parametrize("case", ["regular", "constant", "collinear", "two rows"])
def test_least_squares_returns_minimum_norm_solution(spark, case):
    rng = np.random.default_rng(0)
    x = rng.random((2 if case == "two rows" else 200, 4))
    if case == "constant":
        x[:, 1], x[:, 2] = 0.0, 0.7
    if case == "collinear":
        x[:, 2] = 1 - 0.3 * x[:, 0]
    y = x @ [3, -2, 1, 0.5] + 4 + rng.normal(size=len(x))
    model = linear.fit_least_squares(make_training_df(spark, x, y), FEATURES, "y")
    np.testing.assert_allclose(
        [model.intercept, *model.weights],
        np.linalg.pinv(add_intercept(x), 1e-12) @ y,
        atol=1e-9,
    )


@pytest.mark.parametrize(
    ("noise", "rate", "epochs"),
    [(1.0, 0.1, 500), (0.0, 1.0, 333)],
    ids=["noisy", "separable"],
)
def test_gradient_descent_matches_sequential_updates(spark, noise, rate, epochs):
    rng = np.random.default_rng(1)
    x = rng.standard_t(3, (400, 4))
    y = (x @ [1, -2, 0.5, 0] + noise * rng.logistic(size=400) > 0.5).astype(float)
    weights, losses = np.zeros(5), []
    for _ in range(epochs):
        p = 1 / (1 + np.exp(-add_intercept(x) @ weights))
        losses.append(-np.log(np.where(y == 1, p, 1 - p) + 1e-9).mean())
        weights = weights - rate * ((p - y)[:, None] * add_intercept(x)).mean(axis=0)
    result = linear.fit_logistic_descent(
        make_training_df(spark, x, y), FEATURES, "y", rate, epochs
    )
    np.testing.assert_allclose(
        [result.model.intercept, *result.model.weights], weights, rtol=0, atol=1e-12
    )
    np.testing.assert_allclose(
        list(result.losses.values()), losses[::10], rtol=0, atol=1e-12
    )


def test_roc_auc_counts_ties_as_half_and_average_precision_is_not_interpolated(spark):
    scores = {"plain": [0.1, 0.4, 0.35, 0.8], "tied": [0.5] * 4}
    rows = [
        (name, score, label)
        for name in scores
        for score, label in zip(scores[name], [0, 0, 1, 1])
    ]
    scored_df = create_small_dataframe(
        spark, [*rows, ("one class", 0.2, 0)], "name string, p double, y int"
    )
    points_df = metrics.operating_points(
        metrics.to_score_counts(scored_df, ["name"], "p", "y"), ["name"]
    )
    assert collect_sorted_rows(
        metrics.evaluate_classifier(points_df, ["name"]).select(
            "name", "roc_auc", "avg_precision", "tp", "fp"
        )
    ) == [
        ("one class", None, None, 0, 0),
        ("plain", 0.75, pytest.approx(5 / 6), 1, 0),
        ("tied", 0.5, 0.5, 2, 2),
    ]


def test_r2_is_one_for_constant_target(spark):
    scored_df = spark.range(7).selectExpr("0.1D AS actual", "double(id) AS predicted")
    assert (
        metrics.regression_metrics(scored_df, "actual", "predicted").first().r2 == 1.0
    )


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 4)) * [1, 10, 1, 0]
    y = (x[:, 0] ** 2 + x[:, 1] / 10 + x[:, 2] + rng.normal(size=500) > 2.5).astype(
        np.int32
    )
    df = materialize(make_training_df(spark, x, y))
    return x, y, df, classifiers.build_training_set(df, FEATURES, "y")


def test_logistic_regression_minimises_class_weighted_regularised_loss(spark, examples):
    x, y, _, training_set = examples
    model = classifiers.FittedClassifier.fit(
        classifiers.build_logistic_regression(len(y)), training_set
    ).export(spark)
    weighted_residuals = (
        (1 / (1 + np.exp(-x @ model.weights - model.intercept)) - y)
        * len(y)
        / (2 * np.bincount(y)[y])
    )
    np.testing.assert_allclose(
        weighted_residuals @ add_intercept(x) + [0, *model.weights], 0, atol=0.01
    )


def coalition_value(model, row, coalition):
    """Return the ensemble's expected output for ``row`` given only the features in ``coalition``."""

    def evaluate_subtree(node):
        left, right = model.left[node], model.right[node]
        if model.feature[node] == LEAF:
            return model.value[node]
        if model.feature[node] in coalition:
            return evaluate_subtree(
                left if row[model.feature[node]] <= model.split_at[node] else right
            )
        return (
            model.cover[left] * evaluate_subtree(left)
            + model.cover[right] * evaluate_subtree(right)
        ) / model.cover[node]

    return model.intercept + model.tree_weight * sum(map(evaluate_subtree, model.roots))


def shapley_value(model, row, feature):
    other_features = [other for other in range(len(row)) if other != feature]
    return sum(
        (
            coalition_value(model, row, {*coalition, feature})
            - coalition_value(model, row, coalition)
        )
        / (len(row) * math.comb(len(other_features), size))
        for size in range(len(row))
        for coalition in combinations(other_features, size)
    )


def test_each_boosted_tree_is_newton_step_from_previous_trees(spark, examples):
    x, y, _, training_set = examples
    model = classifiers.FittedClassifier.fit(
        classifiers.boosted_trees(trees=24, max_depth=3), training_set
    ).export(spark)
    assert (len(model.roots), model.depth) == (24, 3)
    margin = np.zeros(len(y))
    weight = len(y) / (2 * np.bincount(y)[y])
    for root in model.roots:
        node, predicted = np.full(len(y), root), 1 / (1 + np.exp(-margin))
        for _ in range(model.depth):
            goes_left = (
                x[np.arange(len(y)), model.feature[node]] <= model.split_at[node]
            )
            node = np.where(goes_left, model.left[node], model.right[node])
        gradient, hessian = (
            np.bincount(node, weight * term)
            for term in (predicted - y, predicted * (1 - predicted))
        )
        np.testing.assert_allclose(
            model.value[node], (-0.05 * gradient / (hessian + 1))[node], atol=1e-12
        )
        assert (model.cover[node] == np.bincount(node)[node]).all()
        margin += model.value[node]


def test_boosted_trees_split_at_exact_global_quantiles(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(30_000, 4))
    y = (x.sum(axis=1) + rng.normal(size=len(x)) > 0).astype(int)
    x[:, 1], x[:, 2], x[:, 3] = x[:, 1].round(), np.exp(20 * x[:, 2]), x[:, 3] * 1e-200
    training_set = classifiers.build_training_set(
        make_training_df(spark, x, y), FEATURES, "y"
    )
    model = classifiers.FittedClassifier.fit(
        classifiers.boosted_trees(trees=1), training_set
    ).export(spark)
    for feature, bin_edges in enumerate(
        np.quantile(x, np.arange(1, 32) / 32, axis=0).T
    ):
        thresholds = model.split_at[model.feature == feature]
        assert (
            len(thresholds)
            and np.isclose(thresholds[:, None], bin_edges, rtol=1e-12, atol=0)
            .any(axis=1)
            .all()
        )


def make_ratings_df(spark, matrix):
    users, movies = np.nonzero(matrix)
    return materialize(
        spark.createDataFrame(
            pa.table(
                {"user_id": users, "movie_id": movies, "rating": matrix[users, movies]}
            )
        )
    )


def make_random_ratings(num_users, num_movies, density):
    rng = np.random.default_rng(3)
    rated_mask = rng.random((num_users, num_movies)) < density
    rated_mask[:, 0] = rated_mask[0, :] = True
    return rng.integers(1, 11, rated_mask.shape) / 2 * rated_mask
