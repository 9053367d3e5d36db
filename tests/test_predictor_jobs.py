"""Test the regression, classification and recommendation jobs on seeded synthetic data with known results."""

import json
from pathlib import Path

import numpy as np
import pytest

from foresift.plans import predictors
from foresift.plans.predictors.sql import HOUSE_MINMAX_SCALE_SQL
from foresift.sources.workspace import Workspace
from tests.support import collect_sorted_rows, run_sql, stored, write_tables

# Ten viewers' ratings of twelve movies, each paired with the expected recommendations as movie:score.
KNOWN_GRID = [
    ("5 4 5 3 0 0 2 0 4 3 0 0", "10:5.0 4:4.668 5:4.666 11:3.501"),
    ("4 5 3 5 0 0 0 3 0 0 0 0", "10:5.0 6:4.501 4:4.5 8:4.5 5:4.0"),
    ("0 0 0 0 5 5 0 0 0 4 5 0", "0:5.0 2:4.5 8:4.5 1:3.5 11:3.5"),
    ("0 0 0 0 0 0 5 5 4 0 0 0", "3:5.0 5:5.0 10:5.0 9:4.667 0:4.5"),
    ("5 3 4 0 0 0 0 0 5 5 0 0", "4:5.0 5:5.0 10:5.0 7:4.501 6:4.002"),
    ("0 0 0 3 5 4 0 0 0 0 5 4", "1:4.667 8:4.5 2:4.333 0:4.0 9:3.5"),
    ("3 5 0 5 0 0 4 3 0 0 0 0", "4:5.0 9:5.0 10:5.0 5:4.5 8:4.0"),
    ("0 0 5 0 4 0 0 0 5 4 0 0", "1:5.0 10:5.0 5:4.5 6:4.5 0:4.0"),
    ("0 0 0 0 0 5 4 0 0 5 5 3", "3:5.0 8:4.667 2:4.333 0:4.0 1:4.0"),
    ("4 0 4 0 0 0 3 4 4 0 0 0", "3:5.0 5:5.0 10:5.0 9:4.666 4:4.0"),
]


def to_indexed_rows(*columns):
    return [
        (row_id, *row)
        for row_id, row in enumerate(zip(*(column.tolist() for column in columns)))
    ]


def make_house_rows():
    rng = np.random.RandomState(42)
    x = np.array(
        [rng.randint(*bounds, 200) for bounds in ((500, 3500), (1, 6), (0, 40))],
        dtype=float,
    )
    return to_indexed_rows(
        *x, 50_000 + [120, 15_000, -800] @ x + rng.normal(0, 20_000, 200)
    )


def make_subscriber_rows():
    rng, n = np.random.RandomState(7), 300
    x = np.array(
        [
            rng.randint(1, 72, n),
            rng.uniform(20, 120, n),
            rng.randint(0, 10, n),
            rng.choice([1, 12, 24], n),
        ]
    )
    odds = np.exp([-0.05, 0.03, 0.4, -0.1] @ x - 1)
    return to_indexed_rows(*x, (rng.rand(n) < odds / (1 + odds)).astype(int))


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    """Return the summary metrics and each JSON report's records from a run that supersedes an earlier one."""
    data_dir = tmp_path_factory.mktemp("predictors")
    write_tables(
        data_dir,
        houses=make_house_rows(),
        subscribers=make_subscriber_rows(),
        rating_grid=[
            (viewer, list(map(float, ratings.split())))
            for viewer, (ratings, _) in enumerate(KNOWN_GRID)
        ],
        movies=[(3 * i, 1, f"Movie {i}", "Farce") for i in range(11)],
    )
    output = data_dir / "not" / "there" / "yet"
    predictors.house_price_report(spark, str(data_dir), str(output))
    metrics = collect_sorted_rows(
        predictors.predictors_run_all(spark, str(data_dir), str(output))
    )
    latest_dirs = {
        report.name: Path(Workspace(spark, str(output)).latest(report.name))
        for report in output.iterdir()
    }
    return metrics, {
        name: [
            json.loads(line)
            for part in version_dir.glob("*.json")
            for line in part.read_text().splitlines()
        ]
        for name, version_dir in latest_dirs.items()
    }


def test_summary_metrics(reports):
    assert reports[0] == [
        ("classification", "accuracy", 0.8),
        ("classification", "f1_score", 0.7778),
        ("classification", "grid_auc", 0.9063),
        ("recommendation", "n_movies", 12),
        ("recommendation", "n_viewers", 10),
        ("recommendation", "sparsity", 0.6),
        ("regression", "r2", 0.9147),
        ("regression", "rmse", 22544.08),
    ]


def test_price_report(reports):
    assert reports[1]["regression_report"] == [
        {
            "rows": {"train": 160, "test": 40},
            "metrics": {
                "mse": 508235669.65,
                "rmse": 22544.08,
                "mae": 17514.85,
                "r2": 0.9147,
            },
            "intercept": 129823.45,
            "weights": {
                "size_sqft": 352875.5034,
                "bedrooms": 56411.3718,
                "age_years": -30433.2008,
            },
        }
    ]
    scatter = sorted(
        tuple(point.values()) for point in reports[1]["regression_scatter"]
    )
    assert len(scatter) == 40 and scatter[:2] == [
        (160, 403226.49, 396190.86),
        (161, 480871.55, 473623.06),
    ]


def test_churn_report(reports):
    (report,) = reports[1]["classification_report"]
    assert report["confusion"] == {"tp": 21, "fp": 6, "tn": 27, "fn": 6}
    assert report["class_distribution"] == {"churn": 144, "no_churn": 156}
    assert [entry["weight"] for entry in report["weights"][1:]] == [
        -0.9262,
        0.9069,
        0.9133,
        -0.8085,
    ]
    assert (
        report["roc"]["fpr"][:4] == [1.0, 0.9697, 0.9697, 0.9394]
        and len(report["roc"]["tpr"]) == 50
    )
    assert (
        report["loss_history"][0] == {"epoch": 0, "log_loss": 0.693147}
        and len(report["loss_history"]) == 50
    )


def test_recommendation_report(reports):
    recommendations = {
        viewer["viewer_id"]: " ".join(
            f"{entry['movie_idx']}:{entry['score']}"
            for entry in viewer["recommendations"]
        )
        for viewer in reports[1]["recommendation_lists"]
    }
    titles = {
        e["movie_idx"]: e["title"]
        for viewer in reports[1]["recommendation_lists"]
        for e in viewer["recommendations"]
    }
    assert recommendations == {
        viewer: expected for viewer, (_, expected) in enumerate(KNOWN_GRID)
    }
    assert (titles[10], titles[11]) == ("Movie 10", None)
    assert reports[1]["recommendation_report"] == [
        {
            "n_viewers": 10,
            "n_movies": 12,
            "rated_cells": 48,
            "unrated_cells": 72,
            "avg_rating": 4.188,
            "sparsity": 0.6,
        }
    ]


def test_house_coefficients_and_predictions_match_least_squares(spark, odd):
    train = run_sql(
        f"SELECT s.*, price FROM ({HOUSE_MINMAX_SCALE_SQL}) s JOIN houses USING (row_id)",
        odd,
    ).to_pandas()
    train = train[train.split_name == "train"]
    expected = np.linalg.lstsq(
        np.c_[np.ones(len(train)), train.iloc[:, 2:5]], train.price
    )[0]
    coefficients = predictors.house_ols_coefficients(spark, odd).toPandas()
    np.testing.assert_allclose(coefficients.weight, expected, rtol=1e-9)

    houses = stored(odd, "houses").to_pandas().sort_values("row_id")
    slopes = coefficients[1:]
    prices = (houses[slopes.feature] - slopes.scale_min.to_numpy()) @ (
        expected[1:] / slopes.scale_range.to_numpy()
    )
    actual = predictors.house_price_predict(spark, odd).toPandas().sort_values("row_id")
    np.testing.assert_allclose(
        actual.predicted_price, expected[0] + prices, rtol=0, atol=0.00501
    )


def test_single_row_input_has_no_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        houses=[(1, 900.0, 2.0, 5.0, 2e5)],
        subscribers=[(1, 3.0, 80.0, 1.0, 1.0, 1)],
    )
    assert collect_sorted_rows(predictors.house_price_predict(spark, data_dir)) == [
        (1, 2e5, None)
    ]
    assert collect_sorted_rows(predictors.churn_predict(spark, data_dir)) == [
        (1, None, None)
    ]
    for job in (
        predictors.house_price_report,
        predictors.house_minmax_scale,
        predictors.churn_roc_grid,
    ):
        assert job(spark, data_dir).isEmpty()
