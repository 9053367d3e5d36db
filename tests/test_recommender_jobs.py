"""Test the matrix factorization jobs against a dense SVD reference, and test the staged workflow."""

import json
import shutil
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from foresift.plans import movies
from foresift.plans.movies import content, sql
from foresift.sources.workspace import Workspace
from tests.support import (
    assert_tables_equal,
    centred_svd,
    collect_sorted_rows,
    run_sql,
    stored,
    write_tables,
)


@dataclass
class DenseModel:
    ratings: pd.DataFrame
    matrix: pd.DataFrame
    singular_values: np.ndarray
    raw: pd.DataFrame

    @classmethod
    def of(cls, ratings):
        matrix = ratings.pivot(index="user_id", columns="movie_id", values="rating")
        singular_values, scores = centred_svd(matrix.fillna(0).to_numpy())
        return cls(
            ratings,
            matrix,
            singular_values,
            pd.DataFrame(scores, matrix.index, matrix.columns),
        )

    def predict(self, user_id, movie_id):
        is_known = user_id in self.raw.index and movie_id in self.raw.columns
        return min(max(self.raw.at[user_id, movie_id], 0.5), 5) if is_known else None

    def errors(self):
        return (self.matrix - self.raw.clip(0.5, 5)).stack().to_numpy()


@pytest.fixture(scope="module")
def dense(odd):
    return DenseModel.of(
        run_sql(sql.RATINGS_CLEAN_SQL, odd).to_pandas().sort_values("row_id")
    )


def test_weight_tuning_without_users(spark, empty):
    expected = [
        (step, step / 10, (10 - step) / 10, 0, 0.0, 0.0, step == 0)
        for step in range(11)
    ]
    assert collect_sorted_rows(movies.hybrid_weight_tuning(spark, empty)) == expected


def get_candidate_pools(odd, query):
    return run_sql(query, odd).to_pandas().sort_values(["request_id", "neighbor_rank"])


def check_blend(actual, pool, model):
    predicted = pd.Series(
        [model.predict(*pair) for pair in zip(pool.user_id, pool.movie_id)],
        pool.index,
        dtype=float,
    )
    blend = (
        pool.content_weight * pool.similarity
        + pool.collab_weight * (predicted - 0.5) / 4.5
    ).fillna(pool.similarity)
    ranked = pool.assign(predicted=predicted, blend=blend).iloc[
        np.lexsort((-blend.round(9), pool.request_id))
    ]
    expected = ranked[
        ranked.groupby("request_id").cumcount() < ranked.n_recs.fillna(10)
    ]
    actual = actual.toPandas().sort_values(["request_id", "rec_rank"])
    keys = ["request_id", "seed_movie_id", "movie_id"]
    assert expected.predicted.isna().any() and (expected.predicted > 1).any()
    assert actual[keys].to_numpy().tolist() == expected[keys].to_numpy().tolist()
    np.testing.assert_allclose(
        actual.iloc[:, -3:], expected[["similarity", "predicted", "blend"]], atol=2e-4
    )


def test_samples_are_subsets_of_clean_ratings(spark, odd, dense):
    ratings, users = (
        job(spark, odd, size=100).toPandas()
        for job in (movies.sample_ratings, movies.sample_users)
    )
    assert (
        ratings.row_id.is_unique
        and len(ratings.merge(dense.ratings)) == len(ratings) == 100
    )
    assert users.user_id.nunique() == 100
    assert (
        len(users)
        == len(users.merge(dense.ratings))
        == dense.ratings.user_id.isin(users.user_id).sum()
    )


def test_approximate_neighbors_are_close_to_exact_neighbors(spark, odd):
    assert_tables_equal(
        movies.content_neighbors_approx(spark, odd),
        run_sql(sql.CONTENT_NEIGHBORS_SQL, odd),
    )
    exact = (
        run_sql(sql.USER_NEIGHBORS_SQL, odd).to_pandas().groupby("user_id").similarity
    )
    approximate = movies.user_neighbors_approx(spark, odd).toPandas()
    assert approximate.groupby("user_id").similarity.size().equals(exact.size())
    assert (
        approximate.similarity >= approximate.user_id.map(exact.min())
    ).mean() >= 0.95


def test_unrated_movies_are_retained_when_min_ratings_is_zero(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        movies=[(0, 1, "A", "X"), (1, 2, "B", None)],
        ratings=[(0, 1, 1, 4.0, 0), (1, 1, 1, 2.0, 0)],
        movie_tags=[],
    )
    master_df = movies.movie_data_prep(spark, data_dir, data_dir, min_ratings=0)
    assert collect_sorted_rows(
        master_df.select(
            "movie_id", "rating_count", "avg_rating", "rating_std", "content_soup"
        )
    ) == [
        (1, 1, 4.0, None, "x"),
        (2, 0, None, None, ""),
    ]
    assert (
        spark.read.json(Workspace(spark, data_dir).latest("cleaning_report"))
        .first()
        .rows_removed
        == 1
    )
