"""User-based collaborative filtering over the full ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foresift.operators.joins import join_lookup
from foresift.operators.user_cf import (
    DEFAULT_NEIGHBOR_COUNT,
    find_corated_neighbors,
    predict_from_neighbors,
    top_recommendations,
)
from foresift.plans.movies.preparation import parse_catalog
from foresift.plans.movies.ratings import RATING_KEY, read_clean_ratings
from foresift.sources.storage import materialize
from foresift.sources.tables import read_table

MIN_EXACT_FRACTION = 0.95


def _read_positive_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        read_clean_ratings(spark, data_dir)
        .filter("rating > 0")
        .select(*RATING_KEY, "rating")
    )


def user_neighbors(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBOR_COUNT
) -> DataFrame:
    """Find each user's exact ``k`` nearest neighbors by cosine similarity over co-rated movies."""
    return find_corated_neighbors(
        _read_positive_ratings(spark, data_dir), k
    ).withColumnRenamed("neighbor_id", "neighbor_user_id")


def user_neighbors_approx(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NEIGHBOR_COUNT
) -> DataFrame:
    """Find approximate nearest neighbors, stopping once 95% are guaranteed to be as similar as the exact ones."""
    neighbors = find_corated_neighbors(
        _read_positive_ratings(spark, data_dir), k, MIN_EXACT_FRACTION
    )
    return neighbors.withColumnRenamed("neighbor_id", "neighbor_user_id")


def user_cf_recommend(
    spark: SparkSession, data_dir: str, n: int = 5, k: int = DEFAULT_NEIGHBOR_COUNT
) -> DataFrame:
    """Recommend the top ``n`` unseen movies for each user, scored by the ratings of their ``k`` nearest neighbors."""
    ratings = _read_positive_ratings(spark, data_dir)
    recommendations = top_recommendations(
        predict_from_neighbors(ratings, find_corated_neighbors(ratings, k)), n
    )
    catalog = materialize(
        parse_catalog(read_table(spark, data_dir, "movies")).select(
            "movie_id", "title", "genres"
        )
    )
    return join_lookup(recommendations, catalog, "movie_id", "left").select(
        "user_id", "rec_rank", "movie_id", "title", "genres", "score"
    )
