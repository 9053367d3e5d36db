"""Clean, profile and sample the ratings table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, lit, try_divide

from foresift.functions.time import epoch_to_timestamp
from foresift.operators.cleaning import dedup_keep_first, drop_incomplete
from foresift.operators.joins import join_lookup
from foresift.operators.ordering import build_dense_index, with_row_numbers
from foresift.operators.sampling import sample_entities, sample_rows
from foresift.session import run_concurrently
from foresift.sources.storage import materialize
from foresift.sources.tables import read_table
from foresift.sources.workspace import Workspace

RATINGS_CLEAN = "ratings_clean"
RATING_KEY = ["user_id", "movie_id"]
SAMPLE_SIZE = 10_000
STAT_PLACES = 3


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the first row per user and movie, then drop it if incomplete, even when a later duplicate is complete."""
    # Null out ratings with no timestamp before deduplicating, so jobs that ignore timestamps need not shuffle them.
    keyed = drop_incomplete(ratings, RATING_KEY).withColumn(
        "rating", expr("if(rated_at IS NULL, NULL, rating)")
    )
    valid = drop_incomplete(
        dedup_keep_first(keyed, RATING_KEY, "row_id", ratings.count()), ["rating"]
    )
    return valid.select(
        *RATING_KEY,
        "row_id",
        "rating",
        epoch_to_timestamp("rated_at").alias("rated_time"),
    )


def read_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ratings(read_table(spark, data_dir, "ratings"))


def rating_totals(ratings: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Compute each movie's rating count, sum and sum of squares. These are additive; a ``sign`` of -1 retracts rows."""
    rating = col("rating")
    return ratings.groupBy("movie_id").agg(
        F.sum(lit(sign)).alias("n"),
        F.sum(sign * rating).alias("total"),
        F.sum(sign * rating * rating).alias("squares"),
    )


def rating_stats(totals: DataFrame) -> DataFrame:
    """Derive count, mean and sample standard deviation from :func:`rating_totals`. Half-star ratings sum exactly."""
    variance = "try_divide(greatest(n * squares - total * total, 0), n * (n - 1D))"
    return totals.filter("n > 0").selectExpr(
        "movie_id",
        "n AS rating_count",
        f"bround(total / n, {STAT_PLACES}) AS avg_rating",
        f"bround(sqrt({variance}), {STAT_PLACES}) AS rating_std",
    )


def cleaning_report(raw_ratings: DataFrame, cleaned_ratings: DataFrame) -> DataFrame:
    """Return a one-row summary of the rows removed, the rating scale, and the user-movie matrix size and sparsity."""
    rows_in = lit(raw_ratings.count()).cast("bigint")
    metrics = cleaned_ratings.agg(
        rows_in.alias("rows_in"),
        (rows_in - count("*")).alias("rows_removed"),
        count("*").alias("rows_out"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        avg("rating").alias("avg_rating"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
    )
    return metrics.withColumn(
        "sparsity", expr("1 - try_divide(rows_out, 1D * n_users * n_movies)")
    )


def ratings_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop duplicate and incomplete ratings, convert epoch seconds to timestamps, and write ``ratings_clean``."""
    return Workspace.at(spark, output).save(
        RATINGS_CLEAN, read_clean_ratings(spark, data_dir)
    )


def ratings_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows cleaning removed, the rating scale, and the size and sparsity of the user-movie matrix."""
    raw_ratings = read_table(spark, data_dir, "ratings")
    return cleaning_report(raw_ratings, clean_ratings(raw_ratings))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and standard deviation of the clean ratings for each rated movie."""
    return rating_stats(rating_totals(read_clean_ratings(spark, data_dir)))


def sample_ratings(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Draw a reproducible random sample of exactly ``size`` clean ratings."""
    return sample_rows(
        read_clean_ratings(spark, data_dir).select("row_id", *RATING_KEY, "rating"),
        "row_id",
        size,
    )


def sample_users(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Draw a reproducible random sample of exactly ``size`` users and return all their clean ratings."""
    return sample_entities(
        read_clean_ratings(spark, data_dir).select("row_id", *RATING_KEY, "rating"),
        "user_id",
        size,
    )


def rating_matrix_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the clean ratings to matrix entries with dense user and movie indices, mean-centred per user.

    Each user's mean is computed over all movies, treating unrated ones as 0.
    """
    ratings = materialize(
        read_clean_ratings(spark, data_dir).select(*RATING_KEY, "rating")
    )
    user_totals = ratings.groupBy("user_id").agg(F.sum("rating").alias("total"))
    users, movies = run_concurrently(
        spark,
        lambda: with_row_numbers(user_totals, ["user_id"], "user_idx", start=0),
        lambda: build_dense_index(ratings, "movie_id", "movie_idx"),
    )
    mean = try_divide("total", lit(movies.count()))
    return join_lookup(
        join_lookup(ratings, users, "user_id"), movies, "movie_id", source=ratings
    ).select(
        *RATING_KEY,
        "user_idx",
        "movie_idx",
        mean.alias("user_mean"),
        (col("rating") - mean).alias("centred_rating"),
    )
