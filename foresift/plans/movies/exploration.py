"""Exploratory analysis of the rating and tag distributions in the raw movie data.

Counting distinct users would shuffle nearly all ratings once per panel. Instead, the ratings are aggregated once per
user and once per movie, and the panels count the rows of those aggregates.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bround,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    format_string,
    lit,
    year,
)

from foresift.functions.text import normalize_text
from foresift.operators.joins import join_lookup_partitioned
from foresift.plans.movies.preparation import parse_catalog
from foresift.plans.movies.ratings import RATING_KEY, read_clean_ratings
from foresift.session import run_concurrently
from foresift.sources.storage import materialize, get_partitions_for_rows
from foresift.sources.tables import read_table
from foresift.sources.workspace import Workspace

# Memory cost of one rating in narrow rows, including its movie's genres and its entries in the per-user arrays.
_ROWS_PER_RATING = 4


def _rounded_rating() -> Column:
    return bround("rating", 1)


def _totals() -> list[Column]:
    return [count("*").alias("n"), F.sum("rating").alias("total")]


def _aggregate_by_movie(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each rated movie's totals and distinct ``genres`` (null if the movie is not in the catalogue)."""
    genres = parse_catalog(movies).select(
        "movie_id", array_distinct("genre_list").alias("genres")
    )
    return materialize(
        ratings.groupBy("movie_id").agg(*_totals()).join(genres, "movie_id", "left")
    )


def _aggregate_by_user(ratings: DataFrame, per_movie: DataFrame) -> DataFrame:
    """Return each user's totals, movies and distinct buckets. Array sizes are bounded by the movie or genre count."""
    (rating_count,) = per_movie.selectExpr("coalesce(sum(n), 0)").first()
    num_partitions = get_partitions_for_rows(
        ratings.sparkSession, _ROWS_PER_RATING * rating_count
    )
    movie_lookup = per_movie.selectExpr("movie_id", "genres", "n AS popularity")
    enriched = join_lookup_partitioned(
        ratings, movie_lookup, "movie_id", by="user_id", partitions=num_partitions
    )
    return materialize(
        enriched.groupBy("user_id").agg(
            *_totals(),
            collect_list("movie_id").alias("movies"),
            collect_set(_rounded_rating()).alias("stars"),
            collect_set("year").alias("years"),
            array_distinct(flatten(collect_set("genres"))).alias("genres"),
            collect_set("popularity").alias("popularities"),
        )
    )


def _build_panel(totals: DataFrame, others: DataFrame) -> DataFrame:
    """Aggregate by ``bucket``. Per bucket, ``totals`` has a row per movie and ``others`` per user, or vice versa."""
    combined = totals.unionByName(others, allowMissingColumns=True)
    return combined.groupBy("bucket").agg(
        F.sum("n").alias("row_count"),
        count("user_id").alias("user_count"),
        count("movie_id").alias("movie_count"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"),
    )


def _movie_totals_by_bucket(ratings: DataFrame, bucket: Column) -> DataFrame:
    return ratings.groupBy(bucket.alias("bucket"), "movie_id").agg(*_totals())


def _explode_user_buckets(per_user: DataFrame, buckets_col: str) -> DataFrame:
    return per_user.select(explode(buckets_col).alias("bucket"), "user_id")


def _build_rating_panel(ratings: DataFrame, per_user: DataFrame) -> DataFrame:
    panel = _build_panel(
        _movie_totals_by_bucket(ratings, _rounded_rating()),
        _explode_user_buckets(per_user, "stars"),
    )
    return panel.withColumn("bucket", format_string("%.1f", "bucket"))


def _build_genre_panel(per_movie: DataFrame, per_user: DataFrame) -> DataFrame:
    return _build_panel(
        per_movie.withColumn("bucket", explode("genres")),
        _explode_user_buckets(per_user, "genres"),
    )


def _build_rating_count_panel(summary: DataFrame, others: DataFrame) -> DataFrame:
    return _build_panel(summary.withColumn("bucket", col("n")), others)


def _build_tag_panel(tags: DataFrame) -> DataFrame:
    """Aggregate usage by tag. Distinct counts group by id first, so a skewed tag is spread across tasks."""
    non_null_tags = tags.filter("tag IS NOT NULL")
    return non_null_tags.groupBy(normalize_text("tag").alias("bucket")).agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("user_count"),
        count_distinct("movie_id").alias("movie_count"),
        expr("double(NULL)").alias("avg_rating"),
    )


def movie_eda_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the clean ratings by value, year, genre, user activity and movie popularity, and the uses of each tag.

    Each of the six panels is also written as a table ``eda_PANEL``.
    """
    movies, tags = (
        read_table(spark, data_dir, name) for name in ("movies", "movie_tags")
    )
    cleaned_ratings = read_clean_ratings(spark, data_dir)
    ratings = materialize(
        cleaned_ratings.select(*RATING_KEY, "rating", year("rated_time").alias("year"))
    )
    workspace = Workspace.at(spark, output)
    per_movie = _aggregate_by_movie(ratings, movies)
    per_user = _aggregate_by_user(ratings, per_movie)
    movies_by_activity = per_user.selectExpr(
        "n AS bucket", "explode(movies) AS movie_id"
    ).distinct()
    panel_builders = {
        "rating": partial(_build_rating_panel, ratings, per_user),
        "year": partial(
            _build_panel,
            _movie_totals_by_bucket(ratings, col("year")),
            _explode_user_buckets(per_user, "years"),
        ),
        "genre": partial(_build_genre_panel, per_movie, per_user),
        "user_activity": partial(
            _build_rating_count_panel, per_user, movies_by_activity
        ),
        "movie_popularity": partial(
            _build_rating_count_panel,
            per_movie,
            _explode_user_buckets(per_user, "popularities"),
        ),
        "tag": partial(_build_tag_panel, tags),
    }

    def write_panel(name: str) -> DataFrame:
        panel = panel_builders[name]().withColumn(
            "bucket", col("bucket").cast("string")
        )
        return workspace.save(
            f"eda_{name}", panel.select(lit(name).alias("panel"), "*")
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(write_panel, name) for name in panel_builders)
        ),
    )
