"""Build the master table of movies with enough ratings to be recommended, from raw movies, ratings and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, lit, posexplode_outer

from foresift.functions.text import (
    clean_title,
    content_soup,
    extract_year,
    genres_to_text,
    normalize_text,
    split_genres,
)
from foresift.operators.cleaning import dedup_keep_first, fill_defaults
from foresift.operators.joins import join_lookup
from foresift.operators.long_text import (
    PART_BYTES,
    build_text_parts,
    compute_text_sizes,
    concat_text_parts,
)
from foresift.operators.ordering import with_row_numbers
from foresift.plans.movies.ratings import (
    RATINGS_CLEAN,
    clean_ratings,
    rating_stats,
    rating_totals,
    read_clean_ratings,
)
from foresift.session import run_concurrently
from foresift.sources.storage import materialize, create_small_dataframe
from foresift.sources.tables import read_table
from foresift.sources.workspace import Workspace

PREPARED = "prepared_movies"
MASTER = "movies_master"
TAG_PARTS = "movie_tag_parts"
CLEANING_REPORT = "cleaning_report"
MIN_RATINGS = 50


def parse_catalog(movies: DataFrame) -> DataFrame:
    """Deduplicate movies, keeping the first row, and add ``release_year``, ``title_clean`` and ``genre_list``."""
    return dedup_keep_first(movies, ["movie_id"], "row_id").withColumns(
        {
            "release_year": extract_year("title"),
            "title_clean": clean_title("title"),
            "genre_list": split_genres("genres"),
        }
    )


def build_master_movies(
    movies: DataFrame, cleaned_ratings: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return parsed movies with at least ``min_ratings`` clean ratings, with rating statistics but no tag text."""
    movies_with_stats = parse_catalog(movies).join(
        rating_stats(rating_totals(cleaned_ratings)), "movie_id", "left"
    )
    return fill_defaults(movies_with_stats, {"rating_count": 0}).filter(
        col("rating_count") >= min_ratings
    )


def read_master_movies(
    spark: SparkSession, data_dir: str, cleaned_ratings: DataFrame | None = None
) -> DataFrame:
    """Materialise :func:`build_master_movies`. Pass ``cleaned_ratings`` to avoid cleaning the ratings again."""
    cleaned_ratings = (
        read_clean_ratings(spark, data_dir)
        if cleaned_ratings is None
        else cleaned_ratings
    )
    return materialize(
        build_master_movies(read_table(spark, data_dir, "movies"), cleaned_ratings)
    )


def build_tag_parts(tags: DataFrame, part_bytes: int | None = None) -> DataFrame:
    """Chunk each movie's distinct normalised tags, in order of first use, with :func:`build_text_parts`.

    Partial aggregation removes duplicates before any shuffle.
    """
    grouped_tags = tags.filter("movie_id IS NOT NULL").groupBy(
        "movie_id", normalize_text("tag").alias("tag")
    )
    distinct_tags = materialize(grouped_tags.agg(F.min("row_id").alias("first_use")))
    return build_text_parts(
        distinct_tags, "movie_id", "first_use", "tag", part_bytes or PART_BYTES
    )


def build_tag_text(tag_parts: DataFrame) -> DataFrame:
    """Concatenate the output of :func:`build_tag_parts` into one ``user_tags`` string per movie."""
    return concat_text_parts(tag_parts, "movie_id").toDF(
        "movie_id", "user_tags", "tag_count"
    )


def build_movie_passages(master: DataFrame, tag_parts: DataFrame) -> DataFrame:
    """Return the ``content_soup`` of each movie in the materialised ``master`` as passages: genres, then tag parts."""
    genres = master.select(
        "movie_id", lit(-1).alias("passage_no"), genres_to_text("genres").alias("text")
    )
    tags = tag_parts.selectExpr("movie_id", "part_no AS passage_no", "text")
    return genres.unionByName(
        join_lookup(tags, master.select("movie_id"), "movie_id", "left_semi")
    )


def with_full_text(master: DataFrame, tag_parts: DataFrame) -> DataFrame:
    """Return a human-readable master table with each movie's tags as one string. No downstream job depends on it."""
    tagged = fill_defaults(
        master.join(build_tag_text(tag_parts).drop("tag_count"), "movie_id", "left"),
        {"user_tags": ""},
    )
    return tagged.select(
        "movie_id",
        "row_id",
        "title",
        "genres",
        "release_year",
        "title_clean",
        "avg_rating",
        "rating_count",
        "rating_std",
        "user_tags",
        content_soup("genres", "user_tags").alias("content_soup"),
    )


def prepare_movie_data(
    workspace: Workspace, data_dir: str, min_ratings: int = MIN_RATINGS
) -> tuple[DataFrame, DataFrame]:
    """Commit the clean ratings, cleaning report, master table and tag parts as one snapshot.

    Returns the master table and the tag parts. The master stores only ``tag_count`` and ``tag_bytes``, not tag text.
    """
    spark = workspace.spark
    raw_ratings = read_table(spark, data_dir, "ratings")
    with workspace.snapshot(PREPARED) as snapshot:
        cleaned_ratings, tag_parts = run_concurrently(
            spark,
            lambda: snapshot.save(RATINGS_CLEAN, clean_ratings(raw_ratings)),
            lambda: snapshot.save(
                TAG_PARTS, build_tag_parts(read_table(spark, data_dir, "movie_tags"))
            ),
        )
        movies = build_master_movies(
            read_table(spark, data_dir, "movies"), cleaned_ratings, min_ratings
        )
        tag_sizes = compute_text_sizes(tag_parts, "movie_id").toDF(
            "movie_id", "tag_bytes", "tag_count"
        )
        master, _ = run_concurrently(
            spark,
            lambda: snapshot.save(
                MASTER,
                movies.join(tag_sizes, "movie_id", "left").fillna(
                    0, tag_sizes.columns[1:]
                ),
            ),
            lambda: snapshot.save_json(
                CLEANING_REPORT, _count_removed_rows(raw_ratings, cleaned_ratings)
            ),
        )
    return master, tag_parts


def _count_removed_rows(
    raw_ratings: DataFrame, cleaned_ratings: DataFrame
) -> DataFrame:
    rows_in = raw_ratings.count()
    rows_out = cleaned_ratings.count()
    counts = [(rows_in, rows_in - rows_out, rows_out)]
    return create_small_dataframe(
        raw_ratings.sparkSession,
        counts,
        "rows_in bigint, rows_removed bigint, rows_out bigint",
    )


def movie_data_prep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Clean movies, ratings and tags, and write ``movies_master``, ``movie_tag_parts`` and ``ratings_clean``.

    Returns the master table with its full text columns, which are assembled lazily from the tag parts.
    """
    return with_full_text(
        *prepare_movie_data(Workspace.at(spark, output), data_dir, min_ratings)
    )


def movie_catalog_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each movie's year, clean title and genres: one row per genre, or one with ``genre_no`` 0 if it has none."""
    exploded = parse_catalog(read_table(spark, data_dir, "movies")).select(
        "*", posexplode_outer("genre_list")
    )
    return exploded.selectExpr(
        "movie_id",
        "coalesce(pos + 1, 0) AS genre_no",
        "col AS genre",
        "release_year",
        "title_clean",
    )


def movie_tag_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each movie's distinct free-text tags into one normalised string, in order of first use."""
    return build_tag_text(build_tag_parts(read_table(spark, data_dir, "movie_tags")))


def movie_tag_parts(
    spark: SparkSession, data_dir: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Split each movie's tag text into parts with byte offsets. Part size is bounded regardless of the tag count."""
    return build_tag_parts(
        read_table(spark, data_dir, "movie_tags"), part_bytes
    ).withColumnRenamed("pieces", "tag_count")


def genre_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the genres and the release year range available as recommendation filters."""
    master = read_master_movies(spark, data_dir)
    first_year, last_year = master.agg(
        F.min("release_year"), F.max("release_year")
    ).collect()[0]
    genre_counts = (
        master.select(explode(array_distinct("genre_list")).alias("genre"))
        .groupBy("genre")
        .count()
    )
    return with_row_numbers(genre_counts, ["genre"], "sort_no").select(
        "genre",
        col("sort_no").cast("int"),
        col("count").alias("movie_count"),
        lit(first_year).cast("int").alias("first_year"),
        lit(last_year).cast("int").alias("last_year"),
    )
