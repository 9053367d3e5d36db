"""User-based collaborative filtering on a long-format table of ``user_id``, ``movie_id`` and a positive ``rating``.

The table has one row per user and movie. Work is partitioned by user rather than by movie, because the catalogue
size bounds a user's row count, while a movie's row count is unbounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc, expr, isnull, lit

from foresift.functions.numeric import COMPARISON_PLACES, comparable, rounded
from foresift.operators.corated import CoRatedSearch
from foresift.operators.joins import join_lookup, join_lookup_partitioned
from foresift.operators.ordering import top_k_per_group
from foresift.sources.storage import materialize, get_partitions_for_rows

DEFAULT_NEIGHBOR_COUNT = 4
SCORE_PLACES = 3

_NEIGHBOR_COLUMNS = (
    "user_id",
    "neighbor_rank",
    "neighbor_id",
    "shared_movies",
    "similarity",
)


def find_corated_neighbors(
    ratings: DataFrame,
    k: int = DEFAULT_NEIGHBOR_COUNT,
    proven_share: float = 1.0,
    **options,
) -> DataFrame:
    """Return each user's ``k`` most similar users with a co-rated movie, breaking ties by higher id.

    Similarity is the cosine, rounded to 9 decimal places, with both the dot product and the norms restricted to
    co-rated movies. ``ratings`` must be materialized.

    A self-join would be quadratic in the most popular movie's rating count. However, similarity is at most 1, and
    equals 1 whenever two users share exactly one movie. Candidates are therefore scanned by descending id, and a
    user's result is final (``settled``) once it has ``k`` neighbors at similarity 1, which no lower id can outrank.
    The first pass considers only each movie's highest-id raters. Pending users are then compared with growing
    candidate ranges until their results are final or no candidates remain. A :class:`CoRatedSearch` configured with
    ``options`` prunes most candidates without scoring them. Rating vectors are built only for pending users and the
    ranges that they scan.

    If ``proven_share`` is below 1, the search stops once that fraction of rows is proven as good as the exact result.
    Tie-breaking no longer matters, so users with the least overlap, who most often score 1, are scanned first.
    """
    neighbors = materialize(_search_highest_id_raters(ratings, k, 2 * k + 2))
    search = CoRatedSearch(k, COMPARISON_PLACES, **options)
    finalized_parts = []
    proven_rows = 0
    ranges = None
    while True:
        finalized_rows, pending_rows, unproven_rows = neighbors.selectExpr(
            "count_if(settled)",
            "count_if(NOT settled)",
            "count_if(NOT settled AND similarity < 1)",
        ).first()
        proven_rows += finalized_rows
        if unproven_rows <= (1 - proven_share) * (proven_rows + pending_rows) and (
            proven_share < 1 or not pending_rows
        ):
            return reduce(
                DataFrame.unionByName,
                (
                    part.select(*_NEIGHBOR_COLUMNS)
                    for part in [*finalized_parts, neighbors]
                ),
            )
        finalized_parts.append(neighbors.filter("settled"))
        if ranges is None:
            vectors, ranges = _prepare_queries_and_ranges(
                ratings, neighbors, search, by_id=proven_share >= 1
            )
        neighbors = materialize(
            _refine_neighbors(
                neighbors.filter("NOT settled"), search, vectors, *next(ranges)
            )
        )


def _prepare_queries_and_ranges(
    ratings: DataFrame, neighbors: DataFrame, search: CoRatedSearch, by_id: bool
) -> tuple[DataFrame, Iterator[tuple[DataFrame, bool]]]:
    """Return query vectors for at least the users pending after the first pass, and the candidate ranges to scan."""
    if not by_id:
        vectors = _rating_vectors(ratings, by_id)
        return vectors, search.growing_ranges(vectors, "company")
    # A user without a rank-1 neighbor has no co-rated movies and cannot be a candidate.
    users = neighbors.filter("neighbor_rank = 1")
    query_ratings = join_lookup(
        ratings, users.filter("NOT settled").select("user_id"), "user_id", "left_semi"
    )
    ranges = search.growing_ranges(
        users.selectExpr("~user_id AS tie"),
        vectors_of=partial(_build_range_vectors, ratings),
    )
    return _rating_vectors(query_ratings, by_id), ranges


def _build_range_vectors(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Build vectors for ``users``, which must be contiguous in ``tie`` order so a range filter finds their ratings."""
    min_id, max_id = users.selectExpr("min(~tie)", "max(~tie)").first()
    return _rating_vectors(
        ratings.filter(col("user_id").between(min_id, max_id)), by_id=True
    )


def _rating_vectors(ratings: DataFrame, by_id: bool) -> DataFrame:
    """Build a sparse rating vector for each user.

    ``company`` measures overlap with other users as the total rating count of the user's movies. It is 0 if ``by_id``.
    """
    sorted_ratings = expr("sort_array(collect_list(struct(movie_id, rating))) AS rated")
    if by_id:
        # Repartition first, because partially aggregated lists are larger to shuffle than the raw rows.
        user_ratings = (
            ratings.repartition("user_id")
            .groupBy("user_id")
            .agg(sorted_ratings, lit(0).alias("company"))
        )
    else:
        rating_counts = materialize(ratings.groupBy("movie_id").count())
        overlap = F.sum("count").alias("company")
        user_ratings = (
            join_lookup(ratings, rating_counts, "movie_id")
            .groupBy("user_id")
            .agg(sorted_ratings, overlap)
        )
    columns = (
        "user_id AS id",
        "~user_id AS tie",
        "rated.movie_id AS terms",
        "rated.rating AS weights",
        "company",
    )
    return materialize(user_ratings.selectExpr(*columns))


def _refine_neighbors(
    pending: DataFrame,
    search: CoRatedSearch,
    vectors: DataFrame,
    candidates: DataFrame,
    is_last: bool,
) -> DataFrame:
    """Update the ``pending`` neighbor lists with ``candidates`` and mark the final ones as ``settled``."""
    current = pending.selectExpr(
        "user_id AS id",
        "neighbor_rank",
        "neighbor_id",
        "similarity AS score",
        "similarity AS merit",
        "~neighbor_id AS neighbor_tie",
        "shared_movies AS shared",
    )
    top_k = search.improve(
        current,
        join_lookup(vectors, current.select("id"), "id", "left_semi"),
        candidates,
    )
    top_k = top_k.select("id", "neighbor_rank", "neighbor_id", "shared", "merit").toDF(
        *_NEIGHBOR_COLUMNS
    )
    is_final = (
        count_if(col("similarity") >= 1).over(Window.partitionBy("user_id")) == search.k
    )
    return top_k.withColumn("settled", lit(True) if is_last else is_final)


def _as_neighbor_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.selectExpr(
        "movie_id", "user_id AS neighbor_id", "rating AS neighbor_rating"
    )


def _rank_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        pairs,
        ["user_id"],
        [desc("similarity"), desc("neighbor_id")],
        k,
        "neighbor_rank",
    )


def _search_highest_id_raters(ratings: DataFrame, k: int, depth: int) -> DataFrame:
    """Find the top ``k`` neighbors among each movie's ``depth`` highest-id raters, and flag the final results.

    A user's ``horizon`` is the highest cutoff id among their movies. A candidate at or above it is retained for
    every movie that the two share, so their similarity is exact.
    """
    top_raters = materialize(
        top_k_per_group(ratings, ["movie_id"], [desc("user_id")], depth, "place")
    )
    cutoffs = top_raters.filter(col("place") == depth).selectExpr(
        "movie_id", "user_id AS horizon"
    )
    user_window = Window.partitionBy("user_id")
    # Each rating joins with up to `depth` rows within its user's partition.
    num_partitions = get_partitions_for_rows(
        ratings.sparkSession, depth * ratings.count()
    )
    user_ratings = join_lookup_partitioned(
        ratings, cutoffs, "movie_id", "left", by="user_id", partitions=num_partitions
    )
    user_ratings = user_ratings.withColumn(
        "horizon", F.max("horizon").over(user_window)
    )
    co_ratings = join_lookup(
        user_ratings, _as_neighbor_ratings(top_raters), "movie_id", source=ratings
    )
    pairs = co_ratings.filter(
        "user_id != neighbor_id AND (horizon IS NULL OR neighbor_id >= horizon)"
    )
    norms = "sqrt(sum(rating * rating)) * sqrt(sum(neighbor_rating * neighbor_rating))"
    cosine = comparable(
        expr(f"try_divide(sum(rating * neighbor_rating), {norms})")
    ).alias("similarity")
    scored = pairs.groupBy("user_id", "neighbor_id", "horizon").agg(
        count("*").alias("shared_movies"), cosine
    )
    top_k = _rank_neighbors(scored, k)
    return top_k.withColumn(
        "settled", isnull("horizon") | (F.min("similarity").over(user_window) >= 1)
    )


def predict_from_neighbors(ratings: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Predict ratings for the movies that a user's neighbors rated and the user did not.

    Returns the number of contributing neighbors (``voters``) and their similarity-weighted mean rating (``score``).
    ``neighbors`` has ``user_id``, ``neighbor_id`` and a positive ``similarity``. A few users tend to appear in most
    neighbor lists, so their ratings are fetched with a skew-safe join.

    The join produces far more rows than there are neighbors, so its output is counted first to size the partitions.
    If the neighbors' ratings are small enough to broadcast, the join runs within those partitions.
    """
    neighbors = materialize(neighbors.select("user_id", "neighbor_id", "similarity"))
    neighbor_counts = materialize(
        neighbors.groupBy("neighbor_id").agg(count("*").alias("votes"))
    )
    neighbor_ratings = materialize(
        join_lookup(_as_neighbor_ratings(ratings), neighbor_counts, "neighbor_id")
    )
    (vote_count,) = neighbor_ratings.selectExpr("coalesce(sum(votes), 0)").first()
    num_partitions = get_partitions_for_rows(
        ratings.sparkSession, vote_count + ratings.count()
    )
    votes = join_lookup_partitioned(
        neighbors,
        neighbor_ratings.drop("votes"),
        "neighbor_id",
        by="user_id",
        partitions=num_partitions,
    )
    # Add each user's rated movies as rows with a null similarity. They are co-partitioned with the votes, so scoring,
    # filtering and ranking need no further shuffle.
    rated_movies = ratings.select("user_id", "movie_id").repartition(
        num_partitions, "user_id"
    )
    combined = votes.unionByName(rated_movies, allowMissingColumns=True)
    scores = combined.groupBy("user_id", "movie_id").agg(
        count("similarity").cast("int").alias("voters"),
        rounded(
            expr("try_divide(sum(similarity * neighbor_rating), sum(similarity))"),
            SCORE_PLACES,
        ).alias("score"),
        bool_or(isnull("similarity")).alias("seen"),
    )
    return scores.filter("NOT seen AND score IS NOT NULL").drop("seen")


def top_recommendations(predictions: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` predictions by score with a ``rec_rank``, breaking ties by lower movie id."""
    return top_k_per_group(
        predictions, ["user_id"], [desc("score"), "movie_id"], n, "rec_rank"
    )
