"""Tune the hybrid recommender's content and collaborative filtering weights."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from foresift.functions.numeric import comparable
from foresift.operators.factors import MAX_RATING, MIN_RATING, FactorModel
from foresift.operators.joins import join_lookup
from foresift.operators.ordering import top_k_per_group
from foresift.operators.svd import fit_truncated_svd
from foresift.plans.movies.collaborative import stored_ratings
from foresift.plans.movies.content import (
    LIST_LENGTH,
    ContentModel,
    load_or_build_content_model,
)
from foresift.plans.movies.evaluation import hold_out_latest
from foresift.plans.movies.ratings import RATING_KEY
from foresift.plans.movies.recommendation import POOL_FACTOR
from foresift.session import run_concurrently
from foresift.sources.storage import (
    materialize,
    create_small_dataframe,
    get_partitions_for_rows,
)
from foresift.sources.workspace import Workspace

BLEND_QUALITY = "blend_quality"
WEIGHT_STEPS = 10

_POOL_SIZE = POOL_FACTOR * LIST_LENGTH - 1
_SCHEMA = (
    "step_no int, content_weight double, collab_weight double, user_count bigint, precision_at_10 double, "
    "recall_at_10 double, is_best boolean"
)


def select_evaluation_users(
    train: DataFrame, liked: DataFrame, master: DataFrame
) -> DataFrame:
    """Select users with liked movies and a seed: their top-rated ``master`` movie, ties broken by lowest ``row_id``."""
    eligible = join_lookup(train, master.select("movie_id"), "movie_id", "left_semi")
    top_rated_movie = max_by("movie_id", struct("rating", bitwise_not("row_id")))
    seeds = eligible.groupBy("user_id").agg(top_rated_movie.alias("movie_id"))
    return seeds.join(
        liked.groupBy("user_id").agg(count("*").alias("liked_movies")), "user_id"
    )


@dataclass(frozen=True)
class CandidatePools:
    """Candidate movies for each evaluation user.

    ``nearest`` holds the nearest neighbors of each seed movie. ``users`` is materialised and holds each user's
    ``seed``, with arrays of the ``seen`` and ``liked`` movies among its neighbors.
    """

    users: DataFrame
    nearest: DataFrame

    def scored(self, factors: FactorModel) -> DataFrame:
        """Score each user's unseen candidates. Repartitions users before the fan-out to avoid shuffling candidates."""
        num_partitions = get_partitions_for_rows(
            self.users.sparkSession,
            self.users.count() * _POOL_SIZE * (WEIGHT_STEPS + 1),
        )
        partitioned = factors.with_taste(self.users).repartition(
            num_partitions, "user_id"
        )
        unseen = join_lookup(
            partitioned, self.nearest, "seed", source=self.users
        ).filter("NOT array_contains(seen, movie_id)")
        labeled = unseen.withColumn("is_liked", expr("array_contains(liked, movie_id)"))
        return factors.predict(labeled.drop("seen", "liked"))


def build_candidate_pools(
    users: DataFrame, train: DataFrame, liked: DataFrame, content: ContentModel
) -> CandidatePools:
    """Build pools from the movies nearest each user's seed. Pools with no liked movie cannot hit and are dropped."""
    nearest = content.neighbors_for(users.withColumn("depth", lit(_POOL_SIZE))).filter(
        col("neighbor_rank") <= _POOL_SIZE
    )
    nearest = nearest.withColumnRenamed("movie_id", "seed").withColumnRenamed(
        "neighbor_movie_id", "movie_id"
    )
    users = users.withColumnRenamed("movie_id", "seed")

    def collect_rated_candidates(
        ratings: DataFrame, user_seeds: DataFrame, output_col: str
    ) -> DataFrame:
        rated = ratings.select(*RATING_KEY).join(
            user_seeds.select("user_id", "seed"), "user_id"
        )
        rated_candidates = join_lookup(
            rated, nearest.select("seed", "movie_id"), ["seed", "movie_id"]
        )
        return rated_candidates.groupBy("user_id").agg(
            collect_list("movie_id").alias(output_col)
        )

    users_with_liked = materialize(
        users.join(collect_rated_candidates(liked, users, "liked"), "user_id")
    )
    users_with_seen = users_with_liked.join(
        collect_rated_candidates(train, users_with_liked, "seen"), "user_id", "left"
    )
    return CandidatePools(
        materialize(users_with_seen.withColumn("seen", coalesce("seen", array()))),
        nearest,
    )


def _blended_score(step: Column) -> Column:
    collab_score = (
        (WEIGHT_STEPS - step)
        / WEIGHT_STEPS
        * (coalesce("predicted_rating", lit(MIN_RATING)) - MIN_RATING)
    )
    return comparable(
        step / WEIGHT_STEPS * col("similarity")
        + collab_score / (MAX_RATING - MIN_RATING)
    )


def count_hits_per_step(pools: CandidatePools, factors: FactorModel) -> DataFrame:
    """Sum ``hits`` and ``recalls`` across users for each ``step_no`` with a hit. All steps share one shuffle."""
    # A candidate scoring below every liked movie cannot displace one from the top k, so prune it before ranking.
    min_liked_scores = (
        F.min(when(col("is_liked"), _blended_score(lit(step))))
        for step in range(WEIGHT_STEPS + 1)
    )
    thresholds = array(
        *(
            min_score.over(Window.partitionBy("user_id"))
            for min_score in min_liked_scores
        )
    )
    steps = (
        pools.scored(factors)
        .withColumn("bars", thresholds)
        .select("*", posexplode("bars").alias("step_no", "bar"))
    )
    candidates = steps.withColumn("blend", _blended_score(col("step_no"))).filter(
        "blend >= bar"
    )
    top_k = top_k_per_group(
        candidates,
        ["user_id", "step_no"],
        [desc("blend"), "neighbor_rank"],
        LIST_LENGTH,
        "rec_rank",
    )
    hits_by_step = top_k.filter("is_liked").groupBy("step_no")
    return hits_by_step.agg(
        count("*").alias("hits"), F.sum(1 / col("liked_movies")).alias("recalls")
    )


def hybrid_weight_tuning(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Evaluate content weights from 0 to 1 in steps of 0.1 on held-out ratings, and flag the highest precision.

    Each user's top-rated movie is their seed. Their latest 20% of ratings are held out from factor model training
    and seed selection, and the liked movies among them are the ground truth. Ties go to the lower content weight.
    Writes the result as ``blend_quality``.
    """
    ratings = stored_ratings(spark, data_dir, models)
    train, liked = hold_out_latest(ratings)

    def prepare_pools() -> tuple[int, CandidatePools]:
        content = load_or_build_content_model(spark, data_dir, models, ratings)
        users = materialize(select_evaluation_users(train, liked, content.index))
        return users.count(), build_candidate_pools(users, train, liked, content)

    (user_count, pools), factors = run_concurrently(
        spark, prepare_pools, lambda: fit_truncated_svd(train)
    )
    totals = dict.fromkeys(range(WEIGHT_STEPS + 1), (0, 0.0))
    totals |= {
        step: metrics
        for step, *metrics in count_hits_per_step(
            pools, factors.for_users(pools.users)
        ).collect()
    }
    best_step = max(totals, key=lambda step: totals[step][0])
    rows = []
    for step, (hits, recall_sum) in totals.items():
        weights = step / WEIGHT_STEPS, (WEIGHT_STEPS - step) / WEIGHT_STEPS
        rows.append(
            (
                step,
                *weights,
                user_count,
                hits / LIST_LENGTH / (user_count or 1),
                recall_sum / (user_count or 1),
                step == best_step,
            )
        )
    return Workspace.at(spark, output).save(
        BLEND_QUALITY, create_small_dataframe(spark, rows, _SCHEMA)
    )
