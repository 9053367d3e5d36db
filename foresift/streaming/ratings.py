"""Incrementally maintain clean ratings and per-movie statistics from an out-of-order ratings stream.

State is keyed by user bucket and holds the row with the lowest ``row_id`` for each (user, movie) pair. When an earlier
row arrives late, the row it replaces is retracted, so a batch only touches the buckets of its own users. Late data is
always accepted, so state never expires.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from foresift.functions.time import epoch_to_timestamp
from foresift.operators.cleaning import drop_incomplete
from foresift.plans.movies.ratings import RATING_KEY, rating_stats, rating_totals
from foresift.sources.tables import SCHEMAS, stream_table
from foresift.sources.workspace import Workspace
from foresift.streaming.runner import run_stream

CHANGES = "rating_changes"
TOTALS = "rating_totals"
STATS = "movie_rating_stats"

# Each state key costs a Python call, which is far more expensive than merging a user's ratings. Existing stream
# checkpoints depend on this bucket count.
_STATE_BUCKETS = 2**14
_CHANGE_SCHEMA = f"{SCHEMAS['ratings']}, change int"
_STATS_SCHEMA = (
    "movie_id bigint, rating_count bigint, avg_rating double, rating_std double"
)
_STATE_ROW_DTYPE = np.dtype(
    [
        ("row_id", "<i8"),
        ("user_id", "<i8"),
        ("movie_id", "<i8"),
        ("rating", "<f8"),
        ("rated_at", "<i8"),
    ]
)


def _first_rating_mask(rows: np.ndarray) -> np.ndarray:
    """Return a mask selecting the lowest ``row_id`` per (user, movie) pair. Ties keep the first occurrence."""
    order = np.lexsort((rows["row_id"], rows["movie_id"], rows["user_id"]))
    user_ids = rows["user_id"][order]
    movie_ids = rows["movie_id"][order]
    is_first = np.ones(len(rows), dtype=bool)
    is_first[order[1:]] = (user_ids[1:] != user_ids[:-1]) | (
        movie_ids[1:] != movie_ids[:-1]
    )
    return is_first


def _to_record_array(chunk: pd.DataFrame) -> np.ndarray:
    return np.rec.fromarrays(
        [chunk[name].to_numpy() for name in _STATE_ROW_DTYPE.names],
        dtype=_STATE_ROW_DTYPE,
    )


def _deduplicate_chunks(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (chunk[_first_rating_mask(_to_record_array(chunk))] for chunk in chunks)


def _merge_into_state(
    _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    state_rows = np.frombuffer(
        state.get[0] if state.exists else b"", dtype=_STATE_ROW_DTYPE
    )
    new_rows = np.zeros(0, _STATE_ROW_DTYPE)
    for chunk in chunks:
        new_rows = np.concatenate(
            [new_rows[_first_rating_mask(new_rows)], _to_record_array(chunk)]
        )
    rows = np.concatenate([state_rows, new_rows])
    is_first = _first_rating_mask(rows)
    delta = is_first.astype(np.int32) - (np.arange(len(rows)) < len(state_rows))
    emit_mask = (delta != 0) & ~np.isnan(rows["rating"])
    if delta.any():
        state.update((rows[is_first].tobytes(),))
    if emit_mask.any():
        yield pd.DataFrame(
            {
                **{name: rows[name][emit_mask] for name in _STATE_ROW_DTYPE.names},
                "change": delta[emit_mask],
            }
        )


def rating_changes(ratings: DataFrame) -> DataFrame:
    """Return a changelog stream of the clean ratings: ``change`` is 1 for an insert and -1 for a retraction."""
    # A row with a null rating or timestamp still takes part in deduplication, so keep it with a NaN rating.
    candidates = drop_incomplete(ratings, RATING_KEY).selectExpr(
        "row_id",
        *RATING_KEY,
        "if(rating IS NULL OR rated_at IS NULL, double('NaN'), rating) AS rating",
        "coalesce(rated_at, 0) AS rated_at",
    )
    # Deduplicate map-side to shrink hot (user, movie) keys before the shuffle.
    deduplicated = candidates.mapInPandas(_deduplicate_chunks, SCHEMAS["ratings"])
    bucketed = deduplicated.withColumn(
        "bucket", pmod(xxhash64("user_id"), lit(_STATE_BUCKETS)).cast("int")
    )
    return bucketed.groupBy("bucket").applyInPandasWithState(
        _merge_into_state,
        _CHANGE_SCHEMA,
        "rows binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def apply_changes(workspace: Workspace, changes: DataFrame, batch_id: int) -> None:
    """Write a batch to the changelog and add it to the previous batch's totals, which makes replays idempotent."""
    totals = rating_totals(
        workspace.save_batch(CHANGES, batch_id, changes), col("change")
    )
    if batch_id > 0:
        combined = totals.unionByName(workspace.load(f"{TOTALS}/{(batch_id - 1) % 2}"))
        totals = combined.groupBy("movie_id").agg(
            *(F.sum(name).alias(name) for name in totals.columns[1:])
        )
    workspace.refresh(
        STATS, rating_stats(workspace.refresh(f"{TOTALS}/{batch_id % 2}", totals))
    )


def read_clean_ratings(workspace: Workspace) -> DataFrame:
    """Reconstruct the current clean ratings from the stream's changelog."""
    changes = workspace.load_batches(CHANGES, StructType.fromDDL(_CHANGE_SCHEMA))
    active_ratings = (
        changes.groupBy(*RATING_KEY, "row_id", "rating", "rated_at")
        .agg(F.sum("change").alias("net"))
        .where("net > 0")
    )
    return active_ratings.select(
        *RATING_KEY,
        "row_id",
        "rating",
        epoch_to_timestamp("rated_at").alias("rated_time"),
    )


def stream_movie_rating_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep ``movie_rating_stats`` equal to what the batch job would compute from all ratings that have arrived."""
    workspace = Workspace.at(spark, output)
    changes = rating_changes(stream_table(spark, data_dir, "ratings", files_per_batch))
    writer = changes.writeStream.foreachBatch(
        lambda batch_df, batch_id: apply_changes(workspace, batch_df, batch_id)
    )
    run_stream(writer, workspace, STATS, every)
    return workspace.load_or_empty(STATS, StructType.fromDDL(_STATS_SCHEMA))
