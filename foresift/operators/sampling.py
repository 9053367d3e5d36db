"""Exact-size sampling and train/test splits.

Each operation computes a cutoff on a sort column or seeded hash and applies it as a filter, so the table is not
shuffled and the result does not depend on its physical layout.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from foresift.functions.numeric import DEFAULT_SEED, seeded_hash
from foresift.operators.cleaning import filter_labelled
from foresift.operators.joins import join_lookup
from foresift.operators.quantiles import order_statistics
from foresift.sources.storage import materialize

SPLIT_COLUMN = "split_name"
TRAIN, TEST = "train", "test"


def get_train_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(col(SPLIT_COLUMN) == TRAIN)


def get_held_out_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(col(SPLIT_COLUMN) == TEST)


def _cutoff_positions(count: int) -> list[int]:
    return [count - 1] if count > 0 else []


def _is_within_cutoff(value: Column, cutoff: dict[int, float]) -> Column:
    return value <= max(cutoff.values()) if cutoff else lit(False)


def ordered_split(
    df: DataFrame, order_by: str, train_fraction: float = 0.8
) -> DataFrame:
    """Assign the first rows by the unique column ``order_by`` to the training set, rounding its size down."""
    sort_key = col(order_by)
    fraction = Fraction(str(train_fraction))
    _, (cutoff,) = order_statistics(
        df,
        [sort_key],
        lambda sizes: [_cutoff_positions(math.floor(sizes[0] * fraction))],
    )
    return df.withColumn(
        SPLIT_COLUMN, when(_is_within_cutoff(sort_key, cutoff), TRAIN).otherwise(TEST)
    )


def stratified_split(
    df: DataFrame,
    key: str,
    label_col: str,
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split rows randomly, stratified by the 0/1 column ``label_col``. The test set size is rounded up."""

    def get_class_cutoff_positions(sizes: list[int]) -> list[list[int]]:
        test_size = math.ceil(sum(sizes) * Fraction(str(test_fraction)))
        num_positives = math.floor(
            Fraction(test_size * sizes[1], max(sum(sizes), 1)) + Fraction(1, 2)
        )
        return [
            _cutoff_positions(test_size - num_positives),
            _cutoff_positions(num_positives),
        ]

    df = filter_labelled(df, label_col)
    class_hashes = [
        when(col(label_col) == label, seeded_hash(key, "split", seed))
        for label in (0, 1)
    ]
    _, cutoffs = order_statistics(df, class_hashes, get_class_cutoff_positions)
    is_test = _is_within_cutoff(class_hashes[0], cutoffs[0]) | _is_within_cutoff(
        class_hashes[1], cutoffs[1]
    )
    return df.withColumn(SPLIT_COLUMN, when(is_test, TEST).otherwise(TRAIN))


def sample_rows(df: DataFrame, key: str, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly ``n`` rows, or all rows if there are fewer. ``key`` must be a unique bigint column."""
    df = materialize(df)
    key_hash = seeded_hash(key, "sample", seed)
    _, (cutoff,) = order_statistics(
        df, [key_hash], lambda sizes: [_cutoff_positions(min(n, sizes[0]))]
    )
    return df.filter(_is_within_cutoff(key_hash, cutoff))


def sample_entities(
    df: DataFrame, key: str, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all rows for exactly ``n`` values of ``key``, sampled uniformly regardless of their row counts."""
    df = materialize(df)
    sampled_keys = sample_rows(df.select(key).dropna().distinct(), key, n, seed)
    return join_lookup(df, sampled_keys, key, "left_semi").select(*df.columns)


def count_rows_per_class(df: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the row counts for labels 0 and 1."""
    return tuple(
        df.selectExpr(
            f"count_if(`{label_col}` = 0)", f"count_if(`{label_col}` = 1)"
        ).collect()[0]
    )


def class_weight(label_col: str, counts: tuple[int, int]) -> Column:
    """Return row weights with mean 1 and equal class totals, given ``counts`` from :func:`count_rows_per_class`."""
    num_classes = sum(count > 0 for count in counts)
    negative_weight, positive_weight = (
        sum(counts) / (num_classes * count) if count else 0.0 for count in counts
    )
    return when(col(label_col) == 1, positive_weight).when(
        col(label_col) == 0, negative_weight
    )
