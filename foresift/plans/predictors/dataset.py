"""Train/test splitting and feature scaling shared by the price and churn models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foresift.operators.sampling import get_held_out_rows, ordered_split, get_train_rows
from foresift.operators.scaling import Scaler, apply_scaler


@dataclass(frozen=True)
class ScaledSplit:
    """An 80/20 train/test split in file order, with features scaled using training set statistics.

    ``rows`` is empty if there are no training rows.
    """

    rows: DataFrame
    scaler: Scaler | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        fit_scaler: Callable[[DataFrame, Sequence[str]], Scaler | None],
    ) -> ScaledSplit:
        split_df = ordered_split(df, "row_id")
        scaler = fit_scaler(get_train_rows(split_df), features)
        return cls(
            apply_scaler(split_df, scaler) if scaler else split_df.limit(0), scaler
        )

    @property
    def train(self) -> DataFrame:
        return get_train_rows(self.rows)

    @property
    def test(self) -> DataFrame:
        return get_held_out_rows(self.rows)
