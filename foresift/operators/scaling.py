"""Feature scalers that are fitted on one DataFrame and can be applied to any other.

MLlib's scalers are unsuitable here: they map a constant column to 0.5, use the sample standard deviation, and
approximate quartiles without interpolation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, stddev_pop

from foresift.functions.numeric import nan_to_null, rescale
from foresift.operators.quantiles import exact_quantiles


@dataclass(frozen=True)
class Scaling:
    """The transformation ``(x - center) / scale``."""

    center: float
    scale: float

    def __call__(self, value: Column | str) -> Column:
        return rescale(value, self.center, self.scale)


Scaler = dict[str, Scaling]


def apply_scaler(df: DataFrame, scaler: Scaler) -> DataFrame:
    return df.withColumns({name: scaling(name) for name, scaling in scaler.items()})


def fit_minmax(train: DataFrame, columns: Sequence[str]) -> Scaler | None:
    """Fit a scaler mapping each column's training range to [0, 1]. Return ``None`` if a column has no values."""
    return _fit(
        train, columns, lambda value: (F.min(value), F.max(value) - F.min(value))
    )


def fit_standard(train: DataFrame, columns: Sequence[str]) -> Scaler | None:
    """Fit a scaler using the mean and population standard deviation. Return ``None`` if a column has no values."""
    return _fit(train, columns, lambda value: (avg(value), stddev_pop(value)))


def fit_robust(train: DataFrame, column: str) -> Scaling | None:
    """Fit a scaler using the median and interquartile range. Return ``None`` if the column has no values."""
    quartiles = exact_quantiles(train, column, (0.25, 0.5, 0.75))
    return quartiles and Scaling(quartiles[1], (quartiles[2] - quartiles[0]) or 1.0)


def _fit(
    train: DataFrame,
    columns: Sequence[str],
    agg_fn: Callable[[Column], tuple[Column, Column]],
) -> Scaler | None:
    values = [nan_to_null(name) for name in columns]
    stats = train.agg(
        *(array(F.min(value), F.max(value), *agg_fn(value)) for value in values)
    ).collect()[0]
    if any(min_value is None for min_value, *_ in stats):
        return None
    # Detect constant columns by min == max, because the mean and standard deviation accumulate rounding error.
    return {
        name: (
            Scaling(min_value, 1.0)
            if min_value == max_value
            else Scaling(center, scale)
        )
        for name, (min_value, max_value, center, scale) in zip(columns, stats)
    }
