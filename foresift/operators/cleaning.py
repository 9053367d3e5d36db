"""Deduplicate rows, drop incomplete rows and fill missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, lit, min_by

from foresift.sources import storage


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: str, num_rows: int = 0
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest value of the unique column ``order_by``.

    Uses an aggregate rather than a window so that duplicates of a hot key are combined before the shuffle. One
    ``min_by`` per column lets Spark use hash aggregation for numeric tables, which ``min_by`` on a struct would not.

    The hash aggregate holds every key in its partition. If ``num_rows`` exceeds the per-task limit, the input is
    therefore first repartitioned by key into enough partitions, and duplicates are combined during the shuffle read.
    """
    if num_rows > storage.ROWS_PER_TASK:
        df = df.repartition(
            storage.get_partitions_for_rows(df.sparkSession, num_rows), *keys
        )
    agg_exprs = {
        name: min_by(name, order_by) for name in df.columns if name not in keys
    }
    agg_exprs[order_by] = F.min(order_by)
    return (
        df.groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select(*df.columns)
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows containing a null or NaN. Unlike with ``dropna``, the null checks are pushed down to the scan."""
    dtypes = dict(df.dtypes)
    columns = columns or df.columns
    predicates = [f"`{name}` IS NOT NULL" for name in columns]
    predicates += [
        f"NOT isnan(`{name}`)"
        for name in columns
        if dtypes[name] in ("double", "float")
    ]
    return df.filter(" AND ".join(predicates))


def filter_labelled(df: DataFrame, label_col: str) -> DataFrame:
    """Keep the rows whose label is 0 or 1."""
    return df.filter(col(label_col).isin(0, 1))


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, float | int | str]
) -> DataFrame:
    """Fill nulls and NaNs with each column's default, and add missing columns with their default value."""
    fill_values = {
        name: value for name, value in defaults.items() if name in df.columns
    }
    filled = df.fillna(fill_values) if fill_values else df
    return filled.withColumns(
        {
            name: lit(value)
            for name, value in defaults.items()
            if name not in fill_values
        }
    )


def round_columns(
    df: DataFrame, decimals: int, columns: Sequence[str] | None = None
) -> DataFrame:
    """Round ``columns`` (all double columns by default) using half-even rounding."""
    columns = columns or [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: bround(name, decimals) for name in columns})
