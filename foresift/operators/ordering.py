"""Ranking, running totals and top-k selection without moving a large group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from foresift.operators.joins import join_lookup
from foresift.sources.storage import materialize, create_small_dataframe

Order = Sequence[Column | str]


def with_row_numbers(
    df: DataFrame, order_by: Order, name: str, start: int = 1
) -> DataFrame:
    """Add a column ``name`` of consecutive global row numbers, ordered by ``order_by``.

    Rows are sorted within range partitions, and each partition's numbers are offset by the row count of the preceding
    partitions. Range partitioning samples its input first, so materialise ``df`` if it is expensive to compute.
    """
    ranged = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    ranged = materialize(
        ranged.withColumns(
            {"_range": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    offsets, next_row_number = [], start
    for partition_id, row_count, min_id in sorted(
        ranged.groupBy("_range").agg(count("*"), F.min(name)).collect()
    ):
        offsets.append((partition_id, next_row_number - min_id))
        next_row_number += row_count
    partition_offsets = broadcast(
        create_small_dataframe(df.sparkSession, offsets, "_range int, _shift bigint")
    )
    numbered = ranged.join(partition_offsets, "_range")
    return numbered.select(*df.columns, (col(name) + col("_shift")).alias(name))


def build_dense_index(df: DataFrame, key: str, name: str) -> DataFrame:
    """Assign consecutive zero-based indices to the distinct keys, in ascending order."""
    return with_row_numbers(df.select(key).distinct(), [key], name, start=0)


def with_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Add per-group ``running_C`` (including the current row) and ``total_C`` for each column C.

    The ``group_by`` keys must be non-null. A large group spans several range partitions, each of which computes a
    local running sum and adds the total of the preceding partitions.
    """
    ranged = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    keys = [*group_by, "_range"]
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_sums = ranged.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets = partition_sums.select(
        *keys,
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"running_{name}"
            )
            for name in columns
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in columns),
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(window)
        for name in columns
    }
    return (
        join_lookup(ranged, materialize(offsets), keys)
        .withColumns(running_totals)
        .drop("_range")
    )


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark's window group limit optimisation prunes each group to ``k`` rows per task before the shuffle, but only up to
    a configured threshold. For larger ``k``, rows are ranked in range partitions instead.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )
        return ranked.filter(col(rank_col) <= k)
    numbered = with_running_totals(
        df.withColumn("rows", lit(1)), group_by, order_by, ["rows"]
    )
    row_number = col("running_rows")
    return numbered.filter(row_number <= k).select(
        *df.columns, row_number.cast("int").alias(rank_col)
    )


def top_rows(df: DataFrame, order_by: Order, n: int, rank_col: str) -> DataFrame:
    """Return the global top ``n`` rows, ranked from 1. The unpartitioned window only processes those rows."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )
