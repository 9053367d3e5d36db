"""Skew-tolerant joins between a large fact table and a lookup table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from foresift.sources.storage import (
    is_scan_only,
    materialize,
    get_shuffle_partitions,
    get_partitions_for_rows,
)

BROADCAST_LIMIT_SETTING = "spark.foresift.broadcast.maxBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_BUCKETS_PER_PARTITION = 16


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to estimate its size in bytes and return whether it is within the broadcast limit."""
    row_bytes = " + ".join(
        _byte_size_expr(f"`{field.name}`", field.dataType) for field in df.schema
    )
    (total_bytes,) = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()[0]
    return total_bytes <= get_broadcast_limit(df.sparkSession)


def _byte_size_expr(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _byte_size_expr(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size = _byte_size_expr("element", data_type.elementType)
        if "element" not in element_size:
            return f"16L + coalesce(array_size({value}), 0) * ({element_size})"
        return f"16L + coalesce(aggregate({value}, 0L, (total, element) -> total + {element_size}), 0)"
    return "8L"


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, broadcasting ``lookup`` if it fits and salting hot keys otherwise.

    The size check scans ``lookup`` an extra time, so pass a stored or materialised DataFrame.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, how, source)


def join_lookup_partitioned(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    by: str,
    partitions: int,
) -> DataFrame:
    """Run :func:`join_lookup` with the result hash-partitioned into ``partitions`` on the ``facts`` column ``by``.

    A broadcast join preserves partitioning, so in that case repartitioning first avoids shuffling the lookup columns.
    """
    if fits_broadcast(lookup):
        return join_lookup(facts.repartition(partitions, by), lookup, on, how)
    return join_lookup(facts, lookup, on, how).repartition(partitions, by)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts keys larger than an average partition and replicates their lookup rows per salt.

    Hot keys are detected by counting rows per hash bucket, which shuffles very little data. Other keys in a hot
    bucket are salted too, which grows the lookup by at most an eighth. The salt is a hash of the whole row, so the
    rows of ``facts`` should be distinct.

    Counting never triggers recomputation. It scans ``source``, a stored table that the keys of ``facts`` come from,
    or falls back to ``facts``, materialising it first if needed.

    Each task sorts all its rows, so a table too large for the session's shuffle partition count gets more partitions.
    """
    if source is None or not is_scan_only(source):
        source = facts = facts if is_scan_only(facts) else materialize(facts)
    keys, shuffle_partitions = list(keys), get_shuffle_partitions(facts.sparkSession)
    cast_keys = [col(key).cast(facts.schema[key].dataType) for key in keys]
    bucket, bucket_sizes = _count_rows_per_bucket(source, cast_keys, shuffle_partitions)
    partitions = get_partitions_for_rows(facts.sparkSession, sum(bucket_sizes.values()))
    if partitions > shuffle_partitions:
        bucket, bucket_sizes = _count_rows_per_bucket(source, cast_keys, partitions)

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if partitions > shuffle_partitions:
            left = left.repartition(partitions, *on)
            right = right.repartition(partitions, *on)
        return left.join(right, on, how)

    rows_per_partition = sum(bucket_sizes.values()) / partitions
    hot_buckets = [
        f"{bucket_id}L, {math.ceil(size / rows_per_partition)}"
        for bucket_id, size in bucket_sizes.items()
        if size > rows_per_partition
    ]
    if not hot_buckets:
        return shuffle_join(facts, lookup, keys)
    num_salts = coalesce(
        try_element_at(expr(f"map({', '.join(hot_buckets)})"), bucket), lit(1)
    )
    salted_facts = facts.withColumn("_salt", pmod(F.hash(*facts.columns), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return shuffle_join(salted_facts, replicated_lookup, [*keys, "_salt"]).drop("_salt")


def _count_rows_per_bucket(
    source: DataFrame, keys: Sequence[Column], partitions: int
) -> tuple[Column, dict[int, int]]:
    """Return the hash bucket expression and the row count of each bucket."""
    bucket = pmod(xxhash64(*keys), lit(_BUCKETS_PER_PARTITION * partitions))
    return bucket, dict(source.groupBy(bucket).count().collect())
