"""Store texts that are too long for a single value as ordered parts with byte offsets.

A text consists of pieces joined by spaces. Part n holds the pieces that start in the n-th range of ``part_bytes``
bytes, so part boundaries depend only on the text, and a part exceeds that size by at most one piece. Consecutive
parts are separated by a space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
)

from foresift.operators.joins import join_lookup
from foresift.operators.ordering import with_running_totals
from foresift.sources.storage import materialize

PART_BYTES = 2**20


def _concat_in_order(order_col: str, text_col: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_col, text_col)))[text_col], " "
    )


def build_text_parts(
    pieces: DataFrame,
    key: str,
    order_col: str,
    text_col: str,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return one row per ``key`` and ``part_no`` with the part's ``byte_offset``, ``text`` and number of ``pieces``.

    ``pieces`` must be materialised. Null pieces are skipped, and a key with only nulls gets one empty part. Only
    multi-part texts are sorted, using range partitioning, so no task ever holds one in full.
    """
    with_sizes = pieces.select(
        key,
        order_col,
        text_col,
        coalesce(octet_length(text_col) + 1, lit(0)).alias("bytes"),
    )
    with_offsets = with_sizes.withColumn("offset", lit(0).cast("bigint"))
    oversized_keys = materialize(
        with_sizes.groupBy(key)
        .agg(F.sum("bytes").alias("total"))
        .filter(col("total") > part_bytes)
    )
    if not oversized_keys.isEmpty():
        running_totals = with_running_totals(
            join_lookup(with_sizes, oversized_keys, key, "left_semi"),
            [key],
            [order_col],
            ["bytes"],
        )
        multipart_pieces = running_totals.filter("bytes > 0").selectExpr(
            *with_sizes.columns, "running_bytes - bytes AS offset"
        )
        with_offsets = join_lookup(
            with_offsets, oversized_keys, key, "left_anti"
        ).unionByName(multipart_pieces)
    return with_offsets.groupBy(
        key, expr(f"offset DIV {part_bytes}").alias("part_no")
    ).agg(
        F.min("offset").alias("byte_offset"),
        _concat_in_order(order_col, text_col).alias("text"),
        count(text_col).alias("pieces"),
    )


def compute_text_sizes(parts: DataFrame, key: str) -> DataFrame:
    """Return the total ``bytes`` and ``pieces`` of each text without concatenating its parts."""
    end = col("byte_offset") + octet_length("text")
    return parts.groupBy(key).agg(
        F.max(end).alias("bytes"), F.sum("pieces").alias("pieces")
    )


def concat_text_parts(parts: DataFrame, key: str) -> DataFrame:
    """Concatenate each key's parts into one ``text`` value and sum their ``pieces``. Spark limits a value to 2 GB."""
    return parts.groupBy(key).agg(
        _concat_in_order("part_no", "text").alias("text"),
        F.sum("pieces").alias("pieces"),
    )


def read_byte_range(parts: DataFrame, key: str, start: int, end: int) -> DataFrame:
    """Return bytes ``[start, end)`` of each text as ``content``, using only the parts that overlap or adjoin the range.

    Texts shorter than ``start`` bytes are omitted.
    """
    offset = col("byte_offset")
    overlapping_parts = parts.filter(
        (offset <= end) & (offset + octet_length("text") >= start)
    ).groupBy(key)
    relative_start = (start - F.min(offset)).cast("int")
    content = substring(
        _concat_in_order("part_no", "text").cast("binary"),
        relative_start + 1,
        end - start,
    )
    return overlapping_parts.agg(content.alias("content"))
