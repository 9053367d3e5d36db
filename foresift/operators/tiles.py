"""Block matrix products implemented as a Spark shuffle.

Two tables are hash-partitioned into blocks of bounded size, and each pair of blocks (a tile) is computed as one
dense product in one task. Rows are shuffled once per block of the other table rather than once per row pair.
Only unique ids are hashed, so tile sizes are balanced regardless of data skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foresift.operators.joins import join_lookup
from foresift.operators.ordering import with_row_numbers
from foresift.sources.storage import materialize, get_shuffle_partitions

TILE_COLUMN = "tile"

Kernel = Callable[[pa.Table, pa.Table], Iterator[dict]]

# Tiles are processed in strips of about this many cells, so that each strip fits in the CPU cache.
_STRIP_CELLS = 2**18
_MAX_COPIES_IN_PLACE = 16


def iter_strips(
    num_rows: int, num_columns: int, min_height: int = 1
) -> Iterator[slice]:
    height = max(_STRIP_CELLS // max(num_columns, 1), min_height)
    return (
        slice(start, min(start + height, num_rows))
        for start in range(0, num_rows, height)
    )


class SearchCost:
    """Accumulators for search cost, populated once the result is computed. Re-executed tasks are counted again.

    ``shuffled`` is the number of pairs co-located in a task. ``compared`` is the number of those pairs for which an
    exact or approximate distance or similarity was computed.
    """

    def __init__(self, spark: SparkSession):
        self.shuffled, self.compared = (
            spark.sparkContext.accumulator(0) for _ in range(2)
        )

    def add(self, shuffled: int, compared: int) -> None:
        self.shuffled.add(int(shuffled))
        self.compared.add(int(compared))


@dataclass(frozen=True)
class Tiling:
    """A grid of ``left_blocks`` by ``right_blocks`` tiles, numbered in row-major order."""

    left_blocks: int
    right_blocks: int

    @classmethod
    def covering(
        cls, spark: SparkSession, left_count: int, right_count: int, block_rows: int
    ) -> Tiling:
        """Create a grid with up to about ``block_rows`` rows per block, shrinking left blocks to balance core load."""
        cores = spark.sparkContext.defaultParallelism
        right_blocks = max(math.ceil(right_count / block_rows), 1)
        waves = max(
            math.ceil(math.ceil(left_count / block_rows) * right_blocks / cores), 1
        )
        return cls(max(waves * cores // right_blocks, 1), right_blocks)

    def tile_of(self, left_key: str, right_key: str) -> Column:
        return _hash_to_block(
            left_key, self.left_blocks
        ) * self.right_blocks + _hash_to_block(right_key, self.right_blocks)

    def left(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each row to every tile in its block's grid row."""
        first_tile = _hash_to_block(key, self.left_blocks) * self.right_blocks
        return _replicate_to_tiles(
            df,
            key,
            sequence(first_tile, first_tile + (self.right_blocks - 1)),
            self.right_blocks,
        )

    def right(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate each row to every tile in its block's grid column."""
        last_tile = lit(self.left_blocks * self.right_blocks - 1)
        step = lit(self.right_blocks)
        return _replicate_to_tiles(
            df,
            key,
            sequence(_hash_to_block(key, self.right_blocks), last_tile, step),
            self.left_blocks,
        )

    def apply(
        self,
        left: DataFrame,
        right: DataFrame,
        kernel: Kernel,
        schema: str,
        min_partitions: int = 1,
    ) -> DataFrame:
        """Run ``kernel`` on each tile with rows on both sides. It must yield dicts of columns matching ``schema``."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
            chunks = (
                kernel(left_rows, right_rows)
                if left_rows.num_rows and right_rows.num_rows
                else []
            )
            return pa.Table.from_batches(
                [pa.record_batch(chunk, schema=arrow_schema) for chunk in chunks],
                arrow_schema,
            )

        # Fresh aliases keep Spark from pruning the right side's columns when both sides come from one table.
        right = right.select(*(col(name).alias(name) for name in right.columns))
        left_tiles, right_tiles = (
            self._dealt(side, min_partitions) for side in (left, right)
        )
        return left_tiles.cogroup(right_tiles).applyInArrow(process_tile, schema)

    def stream(
        self, left: DataFrame, right: DataFrame, kernel: Kernel, schema: str
    ) -> DataFrame:
        """Run ``kernel`` as in :meth:`apply`, but emit each output batch as soon as it is produced.

        Use this when the output is too large to buffer in a task. Both sides must have the same columns.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(batches)
            left_rows = rows.filter(rows["_left"])
            right_rows = rows.filter(pc.invert(rows["_left"]))
            if left_rows.num_rows and right_rows.num_rows:
                yield from (
                    pa.record_batch(chunk, schema=arrow_schema)
                    for chunk in kernel(left_rows, right_rows)
                )

        combined = left.withColumn("_left", lit(True)).unionByName(
            right.withColumn("_left", lit(False))
        )
        return self._dealt(combined).applyInArrow(process_tile, schema)

    def _dealt(self, df: DataFrame, min_partitions: int = 1) -> GroupedData:
        # Tiles are small but compute-heavy, so assign them to partitions round-robin instead of coalescing by size.
        num_partitions = min(
            self.left_blocks * self.right_blocks,
            max(get_shuffle_partitions(df.sparkSession), min_partitions),
        )
        return df.repartitionById(num_partitions, TILE_COLUMN).groupBy(TILE_COLUMN)


class TriangularTiling(Tiling):
    """A tiling for self-joins that uses only the tiles on and above the diagonal, numbered in column-major order."""

    @classmethod
    def of(
        cls, spark: SparkSession, num_rows: int, block_rows: int
    ) -> TriangularTiling:
        num_blocks = max(
            math.ceil(num_rows / block_rows),
            math.isqrt(4 * spark.sparkContext.defaultParallelism),
        )
        return cls(num_blocks, num_blocks)

    def left(self, df: DataFrame, key: str) -> DataFrame:
        row = _hash_to_block(key, self.left_blocks)
        tile_ids = transform(
            sequence(row, lit(self.right_blocks - 1)),
            lambda column: _column_tile_offset(column) + row,
        )
        return _replicate_to_tiles(df, key, tile_ids, self.right_blocks)

    def right(self, df: DataFrame, key: str) -> DataFrame:
        column = _hash_to_block(key, self.right_blocks)
        return _replicate_to_tiles(
            df,
            key,
            sequence(_column_tile_offset(column), _column_tile_offset(column) + column),
            self.left_blocks,
        )


def apply_to_routed_blocks(
    routes: DataFrame,
    queries: DataFrame,
    candidates: DataFrame,
    queries_per_tile: int,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Run ``kernel`` on each ``block`` of ``candidates`` and the ``queries`` routed to that block.

    ``routes`` has rows ``(id, block)``. A block with more than ``queries_per_tile`` queries is replicated across tiles.
    """
    spark = routes.sparkSession
    routes = materialize(routes)
    shard_counts = materialize(
        routes.groupBy("block").agg(ceil(count("*") / queries_per_tile).alias("shares"))
    )
    shards = shard_counts.selectExpr(
        "block", "explode(sequence(0L, shares - 1)) AS share"
    )
    tiles = with_row_numbers(
        shards, ["block", "share"], TILE_COLUMN, start=0
    ).withColumn(TILE_COLUMN, col(TILE_COLUMN).cast("int"))
    salted_routes = join_lookup(routes, shard_counts, "block").withColumn(
        "share", pmod(xxhash64("id"), "shares")
    )
    tiled_queries = (
        join_lookup(salted_routes, tiles, ["block", "share"])
        .select("id", TILE_COLUMN)
        .join(queries.hint("merge"), "id")
    )
    tiled_candidates = join_lookup(candidates, tiles.drop("share"), "block")
    return Tiling(get_shuffle_partitions(spark), 1).apply(
        tiled_queries, tiled_candidates, kernel, schema
    )


def _column_tile_offset(column: Column) -> Column:
    return shiftright(column * (column + 1), 1)


def _replicate_to_tiles(
    df: DataFrame, key: str, tile_ids: Column, replication_factor: int
) -> DataFrame:
    # A small table may have a single partition. Repartition before a large explode so one task does not write it all.
    if replication_factor > _MAX_COPIES_IN_PLACE:
        df = df.repartition(get_shuffle_partitions(df.sparkSession), key)
    return df.withColumn(TILE_COLUMN, explode(tile_ids))


def _hash_to_block(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(col(key).cast("bigint")), lit(num_blocks)).cast("int")
