"""Build a block-partitioned vector index and run batch top-k queries against it."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
    xxhash64,
)

from foresift.llm.common.arrays import list_column, owners, concat_ranges
from foresift.llm.common.staging import write_table
from foresift.llm.vector_search.impact_block import (
    BLOCK_FIELDS,
    ImpactBlock,
    index_block,
)
from foresift.operators.ordering import top_k_per_group
from foresift.operators.tiles import TILE_COLUMN, Tiling
from foresift.sources.storage import materialize, new_checkpoint_path

# Scores are clamped to this magnitude, so those that overflow int64 still rank correctly against those that fit.
_OVERFLOW = 10**19
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score decimal(20)"
_EXPANSION_FACTOR = 8


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component x of the ``embedding`` column to ``floor(scale * x)``, returning ``(vec_id, vector)``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. A component that overflows
    int64 raises an error. Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored.
    """
    df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    # Null, NaN and infinity all fail this comparison.
    is_valid = (
        forall("embedding", lambda x: F.abs(x) < math.inf) & col("vec_id").isNotNull()
    )

    def quantize(x: Column) -> Column:
        overflow_error = raise_error(
            format_string(
                "a component of vector %d does not fit into 64 bits", "vec_id"
            )
        )
        return when(
            (x * scale >= -(2.0**63)) & (x * scale < 2.0**63), floor(x * scale)
        ).otherwise(overflow_error)

    return (
        df.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.min(transform("embedding", quantize)).alias("vector"))
    )


def build_impact_index(
    vectors: DataFrame,
    output_path: str | None = None,
    *,
    block_vectors: int = 8192,
    impact_levels: int = 24,
) -> DataFrame:
    """Index ``integer_vectors`` output, writing a row of posting segments per block of about ``block_vectors`` rows."""

    def build_block(rows: pa.Table) -> pa.Table:
        arrays = index_block(
            rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"]), impact_levels
        )
        columns = {
            name: list_column(array, np.array([0, len(array)]))
            for name, array in arrays.items()
        }
        return pa.table({"block": rows["block"][:1], **columns})

    blocks = vectors.withColumn(
        "block", _block_id(math.ceil(vectors.count() / block_vectors))
    ).groupBy("block")
    path = output_path or new_checkpoint_path(vectors.sparkSession, "impact-index")
    return write_table(
        blocks.applyInArrow(build_block, f"block bigint, {BLOCK_FIELDS}"), path
    )


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_queries: int = 1024,
) -> DataFrame:
    """Find the ``k`` indexed vectors with the highest inner product for each ``(vec_id, vector)`` query.

    Each pair of query block and index block is searched in one task, which emits ``k`` rows per query. Index blocks
    are processed in rounds of increasing size, and each query's current ``k``-th score becomes its pruning threshold
    for the next round.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The result is exact: ties, such as between
    duplicate vectors, are broken by lower id, and a query has fewer than ``k`` rows only if there are fewer
    candidates. Shorter vectors are zero-padded. The result is empty if there are no queries or candidates. An error
    is raised if a score in the result overflows int64.
    """
    if k < 1:
        raise ValueError("k must be positive")
    num_blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    cores = index.sparkSession.sparkContext.defaultParallelism
    num_query_blocks = math.ceil(queries.count() / block_queries)
    kernel = partial(_search_block, k, skip_own_id)
    round_queries = queries.select("vec_id", "vector", lit(-math.inf).alias("floor"))
    top_k = None
    start = 0
    end = cores
    while True:
        width = min(end, num_blocks) - start
        tiling = Tiling(max(num_query_blocks, math.ceil(cores / width)), width)
        tiles = sequence(
            col("block").cast("int") - start,
            lit(tiling.left_blocks * width - 1),
            lit(width),
        )
        round_blocks = index.filter(col("block").between(start, end - 1)).withColumn(
            TILE_COLUMN, explode(tiles)
        )
        hits = tiling.apply(
            tiling.left(round_queries, "vec_id"), round_blocks, kernel, _RESULT_SCHEMA
        )
        hits = hits if top_k is None else hits.unionByName(top_k.drop("rank"))
        top_k = top_k_per_group(
            hits, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        if end >= num_blocks:
            overflow_error = raise_error(
                format_string(
                    "a score of query %d does not fit into 64 bits", "query_id"
                )
            )
            score = coalesce(col("score").try_cast("bigint"), overflow_error)
            return top_k.select("query_id", "rank", "vec_id", score.alias("score"))
        top_k = materialize(top_k)
        start = end
        end = _EXPANSION_FACTOR * end
        thresholds = top_k.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "double(score) AS floor"
        )
        round_queries = (
            queries.select("vec_id", "vector")
            .join(thresholds, "vec_id", "left")
            .fillna({"floor": -math.inf})
        )


def _search_block(
    k: int, skip_own_id: bool, asked: pa.Table, stored: pa.Table
) -> Iterator[dict]:
    block = ImpactBlock(stored)
    hits = {"query_id": [], "vec_id": [], "score": []}
    width = block.vectors.shape[1]
    queries = zip(
        asked["vec_id"].to_pylist(),
        _to_padded_matrix(asked["vector"], width),
        asked["floor"].to_pylist(),
        strict=True,
    )
    for query_id, query, threshold in queries:
        ids, scores = block.top(
            query[:width], k, query_id if skip_own_id else None, threshold
        )
        hits["query_id"] += [query_id] * len(ids)
        hits["vec_id"] += ids
        hits["score"] += [min(max(score, -_OVERFLOW), _OVERFLOW) for score in scores]
    yield hits


def _block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(max(num_blocks, 1)))


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), min_width)), np.int64)
    matrix[owners(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
