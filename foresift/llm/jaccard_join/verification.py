"""Verify candidates by exact Jaccard similarity, counting each link once without materializing the pairs."""

from __future__ import annotations

import math
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
)

from foresift.llm.common.arrays import (
    bounded_spans,
    flatten_bytes,
    owners,
    concat_ranges,
    run_start_mask,
)
from foresift.llm.common.components import connected_components, union_edges
from foresift.llm.common.shingles import shingle_sets
from foresift.llm.common.staging import Staging
from foresift.llm.jaccard_join.crowds import delta_encode_members
from foresift.operators.joins import join_lookup, salted_join
from foresift.operators.ordering import with_running_totals
from foresift.sources.storage import get_shuffle_partitions

# Fixed cost per set, in shingles, so that the block size limit bounds the number of sets as well as shingles.
_SET_OVERHEAD = 16
_MIN_BLOCK_SETS = 256
_SHINGLES_AT_ONCE = 2**17
_SETS_AT_ONCE = 1024
_COLUMNS_AT_ONCE = 2048
_LINK_SCHEMA = "node bigint, root bigint, linked_sets bigint, linked_rows bigint"


def count_links(
    groups: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    staging: Staging,
    shingle_words: int,
    threshold: float,
    block_shingles: int,
) -> DataFrame:
    """Compare the full shingle sets of the candidates connected by the ``(root, set_id)`` edges in ``groups``.

    Candidates are grouped into connected components (``home``), and a small component is processed by a single task.
    Large components are delta-encoded and split into blocks of bounded size. Two blocks are compared in a tile, which
    receives only the sets that share a join key with the other block. Each text is shingled once, and each pair
    appears in at most one tile, regardless of how many runs found it.

    Returns one row per set and component, tile or core, with the set's local ``root`` and the number of sets and rows
    it is linked to.
    """

    def compare_texts(component: pa.Table) -> pa.Table:
        return _links(
            component,
            *shingle_sets(component["text"], shingle_words),
            [np.arange(len(component))],
            threshold,
        )

    def compare_deltas(tile: pa.Table) -> pa.Table:
        (delta_bytes, offsets), blocks = flatten_bytes(tile["delta"]), {
            tile[side][0].as_py() for side in ("low", "high")
        }
        sides = [np.flatnonzero(tile["block"].to_numpy() == block) for block in blocks]
        return _links(tile, delta_bytes.view(np.uint64), offsets // 8, sides, threshold)

    members = staging.store(_assign_components(groups, sets, texts, staging))
    is_large = (F.sum(col("shingles") + _SET_OVERHEAD) > block_shingles) | (
        count("*") >= 2 * _MIN_BLOCK_SETS
    )
    large_components = staging.store(
        members.groupBy("home")
        .agg(is_large.alias("is_crowd"))
        .filter("is_crowd")
        .select("home")
    )
    links = (
        join_lookup(members, large_components, "home", "left_anti")
        .groupBy("home")
        .applyInArrow(compare_texts, _LINK_SCHEMA)
    )
    if large_components.isEmpty():
        return staging.store(links)

    encoded_members = delta_encode_members(
        join_lookup(members, large_components, "home", "left_semi"),
        staging,
        shingle_words,
        threshold,
    )
    block_members = staging.store(
        _assign_blocks(staging.store(encoded_members), block_shingles)
    )
    tile_links = (
        _tiles(block_members, staging)
        .groupBy("low", "high")
        .applyInArrow(compare_deltas, _LINK_SCHEMA)
    )
    core_members = block_members.filter("core")
    core_totals = core_members.groupBy("home").agg(
        F.min("set_id").alias("first"), F.sum("copies").alias("total_copies")
    )
    core_links = join_lookup(core_members, staging.store(core_totals), "home")
    core_links = core_links.selectExpr(
        "set_id", "first", "total_sets - 1", "total_copies - copies"
    )
    return staging.store(links.union(tile_links).union(core_links))


def _assign_components(
    groups: DataFrame, sets: DataFrame, texts: DataFrame, staging: Staging
) -> DataFrame:
    """Return the candidates with their texts and ``home``, the smallest set id in their connected component."""
    components = connected_components(
        groups.withColumnRenamed("set_id", "node"), staging
    )
    members = (
        components.selectExpr("explode(array(node, root)) AS set_id", "root AS home")
        .distinct()
        .join(sets, "set_id")
    )
    members = members.select("set_id", "text_hash", "copies", "home", "shingles").hint(
        "shuffle_hash"
    )
    return (
        members.join(
            texts.withColumnRenamed("doc_id", "set_id"), ["set_id", "text_hash"]
        )
        .distinct()
        .drop("text_hash")
    )


def _assign_blocks(crowded: DataFrame, block_shingles: int) -> DataFrame:
    """Split each component's core and non-core sets into enough blocks to bound their size and give every task a tile.

    Sets are ordered by minimum shingle hash, so that neighbours in a chain of similar sets span few blocks.
    """
    weighted = crowded.withColumns(
        {"load": expr(f"length(delta) DIV 8 + {_SET_OVERHEAD}"), "sets": lit(1)}
    )
    with_totals = with_running_totals(
        weighted, ["home", "core"], ["lowest", "set_id"], ["load", "sets"]
    )
    blocks_for_parallelism = math.isqrt(
        2 * get_shuffle_partitions(crowded.sparkSession)
    )
    min_blocks = least(
        floor(col("total_sets") / _MIN_BLOCK_SETS), lit(blocks_for_parallelism)
    )
    num_blocks = greatest(ceil(col("total_load") / block_shingles), min_blocks)
    block_id = xxhash64(
        "home", "core", floor(expr("(running_load - load) / total_load") * num_blocks)
    )
    return with_totals.select(*crowded.columns, "total_sets", block_id.alias("block"))


def _tiles(placed: DataFrame, staging: Staging) -> DataFrame:
    """Replicate each set once per block it must be compared with, keyed by the block pair ``(low, high)``."""
    keys = placed.select(
        "set_id", "home", "core", "block", explode("keys").alias("key")
    )
    keys = staging.store(keys.withColumn("key", xxhash64("home", "key")).drop("home"))
    inverted_index = keys.selectExpr(
        "key", "block AS other", "core AS other_core"
    ).distinct()
    matches = salted_join(keys, inverted_index.hint("merge"), ["key"]).filter(
        "NOT (core AND other_core)"
    )
    assignments = placed.join(
        matches.groupBy("set_id")
        .agg(collect_set("other").alias("others"))
        .hint("merge"),
        "set_id",
    )
    tile_columns = least("block", "other").alias("low"), greatest(
        "block", "other"
    ).alias("high")
    assignments = assignments.withColumn("other", explode("others"))
    replicated = assignments.select(
        "set_id", "copies", "shingles", "delta", "block", *tile_columns
    )
    return replicated.repartition(get_shuffle_partitions(staging.spark), "low", "high")


def _links(
    sets: pa.Table,
    hashes: np.ndarray,
    offsets: np.ndarray,
    sides: list,
    threshold: float,
) -> pa.Table:
    """Count links within one side or between two. ``hashes`` holds full sets or their deltas from one reference set."""
    ids, copies, sizes = (
        sets[name].to_numpy() for name in ("set_id", "copies", "shingles")
    )
    roots, lengths, (linked_sets, linked_rows) = (
        np.arange(len(ids)),
        np.diff(offsets),
        np.zeros((2, len(ids)), np.int64),
    )
    weights = lengths + _SHINGLES_AT_ONCE // _SETS_AT_ONCE
    chunks = [
        [side[slice(*span)] for span in bounded_spans(weights[side], _SHINGLES_AT_ONCE)]
        for side in sides
    ]
    for left, right in (
        product(*chunks)
        if len(sides) == 2
        else combinations_with_replacement(*chunks, 2)
    ):
        indices = left if left is right else np.concatenate([left, right])
        overlaps = _intersection_sizes(
            hashes[concat_ranges(offsets[indices], lengths[indices])],
            lengths[indices],
            len(left),
            len(right),
        )
        diff_sizes = lengths[left, None] + lengths[right] - 2 * overlaps
        total_sizes = sizes[left, None] + sizes[right]
        is_linked = (total_sizes - diff_sizes) / (total_sizes + diff_sizes) >= threshold
        is_linked = np.triu(is_linked, 1) if left is right else is_linked
        for sources, targets, adjacency in (
            (left, right, is_linked),
            (right, left, is_linked.T),
        ):
            linked_sets[sources] += adjacency.sum(axis=1)
            linked_rows[sources] += adjacency @ copies[targets]
        rows, columns = np.nonzero(is_linked)
        union_edges(roots, left[rows], right[columns])
    links = pa.table(
        {
            "node": ids,
            "root": ids[roots],
            "linked_sets": linked_sets,
            "linked_rows": linked_rows,
        }
    )
    return links.filter(linked_sets > 0)


def _intersection_sizes(
    hashes: np.ndarray, sizes: np.ndarray, left: int, right: int
) -> np.ndarray:
    """Return pairwise intersection sizes of the first ``left`` and last ``right`` sets, using 0/1 matrix products."""
    order = np.argsort(hashes)
    is_run_start = run_start_mask(hashes[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = owners(sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    overlaps = np.zeros((left, right))
    num_columns = int(is_run_start[is_shared].sum())
    for start in range(0, num_columns, _COLUMNS_AT_ONCE):
        span = slice(*np.searchsorted(columns, [start, start + _COLUMNS_AT_ONCE]))
        incidence = np.zeros(
            (len(sizes), min(_COLUMNS_AT_ONCE, num_columns - start)), np.float32
        )
        incidence[rows[span], columns[span] - start] = 1
        overlaps += incidence[:left] @ incidence[-right:].T
    return overlaps
