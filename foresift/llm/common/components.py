"""Connected components: in memory within a task for small graphs, and distributed for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, posexplode

from foresift.llm.common.staging import Staging


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into the union-find array ``roots``, which maps each node to its component's minimum."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(
    input_edges: DataFrame, staging: Staging, task_edges: int = 2**19
) -> DataFrame:
    """Map each non-root node to its component's minimum, given materialised ``(node, root)`` edges.

    Each task first contracts its edges locally, ``task_edges`` at a time. The remaining edges are merged with the
    large-star and small-star steps of Kiveris et al. (2014), which take a logarithmic number of rounds in practice and
    never collect a node's neighbours. Adaptive query execution handles join skew from high-degree nodes.
    """
    coalesced = input_edges.select("node", "root").coalesce(
        input_edges.count() // task_edges + 1
    )
    edges = staging.store(
        coalesced.mapInArrow(
            partial(_contract_edges, task_edges), "node bigint, root bigint"
        )
    )
    while not _is_star_forest(edges):
        parents = _min_neighbours(edges).withColumnRenamed("node", "root")
        large_star = edges.join(parents, "root", "left").select(
            "node", coalesce("lowest", "root").alias("root")
        )
        large_star = staging.store(large_star)
        staging.discard(edges)
        min_neighbours = _min_neighbours(large_star)
        merged_roots = (
            large_star.join(min_neighbours, "node")
            .filter("lowest < root")
            .select("root", "lowest")
        )
        edges = staging.store(
            min_neighbours.union(merged_roots).toDF("node", "root").distinct()
        )
        staging.discard(large_star)
    return edges


def _contract_edges(
    task_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_star_forest(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(edge_batches)
        nodes, endpoints = np.unique(
            [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_edges(roots, *endpoints.reshape(2, -1))
        return pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
            nodes != nodes[roots]
        )

    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= task_edges:
            yield build_star_forest(pending)
            pending = []
    if pending:
        yield build_star_forest(pending)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    return (
        endpoints.groupBy("end")
        .agg(expr("max(points) = 1 AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )
