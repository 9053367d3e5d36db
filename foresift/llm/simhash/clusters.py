"""Link all fingerprints within a small Hamming distance and label the connected components.

The top of each vantage-point tree is built from a sample and partitions the fingerprints into shards. Each shard
builds the rest of the tree from its own fingerprints (``residents``). A fingerprint near a boundary is also
replicated to the shards across it as a query point, flagged by the ``guest`` column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from foresift.llm.common.arrays import concat_ranges, run_start_mask
from foresift.llm.common.components import connected_components, union_edges
from foresift.llm.common.documents import select_with_id, keep_documents, text_hash
from foresift.llm.common.staging import Staging
from foresift.llm.simhash.fingerprints import BITS, simhash_fingerprints
from foresift.llm.simhash.vantage_tree import Part, VantageTree
from foresift.operators.joins import salted_join
from foresift.sources.storage import materialize, get_shuffle_partitions

_LEAF_SIZE = 48
_MIN_SHARD_SIZE = 2**13
_SAMPLE_PER_SHARD = 64
_LINK_SCHEMA = "node bigint, root bigint, n_near bigint"

Batches = Iterator[pa.RecordBatch]


def simhash_components(
    documents: DataFrame, *, shingle_words: int = 3, **options
) -> DataFrame:
    """Cluster documents by running ``fingerprint_components`` on the ``simhash_fingerprints`` of their full texts.

    Null, empty and blank texts have fingerprint 0 and are linked like any other. A bit set in exactly half of the
    shingle hashes is 0. Each row is fingerprinted from its own text, and duplicate rows each get a result. Rows
    without an id and other columns are ignored, and an empty table gives an empty result.
    """
    return fingerprint_components(
        simhash_fingerprints(documents, shingle_words=shingle_words), **options
    )


def drop_simhash_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each of the ``simhash_components``, deduplicated but unmodified."""
    canonical_ids = (
        simhash_components(documents, **options)
        .filter("doc_id = component_id")
        .select("doc_id")
        .distinct()
    )
    return keep_documents(
        documents,
        select_with_id(documents, text_hash()).distinct().join(canonical_ids, "doc_id"),
    )


def fingerprint_components(
    fingerprints: DataFrame,
    *,
    max_distance: int = 3,
    trees: int = 2,
    shard_size: int = 2**20,
    max_sample: int = 2**22,
) -> DataFrame:
    """Link ``(doc_id, fingerprint)`` rows within Hamming distance ``max_distance``. The search is exact.

    Identical fingerprints are deduplicated first. Each of the ``trees`` indexes its own block of bits; a single tree
    indexes all of them. A shard indexes up to roughly ``shard_size`` fingerprints and streams queries from other
    shards. Shard boundaries come from a sample of up to roughly ``max_sample`` fingerprints, which affects shard
    balance but never the result.

    Adds ``component_id``, the smallest id in the connected component, and ``n_near``, the number of distinct
    fingerprints directly linked to the row's fingerprint.
    """
    if not (0 <= max_distance <= BITS // 2 and 1 <= trees <= BITS):
        raise ValueError(
            f"max_distance must lie in [0, {BITS // 2}], and trees in [1, {BITS}]"
        )
    parts = [Part(index, trees, max_distance) for index in range(trees)]
    with Staging(fingerprints.sparkSession) as staging:
        rows = staging.store(fingerprints.select("doc_id", "fingerprint")).dropna()
        nodes = staging.store(
            rows.groupBy(col("fingerprint").alias("node")).agg(
                F.min("doc_id").alias("first")
            )
        )
        links = staging.store(
            _links(nodes.select("node"), parts, shard_size, max_sample)
        )
        degrees = nodes.join(
            links.groupBy("node").agg(F.sum("n_near").alias("n_near")), "node"
        )
        components = degrees.join(connected_components(links, staging), "node", "left")
        components = staging.store(
            components.withColumn("root", coalesce("root", "node"))
        )
        labelled = salted_join(
            components,
            components.groupBy("root").agg(F.min("first").alias("lowest")),
            ["root"],
        )
        assignments = nodes.join(labelled.drop("first"), "node", "left").selectExpr(
            "node AS fingerprint",
            "coalesce(lowest, first) AS component_id",
            "coalesce(n_near, 0) AS n_near",
        )
        result = salted_join(rows, assignments.hint("merge"), ["fingerprint"])
        return materialize(
            result.select("doc_id", "fingerprint", "component_id", "n_near")
        )


def _links(
    nodes: DataFrame, parts: Sequence[Part], shard_size: int, max_sample: int
) -> DataFrame:
    """Return a component representative and a neighbour count for each linked fingerprint in each shard."""
    n_nodes = nodes.count()
    n_partitions = get_shuffle_partitions(nodes.sparkSession)
    shard_size = min(shard_size, max(n_nodes // n_partitions, _MIN_SHARD_SIZE))
    sample_interval = max(shard_size // _SAMPLE_PER_SHARD, n_nodes // max_sample + 1)
    sample = (
        nodes.filter(pmod(xxhash64("node"), lit(sample_interval)) == 0)
        .toArrow()["node"]
        .to_numpy()
    )
    tops = [
        VantageTree.grow(
            np.sort(sample).view(np.uint64), part, max(shard_size // sample_interval, 1)
        )
        for part in parts
    ]
    routed = nodes.mapInArrow(
        partial(_route_to_shards, tops), "shard int, guest boolean, node bigint"
    )
    partitioned = routed.repartitionById(n_partitions, "shard").sortWithinPartitions(
        "shard", "guest"
    )
    return partitioned.mapInArrow(partial(_search_shards, parts), _LINK_SCHEMA)


def _route_to_shards(tops: Sequence[VantageTree], batches: Batches) -> Batches:
    for batch in batches:
        nodes = batch["node"].to_numpy()
        for tree_index, tree in enumerate(tops):
            for rows, leaves, is_local in tree.visits(
                nodes.view(np.uint64), resident=True
            ):
                shard_ids = (leaves * len(tops) + tree_index).astype(np.int32)
                yield pa.record_batch(
                    {"shard": shard_ids, "guest": ~is_local, "node": nodes[rows]}
                )


def _search_shards(parts: Sequence[Part], batches: Batches) -> Batches:
    def iter_runs() -> Iterator[tuple[int, bool, np.ndarray]]:
        for batch in batches:
            shard_ids, replica_flags, nodes = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(shard_ids, replica_flags)), len(batch)]
            ):
                yield shard_ids[start], replica_flags[start], nodes[start:end].view(
                    np.uint64
                )

    for shard_id, shard_runs in groupby(iter_runs(), itemgetter(0)):
        for is_replica, runs in groupby(shard_runs, itemgetter(1)):
            if not is_replica:
                shard = Shard(
                    np.concatenate([points for *_, points in runs]),
                    parts[shard_id % len(parts)],
                )
            else:
                yield from (shard.receive(points) for *_, points in runs)
        yield shard.links()


class Shard:
    """Exact neighbour search within one shard. Stores only components and neighbour counts, not the pairs."""

    def __init__(self, points: np.ndarray, part: Part):
        self.residents = points
        self.tree = VantageTree.grow(points, part, _LEAF_SIZE)
        leaf_ids = self.tree.home_leaves(points)
        leaf_order = np.argsort(leaf_ids, kind="stable")
        self.members = np.full((self.tree.leaves, _LEAF_SIZE), -1)
        self.members[leaf_ids[leaf_order], concat_ranges(0, np.bincount(leaf_ids))] = (
            leaf_order
        )
        self.leaf_points = points[self.members]
        self.roots = np.arange(len(points))
        self.counts = np.zeros(len(points), np.int64)
        for left, right in self.pairs(points, resident=True):
            np.add.at(self.counts, np.concatenate([left, right]), 1)
            union_edges(self.roots, left, right)

    def pairs(
        self, points: np.ndarray, resident: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of matching query and local points, for the pairs this tree is responsible for."""
        part = self.tree.part
        for rows, leaves, is_local in self.tree.visits(points, resident):
            diff_bits = self.leaf_points.take(leaves, axis=0)
            diff_bits ^= points[rows, None]
            visit, slot = np.divmod(
                np.flatnonzero(np.bitwise_count(diff_bits) <= part.max_distance),
                _LEAF_SIZE,
            )
            left = rows[visit]
            right = self.members[leaves[visit], slot]
            emit_mask = (right > np.where(is_local[visit], left, -1)) & part.reports(
                diff_bits[visit, slot]
            )
            yield left[emit_mask], right[emit_mask]

    def receive(self, queries: np.ndarray) -> pa.RecordBatch:
        """Return links for queries from other shards. A query connects all its local matches, so one link suffices."""
        representatives = np.zeros(len(queries), np.int64)
        counts = np.zeros(len(queries), np.int64)
        for left, right in self.pairs(queries, resident=False):
            is_first = counts[left] == 0
            representatives[left[is_first]] = right[is_first]
            np.add.at(counts, left, 1)
            np.add.at(self.counts, right, 1)
            union_edges(self.roots, representatives[left], right)
        return _build_link_batch(queries, self.residents[representatives], counts)

    def links(self) -> pa.RecordBatch:
        """Return links for the shard's local points. Call only after ``receive`` has processed all queries."""
        return _build_link_batch(
            self.residents, self.residents[self.roots], self.counts
        )


def _build_link_batch(
    points: np.ndarray, roots: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    links = pa.record_batch(
        {"node": points.view(np.int64), "root": roots.view(np.int64), "n_near": counts}
    )
    return links.filter(counts > 0)
