"""Merkle trees that store only every few levels and recompute the intermediate levels on demand.

A level is a table of nodes: a ``node`` id unique within the level, its ``tree``, its ``position`` in that tree, the
tree's ``width`` at this level, and its ``digest``. A stored level also records each node's ``parent`` in the next
stored level. Nodes that share a parent form an aligned subtree of bounded size; nothing larger is ever collected.

A proof is an array of steps from a node to the root, each with the sibling digests ``before`` and ``after`` the
path. All digests are SHA-256, and are represented and concatenated as lowercase hex strings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from foresift.operators.joins import join_lookup, salted_join
from foresift.sources.storage import materialize


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its proof."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha256(concat(step["before"], acc, step["after"])),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof into one digest, bottom-up and left to right."""
    return sha256(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        )
    )


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: ``fan_out`` children per parent (the last may have fewer), with every ``stride``-th level stored."""

    fan_out: int
    stride: int

    def __post_init__(self):
        if self.fan_out < 2 or self.stride < 1:
            raise ValueError("fan_out must be at least 2, and stride at least 1")

    @property
    def span(self) -> int:
        """The maximum number of stored nodes in an aligned subtree."""
        return self.fan_out**self.stride

    def grow(
        self,
        leaves: DataFrame,
        max_width: int,
        write_level: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Build each ``tree`` bottom-up, pass the stored levels to ``write_level``, and return each root ``digest``.

        Each tree must have at most ``max_width`` leaves, with consecutive ``node`` ids. An interior node takes the id
        of its first leaf, and a root takes the id of its tree.
        """
        nodes, leaves_per_node = leaves, 1
        while leaves_per_node * self.span < max_width:
            level = write_level(
                nodes.withColumn(
                    "parent",
                    col("node") - col("position") % self.span * leaves_per_node,
                )
            )
            nodes = self._parents(level)
            leaves_per_node = leaves_per_node * self.span
        return self._parents(
            write_level(nodes.withColumn("parent", col("tree")))
        ).select("tree", "digest")

    def with_proofs(self, targets: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
        """Add ``proof`` to materialized rows that identify a node of ``levels[0]`` by ``parent`` and ``position``.

        Also adds ``lineage``, the digests of the node and its stored ancestors. Both are null if ``parent`` is null.
        Only subtrees on the paths to the root are recomputed, once each, and the part of a proof above a subtree
        is shuffled once per subtree rather than once per node.
        """
        parent_ids = materialize(targets.select("parent").distinct())
        subtrees = self._regenerated(
            join_lookup(levels[0], parent_ids, "parent", "left_semi")
        ).drop("tree", "position")
        if upper_levels := levels[1:]:
            parents = join_lookup(
                upper_levels[0], parent_ids.toDF("node"), "node", "left_semi"
            ).select("node", "parent", "position")
            parent_proofs = self.with_proofs(
                materialize(parents), upper_levels
            ).selectExpr("node AS parent", "proof", "lineage")
            subtrees = subtrees.join(parent_proofs.hint("merge"), "parent")
        else:
            subtrees = subtrees.withColumns({"proof": array(), "lineage": array()})
        # Spark underestimates the size of array columns, so force a sort-merge join to prevent a broadcast.
        return salted_join(targets, subtrees.hint("merge"), ["parent"], "left").select(
            *targets.columns,
            concat(self._steps(), "proof").alias("proof"),
            array_prepend("lineage", get("level_0", self._place(0))).alias("lineage"),
        )

    def _regenerated(self, level: DataFrame) -> DataFrame:
        """Rebuild each aligned subtree as one row of arrays, ``level_0`` (as stored) to ``level_STRIDE`` (its root)."""
        subtrees = level.groupBy("parent").agg(
            *(F.min(name).alias(name) for name in ("tree", "position", "width")),
            sort_array(collect_list(struct("position", "digest")))["digest"].alias(
                "level_0"
            ),
        )
        for height in range(self.stride):
            children = col(f"level_{height}")
            parents = when(
                self._rises_from(height), self._hashed_runs(children)
            ).otherwise(children)
            subtrees = subtrees.withColumn(f"level_{height + 1}", parents)
        return subtrees

    def _hashed_runs(self, digests: Column) -> Column:
        starts = sequence(lit(1), size(digests), lit(self.fan_out))
        return transform(
            starts,
            lambda start: sha256(array_join(F.slice(digests, start, self.fan_out), "")),
        )

    def _parents(self, level: DataFrame) -> DataFrame:
        return self._regenerated(level).selectExpr(
            "parent AS node",
            "tree",
            f"position DIV {self.span} AS position",
            f"(width + {self.span - 1}) DIV {self.span} AS width",
            f"level_{self.stride}[0] AS digest",
        )

    def _rises_from(self, height: int) -> Column:
        """Check if the tree has multiple nodes at ``height`` above the stored level. A root propagates up unchanged."""
        return col("width") > self.fan_out**height

    def _place(self, height: int) -> Column:
        """Return the index, in the digest array at ``height``, of the node on the path up from ``position``."""
        return expr(f"int(position % {self.span} DIV {self.fan_out**height})")

    def _steps(self) -> Column:
        def build_step(height: int) -> Column:
            digests = col(f"level_{height}")
            index = self._place(height)
            n_left_siblings = index % self.fan_out
            before = F.slice(digests, index - n_left_siblings + 1, n_left_siblings)
            after = F.slice(digests, index + 2, self.fan_out - 1 - n_left_siblings)
            return struct(
                array_join(before, "").alias("before"),
                array_join(after, "").alias("after"),
            )

        heights = range(self.stride)
        return F.slice(
            array(*map(build_step, heights)),
            1,
            sum(self._rises_from(h).cast("int") for h in heights),
        )
