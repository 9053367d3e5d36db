"""Scoring and feature importance for tree ensembles stored as node tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from foresift.functions.numeric import LOGIT_LIMIT, array_of
from foresift.operators.arrays import flat_values

LEAF = -1


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Binary trees in parallel arrays with one entry per node. A row goes left if its feature is ``<= split_at``.

    The predicted probability is the mean of the leaf values or, if ``boosted``, the sigmoid of their sum plus
    ``intercept``.
    """

    features: tuple[str, ...]
    roots: np.ndarray
    feature: np.ndarray
    split_at: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    boosted: bool = False
    intercept: float = 0.0

    @classmethod
    def from_nodes(
        cls,
        nodes: pa.Table,
        features: Sequence[str],
        boosted: bool,
        intercept: float = 0.0,
    ) -> TreeEnsemble:
        """Build an ensemble from a node table in which roots have ``node_no`` 0 and leaves have a null feature."""
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        tree_ids, node_ids = (
            nodes[name].to_numpy().astype(np.int64) for name in ("tree_no", "node_no")
        )

        def get_child_indices(name: str) -> np.ndarray:
            # A leaf points to itself, so further traversal steps are no-ops.
            child_ids = pc.coalesce(nodes[name], nodes["node_no"]).to_numpy()
            return np.searchsorted(
                (tree_ids << 32) + node_ids, (tree_ids << 32) + child_ids
            )

        return cls(
            features=tuple(features),
            roots=np.flatnonzero(node_ids == 0),
            feature=pc.index_in(nodes["feature"], pa.array(features))
            .fill_null(LEAF)
            .to_numpy(),
            split_at=nodes["split_at"].fill_null(0.0).to_numpy(),
            left=get_child_indices("left_no"),
            right=get_child_indices("right_no"),
            cover=nodes["cover"].to_numpy(),
            value=nodes["node_value"].to_numpy(),
            boosted=boosted,
            intercept=intercept if boosted else 0.0,
        )

    def to_nodes(self) -> pa.Table:
        node_indices = np.arange(len(self.value))
        tree_ids = np.searchsorted(self.roots, node_indices, side="right") - 1
        is_leaf = self.feature == LEAF
        return pa.table(
            {
                "tree_no": pa.array(tree_ids, pa.int32()),
                "node_no": pa.array(node_indices - self.roots[tree_ids], pa.int32()),
                "feature": pa.array(self.features).take(
                    pa.array(self.feature, mask=is_leaf)
                ),
                "split_at": pa.array(self.split_at, mask=is_leaf),
                "left_no": pa.array(
                    self.left - self.roots[tree_ids], pa.int32(), mask=is_leaf
                ),
                "right_no": pa.array(
                    self.right - self.roots[tree_ids], pa.int32(), mask=is_leaf
                ),
                "cover": self.cover,
                "node_value": self.value,
            }
        )

    @property
    def tree_weight(self) -> float:
        return 1.0 if self.boosted else 1.0 / len(self.roots)

    @property
    def depth(self) -> int:
        level, depth = self.roots, 0
        while len(level := level[self.feature[level] != LEAF]):
            level = np.concatenate([self.left[level], self.right[level]])
            depth = depth + 1
        return depth

    def probability(self) -> Column:
        """Return the predicted probability as a column. The feature columns must have no missing values.

        Trees are traversed one level at a time over Arrow batches. Equivalent nested CASE expressions would be
        too large for the JIT compiler, and slower both to plan and to run.
        """
        depth = self.depth
        children = np.column_stack([self.left, self.right]).ravel()

        @arrow_udf("double")
        def tree_probability(inputs: pa.Array) -> pa.Array:
            feature_values = flat_values(inputs)
            leaf_sum = np.zeros(len(inputs))
            row_offsets = np.arange(len(inputs)) * len(self.features)
            for root in self.roots:
                node = np.full(len(inputs), root)
                for _ in range(depth):
                    goes_right = feature_values.take(
                        row_offsets + self.feature.take(node)
                    ) > self.split_at.take(node)
                    node = children.take(2 * node + goes_right)
                leaf_sum += self.value.take(node)
            if self.boosted:
                return pa.array(
                    1
                    / (
                        1
                        + np.exp(
                            -np.clip(
                                self.intercept + leaf_sum, -LOGIT_LIMIT, LOGIT_LIMIT
                            )
                        )
                    )
                )
            return pa.array(leaf_sum / len(self.roots))

        # Marked as nondeterministic so that a filter on the score does not make Spark compute it twice.
        return tree_probability.asNondeterministic()(array_of(self.features))


def gini_importances(nodes: DataFrame, model_keys: Sequence[str]) -> DataFrame:
    """Compute each split feature's Gini importance per model: its mean share of each tree's impurity decrease.

    ``nodes`` is a node table whose ``node_value`` is the positive class fraction. Trees with no gain are skipped.
    """
    tree_keys = [*model_keys, "tree_no"]
    impurities = nodes.withColumn(
        "impurity", expr("cover * 2 * node_value * (1 - node_value)")
    )
    splits = impurities.filter("feature IS NOT NULL")
    for side in ("left", "right"):
        children = impurities.selectExpr(
            *tree_keys, f"node_no AS {side}_no", f"impurity AS {side}_impurity"
        )
        splits = splits.join(children, [*tree_keys, f"{side}_no"])
    gains = splits.groupBy(*tree_keys, "feature").agg(
        expr("sum(impurity - left_impurity - right_impurity) AS gain")
    )
    trees_with_gain = gains.withColumn(
        "tree_gain", F.sum("gain").over(Window.partitionBy(*tree_keys))
    ).filter("tree_gain > 0")
    gain_shares = trees_with_gain.groupBy(*model_keys, "feature").agg(
        expr("sum(gain / tree_gain) AS share")
    )
    return gain_shares.select(
        *model_keys,
        "feature",
        (col("share") / F.sum("share").over(Window.partitionBy(*model_keys))).alias(
            "importance"
        ),
    )
