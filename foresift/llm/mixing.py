"""Mix sources to target weights by allocating a token budget over a hierarchy, such as domain, language and source."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    desc,
    expr,
    floor,
    least,
    lit,
    row_number,
    try_element_at,
    xxhash64,
)

from foresift.llm.common.documents import select_with_id, text_bytes, text_hash
from foresift.llm.common.words import word_count
from foresift.operators.joins import join_lookup
from foresift.operators.ordering import with_running_totals
from foresift.sources.storage import materialize

UNKNOWN = "(unknown)"


@dataclass(frozen=True)
class Level:
    """One level of the mixing hierarchy. A node's weight is relative to the siblings present in the data.

    ``column`` identifies a document's node at this level; null becomes ``UNKNOWN``. Nodes missing from ``weights``
    use ``default``. A weight of 0 excludes a node and all its descendants.
    """

    column: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def node(self) -> Column:
        column = col(self.column) if isinstance(self.column, str) else self.column
        return coalesce(column.cast("string"), lit(UNKNOWN))

    def weight_of(self, node: Column) -> Column:
        lookup = create_map(
            *(
                lit(item)
                for name, weight in self.weights.items()
                for item in (name, float(weight))
            )
        )
        return coalesce(
            try_element_at(lookup.cast("map<string, double>"), node),
            lit(float(self.default)),
        )


def mix_sources(
    documents: DataFrame,
    levels: Sequence[Level],
    *,
    total_tokens: int | None = None,
    share: float = 1.0,
    max_epochs: int = 1,
    tokens: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Sample documents, each at most ``max_epochs`` times, so that token counts follow the weights of ``levels``.

    The budget is ``total_tokens`` if set, otherwise ``share`` of the corpus, and ``allocate_leaf_budgets`` splits it.
    Each epoch reorders a leaf's documents by a seeded hash, and documents are taken in that order, epoch by epoch,
    until the leaf's budget is met. The result is independent of partitioning and row order. ``tokens`` gives a
    document's length and defaults to the word count plus one end-of-document token.

    Returns one row per document and epoch: ``doc_id``, ``text_hash``, ``leaf`` (the path), ``epoch`` (from 0),
    ``order_key`` (the order within the epoch), ``n_tokens``, ``tokens_taken`` and ``leaf_budget``. ``tokens_taken``
    is less than ``n_tokens`` only for a leaf's last document, so that the leaf meets its budget exactly.

    A null or empty text counts as one end-of-document token. Duplicate rows count once. Rows without an id or tokens
    are never sampled, other columns are ignored, and an empty table gives an empty result. A very long text counts
    at full length and can use a leaf's entire budget. Hash ties are broken by ``doc_id``. Tokens left over from
    rounding are assigned by largest remainder, with ties broken by node name.
    """
    if not levels or max_epochs < 1 or share < 0 or (total_tokens or 0) < 0:
        raise ValueError(
            "mixing needs a level, at least one epoch and a budget that is not negative"
        )
    length = word_count(text_bytes()) + 1 if tokens is None else tokens.cast("bigint")
    leaf = array(*(level.node() for level in levels))
    rows = materialize(
        select_with_id(
            documents, text_hash(), leaf.alias("leaf"), length.alias("n_tokens")
        ).distinct()
    )
    rows = rows.filter("n_tokens > 0")
    leaf_totals = materialize(
        rows.groupBy("leaf").agg(F.sum("n_tokens").alias("supply"))
    )
    if total_tokens is None:
        total_tokens = math.ceil(
            share * (leaf_totals.agg(F.sum("supply")).first()[0] or 0)
        )
    budgets = materialize(
        allocate_leaf_budgets(leaf_totals, levels, total_tokens, max_epochs)
    )
    budgeted = join_lookup(rows, budgets, "leaf").withColumn(
        "full_epochs", expr("int(budget DIV supply)")
    )

    order_key = xxhash64(lit(seed), "epoch", "doc_id")
    full_epochs = budgeted.filter("full_epochs > 0").withColumn(
        "epoch", expr("explode(sequence(0, full_epochs - 1))")
    )
    full_epochs = full_epochs.withColumns(
        {"order_key": order_key, "tokens_taken": col("n_tokens")}
    )
    # Only the last, partial epoch needs sorting. Running totals are range-partitioned, so a huge leaf spans many tasks.
    last_epoch = budgeted.filter("budget % supply > 0").withColumn(
        "epoch", col("full_epochs")
    )
    last_epoch = last_epoch.withColumn("order_key", order_key)
    last_epoch = with_running_totals(
        last_epoch,
        ["leaf"],
        ["order_key", "doc_id", "text_hash", "n_tokens"],
        ["n_tokens"],
    )
    remaining_budget = expr("budget % supply - (running_n_tokens - n_tokens)")
    last_epoch = last_epoch.withColumn(
        "tokens_taken", least("n_tokens", remaining_budget)
    ).filter("tokens_taken > 0")

    columns = [
        "doc_id",
        "text_hash",
        "leaf",
        "epoch",
        "order_key",
        "n_tokens",
        "tokens_taken",
        "budget",
    ]
    return (
        full_epochs.select(*columns)
        .union(last_epoch.select(*columns))
        .withColumnRenamed("budget", "leaf_budget")
    )


def allocate_leaf_budgets(
    leaf_totals: DataFrame, levels: Sequence[Level], total_tokens: int, max_epochs: int
) -> DataFrame:
    """Add an integer ``budget`` to each ``(leaf, supply)`` row, dropping leaves excluded by a weight of 0.

    A node's capacity is ``max_epochs`` times the tokens in its subtree. Its budget is split among its children by
    weight, and any excess over a child's capacity is redistributed to that child's siblings. A shortfall moves up
    to the node's own siblings only when all its children are at capacity.
    """
    leaves = leaf_totals
    for depth, level in enumerate(levels):
        leaves = leaves.filter(level.weight_of(col("leaf")[depth]) > 0)
    parents = None
    for depth, level in enumerate(levels):
        nodes = leaves.groupBy(F.slice("leaf", 1, depth + 1).alias("node")).agg(
            F.sum("supply").alias("supply")
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice("node", 1, depth),
                "weight": level.weight_of(col("node")[depth]),
                "capacity": col("supply") * max_epochs,
            }
        )
        if parents is None:
            nodes = nodes.withColumn("available", lit(total_tokens).cast("bigint"))
        else:
            nodes = nodes.join(
                parents.selectExpr("node AS parent", "budget AS available"), "parent"
            )
        parents = _allocate_sibling_budgets(nodes)
    return parents.selectExpr("node AS leaf", "supply", "budget")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Water-filling: give each sibling ``min(capacity, rate * weight)``, at the rate that uses the available budget."""
    siblings = Window.partitionBy("parent")
    saturation_order = siblings.orderBy(col("capacity") / col("weight"), "node")
    prior_capacity = F.sum("capacity").over(
        saturation_order.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("capacity")
    remaining_weight = F.sum("weight").over(
        siblings.orderBy(
            (col("capacity") / col("weight")).desc(), desc("node")
        ).rowsBetween(Window.unboundedPreceding, 0)
    )
    rates = nodes.withColumn(
        "rate", (col("available") - prior_capacity) / remaining_weight
    )
    quotas = rates.withColumn(
        "exact", least("capacity", F.max("rate").over(siblings) * col("weight"))
    )
    # Distribute the tokens lost to rounding down using the largest remainder method.
    floored = floor("exact")
    allocatable = least("available", F.sum("capacity").over(siblings))
    unallocated = allocatable - F.sum(floored).over(siblings)
    rank = row_number().over(
        siblings.orderBy(floored >= col("capacity"), floored - col("exact"), "node")
    )
    return quotas.select(
        "node",
        "supply",
        (floored + (rank <= unallocated).cast("bigint")).alias("budget"),
    )
