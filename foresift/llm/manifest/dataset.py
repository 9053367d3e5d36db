"""Write a table's Merkle manifest, generate inclusion proofs and verify rows. No Python runs on executors.

Each group of rows, such as a language, has its own Merkle tree, whose root is a leaf of the top-level tree.
A manifest is a folder with the Parquet tables ``level-0``, ``level-1`` and so on, and a ``header``, written last.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from foresift.llm.common.staging import Staging, write_table
from foresift.llm.manifest.levels import TreeShape, fold_proof, sha256
from foresift.operators.joins import join_lookup, salted_join
from foresift.operators.ordering import with_row_numbers
from foresift.sources.storage import materialize, create_small_dataframe

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_HEADER_SCHEMA = "root string, rows bigint, fields array<string>, fan_out int, stride int, levels int, subroot_level int"


def _length_prefix(name: str) -> Column:
    """Encode a column as ``LENGTH:VALUE``, or ``-`` if null, so that concatenated fields are unambiguous."""
    value = col(name).cast("string")
    return coalesce(
        concat(octet_length(value).cast("string"), lit(":"), value), lit("-")
    )


def _hash_rows(
    documents: DataFrame, fields: Sequence[str], *extra_columns: Column
) -> DataFrame:
    """Hash the ``fields`` of each row. ``serial`` lets heavily duplicated rows spread across partitions."""
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        sha256(concat(*map(_length_prefix, fields))).alias("digest"),
        monotonically_increasing_id().alias("serial"),
        *extra_columns,
    )


@dataclass(frozen=True)
class Manifest:
    """The Merkle manifest of a table. ``root`` is ``None`` if the table was empty."""

    root: str | None
    rows: int
    fields: tuple[str, ...]
    shape: TreeShape
    levels: tuple[DataFrame, ...]
    subroot_level: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        header = spark.read.schema(_HEADER_SCHEMA).json(f"{folder}/header").first()
        levels = tuple(
            spark.read.parquet(f"{folder}/level-{index}")
            for index in range(header.levels)
        )
        shape = TreeShape(header.fan_out, header.stride)
        return cls(
            header.root,
            header.rows,
            tuple(header.fields),
            shape,
            levels,
            header.subroot_level,
        )

    def subroots(self) -> DataFrame:
        """Return ``group``, ``rows`` and ``subroot``. Compare these to find which groups differ between datasets."""
        return self.levels[self.subroot_level].selectExpr(
            "`group`", "rows", "digest AS subroot"
        )

    def prove(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for all leaves, or only for ``doc_ids``."""
        leaves = self.levels[0].select("doc_id", "parent", "position")
        if doc_ids is not None:
            distinct_ids = materialize(doc_ids.select("doc_id").distinct())
            leaves = materialize(
                join_lookup(leaves, distinct_ids, "doc_id", "left_semi")
            )
        return self._with_proofs(leaves)

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify each row by rehashing it and recomputing the root from its leaf's proof.

        Returns the columns of ``prove``, ``folded_root``, and ``verified``, which is true if the row is unchanged.

        A row matches the first leaf with the same digest, falling back to the first with the same ``doc_id``. Unmatched
        rows have no proof and fail verification. Duplicate rows each get a result, and other columns are ignored.
        """
        rows = materialize(_hash_rows(documents, self.fields))
        address = struct(
            *(min_by(name, "node").alias(name) for name in ("parent", "position"))
        )
        joined = rows
        for key in ("digest", "doc_id"):
            first_leaves = self.levels[0].groupBy(key).agg(address.alias(f"by_{key}"))
            joined = salted_join(
                joined, first_leaves.hint("merge"), [key], "left", source=rows
            )
        joined = joined.withColumn(
            "address", coalesce("by_digest", "by_doc_id")
        ).select(*rows.columns, "address.*")
        folded_root = fold_proof(col("digest"), col("proof")).alias("folded_root")
        proofs = self._with_proofs(materialize(joined), folded_root)
        return proofs.withColumn(
            "verified", coalesce(col("folded_root") == col("root"), lit(False))
        )

    def _with_proofs(self, targets: DataFrame, *extra_columns: Column) -> DataFrame:
        return self.shape.with_proofs(targets, self.levels).select(
            "doc_id",
            col("lineage")[0].alias("leaf"),
            col("lineage")[self.subroot_level].alias("subroot"),
            lit(self.root).cast("string").alias("root"),
            "proof",
            *extra_columns,
        )


def write_manifest(
    documents: DataFrame,
    folder: str,
    *,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group: str = "lang",
    fan_out: int = 8,
    stride: int = 3,
) -> Manifest:
    """Build a Merkle manifest over the ``fields`` of every row and write it to a new ``folder``.

    Within a ``group``, leaves are sorted by ``doc_id``, then digest. Groups are sorted bytewise as strings. Interior
    nodes are stored only for every ``stride``-th level: by default one node per 512 leaves.

    Every row becomes a leaf, including duplicates and rows with a null id; nulls sort first. Null and empty strings
    hash differently, and texts are never truncated. Other columns are ignored. An empty table has no root.
    """
    spark = documents.sparkSession
    shape = TreeShape(fan_out, stride)
    levels = []

    def write_level(level: DataFrame) -> DataFrame:
        levels.append(write_table(level, f"{folder}/level-{len(levels)}"))
        return levels[-1]

    with Staging(spark) as staging:
        rows = staging.store(
            _hash_rows(documents, fields, col(group).cast("string").alias("group"))
        )
        leaves = with_row_numbers(
            rows, ["group", "doc_id", "digest", "serial"], "node", start=0
        )
        leaves = leaves.withColumn("group_key", _length_prefix("group"))
        extents = leaves.groupBy("group_key", "group").agg(
            F.min("node").alias("first"), count("*").alias("rows")
        )
        groups = staging.store(with_row_numbers(extents, ["first"], "tree", start=0))
        n_trees, max_width, n_rows = groups.selectExpr(
            "count(*)", "coalesce(max(rows), 0)", "coalesce(sum(rows), 0)"
        ).first()
        leaves = join_lookup(leaves, groups.drop("group"), "group_key")
        leaves = leaves.selectExpr(
            "node",
            "tree",
            "node - first AS position",
            "rows AS width",
            "digest",
            "doc_id",
        )
        subroots = shape.grow(leaves, max_width, write_level).join(groups, "tree")
        subroot_level = len(levels)
        leaf_exprs = (
            "tree AS node",
            "0L AS tree",
            "tree AS position",
            f"{n_trees}L AS width",
            "digest",
        )
        root_row = shape.grow(
            subroots.selectExpr(*leaf_exprs, "`group`", "rows"), n_trees, write_level
        ).first()
    root = root_row and root_row.digest
    header = root, n_rows, list(fields), fan_out, stride, len(levels), subroot_level
    create_small_dataframe(spark, [header], _HEADER_SCHEMA).coalesce(1).write.json(
        f"{folder}/header"
    )
    return Manifest(root, n_rows, tuple(fields), shape, tuple(levels), subroot_level)
