"""Test helpers for building small input tables and comparing results regardless of row order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foresift.operators.trees import LEAF, TreeEnsemble
from foresift.sources.tables import SCHEMAS

NAN = float("nan")


def make_input_table(name: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``name``. Omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def write_tables(folder: Path, **tables: Iterable | pa.Table) -> str:
    """Write each table to ``folder`` as a Parquet file and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            rows if isinstance(rows, pa.Table) else make_input_table(name, rows),
            folder / f"{name}.parquet",
        )
    return str(folder)


def stored(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total shuffle records written when ``df`` was collected or materialized."""
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            total += node.longMetric("shuffleRecordsWritten").value()
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return total


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 2e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(field.name, "ascending") for field in sort_fields])
        for table in (actual, expected)
    )
    for field in sort_fields:
        actual_col, expected_col = actual[field.name], expected[field.name].cast(
            field.type
        )
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                tolerance,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            row_idx = next(
                i for i, (a, b) in enumerate(zip(actual_col, expected_col)) if a != b
            )
            raise AssertionError(
                f"{field.name}: {actual.slice(row_idx, 1).to_pylist()} != {expected.slice(row_idx, 1).to_pylist()}"
            )


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC by brute force as the fraction of correctly ranked positive-negative pairs."""
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def centred_svd(
    matrix: np.ndarray, n_factors: int = 50
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the truncated SVD of a dense matrix after subtracting its row means.

    Return the top singular values and the low-rank reconstruction with the means added back.
    """
    rank = min(n_factors, min(matrix.shape) - 1)
    row_means = matrix.mean(axis=1, keepdims=True)
    u, singular_values, vt = np.linalg.svd(matrix - row_means, full_matrices=False)
    return (
        singular_values[:rank],
        row_means + u[:, :rank] * singular_values[:rank] @ vt[:rank],
    )


def make_random_ensemble(trees: int, depth: int, n_features: int) -> TreeEnsemble:
    """Build an ensemble of perfect binary trees with random splits and leaf values. Each split halves the cover."""
    rng = np.random.default_rng(0)
    tree_size = 2 ** (depth + 1) - 1
    node_ids = np.arange(trees * tree_size)
    is_internal = node_ids % tree_size < tree_size // 2
    left = np.where(is_internal, node_ids + node_ids % tree_size + 1, node_ids)
    cover = 2**depth >> np.log2(node_ids % tree_size + 1).astype(int)
    splits = np.where(
        is_internal, rng.integers(n_features, size=len(node_ids)), LEAF
    ), rng.normal(size=len(node_ids))
    feature_names = tuple(f"x{i}" for i in range(n_features))
    return TreeEnsemble(
        feature_names,
        node_ids[::tree_size],
        *splits,
        left,
        left + is_internal,
        cover,
        rng.random(len(node_ids)),
    )
