"""Running top-k candidate lists and the pruning thresholds they provide during a search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_kth_best_thresholds(
    vectors: DataFrame, neighbors: DataFrame, k: int
) -> DataFrame:
    """Add the thresholds ``bar`` and ``bar_tie`` from each vector's ``k``-th neighbour, or nulls if it has fewer."""
    kth_best = neighbors.filter(F.col("neighbor_rank") == k).selectExpr(
        "id", "merit AS bar", "neighbor_tie AS bar_tie"
    )
    return vectors.join(kth_best, "id", "left")


class Shortlists:
    """Track the top ``k`` candidates for each query in a tile, subject to its initial ``bar`` threshold, if any."""

    def __init__(self, queries: pa.Table, candidates: pa.Table, k: int):
        self.askers = queries
        self.candidates = candidates
        self.k = k
        self.own_ties = queries["tie"].to_numpy()
        self.ties = candidates["tie"].to_numpy()
        self.merits = np.full((len(queries), k), -np.inf)
        self.columns = np.zeros((len(queries), k), np.int64)
        self.bar = np.full(len(queries), -np.inf)
        self.bar_tie = np.zeros(len(queries), np.int64)
        if "bar" in queries.column_names:
            self.bar[:], self.bar_tie[:] = queries["bar"].fill_null(-np.inf), queries[
                "bar_tie"
            ].fill_null(0)

    def admit(
        self, rows: np.ndarray, merit: np.ndarray | float, tie_breaker: np.ndarray | int
    ) -> np.ndarray:
        """Return whether a candidate with this merit and tie-breaker beats the threshold of each of ``rows``."""
        return (merit > self.bar[rows]) | (
            (merit == self.bar[rows]) & (tie_breaker < self.bar_tie[rows])
        )

    def offer(self, row: np.ndarray, col: np.ndarray, merit: np.ndarray) -> None:
        """Merge pairs into the top-k lists, skipping self-matches. Each pair must be offered at most once."""
        accepted = self.admit(row, merit, self.ties[col]) & (
            self.ties[col] != self.own_ties[row]
        )
        updated_rows = np.flatnonzero(np.bincount(row[accepted]))
        row = np.concatenate([np.repeat(updated_rows, self.k), row[accepted]])
        col = np.concatenate([self.columns[updated_rows].ravel(), col[accepted]])
        merit = np.concatenate([self.merits[updated_rows].ravel(), merit[accepted]])
        order = np.lexsort((self.ties[col], -merit, row))
        top_k = order[
            np.searchsorted(row[order], updated_rows)[:, None] + np.arange(self.k)
        ]
        self.merits[updated_rows], self.columns[updated_rows] = merit[top_k], col[top_k]
        full = updated_rows[self.merits[updated_rows, -1] > -np.inf]
        self.bar[full], self.bar_tie[full] = (
            self.merits[full, -1],
            self.ties[self.columns[full, -1]],
        )

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row (query) and column (candidate) indices of all entries."""
        row, position = np.nonzero(self.merits > -np.inf)
        return row, self.columns[row, position]

    def found(self) -> dict[str, np.ndarray]:
        """Return the entries as neighbour search result columns, in the same order as :meth:`pairs`."""
        row, position = np.nonzero(self.merits > -np.inf)
        col = self.columns[row, position]
        return {
            "id": self.askers["id"].to_numpy()[row],
            "neighbor_rank": (position + 1).astype(np.int32),
            "neighbor_id": self.candidates["id"].to_numpy()[col],
            "merit": self.merits[row, position],
            "neighbor_tie": self.ties[col],
        }
