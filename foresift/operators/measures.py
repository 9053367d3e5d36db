"""Measures for scoring the rows of a tile: Euclidean distance, cosine similarity and co-rated cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from foresift.functions.numeric import COMPARISON_PLACES
from foresift.operators.arrays import flat_values, list_lengths, to_matrix

_DENSE_TERM_FRACTION = 1 / 16
_MAX_DENSE_TERMS = 512


class Measure:
    """Base class for scoring batches of query rows against one block of candidates."""

    # Maximum number of candidates per task.
    block_rows = 8192
    columns = ("vector",)

    def __init__(self, candidates: pa.Table):
        raise NotImplementedError

    def scores(self, queries: pa.Table, wanted: int | None = None) -> np.ndarray:
        """Return a query-by-candidate score matrix. Cells outside a query's top ``wanted`` may hold the worst score."""
        raise NotImplementedError

    def overlaps(self, queries: pa.Table) -> np.ndarray:
        """Return a query-by-candidate matrix counting the dimensions present in both vectors."""
        raise NotImplementedError

    @staticmethod
    def merit(scores: np.ndarray) -> np.ndarray:
        """Return a new matrix of ranking scores, where higher means nearer."""
        return np.round(scores, COMPARISON_PLACES)


class Euclidean(Measure):
    """Euclidean distance between the dense arrays in ``vector``."""

    block_rows = 16384

    def __init__(self, candidates: pa.Table):
        # Deduplicate candidates so that identical vectors are scored once and do not inflate the shortlist.
        self.points, self.point_of = np.unique(
            to_matrix(candidates["vector"]), axis=0, return_inverse=True
        )
        self.lengths = np.square(self.points).sum(axis=1)
        self.doubled = np.ascontiguousarray(-2 * self.points.T)

    def scores(self, queries: pa.Table, wanted: int | None = None) -> np.ndarray:
        # The matrix product is fast but loses precision for nearby points, so it is only used to shortlist candidates.
        points = to_matrix(queries["vector"])
        distances = points @ self.doubled
        distances += self.lengths
        kth = min(wanted or len(self.points), len(self.points)) - 1
        thresholds = np.partition(distances, kth, axis=1)[:, kth]
        thresholds += 1e-12 * (np.abs(thresholds) + np.square(points).sum(axis=1))
        row, column = np.divmod(
            np.flatnonzero(distances <= thresholds[:, None]), len(self.points)
        )
        distances.fill(np.inf)
        distances[row, column] = np.linalg.norm(
            points[row] - self.points[column], axis=1
        )
        return distances.take(self.point_of, axis=1)

    @staticmethod
    def merit(scores: np.ndarray) -> np.ndarray:
        return np.round(-scores, COMPARISON_PLACES)


class _SparseMeasure(Measure):
    """Base class for measures on sparse vectors stored as ``terms`` and ``weights`` arrays.

    Frequent terms are multiplied as a dense matrix, and rare terms through their posting lists.
    """

    columns = ("terms", "weights")
    precision = np.float64

    def __init__(self, candidates: pa.Table):
        self.size = candidates.num_rows
        row_indices, terms, weights = _flatten_sparse_vectors(
            candidates, self.precision
        )
        unique_terms, doc_freq = np.unique(terms, return_counts=True)
        most_frequent = np.argsort(-doc_freq, kind="stable")[:_MAX_DENSE_TERMS]
        self.common = np.sort(
            unique_terms[
                most_frequent[
                    doc_freq[most_frequent] > _DENSE_TERM_FRACTION * self.size
                ]
            ]
        )
        self.dense, rare = self._dense_part(self.size, row_indices, terms, weights)
        rare = rare[np.argsort(terms[rare], kind="stable")]
        self.owners = row_indices[rare]
        self.terms = terms[rare]
        self.weights = weights[rare]
        self.dense_powers: dict[int, np.ndarray] = {}

    def _dense_part(
        self,
        num_rows: int,
        row_indices: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the dense matrix of frequent terms and the indices of the remaining entries."""
        is_common = np.isin(terms, self.common)
        matrix = np.zeros((num_rows, len(self.common)), self.precision)
        matrix[
            row_indices[is_common], np.searchsorted(self.common, terms[is_common])
        ] = weights[is_common]
        return matrix, np.flatnonzero(~is_common)

    def products(
        self, queries: pa.Table, *powers: tuple[int, int]
    ) -> Iterator[np.ndarray]:
        """Yield a query-by-candidate matrix for each ``(p, q)`` in ``powers``.

        Each cell is the sum of ``query_weight**p * candidate_weight**q`` over the shared terms.
        """
        row_indices, terms, weights = _flatten_sparse_vectors(queries, self.precision)
        dense, rare = self._dense_part(queries.num_rows, row_indices, terms, weights)
        starts, ends = (
            np.searchsorted(self.terms, terms[rare], side) for side in ("left", "right")
        )
        counts = ends - starts
        posting_indices = np.repeat(ends - np.cumsum(counts), counts) + np.arange(
            counts.sum()
        )
        flat_indices = (
            np.repeat(row_indices[rare] * self.size, counts)
            + self.owners[posting_indices]
        )
        query_weights = np.repeat(weights[rare], counts)
        candidate_weights = self.weights[posting_indices]
        for p, q in powers:
            if q not in self.dense_powers:
                self.dense_powers[q] = _sparse_power(self.dense, q).T
            total = _sparse_power(dense, p) @ self.dense_powers[q]
            np.add.at(
                total.ravel(),
                flat_indices,
                _sparse_power(query_weights, p) * _sparse_power(candidate_weights, q),
            )
            yield total

    def overlaps(self, queries: pa.Table) -> np.ndarray:
        return next(self.products(queries, (0, 0)))


def _flatten_sparse_vectors(
    vectors: pa.Table, dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_indices = np.repeat(np.arange(vectors.num_rows), list_lengths(vectors["terms"]))
    return (
        row_indices,
        flat_values(vectors["terms"]),
        flat_values(vectors["weights"]).astype(dtype, copy=False),
    )


def _sparse_power(weights: np.ndarray, exponent: int) -> np.ndarray:
    """Raise ``weights`` to ``exponent``, keeping zero entries at 0 even when the exponent is 0."""
    return weights ** exponent if exponent else (weights != 0).astype(weights.dtype)


class SparseCosine(_SparseMeasure):
    """Cosine similarity of unit-length sparse vectors."""

    def scores(self, queries: pa.Table, wanted: int | None = None) -> np.ndarray:
        return next(self.products(queries, (1, 1)))


class RoughCoRatedCosine(_SparseMeasure):
    """Single-precision cosine similarity of sparse positive ratings over shared terms, suitable for prefiltering."""

    precision = np.float32

    def scores(self, queries: pa.Table, wanted: int | None = None) -> np.ndarray:
        dots, norms, candidate_norms = self.products(queries, (1, 1), (2, 0), (0, 2))
        norms *= candidate_norms
        norms += np.finfo(self.precision).tiny
        return np.divide(dots, np.sqrt(norms, out=norms), out=dots)


class CoRatedCosine(Measure):
    """Cosine similarity of the dense rating arrays in ``vector``, with both norms computed over co-rated items."""

    block_rows = 4096

    def __init__(self, candidates: pa.Table):
        self.ratings = np.ascontiguousarray(
            np.maximum(to_matrix(candidates["vector"]), 0).T
        )
        self.rated, self.squares = np.sign(self.ratings), np.square(self.ratings)

    def scores(self, queries: pa.Table, wanted: int | None = None) -> np.ndarray:
        ratings = np.maximum(to_matrix(queries["vector"]), 0)
        norms = np.sqrt(np.square(ratings) @ self.rated) * np.sqrt(
            np.sign(ratings) @ self.squares
        )
        return np.divide(ratings @ self.ratings, norms, out=norms, where=norms > 0)

    def overlaps(self, queries: pa.Table) -> np.ndarray:
        return (to_matrix(queries["vector"]) > 0).astype(float) @ self.rated

    @staticmethod
    def merit(scores: np.ndarray) -> np.ndarray:
        # Sums of whole and half ratings are exact in floating point, so scores are deterministic without rounding.
        return np.where(scores > 0, scores, -np.inf)
