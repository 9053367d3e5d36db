"""An impact-ordered inverted index of one block of integer vectors, searched score-at-a-time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from foresift.llm.common.arrays import run_start_mask

# A segment lists the vectors whose component in `dimension` lies between `low` and `high`; zeros are not indexed.
BLOCK_FIELDS = (
    "ids array<bigint>, components array<bigint>, dimension array<bigint>, low array<bigint>, high array<bigint>, "
    "first_posting array<bigint>, postings array<int>"
)
# Fractions of a query's postings after which to check for early termination.
_EARLY_TERMINATION_CHECKPOINTS = (
    0.2,
    0.3,
    0.4,
    0.45,
    0.5,
    0.55,
    0.6,
    0.65,
    0.7,
    0.8,
    0.9,
    1.0,
)
# Keep reading postings while more than this fraction of a block's vectors are still top-k candidates.
_RESCORE_FRACTION = 1 / 16


def index_block(
    ids: np.ndarray, vectors: np.ndarray, impact_levels: int
) -> dict[str, np.ndarray]:
    """Build a block's ``BLOCK_FIELDS`` arrays, with ``impact_levels`` buckets between 0 and the largest component."""
    step = max(
        int(vectors.max()) // impact_levels, ~int(vectors.min()) // impact_levels, 1
    )
    dimension, row = np.nonzero(vectors.T)
    order = np.lexsort((~vectors[row, dimension], dimension))
    dimension, row = dimension[order], row[order]
    values = vectors[row, dimension]
    offsets = np.flatnonzero(run_start_mask(dimension, values // step))
    return {
        "ids": ids,
        "components": vectors.ravel(),
        "dimension": dimension[offsets],
        "low": np.minimum.reduceat(values, offsets),
        "high": values[offsets],
        "first_posting": offsets,
        "postings": row.astype(np.int32),
    }


class ImpactBlock:
    def __init__(self, table: pa.Table):
        ids, components, self.dimension, low, high, offsets, postings = (
            table[field.split()[0]][0].values.to_numpy().astype(np.int64)
            for field in BLOCK_FIELDS.split(",")
        )
        self.ids = ids
        self.vectors = components.reshape(len(ids), -1)
        self.extremes = np.array([low, high], float)
        self.sizes = np.diff(offsets, append=len(postings))
        self.segments = np.split(postings, offsets[1:])
        self.dimension_starts = np.flatnonzero(run_start_mask(self.dimension))
        self.largest = np.abs(self.extremes).max(initial=0)
        self.postings_read = 0
        # An early termination check scans all accumulators, so skip the checkpoints where recent queries failed it.
        self._attempts_to_skip = 0.0

    def top(
        self,
        query: np.ndarray,
        k: int,
        exclude_id: int | None,
        threshold: float = -np.inf,
    ) -> tuple[list, list]:
        """Return the top ``k`` ids and scores, breaking ties by lower id. Scores below ``threshold`` may be omitted.

        Segments are read in descending order of absolute impact, and each posting adds an upper bound on its
        contribution to its vector's accumulator. A vector has at most one posting per dimension, so with n dimensions
        unseen, its score can rise by at most the sum of the n largest per-dimension bounds of the unread segments.
        Once these bounds put all but a few candidates below ``threshold`` or below ``k`` known scores, the remaining
        candidates are rescored exactly.
        """
        eligible = self.ids != exclude_id
        candidates = np.flatnonzero(eligible)
        products = query[self.dimension] * self.extremes
        upper_bounds = products.max(axis=0)
        impacts = np.abs(products).max(axis=0)
        order = np.argsort(-impacts)[: np.count_nonzero(impacts)]
        unread_bounds = np.maximum(upper_bounds, 0)
        cum_sizes = np.cumsum(self.sizes[order])
        tolerance = 1e-12 * impacts.sum()
        active_dims = query[self.dimension[self.dimension_starts]] != 0
        # The imaginary part counts the postings read for each vector.
        accumulators = np.where(eligible, 0j, -np.inf)
        skipped = int(self._attempts_to_skip)
        ends = np.searchsorted(
            cum_sizes,
            np.multiply(
                _EARLY_TERMINATION_CHECKPOINTS[skipped:-1], cum_sizes[-1:].sum()
            ),
            "right",
        )
        self._attempts_to_skip = max(self._attempts_to_skip - 0.25, 0)
        for attempt, batch in enumerate(np.split(order, ends), skipped):
            if len(candidates) <= max(k, _RESCORE_FRACTION * len(self.ids)):
                break
            if not len(batch):
                continue
            postings = np.concatenate(
                [self.segments[segment] for segment in batch.tolist()]
            )
            np.add.at(
                accumulators,
                postings,
                np.repeat(upper_bounds[batch] + 1j, self.sizes[batch]),
            )
            self.postings_read += len(postings)
            if attempt > skipped:
                self._attempts_to_skip = attempt + 0.75
            unread_bounds[batch] = 0
            dim_bounds = np.sort(
                np.maximum.reduceat(unread_bounds, self.dimension_starts)[active_dims]
            )
            max_gain = np.append(np.cumsum(dim_bounds[::-1])[::-1], 0) + tolerance
            threshold = max(
                threshold,
                float(
                    self._scores(
                        np.argpartition(-accumulators.real, k - 1)[:k], query
                    ).min()
                ),
            )
            candidates = np.flatnonzero(
                accumulators.real + max_gain[accumulators.imag.astype(np.intp)]
                >= threshold
            )
        candidates = candidates[np.argsort(self.ids[candidates])]
        scores = self._scores(candidates, query)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self.ids[candidates[top_k]].tolist(), scores[top_k].tolist()

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute exact inner products, using Python integers if int64 could overflow."""
        dtype = (
            np.int64
            if self.largest * np.abs(query, dtype=float).sum() < 2.0**62
            else object
        )
        return self.vectors[rows].astype(dtype, copy=False) @ query.astype(
            dtype, copy=False
        )
