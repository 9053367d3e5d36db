"""A bitmap index of ratings that prunes candidate neighbours, 64 per machine word, without scoring them.

If the cosine similarity of a and b over their co-rated movies is at least t, then some multiple ``f * b`` lies within
``|a| * sqrt(1 - t^2)`` of a, and therefore within that margin on every co-rated movie. A movie that b rated too high
excludes all large scale factors f, and one that b rated too low excludes all small ones. If no factor remains, b cannot
reach t.

For each movie and rating level, the index stores one bitmap of members who rated it at least that level and one of
those who rated it at most that level. A member can also be a block of users, represented by the range of their ratings.
"""

from __future__ import annotations

import numpy as np

from foresift.operators.arrays import SparseRows

# Scale factors are pruned by interval. Coarse intervals: the candidate rates consistently higher, the same, or lower.
COARSE_CUTS = (0.92, 1.08)
FINE_CUTS = (0.3, 0.45, 0.7, 0.92, 1.08, 1.4, 2.2, 3.3)

_MAX_LEVELS = 12


class RatingBitmaps:
    """Bitmap index of entries where ``members[i]`` rated ``movies[i]`` between ``low[i]`` and ``high[i]``."""

    def __init__(
        self,
        size: int,
        members: np.ndarray,
        movies: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ):
        self.size, self.words = size, -(-size // 64)
        self.movies, movie_idx = np.unique(movies, return_inverse=True)
        values = np.union1d(low, high)
        self.levels = values[
            np.unique(np.linspace(0, len(values) - 1, _MAX_LEVELS).round().astype(int))
        ]
        shape = (len(self.levels) + 2, len(self.movies), self.words)
        bits = np.uint64(1) << (members % 64).astype("u8")

        def build_level_bitmaps(level_idx: np.ndarray) -> np.ndarray:
            bitmaps = np.zeros(shape, np.uint64)
            np.add.at(
                bitmaps.ravel(),
                np.ravel_multi_index((level_idx, movie_idx, members // 64), shape),
                bits,
            )
            return bitmaps

        # at_least[i] holds members whose rating reaches i or more levels; at_most[i], those exceeding fewer than i.
        at_least = np.bitwise_or.accumulate(
            build_level_bitmaps(np.searchsorted(self.levels, low, "right"))[::-1]
        )[::-1]
        at_most = np.bitwise_or.accumulate(
            build_level_bitmaps(np.searchsorted(self.levels, high) + 1)
        )
        self.bitmaps = np.concatenate([at_least, at_most]).reshape(-1, self.words)

    def contenders(
        self,
        queries: SparseRows,
        rows: np.ndarray,
        threshold: np.ndarray,
        allow_single: np.ndarray,
        cuts: tuple = COARSE_CUTS,
    ) -> np.ndarray:
        """Return a rows-by-members mask of members that share a movie with each query and may reach its ``threshold``.

        A single co-rated movie always scores exactly 1. Members must share at least two movies with a query unless
        ``allow_single`` is set for that row.
        """
        lengths = queries.lengths[rows]
        query_idx = np.repeat(np.arange(len(rows)), lengths)
        entry_idx = (
            np.arange(len(query_idx))
            + (queries.starts[rows] + lengths - np.cumsum(lengths))[query_idx]
        )
        movie_idx = np.searchsorted(self.movies, queries.terms[entry_idx])
        is_indexed = (
            self.movies.take(movie_idx, mode="clip") == queries.terms[entry_idx]
        )
        query_idx = query_idx[is_indexed]
        movie_idx = movie_idx[is_indexed]
        rating = queries.weights[entry_idx[is_indexed]]

        margin = np.sqrt(
            np.bincount(query_idx, rating**2, len(rows))
            * (1 - (threshold - 1e-9).clip(0, 1) ** 2)
        )[query_idx]
        factors = np.array(cuts)[:, None]
        too_high = (
            np.searchsorted(self.levels, (rating + margin) / factors, "right") + 1
        )
        too_low = (
            np.searchsorted(self.levels, (rating - margin) / factors)
            + len(self.levels)
            + 2
        )
        bitmap_idx = (
            np.vstack([0 * movie_idx, too_high, too_low]) * len(self.movies) + movie_idx
        )
        unions, seen_twice = self._unions(
            bitmap_idx, np.bincount(query_idx, minlength=len(rows))
        )
        seen_once, (pruned_above, pruned_below) = unions[0], np.split(unions[1:], 2)
        infeasible = (
            pruned_below[0]
            & np.bitwise_and.reduce(pruned_above[:-1] | pruned_below[1:])
            & pruned_above[-1]
        )
        mask = np.where(allow_single[:, None], seen_once, seen_twice) & ~infeasible
        return np.unpackbits(
            mask.astype("<u8").view(np.uint8),
            axis=1,
            count=self.size,
            bitorder="little",
        ).view(bool)

    def _unions(
        self, bitmap_idx: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Union the bitmaps in each row of ``bitmap_idx``, over consecutive column segments of the given ``lengths``.

        Also returns, per segment, the members set in at least two of the first row's bitmaps. Each iteration merges
        the next bitmap of every segment that has one left.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        inverse_order = np.argsort(order)
        unions = np.zeros((len(bitmap_idx), len(lengths), self.words), np.uint64)
        seen_twice = np.zeros_like(unions[0])
        for step, num_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        ):
            bitmaps = self.bitmaps.take(
                bitmap_idx.take(starts[:num_active] + step, axis=1), axis=0
            )
            seen_twice[:num_active] |= unions[0, :num_active] & bitmaps[0]
            unions[:, :num_active] |= bitmaps
        return unions.take(inverse_order, axis=1), seen_twice[inverse_order]
