"""Vantage-point trees (Yianilos, 1993) over 64-bit fingerprints, with vectorized range queries.

Each node partitions its fingerprints by Hamming distance from one of them, the vantage point. By the triangle
inequality, if a query is at distance d from that point, its neighbours within radius r are at distances d - r to
d + r, so the search only descends into children that overlap this range.

Unrelated fingerprints are all about 32 bits apart, so a radius of 3 straddles over half of the split thresholds. But
two fingerprints within 3 bits differ by at most 1 in one of their halves. The bits are therefore divided into blocks,
each indexed by its own tree with a smaller radius. The remaining bits only break ties between equal distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from foresift.llm.common.arrays import lengths_to_offsets, owners, mix64
from foresift.llm.simhash.fingerprints import BITS

# Bit offsets in the packed sort key: node, distance in the tree's block, distance in the other bits, then a hash.
_NODE, _OWN, _OTHER = 38, 31, 24
_QUERY_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class Part:
    """Block ``number`` of ``parts`` disjoint bit blocks, for a search within ``max_distance`` bits overall."""

    number: int
    parts: int
    max_distance: int

    @property
    def mask(self) -> np.uint64:
        return np.uint64(
            2 ** (BITS * (self.number + 1) // self.parts)
            - 2 ** (BITS * self.number // self.parts)
        )

    @property
    def radius(self) -> int:
        return self.max_distance // self.parts

    def reports(self, diff_bits: np.ndarray) -> np.ndarray:
        """Check if this is the first block in which a matching pair is within the radius. One always exists."""
        masks = (
            Part(index, self.parts, self.max_distance).mask
            for index in range(self.parts)
        )
        return (
            np.argmax(
                [np.bitwise_count(diff_bits & mask) <= self.radius for mask in masks],
                axis=0,
            )
            == self.number
        )

    def distances(self, diff_bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tuple(
            np.bitwise_count(diff_bits & mask).astype(np.int64)
            for mask in (self.mask, ~self.mask)
        )


def _tie_breaks(points: np.ndarray) -> np.ndarray:
    return (mix64(points) >> BITS - _OTHER).view(np.int64)


@dataclass(frozen=True)
class VantageTree:
    """An array-backed vantage-point tree.

    Branch b has a ``vantage`` point, a threshold ``cut`` where its outer child begins, and children 2b + 1 and 2b + 2.
    ``kind`` maps each node to its branch index, or to the bitwise complement of its leaf index.
    """

    part: Part
    kind: np.ndarray
    vantage: np.ndarray
    cut: np.ndarray

    @property
    def leaves(self) -> int:
        return len(self.cut) + 1

    @classmethod
    def grow(cls, points: np.ndarray, part: Part, leaf_size: int) -> VantageTree:
        """Build a tree from distinct points, splitting level by level until no leaf exceeds ``leaf_size``.

        Splitting between two distances minimizes overlap. If that would leave a child with under a third of the
        points, as in a dense cluster of near-duplicates, the node is split at the median key instead.
        """
        sizes, levels = np.array([len(points)]), []
        while len(sizes):
            is_branch = sizes > leaf_size
            points = points[np.repeat(is_branch, sizes)]
            sizes = sizes[is_branch]
            starts = lengths_to_offsets(sizes)[:-1]
            node = owners(sizes)
            vantage = points[starts + _tie_breaks(points[starts]) % sizes]
            block_dist, other_dist = part.distances(points ^ vantage[node])
            keys = (
                node << _NODE
                | block_dist << _OWN
                | other_dist << _OTHER
                | _tie_breaks(points)
            )
            order = np.argsort(keys)
            points, keys = points[order], keys[order]
            median = keys[starts + sizes // 2]
            bounds = (median >> _OWN) + np.arange(2)[:, None] << _OWN
            imbalance = np.abs(2 * (np.searchsorted(keys, bounds) - starts) - sizes)
            cut = np.where(
                3 * imbalance.min(axis=0) <= sizes,
                np.choose(imbalance.argmin(axis=0), bounds),
                median,
            )
            inner_sizes = np.searchsorted(keys, cut) - starts
            sizes = np.column_stack([inner_sizes, sizes - inner_sizes]).ravel()
            levels.append((is_branch, vantage, cut % 2**_NODE))
        is_branch, vantage, cut = map(np.concatenate, zip(*levels, strict=True))
        return cls(
            part,
            np.where(is_branch, np.cumsum(is_branch) - 1, -np.cumsum(~is_branch)),
            vantage,
            cut,
        )

    def home_leaves(self, points: np.ndarray) -> np.ndarray:
        kind = np.full(len(points), self.kind[0])
        tie_breaks = _tie_breaks(points)
        rows = np.arange(len(points))
        while len(rows := rows[kind[rows] >= 0]):
            branch = kind[rows]
            block_dist, other_dist = self.part.distances(
                points[rows] ^ self.vantage[branch]
            )
            is_outer = (
                block_dist << _OWN | other_dist << _OTHER | tie_breaks[rows]
                >= self.cut[branch]
            )
            kind[rows] = self.kind[2 * branch + 1 + is_outer]
        return ~kind

    def visits(
        self, points: np.ndarray, resident: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of (point index, leaf that may hold its neighbours, whether it belongs to that leaf).

        Set ``resident`` for a self-join, where the points belong to the tree. When a split separates two such points,
        only the inner one searches across it.
        """
        n_points = len(points)
        tie_breaks = _tie_breaks(points)
        radius = self.part.radius
        stack = [
            (
                np.arange(n_points),
                np.zeros(n_points, np.int64),
                np.full(n_points, resident),
            )
        ]
        while stack:
            state = stack.pop()
            if len(state[0]) > _QUERY_BATCH_SIZE:
                stack += zip(
                    *(np.array_split(column, 2) for column in state), strict=True
                )
                continue
            rows, node, is_local = state
            kind = self.kind[node]
            if (is_leaf := kind < 0).any():
                yield rows[is_leaf], ~kind[is_leaf], is_local[is_leaf]
                rows = rows[~is_leaf]
                kind = kind[~is_leaf]
                is_local = is_local[~is_leaf]
            if not len(rows):
                continue
            (block_dist, other_dist), cut = (
                self.part.distances(points[rows] ^ self.vantage[kind]),
                self.cut[kind],
            )
            # Differences in the tree's block count towards max_distance, which tightens the bound on the other bits.
            delta = np.minimum(block_dist, radius)
            lower = (
                block_dist - delta << _OWN
                | np.maximum(other_dist + delta - self.part.max_distance, 0) << _OTHER
            )
            upper = (
                block_dist + radius << _OWN
                | other_dist + self.part.max_distance - radius + 1 << _OTHER
            )
            is_local_outer = is_local & (
                block_dist << _OWN | other_dist << _OTHER | tie_breaks[rows] >= cut
            )
            inner_idx = np.flatnonzero((lower < cut) & ~is_local_outer)
            outer_idx = np.flatnonzero(upper > cut)
            inner = rows[inner_idx], 2 * kind[inner_idx] + 1, is_local[inner_idx]
            outer = rows[outer_idx], 2 * kind[outer_idx] + 2, is_local_outer[outer_idx]
            stack.append(tuple(map(np.concatenate, zip(inner, outer, strict=True))))
