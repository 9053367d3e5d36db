"""Compute a document's Hilbert curve key from a random projection of its hashed token counts."""

from __future__ import annotations

import numpy as np

from foresift.llm.common.arrays import mix64

_HASH_BUCKETS = 512
_KEY_BITS = 60


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = np.array(coordinates.T, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level & 1).astype(bool)
            swap_bits = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_bits)
            axis ^= swap_bits
    # Interleaving the bits of the axes gives the Gray code of the Hilbert index.
    keys = np.zeros(len(coordinates), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> level ^ keys) & 1
    return keys


class DocumentCurve:
    """Maps token ids to Hilbert keys. The seed fixes the mapping, so it is consistent across tasks without fitting."""

    def __init__(self, vocabulary_size: int, dimensions: int, seed: int):
        self.bits = _KEY_BITS // max(dimensions, 2)
        self.bucket_of = (mix64(np.arange(vocabulary_size)) % _HASH_BUCKETS).astype(
            np.int32
        )
        self.projection = np.random.default_rng(seed).standard_normal(
            (_HASH_BUCKETS, dimensions)
        )

    def keys(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        lengths = np.diff(offsets)
        flat_indices = np.repeat(
            np.arange(len(lengths)) * _HASH_BUCKETS, lengths
        ) + self.bucket_of.take(token_ids)
        counts = np.bincount(
            flat_indices, minlength=len(lengths) * _HASH_BUCKETS
        ).reshape(len(lengths), _HASH_BUCKETS)
        # Square roots of frequencies form a unit vector, so projections are roughly normal; tanh spreads them evenly.
        points = np.einsum(
            "db,bk->dk", np.sqrt(counts / lengths[:, None]), self.projection
        )
        return hilbert_keys(
            (np.tanh(0.85 * points) + 1) / 2 * (2**self.bits - 1), self.bits
        )
