"""Elias-Fano sequences with vectorised lookups that read directly from memory-mapped words.

Each value of a non-decreasing sequence is split in two. The low bits are stored verbatim. The high part is stored
in unary: a zero starts the bucket for each possible high part, followed by a one for each value in that bucket.
"""

from __future__ import annotations

import numpy as np

from foresift.llm.common.arrays import lengths_to_offsets

# Row b lists the positions of the set bits in byte b.
_SET_BITS = (
    np.argsort(1 - (np.arange(256)[:, None] >> np.arange(8) & 1), kind="stable")
    .astype(np.uint8)
    .ravel()
)
# Above this many lookups per word, one scan of the bit vector is cheaper than a search per lookup.
_SCAN_FROM_RANKS_PER_WORD = 2


def encode(values: np.ndarray) -> np.ndarray:
    """Encode as 64-bit words: a header (count, low-bit width, unary word count), the unary words, then the low bits."""
    max_value = int(values.max(initial=0))
    low_bits = min(max((max_value // max(len(values), 1)).bit_length() - 1, 0), 56)
    unary = np.zeros(len(values) + (max_value >> low_bits) + 2, bool)
    unary[(values >> low_bits) + np.arange(1, len(values) + 1)] = True
    low_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    upper = _pack_bits(unary)
    lower = _pack_bits(
        np.unpackbits(low_bytes, axis=1, count=low_bits, bitorder="little").ravel()
    )
    return np.concatenate(
        [
            np.array([len(values), low_bits, len(upper)], "<u8"),
            upper,
            lower,
            np.zeros(1, "<u8"),
        ]
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.append(packed, np.zeros(-len(packed) % 8, np.uint8)).view("<u8")


class _Select:
    """Finds the n-th one (or zero) of a bit vector, using cumulative per-word popcounts computed at construction."""

    def __init__(self, words: np.ndarray, bit: int):
        self.words = words
        self.flip = np.uint64(0 if bit else 2**64 - 1)
        self.before = lengths_to_offsets(np.bitwise_count(words ^ self.flip))
        self.total = int(self.before[-1])

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        return (
            self._scan(ranks)
            if len(ranks) > _SCAN_FROM_RANKS_PER_WORD * len(self.words)
            else self._search(ranks)
        )

    def _scan(self, ranks: np.ndarray) -> np.ndarray:
        bits = np.unpackbits((self.words ^ self.flip).view(np.uint8), bitorder="little")
        return np.flatnonzero(bits.view(bool)).take(ranks)

    def _search(self, ranks: np.ndarray) -> np.ndarray:
        index = np.searchsorted(self.before, ranks, "right") - 1
        word = self.words[index] ^ self.flip
        local_rank = (ranks - self.before[index]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half in (32, 16, 8):
            lower_count = np.bitwise_count(word & (2**half - 1))
            in_upper_half = (local_rank >= lower_count).view(np.uint8)
            local_rank -= lower_count * in_upper_half
            word >>= in_upper_half * np.uint8(half)
            bit_offset += in_upper_half * np.uint8(half)
        return 64 * index + (
            bit_offset + _SET_BITS[(word.view(np.int64) & 255) * 8 + local_rank]
        )


class EliasFano:
    """A read-only view of a sequence produced by ``encode``."""

    def __init__(self, words: np.ndarray):
        self.count, self.low_bits, num_upper_words = words[:3].tolist()
        upper = words[3 : 3 + num_upper_words]
        lower = words[3 + num_upper_words :]
        self._one = _Select(upper, 1)
        self._zero = _Select(upper, 0)
        self._eight_bytes = np.ndarray(lower.nbytes - 7, "<i8", lower, strides=(1,))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._one(indices) - indices - 1 << self.low_bits | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        high = targets >> self.low_bits
        low = targets & (2**self.low_bits - 1)
        indices, end = self._values_before(np.concatenate([high, high + 1])).reshape(
            2, -1
        )
        candidate_low = self._low(indices)
        # Most targets resolve at the first value in their bucket. Binary search the rest of the bucket for the others.
        unresolved = np.flatnonzero((indices < end) & (candidate_low < low))
        indices[unresolved] = lower_bounds = self._bisect(
            indices[unresolved] + 1, end[unresolved], low[unresolved]
        )
        candidate_low[unresolved] = self._low(lower_bounds)
        return indices, (indices < end) & (candidate_low == low)

    def _bisect(
        self, start: np.ndarray, end: np.ndarray, low: np.ndarray
    ) -> np.ndarray:
        """Return the first index in each ``[start, end)`` whose low bits are >= ``low``, or ``end`` if there is none."""
        active = np.flatnonzero(start < end)
        if len(active):
            lower = start[active]
            upper = end[active]
            low = low[active]
            middle = (lower + upper) >> 1
            too_low = self._low(middle) < low
            lower += too_low * (middle + 1 - lower)
            start[active] = self._bisect(
                lower, middle + too_low * (upper - middle), low
            )
        return start

    def _values_before(self, high: np.ndarray) -> np.ndarray:
        high = np.minimum(high, self._zero.total - 1)
        return self._zero(high) - high

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offset = indices * self.low_bits
        return self._eight_bytes[bit_offset >> 3] >> (bit_offset & 7) & (
            2**self.low_bits - 1
        )
