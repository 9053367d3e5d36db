"""Canonical, length-limited Huffman coding with independently decodable blocks."""

from __future__ import annotations

import numpy as np

from foresift.llm.common.arrays import (
    segment_sums,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
)

# A code plus its bit offset within the first byte (up to 7 bits) must fit in 32 bits.
MAX_CODE_LENGTH = 24


def limited_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_length`` bits.

    Uses package-merge (Larmore and Hirschberg, 1990). Symbols with a zero count get length 0, meaning no code.
    """
    symbols = np.flatnonzero(counts)
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(symbols) > 2**max_length:
        raise ValueError(
            f"{len(symbols)} symbols cannot be coded with a limit of {max_length} bits"
        )
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    leaf_masks, packages = [], np.zeros(0, np.int64)
    for _ in range(max_length):
        weights = np.concatenate([counts[symbols], packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(symbols))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(symbols) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[symbols[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman codec built from code lengths. Codes are ordered by length, then by symbol.

    Each sequence is byte-aligned, written most significant bit first, and split into blocks of ``block_size`` symbols.
    A block's checkpoint is the bit offset of its first code, which allows it to be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_size: int):
        self.lengths = lengths
        self.block_size = block_size
        self.width = int(lengths.max(initial=1))
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
        entry_counts = 1 << (self.width - lengths[symbols].astype(np.int64))
        self.left_aligned = np.zeros(len(lengths), np.uint64)
        self.left_aligned[symbols] = lengths_to_offsets(entry_counts)[:-1].astype(
            np.uint64
        ) << (64 - self.width)
        # Decode table indexed by the next `width` bits. Entries pack the symbol with its code length (low five bits).
        self.table = np.repeat(
            (symbols << 5 | lengths[symbols]).astype(np.uint32), entry_counts
        )

    def block_counts(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes // self.block_size)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode non-empty sequences and return the payload, byte offsets and sequence-relative block checkpoints."""
        symbols = symbols.astype(np.intp)
        bit_lengths = self.lengths[symbols]
        bit_lengths[offsets[1:] - 1] += (
            -segment_sums(bit_lengths, offsets, np.int64) % 8
        ).astype(np.uint8)
        bit_offsets = lengths_to_offsets(bit_lengths)
        shifted_codes = self.left_aligned[symbols] >> (bit_offsets[:-1] & 31).view(
            np.uint64
        )
        packed_codes = np.bitwise_or.reduceat(
            shifted_codes, np.flatnonzero(run_start_mask(bit_offsets[:-1] >> 5))
        )
        words = np.zeros(len(packed_codes) + 1, np.uint32)
        words[:-1] = packed_codes >> 32
        words[1:] |= packed_codes.astype(np.uint32)
        n_blocks = self.block_counts(np.diff(offsets))
        seq_starts = np.repeat(offsets[:-1], n_blocks)
        checkpoints = (
            bit_offsets[seq_starts + self.block_size * concat_ranges(0, n_blocks)]
            - bit_offsets[seq_starts]
        )
        return (
            words.astype(">u4").view(np.uint8),
            bit_offsets[offsets] // 8,
            checkpoints,
        )

    def decode(
        self, payload: np.ndarray, checkpoints: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode sequences of the given sizes from blocks starting at the ascending bit offsets in ``checkpoints``.

        Decoding is vectorized across blocks, with one table lookup per step.
        """
        n_blocks = self.block_counts(sizes)
        block_sizes = np.minimum(
            sizes[owners(n_blocks)] - self.block_size * concat_ranges(0, n_blocks),
            self.block_size,
        )
        first_byte = checkpoints[0] // 8
        last_byte = (checkpoints[-1] + self.block_size * self.width) // 8
        padded = np.concatenate(
            [payload[first_byte : last_byte + 1], np.zeros(4, np.uint8)]
        )
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        block_order = np.argsort(-block_sizes, kind="stable")
        bit_offsets = checkpoints[block_order] - 8 * first_byte
        decoded = np.empty((block_sizes.max(), len(block_sizes)), np.uint32)
        for step, n_active in enumerate(
            np.searchsorted(-block_sizes[block_order], -np.arange(len(decoded)))
        ):
            bit_offsets = bit_offsets[:n_active]
            lookahead = windows[bit_offsets >> 3] >> (
                32 - self.width - (bit_offsets & 7)
            )
            entries = self.table[lookahead & ((1 << self.width) - 1)]
            decoded[step, :n_active] = entries >> 5
            bit_offsets += entries & 31
        return decoded.T[np.argsort(block_order)][
            np.arange(len(decoded)) < block_sizes[:, None]
        ]
