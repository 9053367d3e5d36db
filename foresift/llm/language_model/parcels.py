"""Pack many small integers into one binary value, so a shuffle moves one row per destination, not per integer.

Integers are varint-encoded: seven bits per byte, least significant first, with the continuation bit set on all bytes
but the last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from foresift.llm.common.arrays import (
    binary_column,
    flatten_bytes,
    segment_sums,
    lengths_to_offsets,
    run_start_mask,
)


def pack(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Varint-encode non-negative ``values`` into one binary value per ``offsets`` segment (one segment by default)."""
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    remaining = values.astype(np.min_scalar_type(values.max(initial=0)))
    width = max(-(-int(remaining.max(initial=0)).bit_length() // 7), 1)
    encoded = np.empty((len(values), width), np.uint8)
    byte_mask = np.ones((len(values), width), bool)
    sizes = np.ones(len(values), np.uint8)
    for byte_index in range(width - 1):
        byte_mask[:, byte_index + 1] = has_more = remaining > 127
        encoded[:, byte_index] = remaining.astype(np.uint8) | has_more.view(
            np.uint8
        ) * np.uint8(128)
        sizes += has_more
        remaining >>= 7
    encoded[:, -1] = remaining
    return binary_column(
        encoded.ravel().compress(byte_mask.ravel()),
        lengths_to_offsets(segment_sums(sizes, offsets, np.int64)),
    )


def unpack(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode all varints in a binary column into a flat integer array."""
    padded = np.pad(flatten_bytes(column)[0], (1, 4))
    uint32_windows = np.ndarray(len(padded) - 4, "<u4", padded, offset=1, strides=(1,))
    return _read_at(uint32_windows, np.flatnonzero(padded[:-5] < 128))


def value_offsets(packed: np.ndarray) -> np.ndarray:
    """Return the start offset of each varint in ``packed``, followed by the end offset of the last."""
    return np.append(0, np.flatnonzero(packed < 128) + 1)


def _read_at(uint32_windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    words = uint32_windows[starts]
    stop_bits = ~words & 0x80808080
    words &= stop_bits ^ (stop_bits - 1)
    words = words & 0x007F007F | words >> 1 & 0x3F803F80
    values = (words & 0x3FFF | words >> 2 & 0x0FFFC000).astype(np.int64)
    if len(incomplete := np.flatnonzero(stop_bits == 0)):
        values[incomplete] |= _read_at(uint32_windows, starts[incomplete] + 4) << 28
    return values


def group_by_shard(shard_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of the sorted ``shard_ids`` and the row offsets of their groups."""
    starts = np.flatnonzero(run_start_mask(shard_ids))
    return shard_ids[starts], np.append(starts, len(shard_ids))
