"""NumPy helpers for ragged arrays. For ``n`` segments, ``offsets`` always has ``n + 1`` entries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Per-row overhead in bytes, so that batches of very small rows are also bounded.
_ROW_BYTES = 256


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype or values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows of non-negative integers, with the first column most significant.

    Sorting a single integer array is several times faster than ``lexsort``, so each pass bit-packs the row index and
    as many columns as will fit into one sort key.
    """
    num_rows = len(columns[0])
    order, index_bits = None, num_rows.bit_length()
    pending = [(column, int(column.max(initial=0)).bit_length()) for column in columns]
    if any(index_bits + bits > 63 for _, bits in pending):
        return np.lexsort(columns[::-1])
    while pending:
        packed = np.zeros(num_rows, np.int64)
        used_bits = index_bits
        while pending and used_bits + pending[-1][1] <= 63:
            column, bits = pending.pop()
            packed |= column.astype(np.int64, copy=False) << used_bits
            used_bits += bits
        packed = packed if order is None else packed.take(order)
        packed |= np.arange(num_rows)
        packed.sort()
        packed &= (1 << index_bits) - 1
        order = packed if order is None else order.take(packed)
    return order


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is well mixed and invertible."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def bounded_spans(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive spans ``[start, end)`` totalling at most ``max_size``. An oversized item gets its own span."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def flatten_bytes(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's concatenated bytes and value offsets. The column must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = (
            strings.chunk(0) if strings.num_chunks == 1 else strings.combine_chunks()
        )
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one entry per segment, without copying ``values``."""
    offset_buf = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offset_buf, pa.py_buffer(values.view(np.uint8))],
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Split batches at roughly ``limit`` bytes of a binary column to bound the size of derived arrays."""
    for batch in batches:
        for start, end in bounded_spans(
            np.diff(flatten_bytes(batch[column])[1]) + _ROW_BYTES, limit
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key``, splitting at the first key boundary after every ``min_rows`` rows."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending[key].to_numpy()
        while len(keys) > min_rows and (
            split_idx := np.searchsorted(keys, keys[min_rows - 1], "right")
        ) < len(keys):
            yield pending.slice(0, split_idx)
            pending = pending.slice(split_idx)
            keys = keys[split_idx:]
    if pending is not None and len(pending):
        yield pending
