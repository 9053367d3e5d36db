"""Word splitting, extraction and hashing for concatenated UTF-8 texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from foresift.llm.common.arrays import (
    binary_column,
    rebatch_by_bytes,
    flatten_bytes,
    segment_sums,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + (data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32)


def word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of whitespace-delimited words, with per-text offsets into those arrays."""
    return marked_spans(~is_space(data), offsets)


def marked_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of True, split at ``offsets``, and the number of runs before each offset."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return (
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract the bytes of each span. Spans must be in ascending order and must not overlap."""
    boundaries = np.full(2 * len(starts) + 1, len(data))
    boundaries[:-1:2], boundaries[1::2] = starts, ends
    return binary_column(data, boundaries).take(np.arange(0, 2 * len(starts), 2))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    windows = uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(windows[starts] & _LOW_BYTES[np.minimum(lengths, 8)]) + lengths.view(
        np.uint64
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, extra_blocks)
    block_offsets = 8 * concat_ranges(1, extra_blocks)
    blocks = (
        windows[starts[span_idx] + block_offsets]
        & _LOW_BYTES[np.minimum(lengths[span_idx] - block_offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(blocks ^ mix64(block_offsets)), lengths_to_offsets(extra_blocks)
    )
    return hashes


def _count_words(texts: pa.Array) -> pa.Array:
    batches = rebatch_by_bytes([pa.record_batch({"text": texts})], "text")
    counts = [
        np.diff(word_spans(*flatten_bytes(batch["text"]))[2]) for batch in batches
    ]
    return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))


def word_count(text: Column) -> Column:
    """Count the words in each value of a non-null binary column."""
    return arrow_udf(_count_words, "bigint")(text)
