"""Shingle sets (hashed word n-grams) and their MinHash signatures."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from foresift.llm.common.arrays import (
    bounded_spans,
    flatten_bytes,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
    mix64,
)
from foresift.llm.common.words import lower_ascii, span_hashes, word_spans

_SHINGLE_CHUNK_SIZE = 2**16


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's word n-grams, with per-text offsets.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``ngram_size`` words yields one
    shingle, or none if it has no words.
    """
    data, offsets = flatten_bytes(texts)
    starts, ends, word_offsets = word_spans(data, offsets)
    word_counts = np.diff(word_offsets)
    padded_starts = word_offsets[:-1] + ngram_size * np.arange(len(word_counts))
    padded = np.zeros(len(starts) + ngram_size * (len(word_counts) + 1), np.uint64)
    padded[concat_ranges(padded_starts, word_counts)] = span_hashes(
        lower_ascii(data), starts, ends
    )
    rolling_hashes = np.zeros(len(padded) - ngram_size, np.uint64)
    for shift in range(ngram_size):
        rolling_hashes *= 0x9E3779B97F4A7C15
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(word_counts - ngram_size + 1, word_counts > 0)
    hashes = mix64(rolling_hashes[concat_ranges(padded_starts, counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_idx = np.flatnonzero(run_start_mask(hashes, owners(counts)))
    return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)


def min_hashes(
    hashes: np.ndarray, offsets: np.ndarray, num_perm: int, seed: int
) -> np.ndarray:
    """Return ``num_perm`` MinHash values per set. The match probability per position is the Jaccard similarity."""
    multipliers = mix64(np.arange(num_perm) + num_perm * seed).astype(np.uint32) | 1
    sigs = np.zeros((num_perm, len(offsets) - 1), np.uint32)
    hashes32 = hashes.astype(np.uint32)
    sizes = np.diff(offsets)
    for start, end in bounded_spans(sizes, _SHINGLE_CHUNK_SIZE):
        non_empty = start + np.flatnonzero(sizes[start:end])
        chunk = hashes32[offsets[start] : offsets[end]]
        set_starts = offsets[non_empty] - offsets[start]
        for min_values, multiplier in zip(sigs, multipliers, strict=True):
            min_values[non_empty] = np.minimum.reduceat(chunk * multiplier, set_starts)
    return np.ascontiguousarray(sigs.T).view(np.int32)
