"""Split texts into short segments so that equal windows always fall in segments with the same anchor.

A window's anchor is its minimizer: the fixed-length substring with the lowest hash (Roberts et al., 2004). It depends
only on the window's bytes. A segment is a run of consecutive windows that share an anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from foresift.llm.common.arrays import run_start_mask, mix64
from foresift.llm.common.words import uint64_windows, span_hashes

_POSITION_BITS = 17
# Small enough for the intermediate arrays to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 2**15
MAX_WINDOW_BYTES = 2**15


class Segments(NamedTuple):
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> Segments:
    """Return each segment's text index, start offset within that text, window count and anchor hash."""
    change_points, anchor_starts = _minimizers(data, window, anchor_bytes)
    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([change_points, offsets, window_ends]))
    bounds = bounds[run_start_mask(bounds)]
    text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_text = bounds[:-1] < window_ends[text_idx]
    text_idx = text_idx[in_text]
    starts = bounds[:-1][in_text]
    n_windows = np.diff(bounds)[in_text]
    anchor_starts = anchor_starts[np.searchsorted(change_points, starts, "right") - 1]
    hashes = mix64(span_hashes(data, anchor_starts, anchor_starts + anchor_bytes))
    return Segments(
        text_idx, starts - offsets[text_idx], n_windows, hashes.view(np.int64)
    )


def _minimizers(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions in ``data`` where the anchor changes, and the start offset of each new anchor."""
    packed_bytes = uint64_windows(data)
    n_windows = len(data) - window + 1
    results = [np.zeros((2, 0), np.int64)]
    for start in range(0, n_windows, _WINDOW_BATCH_SIZE):
        width = min(anchor_bytes, 8)
        end = min(start + _WINDOW_BATCH_SIZE, n_windows)
        keys = packed_bytes[start : end + window - width] << 8 * (8 - width)
        while width < anchor_bytes:
            step = min(width, anchor_bytes - width)
            keys = _mix_keys(keys[:-step]) + keys[step:]
            width = width + step
        # Store the position in the low bits so that ties between equal hashes go to the leftmost one.
        keys = _mix_keys(keys) >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(keys), dtype=np.uint64
        )
        width, n_candidates = 1, window - anchor_bytes + 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width = width + step
        change_points = np.flatnonzero(run_start_mask(keys))
        results.append(
            start
            + np.stack(
                [
                    change_points,
                    keys[change_points].view(np.int64) & (2**_POSITION_BITS - 1),
                ]
            )
        )
    change_points, anchor_starts = np.concatenate(results, axis=1)
    return (
        change_points[run_start_mask(anchor_starts)],
        anchor_starts[run_start_mask(anchor_starts)],
    )


def _mix_keys(keys: np.ndarray) -> np.ndarray:
    return (keys ^ keys >> 32) * 0x9E3779B97F4A7C15
