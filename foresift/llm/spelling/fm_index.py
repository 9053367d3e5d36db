"""A bidirectional FM-index (Lam et al., 2009) over a delimited word list, with vectorised multi-pattern search.

Each pattern is stored as a column of three integers: the start of its suffix array interval in the text, the start of
the reversed pattern's interval in the reversed text, and their common size. This allows extension in either direction.
"""

from __future__ import annotations

import numpy as np

from foresift.llm.common.arrays import lengths_to_offsets, run_start_mask

DELIMITER = 0
LEFT, RIGHT = -1, 1
START, MIRROR_START, SIZE = range(3)


def burrows_wheeler(text: np.ndarray) -> np.ndarray:
    """Compute the Burrows-Wheeler transform by prefix doubling. All rotations of ``text`` must be distinct."""
    keys, prefix_length = text.astype(np.int64), 1
    while True:
        while 2 * (bits := int(keys.max()).bit_length()) < 64 and prefix_length < len(
            text
        ):
            keys = keys << bits | np.roll(keys, -prefix_length)
            prefix_length = 2 * prefix_length
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        if is_run_start.all():
            return text[order - 1]
        keys[order] = np.cumsum(is_run_start) - 1


class _WaveletMatrix:
    """Answers rank queries over ranges of a Burrows-Wheeler transform in one step per symbol bit."""

    def __init__(self, symbols: np.ndarray):
        first_rank = lengths_to_offsets(np.bincount(symbols))[:-1]
        self.ones = {}
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_set = (symbols >> bit & 1).astype(bool)
            self.ones[bit] = lengths_to_offsets(is_set).astype(np.int32)
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])
        # After the last level, equal symbols are contiguous and ordered by the suffixes they start.
        run_starts = np.flatnonzero(run_start_mask(symbols))
        first_rank[symbols[run_starts]] -= run_starts
        self.to_rank = first_rank.astype(np.int32)

    def follow(
        self, start: np.ndarray, size: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Apply the LF mapping. Return each new interval's start and size, and the range's count of smaller symbols."""
        n_smaller = np.zeros_like(start)
        for bit, ones in self.ones.items():
            ones_before = ones.take(start)
            is_set = symbols >> bit & 1
            n_ones = ones.take(start + size) - ones_before
            start, size = start - ones_before, size - n_ones
            n_smaller += is_set * size
            start += is_set * (len(ones) - 1 - ones[-1] + ones_before - start)
            size += is_set * (n_ones - size)
        return start + self.to_rank.take(symbols), size, n_smaller

    def follow_all(self, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the range index, symbol and ``follow`` result for every distinct symbol in each range."""
        nodes = np.array(
            [np.arange(len(start)), 0 * start, start, size, 0 * start], np.int32
        )
        for bit, ones in self.ones.items():
            range_idx, symbol, start, size, n_smaller = nodes
            ones_before = ones.take(start)
            n_ones = ones.take(start + size) - ones_before
            left = [range_idx, symbol, start - ones_before, size - n_ones, n_smaller]
            right = [
                range_idx,
                symbol | 1 << bit,
                len(ones) - 1 - ones[-1] + ones_before,
                n_ones,
                n_smaller + size - n_ones,
            ]
            nodes = np.hstack(
                [
                    np.compress(size > n_ones, left, axis=1),
                    np.compress(n_ones > 0, right, axis=1),
                ]
            )
        range_idx, symbol, start, size, n_smaller = nodes
        return range_idx, symbol, start + self.to_rank.take(symbol), size, n_smaller


class BidirectionalIndex:
    """FM-index of distinct, non-empty words in code point order, stored as a cyclic text with a delimiter after each.

    The interval of a word enclosed in delimiters starts at that word's index, so no suffix array is needed.
    """

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = lengths_to_offsets(self.lengths + 1)[:-1]
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        alphabet = np.cumsum(np.bincount(code_points) > 0, dtype=np.int32)
        self.text = np.insert(alphabet[code_points], np.cumsum(self.lengths), DELIMITER)
        self._before = {
            LEFT: _WaveletMatrix(burrows_wheeler(self.text)),
            RIGHT: _WaveletMatrix(burrows_wheeler(self.text[::-1])),
        }

    def empty_patterns(self, count: int) -> np.ndarray:
        return np.repeat(
            np.array([[0], [0], [len(self.text)]], np.int32), count, axis=1
        )

    def extend(
        self, patterns: np.ndarray, symbols: np.ndarray, direction: int
    ) -> np.ndarray:
        """Extend each pattern by one symbol in ``direction``. A pattern with no match gets size 0."""
        current_start, opposite_start = patterns[:SIZE][::-direction]
        start, size, n_smaller = self._before[direction].follow(
            current_start, patterns[SIZE], symbols
        )
        return np.array([*(start, opposite_start + n_smaller)[::-direction], size])

    def branches(
        self, patterns: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pattern index, symbol and new pattern of every matching one-symbol extension in ``direction``."""
        current_start, opposite_start = patterns[:SIZE][::-direction]
        pattern_idx, symbol, start, size, n_smaller = self._before[
            direction
        ].follow_all(current_start, patterns[SIZE])
        return (
            pattern_idx,
            symbol,
            np.array(
                [*(start, opposite_start[pattern_idx] + n_smaller)[::-direction], size]
            ),
        )
