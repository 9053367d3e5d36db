"""Search scheme for edit distance 1 (Kucherov, Salikhov and Tsur, 2016).

A single edit leaves one half of the word unchanged. That half is matched exactly, from the middle out to its
delimiter, which narrows the interval before any branching. The search then reverses direction and matches the other
half, allowing one edit.

Each pair is reported once: an insertion is found as a deletion from the longer word, a substitution is found from the
word with the smaller letter, and only the last letter in a run of equal letters can be deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from foresift.llm.spelling.fm_index import (
    DELIMITER,
    LEFT,
    RIGHT,
    SIZE,
    START,
    BidirectionalIndex,
)


def find_one_edit_pairs(
    index: BidirectionalIndex,
    word_ids: np.ndarray,
    is_deletion: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> np.ndarray:
    """Return a two-row array of word ids, pairing entries of ``word_ids`` with indexed words one edit away.

    The edit is at a position in ``[start, end)``. It is a deletion where ``is_deletion`` is set, else a substitution.
    """
    pairs = [np.zeros((2, 0), np.int64)]
    in_right_half = start + end > index.lengths[word_ids]
    for direction, mask, offset in (
        (RIGHT, in_right_half, start),
        (LEFT, ~in_right_half, end - 1),
    ):
        pos = (index.starts[word_ids] + offset)[mask]
        _, seeds = _match_to_delimiter(
            index, index.empty_patterns(len(pos)), pos - direction, -direction
        )
        for query_idx, match_ids in _extend_with_one_edit(
            index, seeds, pos, (end - start)[mask], is_deletion[mask], direction
        ):
            pairs.append(np.array([word_ids[mask][query_idx], match_ids]))
    return np.hstack(pairs)


def _match_to_delimiter(
    index: BidirectionalIndex, patterns: np.ndarray, pos: np.ndarray, direction: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each pattern with the text from ``pos`` to a delimiter. Return the indices and patterns that match."""
    active = np.arange(len(pos))
    completed = np.zeros_like(patterns)
    while len(active):
        symbols = index.text[pos]
        patterns = index.extend(patterns, symbols, direction)
        at_delimiter = symbols == DELIMITER
        completed[:, active[at_delimiter]] = patterns[:, at_delimiter]
        pending = np.flatnonzero(~at_delimiter & (patterns[SIZE] > 0))
        active = active[pending]
        patterns = patterns.take(pending, axis=1)
        pos = pos[pending] + direction
    matched_idx = np.flatnonzero(completed[SIZE])
    return matched_idx, completed.take(matched_idx, axis=1)


def _extend_with_one_edit(
    index: BidirectionalIndex,
    patterns: np.ndarray,
    pos: np.ndarray,
    steps: np.ndarray,
    is_deletion: np.ndarray,
    direction: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Try the edit at each of ``steps`` positions starting at ``pos``. Yield query indices and matching word ids."""
    active = np.arange(len(pos))
    while len(active):
        query_symbols = index.text[pos]
        substitution_idx = np.flatnonzero(~is_deletion[active])
        pattern_idx, new_symbols, substituted = index.branches(
            patterns.take(substitution_idx, axis=1), direction
        )
        is_larger = new_symbols > query_symbols[substitution_idx[pattern_idx]]
        deletion_idx = np.flatnonzero(
            is_deletion[active] & (query_symbols != index.text[pos + 1])
        )
        edited_idx = np.concatenate(
            [substitution_idx[pattern_idx[is_larger]], deletion_idx]
        )
        edited_patterns = np.hstack(
            [substituted[:, is_larger], patterns[:, deletion_idx]]
        )
        matched_idx, matches = _match_to_delimiter(
            index, edited_patterns, pos[edited_idx] + direction, direction
        )
        if len(matched_idx):
            yield active[edited_idx[matched_idx]], matches[START]

        # Prune patterns with a single occurrence, since they only match the query word itself.
        patterns = index.extend(patterns, query_symbols, direction)
        pending = np.flatnonzero((steps > 1) & (patterns[SIZE] > 1))
        active = active[pending]
        patterns = patterns.take(pending, axis=1)
        pos = pos[pending] + direction
        steps = steps[pending] - 1
