"""One shard of the n-gram trie, based on Pibiri and Venturini (2017).

Level k holds the n-grams of k + 1 words in sorted order, as these arrays:

* ``words``: each node's word id plus the last value stored under the preceding parent, which makes the level
  monotone; Elias-Fano encoded
* ``pointers``: the start offset of the children of each node in the previous level; Elias-Fano encoded
* ``own``: the discounted probability of the n-gram's last word given its context, quantised to 8 bits
* ``rest``: the backoff weight of the n-gram when used as a context, quantised to 8 bits
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np

from foresift.llm.common.arrays import lengths_to_offsets, argsort_rows, run_start_mask
from foresift.llm.language_model.elias_fano import EliasFano, encode

SIGNATURE = b"EFTRIE01"
# Keeps the grouping key small enough to sort in one pass.
_GROUPING_BITS = 42
_DECADES = 16
CERTAIN, IMPOSSIBLE = 0, 255
# Codes are evenly spaced in sqrt(-log10(p)), so large probabilities, which carry most of the mass, are the most precise.
PROBABILITY_OF = np.append(10 ** (-_DECADES * np.linspace(0, 1, IMPOSSIBLE) ** 2), 0.0)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    scaled = np.sqrt(np.clip(np.log10(probabilities) / -_DECADES, 0, 1))
    return np.rint(scaled * (IMPOSSIBLE - 1)).astype(np.uint8)


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation, where a context with count c has weight ``c / (c + strength * c**growth)``.

    ``c**growth`` estimates the number of distinct continuations using Heaps' law. Because a context's weight
    depends only on its count, its continuations can be spread across any number of shards.
    """

    strength: float = 4.0
    growth: float = 0.8

    def reserve(self, counts: np.ndarray) -> np.ndarray:
        return self.strength * counts**self.growth

    def own(self, counts: np.ndarray, context_counts: np.ndarray) -> np.ndarray:
        return counts / (context_counts + self.reserve(context_counts))

    def rest(self, counts: np.ndarray) -> np.ndarray:
        pseudocounts = self.reserve(counts)
        return pseudocounts / (counts + pseudocounts)


def build_levels(
    ngrams: np.ndarray,
    counts: np.ndarray,
    smoothing: Smoothing,
    unigram_probability: Callable[[np.ndarray], np.ndarray],
    corpus_counts: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> dict[str, np.ndarray]:
    """Build a shard's arrays from n-grams (one row per word position, duplicates allowed) and their counts.

    ``corpus_counts`` replaces local counts with corpus-wide counts for prefixes that span multiple shards.
    """
    sort_order = argsort_rows(*ngrams)
    ngrams = ngrams.take(sort_order, axis=1)
    counts = counts[sort_order]
    arrays = {}
    is_run_start = np.zeros(len(counts), bool)
    parents = np.zeros(1, np.int64)
    parent_counts = None
    for level, words in enumerate(ngrams):
        is_run_start |= run_start_mask(words)
        nodes = np.flatnonzero(is_run_start)
        pointers = np.append(np.searchsorted(nodes, parents), len(nodes))
        num_children = np.diff(pointers)
        word_ids = words[nodes]
        node_counts = np.add.reduceat(counts, nodes)
        if level + 1 < len(ngrams):
            node_counts = corpus_counts(
                ngrams[: level + 1].take(nodes, axis=1), node_counts
            )
        arrays[f"words{level}"] = encode(
            word_ids
            + np.repeat(
                lengths_to_offsets(word_ids[pointers[1:] - 1])[:-1], num_children
            )
        )
        arrays[f"pointers{level}"] = encode(pointers)
        probabilities = (
            smoothing.own(node_counts, np.repeat(parent_counts, num_children))
            if level
            else unigram_probability(node_counts)
        )
        arrays[f"own{level}"] = quantise(probabilities)
        if level + 1 < len(ngrams):
            arrays[f"rest{level}"] = quantise(smoothing.rest(node_counts))
        parents, parent_counts = nodes, node_counts
    return arrays


class TrieShard:
    def __init__(self, arrays: Mapping[str, np.ndarray], order: int):
        """Wrap the arrays from ``build_levels``. An empty mapping gives an empty shard."""
        self.arrays, self.order = arrays, order
        self.levels = [
            (EliasFano(arrays[f"pointers{level}"]), EliasFano(arrays[f"words{level}"]))
            for level in range(order if arrays else 0)
        ]

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the codes ``own, rest, own, ..., own`` for each n-gram's prefixes, from shortest to longest.

        An unseen prefix has probability 0 and backoff weight 1.
        The n-grams are first grouped by the low bits of their word ids, so that most can share a prefix lookup.
        """
        codes = np.full((ngrams.shape[1], 2 * self.order - 1), IMPOSSIBLE, np.uint8)
        codes[:, 1::2] = CERTAIN
        low_bits = ngrams & (2 ** (_GROUPING_BITS // self.order) - 1)
        active = argsort_rows(*low_bits)
        nodes = np.zeros(len(codes), np.int64)
        for level, (pointers, words) in enumerate(self.levels):
            word_ids = ngrams[level][active]
            run_starts, run_lengths = _find_runs(nodes, word_ids)
            children = _find_children(
                pointers, words, nodes[run_starts], word_ids[run_starts]
            ).repeat(run_lengths)
            matched = np.flatnonzero(children >= 0)
            active, nodes = active[matched], children[matched]
            codes[:, 2 * level][active] = self.arrays[f"own{level}"][nodes]
            if level + 1 < self.order:
                codes[:, 2 * level + 1][active] = self.arrays[f"rest{level}"][nodes]
        return codes


def _find_children(
    pointers: EliasFano, words: EliasFano, parents: np.ndarray, word_ids: np.ndarray
) -> np.ndarray:
    """Return each word's node under its parent, or -1, using a successor search for the parent's base plus the id."""
    run_starts, run_lengths = _find_runs(parents)
    start, end = pointers[
        np.concatenate([parents[run_starts], parents[run_starts] + 1])
    ].reshape(2, -1)
    base = (start > 0) * words[np.maximum(start - 1, 0)]
    nodes, is_match = words.successor(base.repeat(run_lengths) + word_ids)
    return np.where(
        is_match
        & (start.repeat(run_lengths) <= nodes)
        & (nodes < end.repeat(run_lengths)),
        nodes,
        -1,
    )


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    run_starts = np.flatnonzero(run_start_mask(*columns))
    return run_starts, np.diff(run_starts, append=len(columns[0]))
