"""Assign n-grams to trie shards.

An n-gram is partitioned by the hash of its shortest prefix that is not hot (very frequent). A typical word thus keeps
its whole subtree in one shard, while the subtree of a hot word or phrase is spread across all shards to avoid skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foresift.llm.common.arrays import (
    lengths_to_offsets,
    concat_ranges,
    argsort_rows,
    run_start_mask,
    mix64,
)
from foresift.llm.language_model.courier import iter_single_rows
from foresift.llm.language_model.parcels import unpack
from foresift.llm.language_model.vocabulary import UNKNOWN, get_document_values

# A hot prefix must exceed 1 / _MAX_HOT_PREFIXES of all tokens, which bounds the list shipped to every task.
_MAX_HOT_PREFIXES = 2**20


@dataclass(frozen=True)
class Routing:
    """Shard routing table. ``crowded`` holds the hot prefixes' keys, and ``crowded_counts`` their corpus counts."""

    order: int
    shards: int
    crowded: np.ndarray
    crowded_counts: np.ndarray

    def keys(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's partition key, and the indices of the n-grams whose key covers all their words."""
        keys = prefix_keys = _extend_prefix_keys(0, ngrams[0])
        active = np.arange(len(keys))
        for word_ids in ngrams[1:]:
            hot_indices = np.flatnonzero(pc.is_in(prefix_keys, pa.array(self.crowded)))
            active = active[hot_indices]
            keys[active] = prefix_keys = _extend_prefix_keys(
                prefix_keys[hot_indices], word_ids[active]
            )
        return keys, active

    def corpus_counts(self, prefixes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        keys, candidates = self.keys(prefixes)
        hot_indices = self._crowd_of(keys[candidates])
        counts = counts.copy()
        counts[candidates[hot_indices >= 0]] = self.crowded_counts[
            hot_indices[hot_indices >= 0]
        ]
        return counts

    def arrange(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the deduplicated n-grams sorted by shard, their shard ids, and each input's index in that result."""
        shard_ids = (self.keys(ngrams)[0] & (2**31 - 1)) * self.shards >> 31
        hashes = reduce(
            lambda acc, word_ids: (acc + word_ids) * 0x2545F4914F6CDD1D,
            ngrams,
            np.int64(0),
        )
        sort_order = argsort_rows(shard_ids, hashes >> 32 & (2**24 - 1))
        ngrams = ngrams.take(sort_order, axis=1)
        inverse = np.empty(len(sort_order), np.int32)
        is_run_start = run_start_mask(*ngrams)
        inverse[sort_order] = np.cumsum(is_run_start, dtype=np.int32) - 1
        return (
            ngrams.compress(is_run_start, axis=1),
            shard_ids[sort_order.compress(is_run_start)],
            inverse,
        )

    def _crowd_of(self, keys: np.ndarray) -> np.ndarray:
        return pc.index_in(keys, pa.array(self.crowded)).fill_null(-1).to_numpy()


def _extend_prefix_keys(keys: np.ndarray | int, word_ids: np.ndarray) -> np.ndarray:
    return mix64(keys + word_ids).view(np.int64)


def extract_block_ngrams(
    block: pa.RecordBatch | pa.Table, order: int, *, training_only: bool
) -> np.ndarray:
    """Return one column per token, holding the n-gram that starts at the previous token.

    Each text is padded with the end token on both sides. No lookup can match past an unknown word, so the rest of
    such an n-gram is set to ``UNKNOWN`` too, which lets these n-grams be deduplicated.
    """
    tokens = unpack(block["tokens"])
    lengths = get_document_values(block, "n_tokens")
    padded = np.full(
        len(tokens) + order * len(lengths),
        tokens[-1],
        np.int32 if tokens.max() < 2**31 else np.int64,
    )
    starts = concat_ranges(lengths_to_offsets(lengths + order)[:-1], lengths)
    padded[starts + 1] = tokens
    if training_only:
        starts = starts[np.repeat(get_document_values(block, "training"), lengths)]
    ngrams = np.stack([padded[position:][starts] for position in range(order)])
    for previous, current in pairwise(ngrams):
        current[previous == UNKNOWN] = UNKNOWN
    return ngrams


def plan_routing(
    blocks: DataFrame,
    vocabulary: DataFrame,
    num_tokens: int,
    order: int,
    shard_tokens: int,
) -> Routing:
    """Build the routing table by finding the hot prefixes, whose counts exceed a quarter of a shard.

    Hot words are read from the vocabulary. Longer prefixes take one scan of the blocks per length.
    """
    is_hot = col("count") > max(shard_tokens / 4, num_tokens / _MAX_HOT_PREFIXES)
    hot_words = vocabulary.filter(is_hot).select("id", "count").toArrow()
    num_shards = max(-(-num_tokens // shard_tokens), 1)
    routing = Routing(
        order,
        num_shards,
        _extend_prefix_keys(0, hot_words["id"].to_numpy()),
        hot_words["count"].to_numpy(),
    )
    num_found = len(hot_words)
    for length in range(2, order):
        if not num_found:
            break
        hot_prefixes = (
            _count_candidate_prefixes(blocks, routing, length).filter(is_hot).toArrow()
        )
        keys = np.append(routing.crowded, hot_prefixes["key"])
        counts = np.append(routing.crowded_counts, hot_prefixes["count"])
        routing = replace(routing, crowded=keys, crowded_counts=counts)
        num_found = len(hot_prefixes)
    return routing


def _count_candidate_prefixes(
    blocks: DataFrame, routing: Routing, length: int
) -> DataFrame:
    """Count the occurrences of each candidate hot prefix: a shorter hot prefix followed by a hot word."""

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_single_rows(batches):
            ngrams = extract_block_ngrams(block, length, training_only=True)
            keys, candidates = routing.keys(ngrams)
            candidates = candidates[
                np.isin(_extend_prefix_keys(0, ngrams[-1][candidates]), routing.crowded)
            ]
            yield pa.record_batch(
                list(np.unique(keys[candidates], return_counts=True)), ["key", "count"]
            )

    partial_counts = blocks.select("tokens", "n_tokens", "training").mapInArrow(
        count_per_block, "key bigint, count bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
