"""Delta encoding for large candidate components, so that deltas are replicated to tiles instead of full texts.

Let P be any reference set. We use the consensus of a small sample of members: the shingles that most of them contain.
The choice of P affects performance, never the result.

* Two sets have the same symmetric difference as their symmetric differences from P do, so each member is stored as its
  ``delta`` from P.
* If x lacks ``m(x)`` shingles of P and has ``e(x)`` extra ones, the intersection of x and y has at least
  ``|P| - m(x) - m(y)`` shingles and their union at most ``|P| + e(x) + e(y)``. So all sets with
  ``m + threshold * e <= (1 - threshold) * |P| / 2`` meet the threshold pairwise. They form the ``core`` and need not be
  compared with one another.
* Prefix filtering: two sets that meet the threshold share a shingle within the lowest ``1 - threshold`` fraction of
  each. These shingles are a member's join ``keys``, with those in P collapsed into a single key. In a chain of similar
  sets, distant members share no keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from foresift.llm.common.arrays import rebatch_by_bytes
from foresift.llm.common.shingles import shingle_sets
from foresift.llm.common.staging import Staging
from foresift.operators.joins import join_lookup
from foresift.operators.ordering import top_k_per_group

_CONSENSUS_SAMPLE_SIZE = 9
_PASSTHROUGH_COLUMNS = ["set_id", "home", "copies", "shingles"]
_ADDED_COLUMN_TYPES = {
    "core": "boolean",
    "delta": "binary",
    "keys": "array<bigint>",
    "lowest": "bigint",
}


def delta_encode_members(
    members: DataFrame, staging: Staging, shingle_words: int, threshold: float
) -> DataFrame:
    """Replace each member's ``text`` with ``core``, ``delta``, ``keys`` and ``lowest`` (its minimum shingle hash)."""

    def compute_consensus(sample: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            shingle_sets(sample["text"], shingle_words)[0], return_counts=True
        )
        return pa.table(
            {
                "home": sample["home"][:1],
                "typical": [shingles[2 * counts > len(sample)].tobytes()],
            }
        )

    sampled_members = top_k_per_group(
        members, ["home"], [xxhash64("set_id")], _CONSENSUS_SAMPLE_SIZE, "turn"
    )
    consensus_sets = staging.store(
        sampled_members.groupBy("home").applyInArrow(
            compute_consensus, "home bigint, typical binary"
        )
    )
    schema = ", ".join(
        map(
            " ".join,
            (
                dict.fromkeys(_PASSTHROUGH_COLUMNS, "bigint") | _ADDED_COLUMN_TYPES
            ).items(),
        )
    )
    return join_lookup(members, consensus_sets, "home").mapInArrow(
        partial(_delta_encode_batches, shingle_words, threshold), schema
    )


def _delta_encode_batches(
    shingle_words: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def encode_member(shingles: np.ndarray, consensus: np.ndarray) -> tuple:
        in_consensus = np.isin(shingles, consensus, assume_unique=True)
        num_shared = int(in_consensus.sum())
        prefix = slice(int((1 - threshold) * len(shingles)) + 2)
        deviation = (
            len(consensus) - num_shared + threshold * (len(shingles) - num_shared)
        )
        return (
            2 * deviation < (1 - threshold) * len(consensus) - 1e-6,
            np.setxor1d(shingles, consensus, assume_unique=True).tobytes(),
            np.unique(shingles[prefix] * ~in_consensus[prefix]).view(np.int64),
            shingles.view(np.int64)[0],
        )

    for batch in rebatch_by_bytes(batches, "text"):
        hashes, offsets = shingle_sets(batch["text"], shingle_words)
        consensus_sets = (
            np.frombuffer(value.as_buffer(), np.uint64) for value in batch["typical"]
        )
        columns = zip(
            *map(encode_member, np.split(hashes, offsets[1:-1]), consensus_sets),
            strict=True,
        )
        yield pa.record_batch(
            [*batch.select(_PASSTHROUGH_COLUMNS).columns, *map(pa.array, columns)],
            [*_PASSTHROUGH_COLUMNS, *_ADDED_COLUMN_TYPES],
        )
