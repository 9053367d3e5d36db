"""Shuffle requests from document blocks to shards, and route the responses back.

The numbers of blocks and shards both grow with the corpus, so one row per (block, shard) pair would soon hold a single
item. Above ``fan_out`` shards, the shuffle therefore runs in two stages. Each block emits one row per shard range, the
rows of a range are grouped into bundles of about one block's size, and each bundle emits one row per shard. The fan-out
of each stage is the square root of the shard count. Shards treat a bundle like a block, and the bundle's index (the
``ledger`` column) maps the responses back to their source blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, length, pmod, xxhash64

from foresift.llm.common.arrays import (
    binary_column,
    flatten_bytes,
    segment_sums,
    lengths_to_offsets,
    concat_ranges,
)
from foresift.llm.common.staging import Staging
from foresift.llm.language_model.parcels import group_by_shard, pack, unpack
from foresift.operators.joins import join_lookup

# Up to this many shards, a block of a few megabytes still yields hundreds of items per request.
FAN_OUT = 2**11
RESPONSE_SCHEMA = "block bigint, shard bigint, replies binary"

Batches = Iterator[pa.RecordBatch]
BlockPartitioner = Callable[[pa.RecordBatch], pa.RecordBatch]


def iter_single_rows(batches: Batches) -> Batches:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


@dataclass(frozen=True)
class ShardRequests:
    """Each row of ``parcels`` is a request: target ``shard``, source ``block``, ``items`` count and payload columns."""

    parcels: DataFrame
    ledgers: DataFrame | None = None

    def handed_back(
        self, responses: DataFrame, item_offsets: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Route responses, one ``RESPONSE_SCHEMA`` row per request, back to their source blocks.

        When sorted by shard, the returned rows follow the order of each block's items. ``item_offsets`` takes the
        response bytes and returns the start offset of each item's response, followed by the end offset of the last.
        """
        if self.ledgers is None:
            return responses

        def split_by_block(bundle: pa.Table, bundle_responses: pa.Table) -> pa.Table:
            bundle = bundle.sort_by("block")
            data = flatten_bytes(bundle_responses.sort_by("shard")["replies"])[0]
            order, _, item_counts, *_ = _read_bundle_index(bundle)
            sizes = np.diff(item_offsets(data)[lengths_to_offsets(item_counts[order])])
            payloads = _regroup_bytes(
                data,
                sizes,
                np.argsort(order),
                lengths_to_offsets(bundle["n_parcels"].to_numpy()),
            )
            return bundle.select(["block", "shard"]).append_column("replies", payloads)

        return (
            self.ledgers.groupBy("bundle")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(split_by_block, RESPONSE_SCHEMA)
        )


@dataclass(frozen=True)
class ShardExchange:
    staging: Staging
    bundle_bytes: int
    fan_out: int = FAN_OUT

    def send(
        self,
        blocks: DataFrame,
        partitioner: BlockPartitioner,
        payload_cols: Sequence[str],
        num_shards: int,
    ) -> ShardRequests:
        """Partition blocks into per-shard requests, bundling them if there are more than ``fan_out`` shards.

        ``partitioner`` splits one block into requests in ascending shard order. Values in the binary ``payload_cols``
        must be safe to concatenate. Each shard range is salted into bundles according to its measured size in bytes,
        so a skewed range gets more bundles rather than larger ones.
        """
        payload_schema = ", ".join(f"{name} binary" for name in payload_cols)
        range_size = math.isqrt(num_shards - 1) + 1
        request_schema = f"shard bigint, block bigint, items bigint, {payload_schema}"
        if num_shards <= self.fan_out:
            return ShardRequests(
                blocks.mapInArrow(
                    lambda batches: map(partitioner, iter_single_rows(batches)),
                    request_schema,
                )
            )

        def partition_by_range(batches: Batches) -> Batches:
            return (
                _bundle_by_shard_range(partitioner(block), payload_cols, range_size)
                for block in iter_single_rows(batches)
            )

        def split_by_shard(bundle: pa.Table) -> pa.Table:
            return _split_bundle_by_shard(bundle.sort_by("block"), payload_cols)

        range_schema = f"shard bigint, block bigint, n_parcels bigint, ledger binary, {payload_schema}"
        range_requests = self.staging.store(
            blocks.mapInArrow(partition_by_range, range_schema)
        )
        num_bundles = ceil(
            F.sum(sum(map(length, ["ledger", *payload_cols]))) / self.bundle_bytes
        ).alias("shares")
        with_bundle_counts = join_lookup(
            range_requests,
            self.staging.store(range_requests.groupBy("shard").agg(num_bundles)),
            "shard",
        )
        bundle_id = col("shard") + pmod(xxhash64("block"), "shares") * num_shards
        bundled = with_bundle_counts.select(
            bundle_id.alias("bundle"), *range_requests.columns
        )
        # Re-alias the columns to avoid ambiguous references: the responses derive from the same DataFrame.
        bundle_indexes = bundled.select(
            *(
                col(name).alias(name)
                for name in bundled.columns
                if name not in payload_cols
            )
        )
        return ShardRequests(
            bundled.groupBy("bundle").applyInArrow(split_by_shard, request_schema),
            bundle_indexes,
        )


def _bundle_by_shard_range(
    requests: pa.RecordBatch, payload_cols: Sequence[str], range_size: int
) -> pa.RecordBatch:
    """Merge a block's requests into one row per shard range, keyed by the range's first shard.

    The ``ledger`` column records each request's shard offset within the range, item count and payload sizes.
    """
    shard_ids = requests["shard"].to_numpy()
    payloads = {name: flatten_bytes(requests[name]) for name in payload_cols}
    range_starts, offsets = group_by_shard(shard_ids - shard_ids % range_size)
    index = np.column_stack(
        [
            shard_ids % range_size,
            requests["items"],
            *(np.diff(byte_offsets) for _, byte_offsets in payloads.values()),
        ]
    )
    return pa.record_batch(
        {
            "shard": range_starts,
            "block": requests["block"][: len(range_starts)],
            "n_parcels": np.diff(offsets),
            "ledger": pack(index.ravel(), offsets * index.shape[1]),
            **{
                name: binary_column(data, byte_offsets[offsets])
                for name, (data, byte_offsets) in payloads.items()
            },
        }
    )


def _split_bundle_by_shard(bundle: pa.Table, payload_cols: Sequence[str]) -> pa.Table:
    order, shard_offsets, item_counts, *sizes = _read_bundle_index(bundle)
    unique_shard_offsets, offsets = group_by_shard(shard_offsets[order])
    payloads = (
        _regroup_bytes(flatten_bytes(bundle[name])[0], size, order, offsets)
        for name, size in zip(payload_cols, sizes)
    )
    return pa.table(
        {
            "shard": bundle["shard"][0].as_py() + unique_shard_offsets,
            "block": pa.repeat(bundle["bundle"][0], len(unique_shard_offsets)),
            "items": segment_sums(item_counts[order], offsets),
            **dict(zip(payload_cols, payloads, strict=True)),
        }
    )


def _read_bundle_index(bundle: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the permutation that sorts a bundle's requests by shard, followed by the columns of its index."""
    columns = (
        unpack(bundle["ledger"]).reshape(bundle["n_parcels"].to_numpy().sum(), -1).T
    )
    return np.argsort(columns[0], kind="stable"), *columns


def _regroup_bytes(
    data: np.ndarray, sizes: np.ndarray, order: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Split ``data`` by ``sizes``, permute the segments by ``order``, and concatenate those between ``offsets``."""
    return binary_column(
        data[concat_ranges(lengths_to_offsets(sizes)[order], sizes[order])],
        lengths_to_offsets(sizes[order])[offsets],
    )
