"""Read and write a corpus as Huffman-encoded shards of token ids.

A folder contains the shards and a Parquet ``manifest`` table that lists them. Each shard is a self-contained array
file (see ``common.files``) covering a range of documents:

* ``layout``: the shard's global token offset, the tokens per block, and the CRC-32 of the payload
* ``code_lengths``: the code length of each token id, which defines the canonical code
* ``doc_ids`` and ``n_tokens``: one entry per document, in ascending ``doc_id`` order
* ``checkpoints``: the bit offset in the payload of each block of each document
* ``payload``: the encoded token ids
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from foresift.llm.common.arrays import (
    binary_column,
    rebatch_by_bytes,
    bounded_spans,
    flatten_bytes,
    list_column,
    lengths_to_offsets,
)
from foresift.llm.common.documents import select_texts
from foresift.llm.common.files import map_arrays, write_arrays
from foresift.llm.common.staging import Staging, write_table
from foresift.llm.common.tokenization import DocumentTokenizer
from foresift.llm.token_files.huffman import HuffmanCode, limited_code_lengths
from foresift.operators.ordering import with_running_totals
from foresift.sources.storage import as_uri, get_shuffle_partitions

SIGNATURE = b"HUFFIDS1"
_MANIFEST_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, start bigint, n_tokens bigint, payload_bytes bigint"
_ENCODED_SCHEMA = "shard int, doc_id bigint, n_tokens bigint, checkpoints array<bigint>, payload binary"
_ENCODE_BATCH_BYTES = 2**18
_DECODE_BATCH_IDS = 2**20

Batches = Iterator[pa.RecordBatch]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: DocumentTokenizer,
    *,
    max_code_bits: int = 18,
    block_tokens: int = 256,
    shard_tokens: int = 2**23,
) -> DataFrame:
    """Write the documents' token ids to a new ``folder`` in ascending ``doc_id`` order and return the manifest.

    All shards share one Huffman code, optimal for the corpus-wide token frequencies. Documents are encoded before
    the shuffle. Each shard holds about ``shard_tokens`` tokens, but documents are never split across shards. The
    manifest is committed last, so a missing manifest indicates an incomplete write.

    Null or empty text produces only the end-of-document token. Rows with a duplicate ``doc_id`` are all written,
    ordered by encoded payload. Rows with a null ``doc_id`` and extra columns are ignored. Empty input produces an
    empty manifest.
    """
    spark = documents.sparkSession
    with Staging(spark) as staging:
        tokenize = partial(_tokenize, tokenizer)
        tokens_df = staging.store(
            select_texts(documents).mapInArrow(
                tokenize, "doc_id bigint, n_tokens bigint, ids binary"
            )
        )
        lengths = limited_code_lengths(
            _count_token_ids(tokens_df, tokenizer.size, tokenizer.dtype), max_code_bits
        )
        first_ids, shard_offsets = _shard_bounds(tokens_df, shard_tokens)
        uri = as_uri(spark, folder)

        def write_shard(shard: pa.Table) -> pa.Table:
            return _write_shard(shard, uri, lengths, block_tokens, shard_offsets)

        encoded_df = tokens_df.mapInArrow(
            partial(_encode, lengths, block_tokens, tokenizer.dtype, first_ids),
            _ENCODED_SCHEMA,
        )
        shard_groups = encoded_df.repartitionById(
            max(len(shard_offsets), 1), "shard"
        ).groupBy("shard")
        return write_table(
            shard_groups.applyInArrow(write_shard, _MANIFEST_SCHEMA),
            f"{folder}/manifest",
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the shards in ``folder`` to ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A checksum mismatch in any shard fails the read.
    """
    files_df = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .select("file")
        .repartition(get_shuffle_partitions(spark))
    )
    decode = partial(_read_shards, as_uri(spark, folder))
    return files_df.mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _tokenize(tokenizer: DocumentTokenizer, batches: Batches) -> Batches:
    for batch, token_ids, offsets in tokenizer.encode(batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": binary_column(token_ids, offsets),
            }
        )


def _count_token_ids(
    tokens_df: DataFrame, vocab_size: int, dtype: np.dtype
) -> np.ndarray:
    """Return the corpus-wide frequency of each token id in the vocabulary."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in rebatch_by_bytes(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(dtype), minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = tokens_df.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    token_counts = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(vocab_size, np.int64)
    totals[token_counts["id"].to_numpy()] = token_counts["n"].to_numpy()
    return totals


def _shard_bounds(
    tokens_df: DataFrame, shard_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``doc_id`` and the global token offset of each shard."""
    sizes_df = tokens_df.groupBy("doc_id").agg(F.sum("n_tokens").alias("ids"))
    offsets_df = with_running_totals(sizes_df, [], ["doc_id"], ["ids"]).withColumn(
        "start", expr("running_ids - ids")
    )
    bounds = (
        offsets_df.groupBy(expr(f"start DIV {shard_tokens}"))
        .agg(F.min("doc_id"), F.min("start"))
        .toArrow()
    )
    return np.sort(bounds[1].to_numpy()), np.sort(bounds[2].to_numpy())


def _encode(
    lengths: np.ndarray,
    block_tokens: int,
    dtype: np.dtype,
    first_ids: np.ndarray,
    batches: Batches,
) -> Batches:
    codec = HuffmanCode(lengths, block_tokens)
    for batch in rebatch_by_bytes(batches, "ids", _ENCODE_BATCH_BYTES):
        sizes = batch["n_tokens"].to_numpy()
        payload, offsets, checkpoints = codec.encode(
            flatten_bytes(batch["ids"])[0].view(dtype), lengths_to_offsets(sizes)
        )
        yield pa.record_batch(
            {
                "shard": np.searchsorted(
                    first_ids, batch["doc_id"].to_numpy(), "right"
                ).astype(np.int32)
                - 1,
                "doc_id": batch["doc_id"],
                "n_tokens": sizes,
                "checkpoints": list_column(
                    checkpoints, lengths_to_offsets(codec.block_counts(sizes))
                ),
                "payload": binary_column(payload, offsets),
            }
        )


def _write_shard(
    shard: pa.Table,
    folder: str,
    lengths: np.ndarray,
    block_tokens: int,
    shard_offsets: np.ndarray,
) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("payload", "ascending")])
    shard_id = shard["shard"][0].as_py()
    doc_ids = shard["doc_id"].to_numpy()
    sizes = shard["n_tokens"].to_numpy()
    payload, offsets = flatten_bytes(shard["payload"])
    doc_bit_offsets = np.repeat(
        8 * offsets[:-1], pc.list_value_length(shard["checkpoints"]).to_numpy()
    )
    arrays = {
        "layout": np.array(
            [shard_offsets[shard_id], block_tokens, zlib.crc32(payload)]
        ),
        "code_lengths": lengths,
        "doc_ids": doc_ids,
        "n_tokens": sizes,
        "checkpoints": doc_bit_offsets
        + pc.list_flatten(shard["checkpoints"]).to_numpy(),
        "payload": payload,
    }
    manifest_entry = {
        "file": write_arrays(folder, f"shard-{shard_id:08d}.ids", SIGNATURE, arrays),
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "start": shard_offsets[shard_id],
        "n_tokens": sizes.sum(),
        "payload_bytes": len(payload),
    }
    return pa.Table.from_pylist([manifest_entry])


def _read_shards(folder: str, batches: Batches) -> Batches:
    for filename in (name for batch in batches for name in batch["file"].to_pylist()):
        shard = map_arrays(folder, filename, SIGNATURE)
        shard_offset, block_tokens, checksum = shard["layout"].tolist()
        if zlib.crc32(shard["payload"]) != checksum:
            raise ValueError(f"the payload of {folder}/{filename} is damaged")
        codec = HuffmanCode(shard["code_lengths"], block_tokens)
        sizes = shard["n_tokens"]
        token_offsets = lengths_to_offsets(sizes)
        block_offsets = lengths_to_offsets(codec.block_counts(sizes))
        for start, end in bounded_spans(
            np.diff(block_offsets) * block_tokens, _DECODE_BATCH_IDS
        ):
            checkpoints = shard["checkpoints"][
                block_offsets[start] : block_offsets[end]
            ]
            token_ids = codec.decode(shard["payload"], checkpoints, sizes[start:end])
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_ids"][start:end],
                    "start": shard_offset + token_offsets[start:end],
                    "n_tokens": sizes[start:end],
                    "ids": binary_column(
                        token_ids.astype("<u4", copy=False),
                        lengths_to_offsets(sizes[start:end]),
                    ),
                }
            )
