"""Assign an id and a count to every word in a corpus, with no limit on vocabulary size.

Documents are stored in dictionary-encoded blocks of a few megabytes. Only the block dictionaries are joined with the
vocabulary, sharded by word hash, so even the most frequent word costs just one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from foresift.llm.common.arrays import (
    binary_column,
    rebatch_by_bytes,
    flatten_bytes,
    segment_sums,
    list_column,
    lengths_to_offsets,
    mix64,
)
from foresift.llm.common.documents import select_texts
from foresift.llm.common.words import lower_ascii, span_hashes, substrings, word_spans
from foresift.llm.language_model.courier import (
    RESPONSE_SCHEMA,
    ShardExchange,
    ShardRequests,
)
from foresift.llm.language_model.parcels import (
    group_by_shard,
    pack,
    unpack,
    value_offsets,
)

UNKNOWN = 0
# Words never contain whitespace, so a newline is safe as the end token and a space as the word delimiter in payloads.
END_TOKEN, _SEPARATOR = b"\n", ord(" ")

_WORDS_PER_SHARD = 2**19
_DOCUMENT_FIELDS = (
    "doc_id array<bigint>, training array<boolean>, n_tokens array<bigint>"
)
_WORD_BLOCK_SCHEMA = f"block bigint, {_DOCUMENT_FIELDS}, n_words bigint, words binary, counts binary, tokens binary"
_ID_BLOCK_SCHEMA = f"block bigint, {_DOCUMENT_FIELDS}, n_known array<bigint>, base_score array<double>, tokens binary"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Unigrams:
    """Add-half unigram model over ``tokens`` training tokens of ``distinct`` types, plus one type for unknown words."""

    tokens: int
    distinct: int

    def probability(self, counts: np.ndarray | int) -> np.ndarray | float:
        return (counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))


def get_document_values(block: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return block[name][0].values.to_numpy(zero_copy_only=False)


def to_single_list(values: np.ndarray | pa.Array) -> pa.Array:
    return list_column(values, np.array([0, len(values)]))


def build_word_blocks(
    documents: DataFrame, training: Column, block_bytes: int
) -> DataFrame:
    """Tokenise into blocks with ``words`` in hash order, their training ``counts``, and ``tokens`` indexing them."""

    def tokenise(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text", block_bytes):
            data, offsets = flatten_bytes(batch["text"])
            starts, ends, word_offsets = word_spans(data, offsets)
            encoded = substrings(lower_ascii(data), starts, ends).dictionary_encode()
            words = pa.concat_arrays([encoded.dictionary, pa.array([END_TOKEN])])
            hash_order = np.argsort(_word_hashes(words))
            inverse = np.empty(len(words), np.int64)
            inverse[hash_order] = np.arange(len(words))
            tokens = inverse[
                np.insert(encoded.indices.to_numpy(), word_offsets[1:], len(words) - 1)
            ]
            lengths = np.diff(word_offsets) + 1
            training_tokens = tokens[
                np.repeat(batch["training"].to_numpy(zero_copy_only=False), lengths)
            ]
            yield pa.record_batch(
                {
                    "block": batch["row"][:1],
                    "doc_id": to_single_list(batch["doc_id"]),
                    "training": to_single_list(batch["training"]),
                    "n_tokens": to_single_list(lengths),
                    "n_words": [len(words)],
                    "words": _join_words(
                        words.take(hash_order), np.array([0, len(words)])
                    ),
                    "counts": pack(np.bincount(training_tokens, minlength=len(words))),
                    "tokens": pack(tokens),
                }
            )

    texts = select_texts(documents, coalesce(training, lit(False)).alias("training"))
    return texts.withColumn("row", monotonically_increasing_id()).mapInArrow(
        tokenise, _WORD_BLOCK_SCHEMA
    )


def count_words(blocks: DataFrame, exchange: ShardExchange) -> DataFrame:
    """Return ``word``, ``hash``, ``id`` and ``count`` per training word. Frequent words get small ids to pack well."""
    num_shards = _choose_shard_count(blocks, 0)

    def count_and_assign_ids(requests: pa.Table) -> pa.Table:
        encoded = _split_words(requests["words"]).dictionary_encode()
        counts = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(counts, encoded.indices.to_numpy(), unpack(requests["counts"]))
        ranked = np.argsort(-counts)[: np.count_nonzero(counts)]
        words = encoded.dictionary.take(ranked)
        ids = (
            UNKNOWN
            + 1
            + requests["shard"][0].as_py()
            + num_shards * np.arange(len(ranked))
        )
        return pa.table(
            {
                "word": words,
                "hash": _word_hashes(words),
                "id": ids,
                "count": counts[ranked],
            }
        )

    requests_by_shard = _send_words(
        blocks, num_shards, exchange, with_counts=True
    ).parcels.groupBy("shard")
    return requests_by_shard.applyInArrow(
        count_and_assign_ids, "word binary, hash bigint, id bigint, count bigint"
    )


def build_id_blocks(
    blocks: DataFrame,
    vocabulary: DataFrame,
    unigrams: Unigrams,
    exchange: ShardExchange,
) -> DataFrame:
    """Map each block's ``tokens`` to vocabulary ids, and add ``n_known`` and the unigram ``base_score`` per document."""
    num_shards = _choose_shard_count(blocks, unigrams.distinct)

    def look_up_words(requests: pa.Table, entries: pa.Table) -> pa.Table:
        indices = pc.index_in(
            _split_words(requests["words"]), entries["word"].cast(pa.binary())
        )
        pairs = np.column_stack(
            [
                entries[name].take(indices).fill_null(0).to_numpy()
                for name in ("id", "count")
            ]
        )
        payloads = pack(
            pairs.ravel(), 2 * lengths_to_offsets(requests["items"].to_numpy())
        )
        return pa.table(
            {
                "block": requests["block"],
                "shard": requests["shard"],
                "replies": payloads,
            }
        )

    def encode_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        ids, counts = unpack(responses.sort_by("shard")["replies"]).reshape(-1, 2).T
        tokens = unpack(block["tokens"])
        offsets = lengths_to_offsets(get_document_values(block, "n_tokens"))
        new_columns = {
            "n_known": to_single_list(
                segment_sums((counts > 0)[tokens], offsets, np.int64)
            ),
            "base_score": to_single_list(
                segment_sums(np.log10(unigrams.probability(counts))[tokens], offsets)
            ),
            "tokens": pack(ids[tokens]),
        }
        return pa.table(
            {name: block[name] for name in block.column_names} | new_columns
        )

    shard_requests = _send_words(blocks, num_shards, exchange, with_counts=False)
    sharded_vocab = vocabulary.select(
        "word", "id", "count", shiftright(col("hash") * num_shards, 32).alias("shard")
    )
    responses = (
        shard_requests.parcels.groupBy("shard")
        .cogroup(sharded_vocab.groupBy("shard"))
        .applyInArrow(look_up_words, RESPONSE_SCHEMA)
    )
    responses = shard_requests.handed_back(
        responses, lambda packed: value_offsets(packed)[::2]
    )
    grouped_blocks = blocks.drop("n_words", "words", "counts").groupBy("block")
    return grouped_blocks.cogroup(responses.groupBy("block")).applyInArrow(
        encode_block, _ID_BLOCK_SCHEMA
    )


def _choose_shard_count(blocks: DataFrame, vocabulary_size: int) -> int:
    num_block_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil((num_block_words + vocabulary_size) / _WORDS_PER_SHARD), parallelism
    )


def _send_words(
    blocks: DataFrame, num_shards: int, exchange: ShardExchange, *, with_counts: bool
) -> ShardRequests:
    """Partition each block's words into shard requests by hash range."""

    def partition_block(block: pa.RecordBatch) -> pa.RecordBatch:
        words = _split_words(block["words"])
        unique_shards, offsets = group_by_shard(_word_hashes(words) * num_shards >> 32)
        requests = pa.record_batch(
            {
                "shard": unique_shards,
                "block": pa.repeat(block["block"][0], len(unique_shards)),
                "items": np.diff(offsets),
                "words": _join_words(words, offsets),
            }
        )
        return (
            requests.append_column("counts", pack(unpack(block["counts"]), offsets))
            if with_counts
            else requests
        )

    payload_cols = ["words", "counts"] if with_counts else ["words"]
    return exchange.send(
        blocks.select("block", *payload_cols), partition_block, payload_cols, num_shards
    )


def _word_hashes(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    return (mix64(span_hashes(data, offsets[:-1], offsets[1:])) >> 32).view(np.int64)


def _join_words(words: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    data, offsets = flatten_bytes(words)
    return binary_column(
        np.insert(data, offsets[1:], _SEPARATOR), offsets[group_offsets] + group_offsets
    )


def _split_words(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    data = flatten_bytes(column)[0]
    ends = np.flatnonzero(data == _SEPARATOR)
    return substrings(data, np.append(0, ends + 1)[:-1], ends)
