"""Exact deduplication: shuffle identical texts to one partition, then pick the canonical document with a byte trie."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lower, spark_partition_id, when

from foresift.llm.common.arrays import binary_column, rebatch_by_bytes, flatten_bytes
from foresift.llm.common.documents import (
    DOCUMENT_KEY,
    keep_documents,
    text_hash,
    select_texts,
)
from foresift.llm.common.staging import Staging
from foresift.llm.common.words import is_space
from foresift.llm.exact_dedup.patricia import Entry, PatriciaTrie, SpillingTrie
from foresift.operators.joins import salted_join
from foresift.sources.storage import is_scan_only, materialize, get_shuffle_partitions

# Shared by two record types: trie entries, and one metadata record per input row (copies = 0, empty text).
_RECORD_SCHEMA = (
    "text binary, digest binary, doc_id bigint, copies bigint, text_hash bigint"
)
_DIGEST_BYTES = 32
_BATCH_BYTES = 2**21

Batches = Iterator[pa.RecordBatch]


def exact_duplicates(
    documents: DataFrame,
    *,
    collapse_spaces: bool = True,
    trie_bytes: int = 2**25,
    hot_copies: int = 8,
) -> DataFrame:
    """Map each row to the smallest ``doc_id`` with the same text.

    With ``collapse_spaces``, each run of ASCII whitespace is first replaced by one space; nothing is trimmed. Every
    text is read, normalised and hashed once. Each task deduplicates locally, then texts are partitioned by length and
    digest and inserted in full into a Patricia trie of at most ``trie_bytes``, which spills subtrees to the shared
    folder. To avoid skew, a text with at least ``hot_copies`` copies merged in one task is salted across partitions,
    and its partial results are aggregated afterwards.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the compared bytes), ``text_hash``.

    Null and empty texts are equal. A repeated row counts twice in ``group_size`` and appears twice in the result.
    Texts are compared in full, even if longer than ``trie_bytes``. Rows with a null id and extra columns are ignored.
    Empty input returns an empty result.
    """
    spark = documents.sparkSession
    texts = select_texts(documents, text_hash())
    # Local deduplication depends on row order, so the order must be deterministic across task retries.
    texts = texts if is_scan_only(texts) else texts.sortWithinPartitions(*DOCUMENT_KEY)
    salt = when(col("copies").between(1, hot_copies - 1), 0).otherwise(
        spark_partition_id() + 1
    )
    with Staging(spark) as staging:
        combined = texts.mapInArrow(
            partial(_deduplicate_partition, collapse_spaces, trie_bytes), _RECORD_SCHEMA
        )
        shuffled = combined.withColumn("salt", salt).repartition(
            get_shuffle_partitions(spark), length("text"), "digest", "salt"
        )
        deduplicated = shuffled.drop("salt").mapInArrow(
            partial(_select_canonical_documents, trie_bytes, staging.uri),
            _RECORD_SCHEMA,
        )
        records = staging.store(deduplicated.drop("text"))
        row_metadata = materialize(records.filter("copies = 0").drop("copies"))
        entries_by_digest = records.filter("copies > 0").groupBy("digest")
        canonical_ids = materialize(
            entries_by_digest.agg(
                F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
            )
        )
    return salted_join(row_metadata, canonical_ids, ["digest"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def drop_exact_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one unchanged row per distinct text: the one with the smallest ``doc_id``, once even if it is repeated."""
    return keep_documents(
        documents, exact_duplicates(documents, **options).filter("kept")
    )


def _normalise_texts(texts: pa.Array, collapse_spaces: bool) -> list[bytes]:
    if not collapse_spaces:
        return texts.to_pylist()
    data, offsets = flatten_bytes(texts)
    space_mask = is_space(data)
    extra_space_indices = np.setdiff1d(
        np.flatnonzero(space_mask[1:] & space_mask[:-1]) + 1, offsets
    )
    normalised = np.maximum(data, space_mask.view(np.uint8) * np.uint8(32))
    return binary_column(
        np.delete(normalised, extra_space_indices),
        offsets - np.searchsorted(extra_space_indices, offsets),
    ).to_pylist()


def _deduplicate_partition(
    collapse_spaces: bool, trie_bytes: int, batches: Batches
) -> Batches:
    """Yield a metadata record per row, plus the locally deduplicated texts, each with its digest appended."""
    trie = PatriciaTrie()
    for batch in rebatch_by_bytes(batches, "text"):
        texts, ids = (
            _normalise_texts(batch["text"], collapse_spaces),
            batch["doc_id"].to_pylist(),
        )
        digests = [hashlib.sha256(text).digest() for text in texts]
        yield _build_record_batch(
            [b""] * len(ids), digests, ids, [0] * len(ids), batch["text_hash"]
        )
        entries = (
            (text + digest, doc_id, 1)
            for text, digest, doc_id in zip(texts, digests, ids, strict=True)
        )
        yield from _entries_to_batches(trie.absorb(entries, trie_bytes))
    yield from _entries_to_batches(trie.drain())


def _select_canonical_documents(
    trie_bytes: int, spill_folder: str, batches: Batches
) -> Batches:
    """Pass metadata records through and yield one entry per distinct text, with only its digest as the text."""
    with SpillingTrie(trie_bytes, spill_folder) as trie:
        for batch in rebatch_by_bytes(batches, "text"):
            is_metadata = batch["copies"].to_numpy() == 0
            yield _build_record_batch(*batch.filter(is_metadata).columns)
            entries = batch.filter(~is_metadata)
            trie.extend(
                zip(
                    *(
                        entries[name].to_pylist()
                        for name in ("text", "doc_id", "copies")
                    ),
                    strict=True,
                )
            )
        yield from _entries_to_batches(
            (text[-_DIGEST_BYTES:], canonical_id, copies)
            for text, canonical_id, copies in trie.drain()
        )


def _build_record_batch(
    texts: Iterable, digests: Iterable, *int_columns: Iterable
) -> pa.RecordBatch:
    columns = [pa.array(texts, pa.binary()), pa.array(digests, pa.binary())]
    columns += [pa.array(column, pa.int64()) for column in int_columns]
    return pa.record_batch(columns, ["text", "digest", "doc_id", "copies", "text_hash"])


def _entries_to_batches(entries: Iterable[Entry]) -> Batches:
    def build_batch(rows: list[Entry]) -> pa.RecordBatch:
        texts, canonical_ids, copies = zip(*rows, strict=True)
        return _build_record_batch(
            texts,
            [text[-_DIGEST_BYTES:] for text in texts],
            canonical_ids,
            copies,
            [None] * len(rows),
        )

    buffer, buffer_bytes = [], 0
    for entry in entries:
        buffer.append(entry)
        buffer_bytes += len(entry[0]) + 100
        if buffer_bytes >= _BATCH_BYTES:
            yield build_batch(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield build_batch(buffer)
