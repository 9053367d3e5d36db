"""Concatenate documents in Hilbert curve order and split the token stream into sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from foresift.llm.common.arrays import binary_column
from foresift.llm.common.documents import text_hash, select_texts
from foresift.llm.common.staging import Staging
from foresift.llm.common.tokenization import DocumentTokenizer
from foresift.llm.packing.curve import DocumentCurve
from foresift.operators.ordering import with_running_totals


def pack_documents(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    *,
    sequence_length: int = 4096,
    dimensions: int = 4,
    seed: int = 42,
    staging: Staging | None = None,
) -> DataFrame:
    """Split documents into chunks that fill fixed-length sequences. Only the last sequence may be incomplete.

    Documents are range-sorted by Hilbert key, so a sequence holds documents with similar vocabulary. Ties are broken
    by ``doc_id``, which also spreads large groups of duplicates across partitions. Only the lengths are sorted; token
    ids are staged in a corpus-sized table and shuffled once to join with their positions. That table is deleted when
    ``staging`` exits, which should be after the chunks are written; without ``staging``, it stays in the shared folder.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence), ``curve_key`` and ``ids`` (binary, of ``tokenizer.dtype``).

    A null or empty text yields only the end-of-document token, and a long text spans as many sequences as needed.
    Duplicate rows are each packed. Rows without an id and other columns are ignored. An empty table gives no chunks.
    """
    if sequence_length < 1 or not 1 <= dimensions <= 16:
        raise ValueError(
            "sequence_length must be positive, and dimensions between 1 and 16"
        )
    tokenized = _tokenize_with_hilbert_keys(documents, tokenizer, dimensions, seed)
    tokenized = tokenized.withColumn("row", monotonically_increasing_id())
    tokens = (staging or Staging(documents.sparkSession)).store(tokenized)
    sort_keys = ["curve_key", "doc_id", "text_hash", "row"]
    totals = with_running_totals(tokens.drop("ids"), [], sort_keys, ["doc_tokens"])
    doc_spans = totals.selectExpr(
        "row",
        "running_doc_tokens - doc_tokens AS doc_from",
        "running_doc_tokens AS doc_to",
    )
    sequence_ids = expr(
        f"explode(sequence(doc_from DIV {sequence_length}, (doc_to - 1) DIV {sequence_length}))"
    )
    chunks = tokens.join(doc_spans.hint("shuffle_hash"), "row").withColumn(
        "sequence_id", sequence_ids
    )

    sequence_start = col("sequence_id") * sequence_length
    chunk_start = greatest("doc_from", sequence_start)
    start = chunk_start - col("doc_from")
    length = least("doc_to", sequence_start + sequence_length) - chunk_start
    itemsize = tokenizer.dtype.itemsize
    return chunks.select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (chunk_start - sequence_start).alias("offset"),
        "curve_key",
        substring(
            "ids", (start * itemsize + 1).cast("int"), (length * itemsize).cast("int")
        ).alias("ids"),
    )


def assemble_sequences(
    chunks: DataFrame,
    tokenizer: DocumentTokenizer,
    *,
    sequence_length: int = 4096,
    pad_id: int = 0,
) -> DataFrame:
    """Merge chunks into one row per sequence: ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``.

    ``ids`` is padded to ``sequence_length``, unless ``n_tokens`` is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(sequence_length)
        .cast("int")
    )
    padding = lit(np.array(pad_id, tokenizer.dtype).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(token_ids, padded_length * tokenizer.dtype.itemsize, padding).alias("ids"),
    )


def _tokenize_with_hilbert_keys(
    documents: DataFrame, tokenizer: DocumentTokenizer, dimensions: int, seed: int
) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        curve = DocumentCurve(tokenizer.size, dimensions, seed)
        for batch, token_ids, offsets in tokenizer.encode(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "curve_key": curve.keys(token_ids, offsets),
                    "doc_tokens": np.diff(offsets),
                    "ids": binary_column(token_ids, offsets),
                }
            )

    schema = "doc_id bigint, text_hash bigint, curve_key bigint, doc_tokens bigint, ids binary"
    return select_texts(documents, text_hash()).mapInArrow(tokenize_batches, schema)
