"""Helpers for selecting corpus operator input columns and filtering documents by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, struct, xxhash64

DOCUMENT_KEY = ["doc_id", "text_hash"]


def text_bytes() -> Column:
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def text_hash() -> Column:
    """Hash the text to distinguish documents that share a ``doc_id``."""
    return xxhash64(text_bytes()).alias("text_hash")


def select_with_id(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``doc_id`` and the given columns, dropping rows with a null ID."""
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"), *columns
    ).filter("doc_id IS NOT NULL")


def select_texts(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Like ``select_with_id``, but also select ``text`` as non-null UTF-8 bytes."""
    return select_with_id(documents, text_bytes().alias("text"), *columns)


def keep_documents(documents: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one unchanged row of ``documents`` for each ``(doc_id, text_hash)`` in ``selected_keys``."""
    keyed_docs = select_with_id(documents, text_hash(), struct("*").alias("row"))
    keyed_docs = keyed_docs.join(
        selected_keys.select(*DOCUMENT_KEY), DOCUMENT_KEY, "left_semi"
    )
    dedup_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        xxhash64(col("row").cast("string"))
    )
    return (
        keyed_docs.withColumn("repeat", row_number().over(dedup_window))
        .filter("repeat = 1")
        .select("row.*")
    )
