"""Exact deduplication of documents by text."""

from foresift.llm.exact_dedup.owners import drop_exact_duplicates, exact_duplicates

__all__ = ["drop_exact_duplicates", "exact_duplicates"]
