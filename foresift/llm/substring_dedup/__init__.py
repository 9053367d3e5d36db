"""Substring deduplication: remove passages that occur earlier in the corpus."""

from foresift.llm.substring_dedup.repeats import remove_repeats

__all__ = ["remove_repeats"]
