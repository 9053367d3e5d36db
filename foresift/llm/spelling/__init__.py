"""Group rare spelling variants under the common word they differ from by one letter."""

from foresift.llm.spelling.variants import count_words, group_variants, word_occurrences

__all__ = ["count_words", "group_variants", "word_occurrences"]
