"""Jaccard similarity join of documents on their sets of word n-grams."""

from foresift.llm.jaccard_join.classes import drop_near_duplicates, jaccard_classes

__all__ = ["drop_near_duplicates", "jaccard_classes"]
