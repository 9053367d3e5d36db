"""Exact top-k search by inner product."""

from foresift.llm.vector_search.search import (
    build_impact_index,
    integer_vectors,
    search_top_k,
)

__all__ = ["build_impact_index", "integer_vectors", "search_top_k"]
