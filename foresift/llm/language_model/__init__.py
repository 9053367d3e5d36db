"""An n-gram language model stored in sharded Elias-Fano tries, for scoring text likelihood."""

from foresift.llm.language_model.model import (
    NgramModel,
    train_and_score,
    train_ngram_model,
)

__all__ = ["NgramModel", "train_and_score", "train_ngram_model"]
