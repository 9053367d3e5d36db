"""Toxicity scoring using a clause-level weighted finite-state grammar."""

from foresift.llm.toxicity.scoring import ToxicityModel
from foresift.llm.toxicity.training import fit_toxicity

__all__ = ["ToxicityModel", "fit_toxicity"]
