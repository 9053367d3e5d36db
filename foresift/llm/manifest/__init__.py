"""A Merkle manifest of a dataset: one digest that commits to every row, and a short inclusion proof per row."""

from foresift.llm.manifest.dataset import Manifest, write_manifest
from foresift.llm.manifest.levels import fold_proof, proof_digest

__all__ = ["Manifest", "fold_proof", "proof_digest", "write_manifest"]
