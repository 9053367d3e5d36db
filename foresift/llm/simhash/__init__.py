"""Near-duplicate detection using SimHash fingerprints."""

from foresift.llm.simhash.clusters import (
    drop_simhash_duplicates,
    fingerprint_components,
    simhash_components,
)
from foresift.llm.simhash.fingerprints import simhash_fingerprints

__all__ = [
    "drop_simhash_duplicates",
    "fingerprint_components",
    "simhash_components",
    "simhash_fingerprints",
]
