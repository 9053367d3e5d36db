"""SimHash (Charikar, 2002): 64-bit fingerprints that differ in few bits when texts share most of their shingles."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from foresift.llm.common.documents import select_with_id, text_bytes

BITS = 64

# Small enough that per-batch bit counts cannot overflow uint16.
_SHINGLE_BATCH_SIZE = 2**15


def simhash_fingerprints(
    documents: DataFrame, *, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Return each row's ``doc_id`` and bigint ``fingerprint``: the bits set in over half its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` words joined by spaces,
    weighted by its frequency. A shorter text is a single shingle, and a text without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        bits = np.zeros((len(texts), BITS), bool)
        for row, text in enumerate(texts):
            bits[row] = _majority_bits(
                text.as_py().lower().split(), shingle_words, seed
            )
        return pa.array(np.packbits(bits, bitorder="little").view("<i8"))

    return select_with_id(documents, simhash_udf(text_bytes()).alias("fingerprint"))


def _majority_bits(words: list[bytes], shingle_words: int, seed: int) -> np.ndarray:
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for offset in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLE_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)
