import heapq
import os
import zlib
from itertools import accumulate, product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers

from foresift.llm import jobs
from foresift.llm.common.arrays import lengths_to_offsets
from foresift.llm.common.tokenization import DocumentTokenizer
from foresift.llm.token_files import read_token_files, write_token_files
from foresift.llm.token_files.huffman import HuffmanCode, limited_code_lengths
from tests.llm.corpora import make_documents_df, make_edge_case_rows, make_random_text
from tests.support import collect_sorted_rows, stored

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


def load_reference_tokenizer(file):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))


def assert_same_encoding(tokenizer, reference):
    fragments = [
        *"aBéÉßÿ×İΣ東😀1.,'< \n\t\x0b\x1c\x85\xa0\u2003\u3000\u0301\0",
        "\r\n",
        "'s",
        " the",
        "<|endoftext|>",
    ]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(8000)]
    batches = tokenizer.encode([pa.record_batch({"text": texts})])
    encoded = [
        part.tolist()
        for _, ids, offsets in batches
        for part in np.split(ids, offsets[1:-1])
    ]
    assert encoded == [
        [*reference.encode(text, add_special_tokens=False).ids, tokenizer.end_id]
        for text in texts
    ]


@pytest.mark.parametrize("file", [BYTE_BPE, WORD_BPE])
def test_per_word_encoding_matches_full_text_encoding(spark, file):
    assert_same_encoding(
        DocumentTokenizer(spark, file, end_id=7), load_reference_tokenizer(file)
    )


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    reference = load_reference_tokenizer(BYTE_BPE)
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    reference.save(str(tmp_path / "spaced.json"))
    assert_same_encoding(
        DocumentTokenizer(spark, "spaced.json", end_id=70_000, folder=str(tmp_path)),
        reference,
    )


def test_code_lengths_are_optimal_with_and_without_a_binding_limit():
    counts = np.array([1, 1, 2, 4, 9, 30, 90])
    valid_lengths = (
        lengths
        for lengths in product(range(1, 5), repeat=7)
        if sum(2.0**-bits for bits in lengths) <= 1
    )
    assert limited_code_lengths(counts, 4) @ counts == min(
        counts @ lengths for lengths in valid_lengths
    )
    counts = np.random.default_rng(0).integers(1, 1000, 200)
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert limited_code_lengths(counts, 24) @ counts == cost
    with pytest.raises(ValueError):
        limited_code_lengths(counts, 7)


@pytest.mark.parametrize(
    "counts", [[0, 5], [3, 0, 1], 2 ** np.arange(40)], ids=["one", "two", "steep"]
)
def test_blocks_decode_independently_from_checkpoints(counts):
    code = HuffmanCode(limited_code_lengths(np.array(counts), 24), block_size=8)
    symbols = np.random.default_rng(1).choice(np.flatnonzero(counts), 83)
    payload, offsets, checkpoints = code.encode(symbols, lengths_to_offsets([83]))
    for i, block in enumerate(np.split(symbols, range(8, 83, 8))):
        decoded = code.decode(
            payload[: offsets[-1]], checkpoints[i : i + 1], np.array([len(block)])
        )
        assert decoded.tolist() == block.tolist()


def expected_files(rows):
    reference = load_reference_tokenizer(BYTE_BPE)
    rows = sorted(rows, key=lambda row: row[0])
    encoded = [
        np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for _, text in rows
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], offset, len(ids), ids.tobytes())
        for row, offset, ids in zip(rows, offsets, encoded)
    ]


def test_multi_shard_round_trip_and_corruption_detection(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *((3 * n, make_random_text(n, n)) for n in range(60)),
        (9, make_random_text(3, 3)),
    ]
    tokenizer = DocumentTokenizer(spark, BYTE_BPE, end_id=0)
    output_dir = str(tmp_path / "token ids")
    options = {"max_code_bits": 12, "shard_tokens": 500}
    manifest = write_token_files(
        make_documents_df(spark, rows), output_dir, tokenizer, **options
    ).toPandas()
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == expected_files(
        rows
    )
    assert (
        len(manifest) > 5
        and manifest.payload_bytes.sum() < 1.2 * manifest.n_tokens.sum()
    )

    # Simulate corruption by flipping one bit in the largest shard.
    shard_path = Path(output_dir, manifest.file[manifest.n_tokens.idxmax()])
    content = shard_path.read_bytes()
    shard_path.write_bytes(content[:-20] + bytes([content[-20] ^ 1]) + content[-19:])
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(spark, output_dir).collect()


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no-rows", "no-text"])
def test_round_trip_with_empty_input(spark, tmp_path, rows):
    write_token_files(
        make_documents_df(spark, rows),
        str(tmp_path),
        DocumentTokenizer(spark, BYTE_BPE, end_id=0),
    )
    assert collect_sorted_rows(
        read_token_files(spark, str(tmp_path))
    ) == expected_files(rows)


def test_job_matches_reference_tokenizer(spark, tiny):
    expected = expected_files(
        (row["doc_id"], row["text"]) for row in stored(tiny, "documents").to_pylist()
    )
    assert collect_sorted_rows(jobs.token_files(spark, tiny)) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]
