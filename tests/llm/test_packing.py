import zlib
from collections import defaultdict
from itertools import pairwise, product
from pathlib import Path
from random import Random

import numpy as np
import pytest

from foresift.llm import jobs
from foresift.llm.common.tokenization import DocumentTokenizer
from foresift.llm.packing import assemble_sequences, pack_documents
from foresift.llm.packing.curve import hilbert_keys
from foresift.sources.storage import get_checkpoint_dir
from tests.llm.corpora import make_documents_df, make_edge_case_rows, make_random_text
from tests.llm.test_token_files import WORD_BPE, load_reference_tokenizer
from tests.support import collect_sorted_rows, stored


@pytest.fixture(scope="module")
def tokenizer(spark):
    return DocumentTokenizer(spark, WORD_BPE, end_id=2)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def sort_and_check_contiguous(chunks_df, sequence_length):
    """Return the chunks in sequence order, asserting that they fill consecutive sequences without gaps."""
    chunks = sorted(
        chunks_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    total_tokens = 0
    for chunk in chunks:
        assert (chunk.sequence_id, chunk.offset) == divmod(
            total_tokens, sequence_length
        )
        assert 0 < chunk.length <= sequence_length - chunk.offset
        total_tokens += chunk.length
    return chunks


def test_chunks_reconstruct_tokenized_documents(spark, tokenizer):
    rows = [
        *make_edge_case_rows(),
        *(
            (n, "copy " * 9 if n % 3 == 0 else make_random_text(n, n))
            for n in range(90)
        ),
    ]
    chunks_df = pack_documents(
        make_documents_df(spark, rows), tokenizer, sequence_length=100
    )
    chunks = sort_and_check_contiguous(chunks_df, 100)
    tokens_by_doc = defaultdict(list)
    for chunk in chunks:
        assert chunk.start == len(tokens_by_doc[chunk.doc_id])
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u2").tolist()
    reference = load_reference_tokenizer(WORD_BPE)
    assert tokens_by_doc == {
        doc_id: [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in rows
    }
    assert all(a.curve_key <= b.curve_key for a, b in pairwise(chunks))
    assert collect_sorted_rows(
        pack_documents(
            make_documents_df(spark, rows[::-1]), tokenizer, sequence_length=100
        )
    ) == collect_sorted_rows(chunks_df)

    sequences = sorted(
        assemble_sequences(
            chunks_df, tokenizer, sequence_length=100, pad_id=1
        ).collect()
    )
    token_bytes = b"".join(chunk.ids for chunk in chunks)
    assert b"".join(sequence.ids for sequence in sequences) == token_bytes + b"\1\0" * (
        -len(token_bytes) // 2 % 100
    )


def test_packing_groups_documents_by_topic(spark, tokenizer):
    topics = [
        "goal match team coach league",
        "flour sugar oven butter dough",
        "orbit planet comet star moon",
    ]
    rows = [
        (n, " ".join(Random(n).choices(topics[n % 3].split(), k=200)))
        for n in range(150)
    ]
    chunks = sort_and_check_contiguous(
        pack_documents(make_documents_df(spark, rows), tokenizer), 4096
    )
    assert np.mean([a.doc_id % 3 == b.doc_id % 3 for a, b in pairwise(chunks)]) > 0.9


def test_duplicate_row_is_packed_twice_and_power_of_two_length_is_not_padded(
    spark, tokenizer
):
    chunks_df = pack_documents(
        make_documents_df(spark, [(1, "one"), (1, "one")]), tokenizer
    )
    (sequence,) = assemble_sequences(chunks_df, tokenizer).collect()
    assert (sequence.doc_ids, sequence.offsets, len(sequence.ids)) == (
        [1, 1],
        [0, 2],
        8,
    )


def test_empty_table(spark, tokenizer):
    assert pack_documents(make_documents_df(spark, []), tokenizer).isEmpty()


def test_job_checksums_match_reference_tokenizer_and_staged_files_are_removed(
    spark, tiny
):
    reference = load_reference_tokenizer(WORD_BPE)
    rows = stored(tiny, "documents").to_pylist()
    encoded = {
        row["doc_id"]: reference.encode(row["text"], add_special_tokens=False).ids
        for row in rows
    }
    tokens_by_doc = {
        doc_id: np.array([*token_ids, 2], "<u4")
        for doc_id, token_ids in encoded.items()
    }
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    files_before = set(checkpoint_dir.glob("*/**/*.parquet"))
    chunks = sort_and_check_contiguous(jobs.packing(spark, tiny), 4096)
    assert set(checkpoint_dir.glob("*/**/*.parquet")) <= files_before
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, tokens_by_doc.values())
    )
    for chunk in chunks:
        token_ids = tokens_by_doc[chunk.doc_id]
        assert (chunk.doc_tokens, chunk.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[chunk.start :][: chunk.length]),
        )
