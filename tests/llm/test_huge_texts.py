"""Check that texts larger than any batch are not truncated. Other operators cover this in their own tests."""

import numpy as np
from pyspark.sql.functions import lit

from foresift.llm.common.tokenization import DocumentTokenizer
from foresift.llm.language_model import train_and_score
from foresift.llm.substring_dedup import remove_repeats
from foresift.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import make_documents_df, huge_text, make_random_text
from tests.llm.test_pipeline import run
from tests.llm.test_token_files import (
    BYTE_BPE,
    WORD_BPE,
    expected_files,
    load_reference_tokenizer,
)
from tests.support import collect_sorted_rows


def test_pipeline_stages_handle_huge_text(spark, tmp_path):
    text = huge_text()
    overlapping_text = f"{huge_text()[:2_300_000]} {make_random_text('other', 1000)}"
    rows = [
        (1, text + ". I will hurt you" * 5),
        (2, text),
        (3, text),
        (4, f"{text} more"),
        (5, overlapping_text),
    ]
    stages = run(spark, tmp_path, rows, [], mixed_share=1.0)
    doc_ids_by_stage = {
        name: sorted(
            row.doc_id for row in stages[name].select("doc_id").distinct().collect()
        )
        for name in stages
    }
    assert list(doc_ids_by_stage.values()) == [
        [2, 3, 4, 5],
        [2, 4, 5],
        [2, 5],
        [2, 5],
        [2, 5],
    ]
    packed = b"".join(
        ids
        for _, ids in collect_sorted_rows(
            stages["packing"].filter("doc_id = 2").select("start", "ids")
        )
    )
    expected = (
        load_reference_tokenizer(WORD_BPE).encode(text, add_special_tokens=False).ids
    )
    assert np.frombuffer(packed, "<u2").tolist() == [*expected, 2]


def test_language_model_handles_huge_text(spark, tmp_path):
    scores = train_and_score(
        make_documents_df(spark, [(1, huge_text()), (2, "w1")]),
        lit(True),
        str(tmp_path),
    )
    num_tokens = len(huge_text().split()) + 1
    assert collect_sorted_rows(scores.select("doc_id", "n_known", "train_tokens")) == [
        (1, num_tokens, num_tokens + 2),
        (2, 2, num_tokens + 2),
    ]


def test_token_files_round_trip_huge_text(spark, tmp_path):
    rows = [(1, huge_text()), (2, "after")]
    output_dir = str(tmp_path / "ids")
    write_token_files(
        make_documents_df(spark, rows),
        output_dir,
        DocumentTokenizer(spark, BYTE_BPE, end_id=0),
    )
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == expected_files(
        rows
    )


def test_substring_dedup_handles_huge_text(spark):
    text = huge_text()
    deduplicated = remove_repeats(
        make_documents_df(
            spark, [(1, f"{text}|{text[:150]}"), (2, text), (3, f"<{text[-120:]}>")]
        )
    )
    assert collect_sorted_rows(deduplicated.select("doc_id", "n_removed")) == [
        (1, 150),
        (2, len(text)),
        (3, 120),
    ]
