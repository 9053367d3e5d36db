"""End-to-end tests for the corpus pipeline. All documents, including the toxic examples, are synthetic."""

from pathlib import Path

import pyarrow as pa

import corpus_pipeline
from foresift.sources.storage import get_checkpoint_dir
from tests.llm.corpora import CONFLICTING_COLUMNS, make_edge_case_rows, make_random_text
from tests.support import write_tables

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "lang", "source", *CONFLICTING_COLUMNS], pa.string()),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def run(spark, folder, rows, labels, **options):
    documents = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    labels = pa.Table.from_pylist(
        [dict(zip(LABELS_SCHEMA.names, row)) for row in labels], LABELS_SCHEMA
    )
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    inputs = {"documents": documents, "labels": labels}
    files_before = set(checkpoint_dir.glob("*/**/*.parquet"))
    corpus_pipeline.run(
        spark, write_tables(folder / "in", **inputs), str(folder / "out"), **options
    )
    assert set(checkpoint_dir.glob("*/**/*.parquet")) <= files_before
    return {
        name: spark.read.parquet(str(folder / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    }


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    clean_rows = [
        (
            n,
            make_random_text(n, 300),
            ["en", "de", None][n % 3],
            f"src{n % 7}" if n else None,
        )
        for n in range(120)
    ]
    toxic_rows = [
        (
            200 + n,
            f"{make_random_text(-n, 30)}. You idiot! I will hurt you.",
            "en",
            "src0",
        )
        for n in range(1, 9)
    ]
    duplicates = [
        (300 + n, make_random_text(n, 300).replace(" ", " \n"), "en", "src0")
        for n in range(10)
    ]
    near_duplicates = [
        (400 + n, f"{make_random_text(n, 300)} and more", "en", "src0")
        for n in range(5, 15)
    ]
    rows = [
        *clean_rows,
        *make_edge_case_rows(),
        *toxic_rows,
        *duplicates,
        *near_duplicates,
        clean_rows[50],
        (None, "no id"),
    ]
    stages = run(
        spark,
        tmp_path,
        rows,
        [*((row[0], 0) for row in clean_rows), *((row[0], 1) for row in toxic_rows)],
    )

    def collect_doc_ids(stage_name):
        return sorted(row.doc_id for row in stages[stage_name].collect())

    # The empty text is a duplicate of the null text, and the second blank text is a duplicate of the first.
    retained_ids = [
        row[0] for row in clean_rows + make_edge_case_rows() if row[0] not in (-7, -5)
    ]
    assert collect_doc_ids("toxicity") == sorted(
        row[0] for row in rows[:-1] if row not in toxic_rows
    )
    assert collect_doc_ids("exact_dedup") == sorted(
        retained_ids + [row[0] for row in near_duplicates]
    )
    assert collect_doc_ids("jaccard_join") == sorted(retained_ids)
    assert set(collect_doc_ids("source_mixing")) < set(
        retained_ids
    ) and collect_doc_ids("source_mixing") == sorted(set(collect_doc_ids("packing")))
    assert all(
        stages[name].columns == DOCUMENTS_SCHEMA.names for name in list(stages)[:-1]
    )
    assert stages["source_mixing"].exceptAll(stages["toxicity"]).isEmpty()

    def count_tokens(stage_name):
        return sum(
            len((row.text or "").encode().split()) + 1
            for row in stages[stage_name].collect()
        )

    assert count_tokens(
        "source_mixing"
    ) >= corpus_pipeline.MIX_TOKEN_FRACTION * count_tokens("jaccard_join")
    sequence_lengths = sorted(
        row[1]
        for row in stages["packing"].groupBy("sequence_id").sum("length").collect()
    )
    assert sequence_lengths[1:] == [4096] * (len(sequence_lengths) - 1)


def test_empty_tables(spark, tmp_path):
    assert all(stage_df.isEmpty() for stage_df in run(spark, tmp_path, [], []).values())
