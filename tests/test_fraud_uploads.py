"""Test upload validation and scoring, using Python's csv module as the reference parser."""

import csv
import io
import random
import re
from pathlib import Path

import pyarrow as pa
import pytest

from foresift.plans import fraud
from foresift.plans.fraud.sql import FRAUD_BATCH_SCORE_SQL
from foresift.plans.fraud.uploads import ADDED_HEADERS, PAYMENT_HEADERS
from foresift.sources.workspace import Workspace
from tests.odd_tables import NOON
from tests.support import (
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
    stored,
    write_tables,
)

HEADER = ",".join(PAYMENT_HEADERS.values())
RECORD = ",".join(["7200", *["0.25"] * 28, "150"])
RECORDS_PER_ID = 100_000

# Synthetic CSV files, most of them deliberately malformed.
EDGE_CASE_FILES = [
    None,
    "",
    "\r\n\n",
    " ",
    HEADER,
    f'\n\n{HEADER}\r\n\r\n{RECORD}\r\n \n""\n',
    HEADER.lower() + f"\n{RECORD},1",
    f"{HEADER}\n{RECORD},\nx",
    f'{HEADER},"Note\n{RECORD}',
    f'{HEADER},Note\n{RECORD},"open ""\n{RECORD}',
    f'{HEADER},Note,Amount\n{RECORD},"a,""b""\r\nc",text\n{RECORD},5" nail\n1,2',
    f"{HEADER.removeprefix('Time,')}\n{RECORD.removeprefix('7200,')}",
    f'{HEADER},Note\n{RECORD},"' + 'long "" text,\n' * 5000 + '"',
    f'Hour,"risk_label",{HEADER},Hour,Hours,\nlate,"a,b",{RECORD}, NA ,"x\ry",é\n,, NA ,null,"NaN"',
    "\n".join([HEADER, *[RECORD] * 255]),
    "\n".join([HEADER, *[RECORD] * 1024]),
    "\n".join([HEADER, *[RECORD] * 600, "x"]),
]
EDGE_CASE_CELLS = [
    " 1e3 ",
    "-.5",
    "+5.",
    '"2"',
    '" NA "',
    "NaN",
    "null",
    "",
    "nan",
    "inf",
    "0x10",
    "1d",
    "1e",
    ".",
    "\t1",
    '"1\n"',
    "١",
]


def status_and_records(text):
    sentinel = "the end"
    rows = [
        row
        for row in csv.reader(io.StringIO(f"{text or ''}\n{sentinel}", newline=""))
        if row
    ]
    has_unclosed_quote = rows[-1] != [sentinel]
    header, *records = (rows if has_unclosed_quote else rows[:-1]) or [None]
    if header is None:
        return "empty", []
    if set(PAYMENT_HEADERS.values()) - {"Time", *header}:
        return "missing_column", []
    if any(len(record) > len(header) for record in records):
        return "long_record", []
    payments = []
    for record in records:
        cells = {
            name: (record + [""] * len(header))[header.index(csv_name)].strip(" ")
            for name, csv_name in PAYMENT_HEADERS.items()
            if csv_name in header
        }
        cells = {
            name: cell
            for name, cell in cells.items()
            if cell not in ("", "NaN", "NA", "null")
        }
        if not all(
            re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell, re.ASCII)
            for cell in cells.values()
        ):
            return "bad_value", []
        payments.append(
            {"elapsed_s": None if "Time" in header else 0.0}
            | {name: float(cell) for name, cell in cells.items()}
        )
    return ("bad_value", []) if has_unclosed_quote else ("ok", payments)


@pytest.fixture(scope="module")
def uploads(spark, small, tmp_path_factory):
    """Return a data directory of uploads and their CSV texts. Valid records are also written to incoming_transactions."""
    rng = random.Random(0)
    fuzzed_bodies = (
        "".join(rng.choices(['"', '"', ",", "1", " ", "\n", "\r\n"], k=8))
        for _ in range(300)
    )
    csv_texts = [
        *EDGE_CASE_FILES,
        *(f"{HEADER}\n{cell},1" for cell in EDGE_CASE_CELLS),
        *(f"Note,{HEADER}\n{body}" for body in fuzzed_bodies),
    ]
    csv_texts += stored(small, "upload_files")["csv_text"].to_pylist()
    payments = [
        {**payment, "txn_id": upload_id * RECORDS_PER_ID + record_no, "sent_at": NOON}
        for upload_id, text in enumerate(csv_texts)
        for record_no, payment in enumerate(status_and_records(text)[1], 1)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("uploads"),
        upload_files=[
            (upload_id, "payments.csv", NOON, text)
            for upload_id, text in enumerate(csv_texts)
        ],
        incoming_transactions=payments,
        deployed_models=stored(small, "deployed_models"),
    )
    return data_dir, csv_texts


SCORED_RECORDS_SQL = f"""
SELECT txn_id // {RECORDS_PER_ID} AS upload_id, txn_id % {RECORDS_PER_ID} AS record_no, * EXCLUDE (txn_id)
FROM ({FRAUD_BATCH_SCORE_SQL})
"""


def test_validation_assigns_expected_status_to_each_file(spark, uploads):
    data_dir, csv_texts = uploads
    expected = [
        (
            upload_id,
            status,
            *((len(records), "Time" in text) if status == "ok" else (None, None)),
        )
        for upload_id, (text, (status, records)) in enumerate(
            zip(csv_texts, map(status_and_records, csv_texts))
        )
    ]
    assert len({row[1] for row in expected}) == 5
    assert collect_sorted_rows(fraud.upload_validation(spark, data_dir)) == expected


def parse_csv_records(text):
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def to_typed_cells(records):
    """Return a (record_no, column_no, text_value, number_value) tuple for each cell of a scored file."""
    header = records[0]
    numeric_indices = {
        header.index(name)
        for name in (*PAYMENT_HEADERS.values(), *ADDED_HEADERS[:4])
        if name in header
    }
    return [
        (
            record_no,
            col_index + 1,
            *(
                (None, float(cell))
                if cell and record_no and col_index in numeric_indices
                else (cell or None, None)
            ),
        )
        for record_no, record in enumerate(records)
        for col_index, cell in enumerate(record)
    ]


def expected_exports(data_dir, csv_texts):
    """Return the expected typed cells of each accepted upload's scored file, keyed by upload ID."""
    scores = {
        tuple(row)[:2]: row[3:]
        for row in zip(*run_sql(SCORED_RECORDS_SQL, data_dir).to_pydict().values())
    }
    cells_by_upload = {}
    for upload_id in (
        index
        for index, text in enumerate(csv_texts)
        if status_and_records(text)[0] == "ok"
    ):
        input_header, *records = parse_csv_records(csv_texts[upload_id])
        header = input_header + [
            name for name in ADDED_HEADERS if name not in input_header
        ]
        for record_no, record in enumerate(records, 1):
            record += [""] * (len(header) - len(record))
            for col_index in (
                header.index(name)
                for name in PAYMENT_HEADERS.values()
                if name in input_header
            ):
                record[col_index] = (
                    ""
                    if record[col_index].strip(" ") in ("", "NaN", "NA", "null")
                    else record[col_index]
                )
            for name, value in zip(ADDED_HEADERS, scores[upload_id, record_no]):
                record[header.index(name)] = "" if value is None else str(value)
        cells_by_upload[upload_id] = to_typed_cells([header, *records])
    return cells_by_upload


def make_cell_table(cells_by_upload):
    rows = [
        (upload_id, *cell)
        for upload_id, cells in cells_by_upload.items()
        for cell in cells
    ]
    return pa.table(
        list(zip(*rows)),
        ["upload_id", "record_no", "column_no", "text_value", "number_value"],
    )


def test_scoring_exports_valid_uploads_and_quarantines_invalid_uploads(
    spark, uploads, tmp_path
):
    data_dir, csv_texts = uploads
    assert (
        fraud.fraud_upload_scoring(spark, data_dir, str(tmp_path), threshold=0.0)
        .filter("prediction = 0")
        .isEmpty()
    )
    expected = run_sql(SCORED_RECORDS_SQL, data_dir)
    assert_tables_equal(
        fraud.fraud_upload_scoring(spark, data_dir, str(tmp_path)), expected
    )

    workspace = Workspace(spark, str(tmp_path))
    exported_cells = {
        int(file.stem.removeprefix("upload_id=")): to_typed_cells(
            parse_csv_records(file.read_bytes().decode())
        )
        for file in Path(workspace.latest("scored_uploads")).glob("*.csv")
    }
    assert_tables_equal(
        make_cell_table(exported_cells),
        make_cell_table(expected_exports(data_dir, csv_texts)),
    )

    rejected_df = workspace.load("rejected_uploads").select(
        "upload_id", "csv_text", "reason"
    )
    validation_results = [
        (upload_id, text, status_and_records(text)[0])
        for upload_id, text in enumerate(csv_texts)
    ]
    assert collect_sorted_rows(rejected_df) == [
        result for result in validation_results if result[2] != "ok"
    ]


def test_scored_export_returns_expected_cells(spark, uploads):
    assert_tables_equal(
        fraud.upload_scored_export(spark, uploads[0]),
        make_cell_table(expected_exports(*uploads)),
    )


def test_export_writes_no_files_without_deployed_model(spark, tmp_path):
    files = [(1, "a.csv", NOON, HEADER), (2, "a.csv", NOON, f"{HEADER}\n{RECORD}")]
    data_dir = write_tables(tmp_path, upload_files=files, deployed_models=[])
    assert fraud.upload_scored_export(spark, data_dir, data_dir).isEmpty() and not list(
        tmp_path.rglob("*.csv")
    )


def test_summary_per_upload(spark, uploads):
    summary_sql = f"""
        SELECT upload_id, count(*) AS txn_count, sum(prediction) AS flagged_count, 100 * avg(prediction) AS flagged_pct,
               coalesce(sum(amount * prediction), 0) AS amount_at_risk
        FROM ({SCORED_RECORDS_SQL}) GROUP BY upload_id
    """
    assert_tables_equal(
        fraud.upload_score_summary(spark, uploads[0]), run_sql(summary_sql, uploads[0])
    )
