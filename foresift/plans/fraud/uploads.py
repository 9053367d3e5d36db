"""Validate, score and export user-uploaded CSV files of payments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, when

from foresift.functions.numeric import nan_to_null
from foresift.plans.fraud.models import load_scoring_model
from foresift.plans.fraud.scoring import (
    PREDICTION_COLUMNS,
    score_payments,
    summarize_scores,
)
from foresift.session import run_concurrently
from foresift.sources.csv_sink import read_csv_files, write_csv_files
from foresift.sources.csv_text import (
    STATUS_OK,
    ParsedFiles,
    build_lines_with_columns,
    explode_cells,
    parse_numeric_files,
)
from foresift.sources.storage import materialize
from foresift.sources.tables import CSV_HEADINGS, PAYMENT_COLUMNS, read_table
from foresift.sources.workspace import Workspace

TIME_HEADER = CSV_HEADINGS["elapsed_s"]
PAYMENT_HEADERS = {name: CSV_HEADINGS[name] for name in PAYMENT_COLUMNS}
EXPORT = "upload_export"
SCORED = "scored_uploads"
REJECTED = "rejected_uploads"
# Headers of the columns that scoring adds to a file. All but the last are numeric.
ADDED_HEADERS = ("Amount_scaled", "Hour", *PREDICTION_COLUMNS)


def parse_uploads(uploads: DataFrame) -> ParsedFiles:
    """Validate and parse the uploaded files. ``Time`` is the only optional column and defaults to 0."""
    required_headers = [
        header for header in PAYMENT_HEADERS.values() if header != TIME_HEADER
    ]
    parsed = parse_numeric_files(
        uploads, "upload_id", "csv_text", required_headers, {TIME_HEADER: 0.0}
    )
    header_to_column = {header: name for name, header in PAYMENT_HEADERS.items()}
    return ParsedFiles(
        parsed.files, parsed.records.withColumnsRenamed(header_to_column)
    )


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file against the scoring schema and report the reason for any rejection."""
    is_valid = col("status") == STATUS_OK
    return parse_uploads(read_table(spark, data_dir, "upload_files")).files.select(
        "upload_id",
        "status",
        when(is_valid, col("record_count")).alias("record_count"),
        when(is_valid, array_contains("optional_columns", TIME_HEADER)).alias(
            "has_time"
        ),
    )


def export_scored_uploads(
    workspace: Workspace, data_dir: str, bundle: str | None, threshold: float | None
) -> tuple[DataFrame, str]:
    """Commit scored files and rejected uploads in one snapshot. Returns the scored records and the CSV directory."""
    spark = workspace.spark
    uploads = read_table(workspace.spark, data_dir, "upload_files")
    parsed, model = run_concurrently(
        spark,
        lambda: parse_uploads(uploads),
        lambda: load_scoring_model(spark, data_dir, bundle=bundle, threshold=threshold),
    )
    files = parsed.files if model else parsed.files.limit(0)
    scored = ParsedFiles(files, materialize(score_payments(parsed.records, model)))
    added_cols = (
        nan_to_null("amount_scaled"),
        nan_to_null("hour_of_day"),
        *map(col, PREDICTION_COLUMNS),
    )
    lines = build_lines_with_columns(
        scored,
        "upload_id",
        list(PAYMENT_HEADERS.values()),
        dict(zip(ADDED_HEADERS, added_cols)),
    )
    rejection_reasons = parsed.files.filter(col("status") != STATUS_OK).selectExpr(
        "upload_id", "status AS reason"
    )
    with workspace.snapshot(EXPORT) as snapshot:
        _, export_dir = run_concurrently(
            spark,
            lambda: snapshot.save(
                REJECTED, uploads.join(rejection_reasons, "upload_id")
            ),
            lambda: snapshot.commit(
                SCORED, partial(write_csv_files, lines, "upload_id")
            ),
        )
    return scored.records, export_dir


def fraud_upload_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Score every record in the valid uploads.

    Each valid upload is exported as ``upload_id=N.csv`` under ``scored_uploads``, with its original columns plus the
    five scoring columns. Invalid files are quarantined in ``rejected_uploads`` with a rejection reason.
    """
    scored, _ = export_scored_uploads(
        Workspace.at(spark, output), data_dir, bundle, threshold
    )
    return scored.select(
        "upload_id",
        "record_no",
        "amount",
        "amount_scaled",
        "hour_of_day",
        *PREDICTION_COLUMNS,
    )


def upload_scored_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Export each valid upload as a separate scored CSV file, then read the files back and return one row per cell.

    Each file keeps its column and record order, even if it has no records. Existing scoring columns are
    overwritten, and missing numeric values are left empty. No files are written if the model is missing.
    """
    _, export_dir = export_scored_uploads(
        Workspace.at(spark, output), data_dir, bundle, threshold
    )
    numeric_headers = [*PAYMENT_HEADERS.values(), *ADDED_HEADERS[:-1]]
    return explode_cells(
        read_csv_files(spark, "upload_id", export_dir),
        "upload_id",
        "text",
        numeric_headers,
    )


def upload_score_summary(
    spark: SparkSession,
    data_dir: str,
    bundle: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Summarize each scored upload: payment count, flagged payments and amount at risk."""
    parsed, model = run_concurrently(
        spark,
        lambda: parse_uploads(read_table(spark, data_dir, "upload_files")),
        lambda: load_scoring_model(spark, data_dir, bundle=bundle, threshold=threshold),
    )
    return summarize_scores(score_payments(parsed.records, model), "upload_id")
