"""Streaming fraud scoring for incoming payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foresift.functions.time import utc_hour_start
from foresift.plans.fraud.models import load_scoring_model
from foresift.plans.fraud.scoring import (
    PREDICTION_COLUMNS,
    score_payments,
    summarize_scores,
)
from foresift.sources.storage import path_exists
from foresift.sources.tables import stream_table
from foresift.sources.workspace import Workspace
from foresift.streaming.runner import run_stream

SCORED = "scored_stream"
HOURLY_TOTALS = "hourly_totals"


def fraud_stream_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
    threshold: float | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each incoming payment exactly once and append it to ``scored_stream``.

    If no model is available, the stream is not started and the payments are left for a later run.
    """
    model = load_scoring_model(spark, data_dir, bundle=bundle, threshold=threshold)
    workspace = Workspace.at(spark, output)
    payments = stream_table(spark, data_dir, "incoming_transactions", files_per_batch)
    scored = score_payments(payments, model).select(
        "txn_id", "sent_at", *PREDICTION_COLUMNS
    )
    sink_path = workspace.path(SCORED)
    if model is not None:
        run_stream(
            scored.writeStream.format("parquet").option("path", sink_path),
            workspace,
            SCORED,
            every,
        )
    return spark.read.schema(scored.schema).parquet(
        *([sink_path] if path_exists(spark, sink_path) else [])
    )


def stream_score_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
    threshold: float | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``hourly_totals`` (payment count, flagged count and amount at risk) from the payment stream.

    There is no watermark, so late payments always count towards their event-time hour. The state is one row per hour.
    """
    model = load_scoring_model(spark, data_dir, bundle=bundle, threshold=threshold)
    workspace = Workspace.at(spark, output)
    payments = stream_table(spark, data_dir, "incoming_transactions", files_per_batch)
    totals = summarize_scores(
        score_payments(payments, model), utc_hour_start("sent_at").alias("hour_start")
    )
    if model is not None:
        writer = totals.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, _: workspace.refresh(HOURLY_TOTALS, batch_df)
        )
        run_stream(writer, workspace, HOURLY_TOTALS, every)
    return workspace.load_or_empty(HOURLY_TOTALS, totals.schema)
