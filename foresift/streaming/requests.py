"""Streaming content-based movie recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foresift.plans.movies.content import load_or_build_content_model
from foresift.plans.movies.recommendation import answer_by_content
from foresift.sources.tables import stream_table
from foresift.sources.workspace import Workspace
from foresift.streaming.runner import run_stream

ANSWERS = "content_answers"
UNANSWERED = "content_unanswered"
_RESPONSE_SCHEMA = "request_id bigint, rec_rank int, seed_movie_id bigint, movie_id bigint, similarity double"


def stream_content_recommend(
    spark: SparkSession,
    data_dir: str,
    models: str | None = None,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Process each request exactly once with the content model, appending recommendations to ``content_answers``."""
    model = load_or_build_content_model(spark, data_dir, models)
    workspace = Workspace.at(spark, output)
    schema = StructType.fromDDL(_RESPONSE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        responses = answer_by_content(batch_df, model)
        workspace.save_batch(ANSWERS, batch_id, responses.lists.select(*schema.names))
        workspace.save_batch(UNANSWERED, batch_id, responses.unanswered)

    requests = stream_table(spark, data_dir, "rec_requests", files_per_batch)
    run_stream(
        requests.writeStream.foreachBatch(process_batch), workspace, ANSWERS, every
    )
    return workspace.load_batches(ANSWERS, schema)
