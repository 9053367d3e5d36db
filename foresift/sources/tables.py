"""Schemas and readers for the input tables.

A data directory stores each table as ``NAME.parquet`` or as ``NAME.csv`` with a header row; either may be a file or
a directory.
"""

from __future__ import annotations

import logging

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foresift.sources.csv_files import read_csv, require_columns
from foresift.sources.storage import path_exists, create_small_dataframe

log = logging.getLogger(__name__)

COMPONENTS = tuple(f"v{i}" for i in range(1, 29))
PAYMENT_COLUMNS = ("elapsed_s", *COMPONENTS, "amount")
_PAYMENT = ", ".join(f"{name} double" for name in PAYMENT_COLUMNS)

NODE_FIELDS = (
    "tree_no int, node_no int, feature string, split_at double, left_no int, right_no int, "
    "cover bigint, node_value double"
)

SCHEMAS = {
    "card_transactions": f"row_id bigint, {_PAYMENT}, is_fraud int",
    "incoming_transactions": f"txn_id bigint, sent_at timestamp, {_PAYMENT}",
    "upload_files": "upload_id bigint, file_name string, uploaded_at timestamp, csv_text string",
    "deployed_models": (
        "model_name string, list_order int, threshold double, features array<string>, intercept double, "
        f"weights array<double>, nodes array<struct<{NODE_FIELDS}>>"
    ),
    "movies": "row_id bigint, movie_id bigint, title string, genres string",
    "ratings": "row_id bigint, user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movie_tags": "row_id bigint, user_id bigint, movie_id bigint, tag string, tagged_at bigint",
    "stop_words": "word string",
    "rec_requests": (
        "request_id bigint, requested_at timestamp, title_query string, user_id bigint, n_recs int, "
        "content_weight double, collab_weight double, genre string, year_from int, year_to int"
    ),
    "rating_grid": "viewer_id bigint, rating_list array<double>",
    "houses": "row_id bigint, size_sqft double, bedrooms double, age_years double, price double",
    "subscribers": (
        "row_id bigint, tenure double, monthly_charges double, support_calls double, contract_len double, churn int"
    ),
}

# Conventional CSV header names for these columns.
CSV_HEADINGS = {
    "elapsed_s": "Time",
    **{name: name.upper() for name in COMPONENTS},
    "amount": "Amount",
    "is_fraud": "Class",
    "user_id": "userId",
    "movie_id": "movieId",
    "rated_at": "timestamp",
    "tagged_at": "timestamp",
}
CSV_FILE_NAMES = {"movie_tags": "tags"}


def csv_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return a table's CSV path, falling back to its conventional file name if only that exists."""
    paths = [
        f"{data_dir}/{stem}.csv"
        for stem in (table_name, CSV_FILE_NAMES.get(table_name, table_name))
    ]
    return next((path for path in paths if path_exists(spark, path)), paths[0])


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema. Raise an error naming any missing table or column."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    parquet_source = f"{data_dir}/{table_name}.parquet"
    csv_source = csv_path(spark, data_dir, table_name)
    if path_exists(spark, parquet_source):
        df = spark.read.parquet(parquet_source)
        require_columns(
            parquet_source,
            [column for column in schema.names if column not in df.columns],
        )
        return df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in schema
            )
        )
    if path_exists(spark, csv_source):
        return read_csv_table(spark, csv_source, table_name)
    raise FileNotFoundError(
        f"table {table_name} is absent: found neither {parquet_source} nor {csv_source}"
    )


def read_csv_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read CSV with a header row from ``path``, using the declared schema of ``table_name``."""
    return read_csv(spark, path, StructType.fromDDL(SCHEMAS[table_name]), CSV_HEADINGS)


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``stop_words`` table, falling back to Spark's English stop words if it is missing."""
    try:
        return read_table(spark, data_dir, "stop_words")
    except FileNotFoundError:
        log.warning(
            "%s has no stop_words table, so Spark's English list is used", data_dir
        )
        return create_small_dataframe(
            spark,
            zip(StopWordsRemover.loadDefaultStopWords("english")),
            SCHEMAS["stop_words"],
        )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's Parquet files as a streaming DataFrame."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a single file unless its path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
