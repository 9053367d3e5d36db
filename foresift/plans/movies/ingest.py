"""Load the recommender's three raw CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foresift.sources.tables import csv_path, read_csv_table

RAW_TABLES = ("movies", "ratings", "movie_tags")
_COLUMNS = (
    "source",
    "row_id",
    "movie_id",
    "user_id",
    "title",
    "genres",
    "tag",
    "rating",
    "epoch_s",
)


def raw_movie_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``movies.csv``, ``ratings.csv`` and ``tags.csv`` (or ``movie_tags.csv``) as one table, with text intact.

    A column that a source lacks is null. An absent file or column is an error that names it.
    """
    sources = (
        read_csv_table(spark, csv_path(spark, data_dir, name), name)
        .withColumnsRenamed({"rated_at": "epoch_s", "tagged_at": "epoch_s"})
        .withColumn("source", lit(name))
        for name in RAW_TABLES
    )
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), sources
    ).select(*_COLUMNS)
