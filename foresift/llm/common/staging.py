"""Temporary Parquet staging on shared storage for large intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from foresift.sources.storage import as_uri, hadoop_path, new_checkpoint_path

# Rows can hold megabytes, so sizes are checked after every row and row groups stay small enough to read at once.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet path, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    with _temporary_conf(spark, _SHUFFLE_CLEANUP, "true"):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Staging:
    """A new folder under ``spark.checkpoint.dir``, removed with all its tables when the ``with`` block ends."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_checkpoint_path(spark, "staging")
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *_) -> None:
        self._remove(self.folder)

    @property
    def uri(self) -> str:
        return as_uri(self.spark, self.folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise a DataFrame and truncate its lineage."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        staged_df = write_table(df, path)
        self._paths[staged_df] = path
        return staged_df

    def discard(self, staged_df: DataFrame) -> None:
        """Delete a table returned by ``store`` to free space before the context exits."""
        self._remove(self._paths.pop(staged_df))

    def _remove(self, path: str) -> None:
        fs, fs_path = hadoop_path(self.spark, path)
        fs.delete(fs_path, True)
