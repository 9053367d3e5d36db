"""Helpers for keeping intermediate results in shared storage, where they survive executor loss."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from contextlib import closing

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Sorting or aggregating this many narrow rows takes about 100 MB of memory.
ROWS_PER_TASK = 1_000_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="foresift-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class RollingCheckpoint:
    """Checkpoints for an iterative algorithm. Each new checkpoint deletes the previous one written by this instance."""

    def __init__(self) -> None:
        self._written: str | None = None

    def replace_with(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, which may depend on the previous checkpoint. The previous one is then unreadable."""
        checkpointed_df = materialize(df)
        previous_path = self._written
        self._written = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        if previous_path:
            fs, jvm_path = hadoop_path(df.sparkSession, previous_path)
            fs.delete(jvm_path, True)
        return checkpointed_df


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scanned or materialised DataFrame only if it has fewer partitions than there are cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that adaptive query execution must not coalesce."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_partitions_for_rows(spark: SparkSession, num_rows: int) -> int:
    """Return a shuffle partition count that keeps rows per task bounded regardless of table size."""
    return max(get_shuffle_partitions(spark), math.ceil(num_rows / ROWS_PER_TASK))


def is_scan_only(df: DataFrame) -> bool:
    """Return whether the optimised plan is a scan with only projections and filters on top."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().isEmpty()


def checkpoint_if_needed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` unless it is only a scan, which is cheaper to repeat than to copy."""
    return df if is_scan_only(df) else materialize(df)


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using Spark's Hadoop configuration."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.open(jvm_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.create(jvm_path, False)) as stream:
        stream.write(text.encode())


def as_uri(spark: SparkSession, path: str) -> str:
    """Resolve a Spark path to a fully qualified URI for use in tasks."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toUri().toASCIIString()


def arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for accessing a URI from a Python worker."""
    return FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as fitted weights. Using Arrow avoids a Python job on every read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
