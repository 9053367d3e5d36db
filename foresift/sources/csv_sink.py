"""A data source that writes multiple CSV files, each with its own name and header.

Spark's built-in writer generates file names and uses the same header for every file. Here, each task writes to a hidden
temporary file and then renames it, so readers never see partial files and task retries are idempotent.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, regexp_extract
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from foresift.sources.storage import (
    arrow_path,
    as_uri,
    path_exists,
    get_shuffle_partitions,
)

SUCCESS_MARKER = "_SUCCESS"


@dataclass
class _CsvCommitMessage(WriterCommitMessage):
    files: int = 0
    lines: int = 0


class NamedCsvFiles(DataSource):
    """An append-only format for ``DataFrame.write``. Register it with ``spark.dataSource`` before use.

    Expects the string columns ``file`` and ``line``. A file's lines must be contiguous within a single partition.
    """

    @classmethod
    def name(cls) -> str:
        return "named_csv_files"

    def writer(self, schema: StructType, overwrite: bool) -> NamedCsvWriter:
        if overwrite or schema.names != ["file", "line"]:
            raise ValueError(
                "this format takes the columns file and line, and never overwrites a folder"
            )
        return NamedCsvWriter(self.options["path"])


@dataclass
class NamedCsvWriter(DataSourceArrowWriter):
    uri: str

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _CsvCommitMessage:
        message = _CsvCommitMessage()
        for name, runs in groupby(_iter_file_runs(iterator), itemgetter(0)):
            message.lines += self._publish(name, (lines for _, lines in runs))
            message.files += 1
        return message

    def commit(self, messages: list[_CsvCommitMessage]) -> None:
        """Write the success marker. Spark passes one commit message per partition, regardless of retries."""
        fs, folder = arrow_path(self.uri)
        fs.create_dir(folder)
        totals = {
            name: sum(getattr(message, name) for message in messages)
            for name in ("files", "lines")
        }
        with fs.open_output_stream(f"{folder}/{SUCCESS_MARKER}") as sink:
            sink.write(json.dumps(totals).encode())

    def _publish(self, name: str, runs: Iterable[pa.Array]) -> int:
        (fs, folder), line_count = arrow_path(self.uri), 0
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path) as sink:
            for lines in runs:
                sink.write("\n".join([*lines.to_pylist(), ""]).encode())
                line_count += len(lines)
        fs.move(temp_path, f"{folder}/{quote(name, safe='=')}.csv")
        return line_count


def _iter_file_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        for name, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield name, batch["line"][start:end]


def write_csv_files(lines: DataFrame, key: str, folder: str) -> None:
    """Write one ``KEY=VALUE.csv`` file per ``key`` to a new folder, with ``line`` values ordered by ``record_no``.

    Each file is streamed through a single task and never fully loaded into memory. The writer is called directly
    because Spark takes seconds to start the processes that plan a Python data source.
    """
    spark = lines.sparkSession
    if path_exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    writer = NamedCsvWriter(as_uri(spark, folder))
    sorted_df = lines.repartition(
        get_shuffle_partitions(spark), key
    ).sortWithinPartitions(key, "record_no")
    output_df = sorted_df.select(
        concat_ws("", lit(f"{key}="), col(key).cast("string")).alias("file"), "line"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist([vars(writer.write(batches))])

    writer.commit(
        [
            _CsvCommitMessage(*totals)
            for totals in output_df.mapInArrow(
                write_partition, "files bigint, lines bigint"
            ).collect()
        ]
    )


def read_csv_files(spark: SparkSession, key: str, folder: str) -> DataFrame:
    """Read :func:`write_csv_files` output as one row per file, with its integer ``key`` and full ``text``."""
    files = spark.read.text(folder, wholetext=True)
    key_value = regexp_extract("_metadata.file_name", r"=(-?\d+)\.csv$", 1).cast(
        "bigint"
    )
    return files.select(key_value.alias(key), col("value").alias("text"))
