"""Parallel parsing of CSV files whose quoted fields contain line breaks.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot know whether it is inside
quotes. This module scans every file split under both initial quote states. A prefix scan over one summary row per
split then determines each split's actual initial state and record offset.
"""

from __future__ import annotations

import csv
import io
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    from_csv,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from foresift.sources.csv_syntax import CSV_DIALECT, ends_in_quotes
from foresift.sources.storage import (
    materialize,
    get_shuffle_partitions,
    create_small_dataframe,
)

RECORD_NUMBER = "_record_number"

_SPLIT_KEYS = ["file", "start"]
# Whether a split is assumed to start inside quotes.
_INITIAL_QUOTE_STATES = (False, True)


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any quoted field contains a line break.

    Lines can be checked independently because the first line that ends inside quotes must start outside them.
    """
    return not spark.read.text(path).filter(ends_in_quotes(col("value"))).isEmpty()


def read_multiline_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read multiline CSV files with a header row into string columns.

    Adds a zero-based ``RECORD_NUMBER``, ordered by file name and position. Lines may end in LF or CRLF, and empty
    lines are skipped. For duplicate column names, the first occurrence is used. Mismatched headers across files and
    unterminated quotes raise ``ValueError``.
    """
    records = _assemble_records(
        materialize(_scan_quote_states(spark.read.text(path, lineSep="\n")))
    )
    header_rows = records.filter("record_no = 0").select("record").distinct().collect()
    headers = {tuple(next(csv.reader(io.StringIO(row.record)))) for row in header_rows}
    if len(headers) != 1:
        raise ValueError(f"the files of {path} have different headers")
    (header,) = headers
    schema = ", ".join(f"c{index} string" for index in range(len(header)))
    parsed = records.filter("record_no > 0").withColumn(
        "cells", from_csv("record", schema, CSV_DIALECT)
    )
    columns = (
        col("cells")[f"c{header.index(name)}"].alias(name)
        for name in dict.fromkeys(header)
    )
    return parsed.select(
        *columns, expr(f"earlier_files + record_no - 1 AS {RECORD_NUMBER}")
    )


def _scan_quote_states(text_df: DataFrame) -> DataFrame:
    """Compute each line's quote state under both possible initial states of its split.

    Each entry in ``cases`` holds whether a quote is open ``before`` and ``after`` the line, and the running count of
    records ``ended`` in the split.

    A line either preserves the state, toggles it, or resets it to a fixed value. The current state is therefore the
    value of the last reset (or the initial state if there is none), XORed with the parity of the toggles since then.
    """
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("serial")
    running_window = split_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lines = text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line"),
        ends_in_quotes(col("value")).alias("opens"),
        ends_in_quotes(col("value"), starts_in_quotes=True).alias("stays_open"),
    ).repartition(get_shuffle_partitions(text_df.sparkSession), *_SPLIT_KEYS)
    lines = lines.withColumn(
        "parity",
        count_if(expr("opens AND NOT stays_open")).over(running_window) % 2 == 1,
    )
    last_reset = last(
        expr("if(opens = stays_open, opens != parity, NULL)"), ignorenulls=True
    )
    lines = lines.withColumn("last_set", last_reset.over(running_window))
    cases = []
    for starts_in_quotes in _INITIAL_QUOTE_STATES:
        state_after = coalesce("last_set", lit(starts_in_quotes)) != col("parity")
        state_before = lag(state_after, 1, starts_in_quotes).over(split_window)
        record_count = count_if(~state_after & ~col("line").isin("", "\r")).over(
            running_window
        )
        cases.append(
            struct(
                state_before.alias("before"),
                state_after.alias("after"),
                record_count.alias("ended"),
            )
        )
    return lines.select(*_SPLIT_KEYS, "serial", "line", array(*cases).alias("cases"))


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Resolve each split's initial quote state (``case``) and record offsets.

    ``earlier`` counts records in the same file that end before the split. ``earlier_files`` counts data records in
    preceding files.
    """
    end_states = (
        struct(
            *(max_by(col("cases")[i][name], "serial") for name in ("after", "ended"))
        )
        for i in (0, 1)
    )
    summaries = sorted(lines.groupBy(*_SPLIT_KEYS).agg(*end_states).collect())
    resolved = []
    file_offset = 0
    for file, splits in groupby(summaries, attrgetter("file")):
        in_quotes, split_offset = False, 0
        for _, start, *outcomes in splits:
            resolved.append((file, start, int(in_quotes), split_offset, file_offset))
            in_quotes, record_count = outcomes[in_quotes]
            split_offset += record_count
        if in_quotes:
            raise ValueError(f"{file} ends inside a quoted field")
        file_offset += max(split_offset - 1, 0)
    schema = "file string, start bigint, case int, earlier bigint, earlier_files bigint"
    return create_small_dataframe(lines.sparkSession, resolved, schema)


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into records, each with a per-file ``record_no``. Only multiline records are shuffled."""
    split_states = broadcast(_resolve_split_states(lines))
    annotated = lines.join(split_states, _SPLIT_KEYS).withColumn(
        "state", col("cases")[col("case")]
    )
    annotated = annotated.withColumn(
        "record_no", expr("earlier + state.ended - int(NOT state.after)")
    )
    is_multiline = expr("state.before OR state.after")
    record_keys = ["file", "earlier_files", "record_no"]
    single_line_df = annotated.filter(
        ~is_multiline & ~col("line").isin("", "\r")
    ).select(*record_keys, "line")
    fragments = sort_array(collect_list(struct("start", "serial", "line")))["line"]
    multiline_df = (
        annotated.filter(is_multiline)
        .groupBy(*record_keys)
        .agg(array_join(fragments, "\n").alias("line"))
    )
    without_trailing_cr = expr(
        r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    )
    return single_line_df.unionByName(multiline_df).select(
        *record_keys, without_trailing_cr.alias("record")
    )
