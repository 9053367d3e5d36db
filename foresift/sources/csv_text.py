"""Parse whole CSV files stored in a text column, each with its own header.

Spark's CSV reader requires one schema for all files and cannot report which file was malformed, so records and
fields are split here with regular expressions, in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exists,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    transform,
    trim,
    when,
)

from foresift.operators.joins import join_lookup
from foresift.sources.csv_syntax import (
    MISSING_MARKERS,
    ends_in_quotes,
    is_number_or_missing,
    join_fields,
    split_fields,
    split_records,
)
from foresift.sources.storage import materialize, get_shuffle_partitions

STATUS_OK = "ok"

_CHUNK_RECORDS = 256


@dataclass(frozen=True)
class ParsedFiles:
    """Per-file validation results and parsed records.

    ``files`` has each file's ``status``, ``record_count``, header line (``head``) and the ``optional_columns`` present.

    ``records`` has the data records of files with status 'ok': a 1-based ``record_no``, one double per requested
    column, the file's ``head`` line, and the raw ``line``, padded to the number of fields in the header.
    """

    files: DataFrame
    records: DataFrame


def parse_numeric_files(
    files: DataFrame,
    key_col: str,
    text_col: str,
    required: Sequence[str],
    optional: dict[str, float],
) -> ParsedFiles:
    """Validate and parse numeric CSV files. ``optional`` maps each optional column to its default value.

    The status is the first match among 'empty', 'missing_column', 'long_record' (more fields than the
    header), 'bad_value' (non-numeric text in a requested column, or an unclosed quote) and 'ok'.
    """
    columns = [*optional, *required]
    parsed = materialize(
        _parse_records(
            _split_records_with_headers(files, key_col, text_col, columns),
            key_col,
            list(optional),
        )
    )
    status = (
        when(bool_or("no_header"), "empty")
        .when(bool_or("lacks_column"), "missing_column")
        .when(bool_or("is_long"), "long_record")
        .when(bool_or("is_bad"), "bad_value")
        .otherwise(STATUS_OK)
    )
    by_file = parsed.groupBy(key_col, "head", "optional_columns")
    file_statuses = materialize(
        by_file.agg(status.alias("status"), (count("*") - 1).alias("record_count"))
    )

    value_exprs = [f"numbers[{index}]" for index in range(len(columns))]
    for index, (name, default) in enumerate(optional.items()):
        value_exprs[index] = (
            f"if(array_contains(optional_columns, '{name}'), {value_exprs[index]}, {default!r}D)"
        )
    invalid_files = file_statuses.filter(col("status") != STATUS_OK).select(key_col)
    valid_records = join_lookup(
        parsed.filter("record_no > 0"), invalid_files, key_col, "left_anti"
    )
    aliased_exprs = (f"{expr} AS `{name}`" for expr, name in zip(value_exprs, columns))
    return ParsedFiles(
        file_statuses,
        valid_records.selectExpr(key_col, "record_no", *aliased_exprs, "head", "line"),
    )


def _split_records_with_headers(
    files: DataFrame, key_col: str, text_col: str, columns: list[str]
) -> DataFrame:
    """Return one ``line`` per record, with its file's ``header`` and the header indices (``places``) of ``columns``.

    Record 0 is the header and is present even for an empty file. Files are split into chunks and repartitioned
    before parsing, so that a very large file is not processed by a single task.
    """
    lines = files.select(
        key_col, split_records(coalesce(text_col, lit(""))).alias("lines")
    )
    starts_expr = f"sequence(1, greatest(size(lines), 1), {_CHUNK_RECORDS})"
    chunks_expr = f"transform({starts_expr}, start -> slice(lines, start, {_CHUNK_RECORDS})) AS chunks"
    # With a non-outer explode, Spark would infer a filter that re-splits the whole file for every chunk.
    chunks = lines.selectExpr(key_col, "get(lines, 0) AS head", chunks_expr).select(
        key_col, "head", posexplode_outer("chunks")
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(files.sparkSession), key_col, "pos"
    )
    with_header = repartitioned.withColumn("header", split_fields(col("head")))
    with_header = with_header.withColumn(
        "places", _find_column_indices(col("header"), columns)
    )
    records = with_header.selectExpr("*", "posexplode_outer(col) AS (offset, line)")
    record_no_expr = f"pos * {_CHUNK_RECORDS} + coalesce(offset, 0) AS record_no"
    return records.selectExpr(
        key_col, record_no_expr, "head", "line", "header", "places"
    )


def _find_column_indices(header: Column, names: Sequence[str]) -> Column:
    """Return the 0-based index of each name's first occurrence in the header, or -1 if it is missing."""
    return transform(
        lit(list(names)), lambda name: array_position(header, name).cast("int") - 1
    )


def _parse_records(records: DataFrame, key_col: str, optional: list[str]) -> DataFrame:
    """Return each record's requested values as ``numbers``, along with its padded line and validation flags."""
    with_fields = records.withColumn("fields", split_fields(col("line")))
    with_fields = with_fields.withColumn(
        "cells", F.expr("transform(places, place -> get(fields, place))")
    )
    has_non_numeric = (col("record_no") > 0) & exists(
        "cells", lambda cell: ~is_number_or_missing(cell)
    )
    return with_fields.select(
        key_col,
        "record_no",
        isnull("header").alias("no_header"),
        F.expr(
            f"array_min(slice(places, {len(optional) + 1}, size(places))) < 0 AS lacks_column"
        ),
        F.expr("size(fields) > size(header) AS is_long"),
        (has_non_numeric | ends_in_quotes(col("line"))).alias("is_bad"),
        array_intersect(lit(optional), "header").alias("optional_columns"),
        F.expr(
            "transform(cells, cell -> if(cell RLIKE '^ *[-+.0-9]', try_cast(cell AS double), NULL)) AS numbers"
        ),
        "head",
        F.expr("concat(line, repeat(',', size(header) - size(fields))) AS line"),
    )


def build_lines_with_columns(
    parsed: ParsedFiles,
    key_col: str,
    numeric_cols: Sequence[str],
    new_cols: Mapping[str, Column],
) -> DataFrame:
    """Return ``(key_col, record_no, line)`` rows for valid files, with ``new_cols`` added. Record 0 is the header.

    A new column replaces the first existing column of the same name, or is appended. Its values must not need quoting.
    Missing values in ``numeric_cols`` are written as empty strings. All other cell values are preserved.
    """
    values = array(
        *(coalesce(value.cast("string"), lit("")) for value in new_cols.values())
    )
    records = parsed.records.select(
        key_col, "record_no", "head", "line", values.alias("added")
    )
    headers = parsed.files.filter(col("status") == STATUS_OK).select(
        key_col, lit(0), "head", "head", lit(list(new_cols))
    )
    # Fast path: most lines only need the new cells appended, so they are not split into fields.
    needs_rewrite = col("line").rlike(
        "|".join(['[" \r]', *filter(None, MISSING_MARKERS)])
    )
    needs_rewrite |= exists(lit(list(new_cols)), col("head").contains)
    lines = records.union(headers).withColumn(
        "header", when(needs_rewrite, split_fields(col("head")))
    )
    is_split = isnotnull("header")
    header = col("header")
    column_indices = {
        "numeric": _find_column_indices(header, numeric_cols),
        "replaced": _find_column_indices(header, list(new_cols)),
    }
    lines = lines.withColumns(
        {name: when(is_split, indices) for name, indices in column_indices.items()}
    )

    def rewrite_cell(cell: Column, index: Column) -> Column:
        replacement = get("added", array_position("replaced", index).cast("int") - 1)
        is_missing = array_contains("numeric", index) & trim(cell).isin(
            *MISSING_MARKERS
        )
        return coalesce(replacement, when(is_missing, ""), cell)

    appended_cells = F.filter("added", lambda _, index: col("replaced")[index] < 0)
    rewritten_line = join_fields(
        concat(transform(split_fields(col("line")), rewrite_cell), appended_cells)
    )
    line = when(is_split, rewritten_line).otherwise(concat_ws(",", "line", "added"))
    return lines.select(key_col, "record_no", line.alias("line"))


def explode_cells(
    files: DataFrame, key_col: str, text_col: str, numeric_cols: Sequence[str]
) -> DataFrame:
    """Return one row per cell, indexed by ``record_no`` (0 for the header) and a 1-based ``column_no``.

    Data cells in the first column matching each name in ``numeric_cols`` populate ``number_value``; all other cells
    populate ``text_value``. Both are null for an empty cell.
    """
    records = _split_records_with_headers(files, key_col, text_col, list(numeric_cols))
    cells = records.select(
        key_col, "record_no", "places", posexplode_outer(split_fields(col("line")))
    )
    is_numeric = "record_no > 0 AND array_contains(places, pos)"
    return cells.selectExpr(
        key_col,
        "record_no",
        "pos + 1 AS column_no",
        f"if({is_numeric}, NULL, nullif(col, '')) AS text_value",
        f"if({is_numeric}, try_cast(nullif(col, '') AS double), NULL) AS number_value",
    )
