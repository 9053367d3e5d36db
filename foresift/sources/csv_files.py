"""Read and write CSV files with a header row, resolving columns by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from foresift.sources.csv_records import (
    RECORD_NUMBER,
    has_quoted_line_breaks,
    read_multiline_cells,
)
from foresift.sources.csv_syntax import CSV_DIALECT, MISSING_MARKERS
from foresift.sources.storage import (
    materialize,
    path_exists,
    create_small_dataframe,
    ensure_parallelism,
)

POSITION_COLUMN = "row_id"

_INFERRED_TYPES = ("int", "bigint", "double", "string")


def require_columns(path: str, missing: Sequence[str]) -> None:
    if missing:
        raise ValueError(f"{path} lacks the column(s) {', '.join(missing)}")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files with a header row using ``schema``, or infer the types if no schema is given.

    Columns are matched by name or by their entry in ``aliases``, regardless of position. Empty strings and missing
    numbers become null, and non-numeric text in a numeric column raises an error. If the schema has a ``row_id`` and
    the files do not, it is populated with each record's position. Large files are parsed in parallel, even when
    quoted fields contain line breaks.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"{path} is absent")
    may_have_strings = schema is None or any(
        field.dataType == StringType() for field in schema
    )
    is_multiline = may_have_strings and has_quoted_line_breaks(spark, path)
    reader = spark.read.options(
        **CSV_DIALECT, header=True, enforceSchema=False, inferSchema=schema is None
    )
    raw_df = read_multiline_cells(spark, path) if is_multiline else reader.csv(path)
    if schema is None:
        return (
            _infer_column_types(raw_df.drop(RECORD_NUMBER)) if is_multiline else raw_df
        )

    source_columns = {
        name: name if name in raw_df.columns else (aliases or {}).get(name)
        for name in schema.names
    }
    missing = [
        name for name in schema.names if source_columns[name] not in raw_df.columns
    ]
    require_columns(path, [name for name in missing if name != POSITION_COLUMN])
    exprs = [
        _cast_field_sql(source_columns[field.name], field)
        for field in schema
        if field.name not in missing
    ]
    if is_multiline:
        return raw_df.selectExpr(
            *exprs, *(f"{RECORD_NUMBER} AS {name}" for name in missing)
        ).select(*schema.names)
    return (
        _add_record_numbers(raw_df, exprs).select(*schema.names)
        if missing
        else raw_df.selectExpr(*exprs)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header row to a new folder, in a dialect that round-trips text through ``read_csv``."""
    df.write.options(**CSV_DIALECT, header=True).csv(path)


def _cast_field_sql(source_column: str, field: StructField) -> str:
    if field.dataType == StringType():
        return f"nullif(`{source_column}`, '') AS {field.name}"
    cast_expr = f"CAST(`{source_column}` AS {field.dataType.simpleString()})"
    if field.dataType == DoubleType():
        cast_expr = f"nanvl({cast_expr}, NULL)"
    return f"if(trim(`{source_column}`) IN {MISSING_MARKERS}, NULL, {cast_expr}) AS {field.name}"


def _infer_column_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that can represent all of its values."""
    columns = {name: F.col(f"`{name.replace('`', '``')}`") for name in df.columns}
    cast_counts = (
        array(*(F.count(col.try_cast(dtype)) for dtype in _INFERRED_TYPES))
        for col in columns.values()
    )
    dtypes = (
        _INFERRED_TYPES[counts.index(counts[-1])]
        for counts in df.agg(*cast_counts).first()
    )
    return df.select(
        *(
            col.cast(dtype).alias(name)
            for (name, col), dtype in zip(columns.items(), dtypes)
        )
    )


def _add_record_numbers(df: DataFrame, exprs: Sequence[str]) -> DataFrame:
    """Add zero-based record numbers ordered by file name and position, using per-split counts to avoid a sort."""
    split_keys = ["_file", "_start"]
    records = materialize(
        df.selectExpr(
            *exprs,
            "_metadata.file_path AS _file",
            "_metadata.file_block_start AS _start",
            "monotonically_increasing_id() AS _serial",
        )
    )
    offsets, preceding_rows = [], 0
    for file, start, count, min_id in sorted(
        records.groupBy(*split_keys).agg(F.count("*"), F.min("_serial")).collect()
    ):
        offsets.append((file, start, preceding_rows - min_id))
        preceding_rows += count
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "_file string, _start bigint, _shift bigint"
    )
    return (
        ensure_parallelism(records)
        .join(offsets_df, split_keys)
        .withColumn(POSITION_COLUMN, F.col("_serial") + F.col("_shift"))
    )
