"""Column expressions for parsing and formatting CSV (RFC 4180), for cases Spark's built-in reader does not support."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Quotes inside quoted fields are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Values treated as null in numeric columns.
MISSING_MARKERS = ("", "NaN", "NA", "null")

# A quote is special only at the start of a field. Possessive quantifiers avoid backtracking on long input.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_CONTENT}'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_ENDS_IN_QUOTES = rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'
_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def split_records(text: Column | str) -> Column:
    """Split CSV text into an array of records, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted, unescaped fields."""

    def unquote(field: Column) -> Column:
        content, suffix = (
            regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)', group)
            for group in (1, 2)
        )
        value = concat(replace(content, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), value).otherwise(field)

    parsed_fields = transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1), unquote
    )
    return when(record.contains('"'), parsed_fields).otherwise(split(record, ","))


def join_fields(fields: Column) -> Column:
    """Join an array of fields into a CSV record, quoting fields only where necessary."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike('[",\r\n]'), quoted).otherwise(field)

    return array_join(transform(fields, quote_if_needed), ",")


def ends_in_quotes(text: Column, starts_in_quotes: bool = False) -> Column:
    """Return whether a record or line ends inside a quoted field."""
    full_text = concat(lit('"'), text) if starts_in_quotes else text
    return when(text.contains('"'), full_text.rlike(_ENDS_IN_QUOTES)).otherwise(
        starts_in_quotes
    )


def is_number_or_missing(field: Column) -> Column:
    return field.rlike(rf"\A *+(?:{'|'.join((_NUMBER, *MISSING_MARKERS))}) *+\z")
