"""Text normalisation, tokenisation, and parsing of movie titles and genres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    when,
)

from foresift.functions.numeric import as_column

# Catalogue format: titles look like "Name (1995)", genres are pipe-delimited, and a sentinel marks missing genres.
YEAR_PATTERN = r"\(([0-9]{4})\)"
GENRE_SEPARATOR = "|"
NO_GENRES = "(no genres listed)"

# A token is a run of at least two letters, numbers or underscores, in any script.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}+"

_SPACE = r"\p{IsWhite_Space}"
# Match only from the start of a whitespace run to keep matching time linear on long runs.
_SPACE_RUN = rf"(?<!{_SPACE}){_SPACE}++"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only ASCII spaces."""
    return regexp_replace(text, rf"\A{_SPACE}++|{_SPACE_RUN}\z", "")


def normalize_text(text: Column | str) -> Column:
    return strip(lower(text))


def tokens(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def extract_year(title: Column | str) -> Column:
    """Extract the first parenthesised year from the title, or null if there is none."""
    return regexp_extract(title, YEAR_PATTERN, 1).try_cast("int")


def clean_title(title: Column | str) -> Column:
    """Remove parenthesised years and surrounding whitespace from the title."""
    return strip(regexp_replace(title, rf"(?:{_SPACE_RUN})?{YEAR_PATTERN}", ""))


def split_genres(genres: Column | str) -> Column:
    """Split genres into an array. Null and ``NO_GENRES`` yield an empty array."""
    genres = as_column(genres)
    return when(genres != NO_GENRES, split(genres, f"[{GENRE_SEPARATOR}]")).otherwise(
        array()
    )


def genres_to_text(genres: Column | str) -> Column:
    """Convert pipe-delimited genres to space-separated text."""
    return translate(coalesce(genres, lit("")), GENRE_SEPARATOR, " ")


def content_soup(genres: Column | str, tags: Column | str) -> Column:
    """Concatenate a movie's genres and tags into normalised input text for the content model."""
    return normalize_text(concat_ws(" ", genres_to_text(genres), tags))
