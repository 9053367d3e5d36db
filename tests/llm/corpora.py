"""Small test corpora. All texts, addresses and toxic phrases are synthetic."""

import random
import zlib
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from foresift.sources.storage import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row text_hash score start end count block shard digest leaf epoch n_tokens ids training found kept "
    "path host rule verdict tokens set_id vector rank toxic"
).split()


def make_random_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_rows():
    """Return null, empty, blank, non-ASCII and very long texts with unique ids, including the int64 bounds."""
    return [
        (-(2**63), None),
        (-7, ""),
        (-6, " \t\r\n"),
        (-5, "\n\n"),
        (-4, "Größe  ÉTÉ\u00a0東京 😀 it's <|endoftext|> \x00"),
        (-3, "x" * 3000),
        (-2, "one"),
        (2**63 - 1, make_random_text("long", 30_000)),
    ]


def add_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark, rows, schema="doc_id bigint, text string"):
    """Build a multi-partition DataFrame from ``rows``, adding conflicting columns and one row with a null id."""
    null_id_rows = [(None, *row[1:]) for row in rows[-1:]]
    return add_conflicting_columns(
        create_small_dataframe(spark, [*rows, *null_id_rows], schema).repartition(3)
    )


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for name in ("documents", "pages", "embeddings"):
            if name in sql:
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


@cache
def huge_text():
    """Return a text over 4 MiB, which exceeds every operator's batch size."""
    return make_random_text("huge", 760_000)
