"""Build a vocabulary from documents and map each word to its canonical spelling.

The vocabulary is indexed in shards. A bucket is keyed by a word length, a window of positions, and the letters outside
that window. It holds the words of that length, or one letter longer, that have those letters. Two neighbours (words at
edit distance 1) share the bucket whose window contains their first difference, so a shard of complete buckets can be
searched independently. The windows start as the two halves of a word and are halved again whenever a bucket exceeds
the shard size.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnotnull,
    left,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    right,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
)

from foresift.llm.common.arrays import run_start_mask, rebatch_by_key
from foresift.llm.common.documents import select_with_id
from foresift.llm.common.staging import Staging
from foresift.llm.spelling.fm_index import BidirectionalIndex
from foresift.llm.spelling.schemes import find_one_edit_pairs
from foresift.operators.joins import join_lookup, salted_join
from foresift.sources.storage import materialize, get_shuffle_partitions

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"
# Shorter words have too many neighbours that are valid words themselves.
MIN_LENGTH = 7

_NEIGHBOUR_SCHEMA = "word string, n_near bigint, best string, best_n bigint"


def word_occurrences(
    documents: DataFrame, *, letter: str = LATIN_LETTER, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return a ``(doc_id, word)`` row for each maximal run of at least ``min_length`` letters, with A-Z lower-cased.

    Texts are never truncated, and null or empty texts produce no words. Duplicate rows are counted each time. Rows
    without an id and extra columns are ignored.
    """
    tokens = regexp_extract_all(
        col("text").cast("string"), lit(f"{letter}{{{min_length},}}"), 0
    )
    token = col("run")
    # ``translate`` is slow, so use it only for non-ASCII tokens, where ``lower`` would also change letters outside A-Z.
    translated = translate(token, string.ascii_uppercase, string.ascii_lowercase)
    word = when(octet_length(token) == F.length(token), lower(token)).otherwise(
        translated
    )
    return select_with_id(documents, explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def count_words(
    occurrences: DataFrame, *, min_length: int = MIN_LENGTH, min_count: int = 2
) -> DataFrame:
    """Count the ``word`` column and return the vocabulary ``(word, n)``, filtered by minimum length and count."""
    word_counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    return word_counts.filter(
        (F.length("word") >= min_length) & (col("n") >= min_count)
    )


def group_variants(
    vocabulary: DataFrame, *, dominance: float = 10, shard_words: int = 2**15
) -> DataFrame:
    """Map each word in a ``(word, n)`` vocabulary to its likely correct spelling.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word's ``form`` is
    its most frequent neighbour, with ties broken by code point order, provided that neighbour is at least
    ``dominance`` times as frequent. Its ``root`` is the last word in its chain of forms. All neighbours are found
    regardless of length, and no task indexes more than about twice ``shard_words`` words at a time.

    Returns ``word``, ``form`` (or null), ``root``, ``n``, ``n_near`` (the number of neighbours) and ``form_n``.

    Counts of duplicate words are summed. Null and empty words, words without a positive count and extra columns are
    ignored. An empty input produces an empty result.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or two words could be each other's form"
        )
    counts = (
        vocabulary.filter("word != ''")
        .groupBy("word")
        .agg(F.sum(col("n").cast("bigint")).alias("n"))
    )
    with Staging(vocabulary.sparkSession) as staging:
        words = staging.store(counts.filter("n > 0"))
        buckets = _assign_buckets(words, shard_words, staging).repartition(
            get_shuffle_partitions(staging.spark), "bucket"
        )
        neighbours = buckets.sortWithinPartitions("bucket").mapInArrow(
            partial(_search_shards, shard_words), _NEIGHBOUR_SCHEMA
        )
        grouped = words.unionByName(neighbours, allowMissingColumns=True).groupBy(
            "word"
        )
        candidate = when(isnotnull("best"), struct(-col("best_n"), "best", "best_n"))
        totals = grouped.agg(
            F.max("n").alias("n"),
            F.sum("n_near").alias("n_near"),
            F.min(candidate).alias("rival"),
        )
        form = when(col("rival.best_n") >= dominance * col("n"), col("rival"))
        forms = totals.select(
            "word",
            form["best"].alias("form"),
            "n",
            "n_near",
            form["best_n"].alias("form_n"),
        )
        forms = staging.store(forms.fillna({"n_near": 0}))
        with_roots = forms.join(
            _resolve_roots(forms, staging).hint("merge"), "word", "left"
        )
        return materialize(
            with_roots.selectExpr(
                "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
            )
        )


def _assign_buckets(words: DataFrame, shard_words: int, staging: Staging) -> DataFrame:
    """Assign each word to the buckets for its own ``length`` and one less, each with a window ``[first, last)``."""
    min_length = words.agg(F.min(F.length("word"))).first()[0] or 1
    lengths = sequence(
        greatest(F.length("word") - 1, lit(min_length)), F.length("word")
    )
    to_split = words.withColumn("length", explode(lengths)).withColumns(
        {"first": lit(0), "last": col("length")}
    )
    assigned = []
    while True:
        halved = _halve_windows(to_split)
        # Skip single-position windows, whose bucket size is bounded by the alphabet size.
        sizes = halved.filter("last - first > 1").groupBy("bucket").count()
        oversized = staging.store(
            sizes.filter(col("count") > shard_words).select("bucket")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, assigned, halved)
        assigned.append(join_lookup(halved, oversized, "bucket", "left_anti"))
        to_split = staging.store(join_lookup(halved, oversized, "bucket", "left_semi"))


def _halve_windows(df: DataFrame) -> DataFrame:
    middle = "shiftright(first + last, 1)"
    halves = df.selectExpr(
        "word",
        "n",
        "length",
        f"stack(2, first, {middle}, {middle}, last) AS (first, last)",
    )
    affixes = left("word", "first"), right("word", col("length") - col("last"))
    return halves.filter("first < last").withColumn(
        "bucket", xxhash64("length", "first", "last", *affixes)
    )


def _search_shards(
    shard_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each word's neighbour count and best neighbour per shard. Pairs are aggregated locally, never shuffled."""
    for shard in rebatch_by_key(batches, "bucket", shard_words):
        is_bucket_start = run_start_mask(shard["bucket"].to_numpy())
        shard = shard.filter(~(is_bucket_start & np.append(is_bucket_start[1:], True)))
        if not len(shard):
            continue
        words = shard["word"].unique().sort()
        index = BidirectionalIndex(words.to_pylist())
        word_ids = pc.index_in(shard["word"], words).to_numpy()
        counts = np.zeros(len(words), np.int64)
        counts[word_ids], length, first, last = (
            shard[name].to_numpy() for name in ("n", "length", "first", "last")
        )
        is_deletion = index.lengths[word_ids] > length
        # Extend the last window of a longer word to cover its extra position.
        pairs = find_one_edit_pairs(
            index, word_ids, is_deletion, first, last + (is_deletion & (last == length))
        )
        src_ids = pairs.ravel()
        dst_ids = pairs[::-1].ravel()
        order = np.lexsort((dst_ids, -counts[dst_ids], src_ids))
        group_starts = np.flatnonzero(run_start_mask(src_ids[order]))
        matched_ids = src_ids[order[group_starts]]
        best_ids = dst_ids[order[group_starts]]
        columns = (
            words.take(matched_ids),
            np.diff(group_starts, append=len(src_ids)),
            words.take(best_ids),
            counts[best_ids],
        )
        yield pa.record_batch(list(columns), ["word", "n_near", "best", "best_n"])


def _resolve_roots(forms: DataFrame, staging: Staging) -> DataFrame:
    """Return ``(word, root)`` for the words that have a form, using pointer jumping.

    Each pass doubles the distance covered. Counts increase along a chain, so there are no cycles.
    """
    edges = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_edges = salted_join(
            edges, edges.toDF("root", "further").hint("merge"), ["root"], "left"
        )
        next_edges = staging.store(
            next_edges.selectExpr("word", "coalesce(further, root) AS root", "further")
        )
        edges = next_edges.drop("further")
        if next_edges.filter("further IS NOT NULL").isEmpty():
            return edges
