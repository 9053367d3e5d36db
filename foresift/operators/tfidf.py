"""Term counts, vocabulary and TF-IDF weights as long-format tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    expr,
    lag,
    lit,
    log,
    posexplode,
    row_number,
    sqrt,
)

from foresift.functions.text import tokens
from foresift.operators.joins import join_lookup
from foresift.sources.storage import materialize

# Stop word lists up to this size are inlined in the filter expression; longer ones use an anti join.
MAX_INLINE_STOP_WORDS = 2000


def term_counts(passages: DataFrame, doc_col: str, stop_words: DataFrame) -> DataFrame:
    """Count unigrams and bigrams per document, after removing tokens in the ``word`` column of ``stop_words``.

    A document is the ``text`` of its passages ordered by ``passage_no``, which must be unique within the document.
    Passages are tokenised separately to spread large documents across tasks; bigrams spanning two passages still count.
    """
    words = passages.select(doc_col, "passage_no", tokens("text").alias("words"))
    words = materialize(_remove_stop_words(words, doc_col, stop_words)).filter(
        "size(words) > 0"
    )
    bigrams_expr = "transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))"
    passage_terms = words.selectExpr(
        doc_col, f"explode(concat(words, {bigrams_expr})) AS term"
    )

    edges = words.selectExpr(
        doc_col, "passage_no", "words[0] AS opening", "element_at(words, -1) AS closing"
    )
    prev_word = lag("closing").over(Window.partitionBy(doc_col).orderBy("passage_no"))
    spanning = edges.select(
        doc_col, concat(prev_word, lit(" "), "opening").alias("term")
    ).filter("term IS NOT NULL")
    return (
        passage_terms.unionByName(spanning)
        .groupBy(doc_col, "term")
        .agg(count("*").alias("term_count"))
    )


def _remove_stop_words(
    words: DataFrame, doc_col: str, stop_words: DataFrame
) -> DataFrame:
    stop_list = [
        word
        for (word,) in stop_words.select("word")
        .dropna()
        .head(MAX_INLINE_STOP_WORDS + 1)
    ]
    if len(stop_list) <= MAX_INLINE_STOP_WORDS:
        return words.withColumn(
            "words", F.filter("words", lambda word: ~word.isin(stop_list))
        )
    exploded = words.select(
        doc_col, "passage_no", posexplode("words").alias("place", "word")
    )
    filtered = join_lookup(exploded, stop_words.select("word"), "word", "left_anti")
    return filtered.groupBy(doc_col, "passage_no").agg(
        expr("sort_array(collect_list(struct(place, word))).word AS words")
    )


def vocabulary(
    counts: DataFrame, num_docs: int, min_doc_freq: int = 3, max_terms: int = 10_000
) -> DataFrame:
    """Return the most frequent terms that meet ``min_doc_freq``, indexed in code point order, with smoothed IDF."""
    terms = counts.groupBy("term").agg(
        count("*").alias("doc_count"), F.sum("term_count").alias("total_count")
    )
    top_terms = (
        terms.filter(col("doc_count") >= min_doc_freq)
        .orderBy(desc("total_count"), "term")
        .limit(max_terms)
    )
    return top_terms.select(
        "term",
        (row_number().over(Window.orderBy("term")) - 1).alias("term_no"),
        "doc_count",
        "total_count",
        (log((1 + num_docs) / (1 + col("doc_count"))) + 1).alias("idf"),
    )


def tfidf_weights(counts: DataFrame, vocab: DataFrame, doc_col: str) -> DataFrame:
    """Compute TF-IDF weights for the terms of a stored vocabulary, L2-normalised per document.

    Each document has at most one row per vocabulary term, regardless of its length. ``share`` is the relative term
    frequency. Unlike the weight, it is exactly equal across documents with proportional term counts.
    """
    matched = join_lookup(counts, vocab.select("term", "term_no", "idf"), "term")
    window = Window.partitionBy(doc_col)
    tfidf = col("term_count") * col("idf")
    term_freq = col("term_count") / F.sum("term_count").over(window)
    weight = tfidf / sqrt(F.sum(tfidf * tfidf).over(window))
    return matched.select(
        doc_col, "term", "term_no", weight.alias("weight"), term_freq.alias("share")
    )


def build_sparse_vectors(weights: DataFrame, doc_col: str) -> DataFrame:
    """Aggregate :func:`tfidf_weights` into per-document ``terms``, ``weights`` and ``shares`` arrays.

    Array length is bounded by the vocabulary size.
    """
    entries = weights.groupBy(doc_col).agg(
        expr("sort_array(collect_list(struct(term_no, weight, share))) AS e")
    )
    return entries.selectExpr(
        doc_col, "e.term_no AS terms", "e.weight AS weights", "e.share AS shares"
    )
