import random
import re
from collections import Counter

import pytest

from foresift.operators import tfidf
from foresift.operators.long_text import read_byte_range, compute_text_sizes
from foresift.plans.movies.preparation import build_tag_parts, build_tag_text
from foresift.sources.storage import materialize, create_small_dataframe
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    "padding",
    [0, tfidf.MAX_INLINE_STOP_WORDS],
    ids=["short-stop-list", "long-stop-list"],
)
def test_term_counts_are_independent_of_passage_boundaries(spark, padding):
    rng = random.Random(0)
    stop_words = {"the", "of", *(f"unused{n}" for n in range(padding))}
    words = ["the", "of", "x", "Dark", "sea", "noir", "né"]
    passages = [
        (doc, i, " ".join(rng.choices(words, k=rng.randrange(4))))
        for doc in range(6)
        for i in range(12)
    ]
    passages += [(6, 0, "the of"), (7, 0, None), (8, 0, "alone")]
    expected = Counter()
    for doc in range(9):
        full_text = " ".join(
            text or "" for passage_doc, _, text in passages if passage_doc == doc
        ).lower()
        tokens = [
            word for word in re.findall(r"\w\w+", full_text) if word not in stop_words
        ]
        expected.update(
            (doc, term) for term in [*tokens, *map(" ".join, zip(tokens, tokens[1:]))]
        )
    passages_df = create_small_dataframe(
        spark, passages, "doc int, passage_no int, text string"
    )
    counts_df = tfidf.term_counts(
        passages_df,
        "doc",
        create_small_dataframe(spark, zip(stop_words), "word string"),
    )
    assert {(doc, term): count for doc, term, count in counts_df.collect()} == expected


def test_vocabulary_keeps_most_frequent_terms_and_breaks_ties_by_term(spark):
    counts = [
        (doc, term, count)
        for doc in range(3)
        for term, count in (("b", 1), ("c", 1), ("z", 2))
    ] + [(0, "a", 99)]
    vocab_df = tfidf.vocabulary(
        create_small_dataframe(
            spark, counts, "doc int, term string, term_count bigint"
        ),
        3,
        max_terms=2,
    )
    assert collect_sorted_rows(vocab_df) == [("b", 0, 3, 3, 1.0), ("z", 1, 3, 6, 1.0)]


@pytest.mark.parametrize("part_bytes", [1, 3, 1000])
def test_tag_text_is_independent_of_part_size(spark, part_bytes):
    tags = [
        (row_id, 1, tag)
        for row_id, tag in enumerate(["B", None, " ", "a", "b ", None, "c"], -4)
    ] + [(9, 2, None)]
    tags_df = create_small_dataframe(
        spark, tags, "row_id bigint, movie_id bigint, tag string"
    )
    assert collect_sorted_rows(
        build_tag_text(build_tag_parts(tags_df, part_bytes))
    ) == [(1, "b  a c", 4), (2, "", 0)]


def test_hot_key_with_sparse_row_ids_has_balanced_parts_and_correct_byte_offsets(spark):
    columns = (
        "id * 1000000 AS row_id",
        "if(id % 3 = 0, id, 7) AS movie_id",
        "concat('É', id) AS tag",
    )
    parts_df = materialize(
        build_tag_parts(spark.range(3000).selectExpr(*columns), 4000).filter(
            "movie_id = 7"
        )
    )
    expected_bytes = " ".join(f"é{i}" for i in range(3000) if i % 3).encode()
    rows = collect_sorted_rows(parts_df)
    assert [row[1] for row in rows] == [0, 1, 2, 3] and " ".join(
        row[3] for row in rows
    ).encode() == expected_bytes
    assert all(
        expected_bytes.startswith(text.encode(), offset) and len(text.encode()) < 4007
        for *_, offset, text, _ in rows
    )
    assert collect_sorted_rows(compute_text_sizes(parts_df, "movie_id")) == [
        (7, len(expected_bytes), 2000)
    ]
    boundary = rows[1][2]
    for start, end in (
        (1, 9),
        (boundary - 1, boundary),
        (boundary, boundary + 2),
        (3000, 9000),
        (len(expected_bytes) - 3, 10**6),
    ):
        assert collect_sorted_rows(
            read_byte_range(parts_df, "movie_id", start, end)
        ) == [(7, expected_bytes[start:end])]
