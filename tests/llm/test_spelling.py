"""Tests for spelling variant grouping. All words, including the misspellings, are synthetic test data."""

import re
from collections import Counter, defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foresift.llm import jobs
from foresift.llm.common.staging import Staging
from foresift.llm.spelling import (
    count_words,
    group_variants,
    variants,
    word_occurrences,
)
from foresift.llm.spelling.fm_index import LEFT, RIGHT, SIZE, BidirectionalIndex
from foresift.llm.spelling.schemes import find_one_edit_pairs
from foresift.sources.storage import create_small_dataframe
from tests.llm.corpora import (
    make_documents_df,
    huge_text,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, stored

VOCABULARY_SCHEMA = "word string, n bigint"
SMALL_ALPHABET_WORDS = st.sets(
    st.text("abé😀", min_size=1, max_size=6), min_size=1, max_size=40
).map(sorted)


def is_one_deletion_apart(word_a, word_b):
    shorter, longer = sorted([word_a, word_b], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(
        longer[:position] + longer[position + 1 :] == shorter
        for position in range(len(longer))
    )


def expected_groups(counts, min_frequency_ratio=10):
    """Return the expected variant groups, finding neighbors by enumerating all single-character deletions."""
    neighbors = defaultdict(set)
    deletion_index = defaultdict(set)
    for word in counts:
        for position in range(len(word)):
            shorter = word[:position] + word[position + 1 :]
            for neighbor in deletion_index[position, shorter] | (
                {shorter} if shorter in counts else set()
            ):
                neighbors[word].add(neighbor)
                neighbors[neighbor].add(word)
            deletion_index[position, shorter].add(word)
    top_neighbors = {
        word: min(candidates, key=lambda neighbor: (-counts[neighbor], neighbor))
        for word, candidates in neighbors.items()
    }
    parents = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= min_frequency_ratio * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            counts[w],
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w in sorted(counts)
    ]


def extract_words(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def count_frequent_words(words):
    return {word: n for word, n in Counter(words).items() if len(word) >= 7 and n >= 2}


@settings(deadline=None)
@given(SMALL_ALPHABET_WORDS, st.randoms(use_true_random=False))
def test_bidirectional_extension_counts_pattern_occurrences(words, rng):
    index = BidirectionalIndex(words)
    word_id = rng.randrange(len(words))
    word = words[word_id]
    pattern = index.empty_patterns(1)
    start = end = rng.randrange(len(word))
    while end - start < len(word):
        side = LEFT if end == len(word) or (start and rng.random() < 0.5) else RIGHT
        start = start - (side == LEFT)
        end = end + (side == RIGHT)
        symbol = index.text[
            [index.starts[word_id] + (start if side == LEFT else end - 1)]
        ]
        _, symbols, branches = index.branches(pattern, side)
        pattern = index.extend(pattern, symbol, side)
        assert branches[:, symbols == symbol].tolist() == pattern.tolist()
        assert pattern[SIZE, 0] == len(
            re.findall(f"(?={word[start:end]})", " ".join(words))
        )


@settings(deadline=None, max_examples=300)
@given(SMALL_ALPHABET_WORDS)
def test_searching_both_halves_finds_each_one_edit_pair_exactly_once(words):
    searches = [
        (word_id, is_deletion, start, end)
        for word_id, word in enumerate(words)
        for is_deletion in (0, 1)
        for start, end in ((0, len(word) // 2), (len(word) // 2, len(word)))
        if start < end
    ]
    word_id, is_deletion, start, end = np.array(searches).T
    pairs = find_one_edit_pairs(
        BidirectionalIndex(words), word_id, is_deletion == 1, start, end
    )
    expected = [
        [a, b]
        for a in range(len(words))
        for b in range(a, len(words))
        if is_one_deletion_apart(words[a], words[b])
    ]
    assert sorted(map(sorted, pairs.T.tolist())) == expected


@pytest.mark.parametrize("shard_words", [30, 2**15])
def test_groups_match_brute_force_with_skewed_prefix(spark, shard_words):
    rng = Random(0)
    words = {"".join(rng.choices("abcÿ", k=rng.randint(1, 7))) for _ in range(1200)}
    words |= {
        "hothothot" + "".join(suffix)
        for size in (4, 5)
        for suffix in product("abt", repeat=size)
    }
    counts = {word: 10 ** rng.randrange(6) for word in sorted(words)}
    actual = collect_sorted_rows(
        group_variants(
            create_small_dataframe(spark, counts.items(), VOCABULARY_SCHEMA),
            shard_words=shard_words,
        )
    )
    assert actual == expected_groups(counts)
    assert any(parent not in (None, root) for _, parent, root, *_ in actual)


def test_bucket_size_does_not_exceed_shard_size(spark):
    vocabulary_df = create_small_dataframe(
        spark,
        [("commonstem" + "".join(suffix), 2) for suffix in product("abcd", repeat=5)],
        VOCABULARY_SCHEMA,
    )
    with Staging(spark) as staging:
        bucket_sizes = (
            variants._assign_buckets(vocabulary_df, 20, staging)
            .groupBy("bucket")
            .count()
            .toPandas()["count"]
        )
    assert bucket_sizes.max() <= 20 and bucket_sizes.sum() <= 6 * 4**5


def test_handles_ties_chains_and_edge_case_entries(spark):
    rows = [
        ("colour", 1),
        ("colour", 1),
        ("color", 20),
        ("colours", 20),
        ("colon", 200),
        ("colony", 1999),
    ]
    rows += [(None, 5), ("", 500), ("c", 3), ("colos", None), ("colox", 0)]
    assert collect_sorted_rows(
        group_variants(
            add_conflicting_columns(
                create_small_dataframe(spark, rows, VOCABULARY_SCHEMA)
            )
        )
    ) == [
        ("c", None, "c", 3, 0, None),
        ("colon", None, "colon", 200, 2, None),
        ("colony", None, "colony", 1999, 1, None),
        ("color", "colon", "colon", 20, 2, 200),
        ("colour", "color", "colon", 2, 2, 20),
        ("colours", None, "colours", 20, 1, None),
    ]


def test_handles_edge_case_texts_long_words_and_words_at_end_of_huge_text(spark):
    rows = [
        *make_edge_case_rows(),
        *[(1, "ÉLÉPHANT×2 ele_gantly Elegant")] * 2,
        (2, f"{huge_text()} ÉlÉphant ÉlÉphant"),
    ]
    rows += [
        (3, f"{'x' * 3000} {'x' * 2999}-{'X' * 2999} {'y' * 300_000} {'y' * 300_000}")
    ]
    groups_df = group_variants(
        count_words(word_occurrences(make_documents_df(spark, rows)))
    )
    expected = [
        ("elegant", 0),
        ("x" * 2999, 1),
        ("x" * 3000, 1),
        ("y" * 300_000, 0),
        ("ÉlÉphant", 1),
        ("ÉlÉphant×", 1),
    ]
    assert collect_sorted_rows(groups_df) == [
        (word, None, word, 2, n_near, None) for word, n_near in expected
    ]


def test_empty_table(spark):
    assert group_variants(
        count_words(word_occurrences(make_documents_df(spark, [])))
    ).isEmpty()


def test_job_matches_brute_force(spark, small):
    words = (
        word
        for text in stored(small, "documents")["text"].to_pylist()
        for word in extract_words(text)
    )
    assert collect_sorted_rows(jobs.spelling_variants(spark, small)) == expected_groups(
        count_frequent_words(words)
    )
