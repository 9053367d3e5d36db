from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from foresift.llm import jobs
from foresift.llm.common.components import connected_components
from foresift.llm.common.documents import text_hash
from foresift.llm.common.staging import Staging
from foresift.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_classes,
    verification,
)
from foresift.llm.jaccard_join.chosen_path import ChosenPaths
from foresift.sources.storage import create_small_dataframe
from tests.llm.corpora import make_documents_df, make_edge_case_rows, make_random_text
from tests.support import collect_sorted_rows, stored

SMALL_TASK_OPTIONS = {"bucket_sets": 5, "task_sets": 15, "block_shingles": 6000}


def extract_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_classes(rows):
    shingles = {doc_id: extract_shingles(text) for doc_id, text in rows}
    neighbors = {doc_id: [] for doc_id, _ in rows}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            neighbors[a].append(b)
            neighbors[b].append(a)
    classes = {}
    for root_id in sorted(shingles):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in classes:
                classes[doc_id] = root_id
                stack += neighbors[doc_id]
    return sorted(
        (doc_id, classes[doc_id], len(neighbors[doc_id])) for doc_id in shingles
    )


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def collect_jaccard_classes(df, **options):
    return collect_sorted_rows(
        jaccard_classes(df, **options).select("doc_id", "class_id", "n_links")
    )


@pytest.mark.parametrize("options", [{}, SMALL_TASK_OPTIONS], ids=["whole", "split"])
def test_classes_and_links_match_brute_force(spark, options):
    chain_words = make_random_text("chain", 400).split()
    boilerplate = make_random_text("footer", 40)
    rows = [
        *make_edge_case_rows(),
        *(
            (n, apply_random_edits(make_random_text("crowd", 150), n, n % 4))
            for n in range(90)
        ),
    ]
    rows += [
        (200 + 7 * n % 12, " ".join(chain_words[15 * n :][:200])) for n in range(12)
    ]
    rows += [
        (300 + n, f"{make_random_text(n // 2, 60)} {n} {boilerplate}")
        for n in range(60)
    ]
    rows += [
        (400, "ONE"),
        (401, "one  two"),
        (402, None),
        (403, apply_random_edits(make_edge_case_rows()[-1][1], 0, 50)),
    ]
    assert collect_jaccard_classes(
        make_documents_df(spark, rows), recall=0.9999, **options
    ) == brute_force_classes(rows)


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a tile was compared")

    monkeypatch.setattr(verification, "_links", fail_if_called)
    rows = [
        (n, apply_random_edits(make_random_text("crowd", 300), n, 2))
        for n in range(1500)
    ]
    assert collect_jaccard_classes(make_documents_df(spark, rows)) == [
        (n, 0, 1499) for n in range(1500)
    ]


def loose_crowd(size):
    return [
        apply_random_edits(make_random_text(size, 150), f"{size} {n}", 1 + n % 4)
        for n in range(size)
    ]


def long_chain(size):
    words = make_random_text(size, 6 * size + 150).split()
    return [" ".join(words[6 * n :][:150]) for n in range(size)]


@pytest.mark.parametrize(
    ("texts", "sizes", "options"),
    [
        (loose_crowd, (600, 2400, 4800, 9600), {}),
        (long_chain, (600, 1200, 2400, 4800), {"block_shingles": 2**13}),
    ],
    ids=["loose-crowds", "long-chains-in-many-blocks"],
)
def test_finds_all_links_with_near_linear_tile_growth(
    spark, monkeypatch, record_property, texts, sizes, options
):
    tile_bytes = {}
    original_tiles = verification._tiles

    def record_tile_bytes(*args):
        tiles_df = original_tiles(*args)
        tile_bytes.update(
            tiles_df.groupBy(expr("set_id DIV 10000"))
            .agg(F.sum(length("delta") + 48))
            .collect()
        )
        return tiles_df

    monkeypatch.setattr(verification, "_tiles", record_tile_bytes)
    rows = [
        row
        for group_index, size in enumerate(sizes)
        for row in enumerate(texts(size), 10_000 * group_index)
    ]
    actual = collect_jaccard_classes(
        make_documents_df(spark, rows), recall=0.9999, **options
    )
    record_property("tile_bytes", sorted(tile_bytes.items()))
    assert actual[:600] == brute_force_classes(rows[:600])
    assert tile_bytes[2] < 2.3 * tile_bytes[1] and tile_bytes[3] < 2.3 * tile_bytes[2]
    if texts is long_chain:
        assert actual[-4800:] == [
            (30_000 + n, 30_000, min(n, 2) + min(4799 - n, 2)) for n in range(4800)
        ]


def test_duplicate_doc_id_uses_text_with_lowest_hash(spark):
    df = make_documents_df(
        spark,
        [
            (1, make_random_text(1, 50)),
            (1, make_random_text(2, 50)),
            (2, make_random_text(1, 50)),
            (3, make_random_text(2, 50)),
        ],
    )
    matched_id, unmatched_id = (
        row.doc_id for row in df.filter("doc_id > 1").orderBy(text_hash()).collect()
    )
    assert collect_jaccard_classes(df) == sorted(
        [(1, 1, 1), (matched_id, 1, 1), (unmatched_id, unmatched_id, 0)]
    )


def test_meets_recall_at_threshold_with_no_links_below_it(spark):
    lengths = {0: 104, 1: 84, 2: 67}
    rows = [
        (3 * n + variant, make_random_text(n, num_words))
        for n in range(400)
        for variant, num_words in lengths.items()
    ]
    actual = collect_jaccard_classes(make_documents_df(spark, rows))
    assert (
        sum(n_links for doc_id, _, n_links in actual if doc_id % 3 == 0) >= 0.99 * 400
    )
    assert all(n_links == 0 for doc_id, _, n_links in actual if doc_id % 3 == 2)


def test_recall_decreases_with_depth_and_increases_with_repetitions():
    search = ChosenPaths(0.8, 0.995, 512, 4096, 0)
    assert (
        0
        == search.recall_after([])
        < search.recall_after([9])
        < search.recall_after([1])
    )
    assert search.recall_after([1]) == pytest.approx(
        0.75 * 0.8 + 0.25 * 0.96, abs=0.005
    )
    assert search.recall_after([9] * 20) > 0.995


@pytest.mark.parametrize("task_edges", [10, 1000])
def test_connected_components_of_path_and_star_graphs(spark, task_edges):
    path = Random(0).sample(range(60), 60)
    edges = [
        *((max(pair), min(pair)) for pair in pairwise(path)),
        *((500, leaf) for leaf in range(100, 200)),
    ]
    with Staging(spark) as staging:
        edges_df = create_small_dataframe(
            spark, edges, "node bigint, root bigint"
        ).repartition(9)
        roots = collect_sorted_rows(connected_components(edges_df, staging, task_edges))
    assert roots == [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in [*range(101, 200), 500]),
    ]


def test_deduplication_keeps_one_unchanged_row_per_class(spark):
    text = make_random_text(1, 200)
    df = make_documents_df(
        spark,
        [
            (1, text),
            (1, text),
            (2, apply_random_edits(text, 0, 1)),
            (3, "other"),
            (4, None),
            (5, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (1, text),
        (3, "other"),
        (4, None),
        (5, None),
    ]


def test_empty_table(spark):
    assert jaccard_classes(make_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, small):
    expected = brute_force_classes(
        [(row["doc_id"], row["text"]) for row in stored(small, "documents").to_pylist()]
    )
    assert (
        collect_sorted_rows(
            jobs.jaccard_join(spark, small).select("doc_id", "class_id", "n_links")
        )
        == expected
    )
