import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from foresift.llm import jobs
from foresift.llm.simhash import (
    drop_simhash_duplicates,
    fingerprint_components,
    simhash_components,
    simhash_fingerprints,
)
from foresift.llm.simhash.clusters import Shard
from foresift.llm.simhash.vantage_tree import Part, VantageTree
from foresift.sources.storage import create_small_dataframe
from tests.llm.corpora import (
    make_documents_df,
    huge_text,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import collect_sorted_rows, stored


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, bool(words)))
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts],
        np.uint64,
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def make_random_fingerprints(count, seed=0):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def make_edge_case_fingerprints():
    """Generate random fingerprints with neighbors up to 5 bits away, a chain, and a dense cluster.

    The cluster holds about a third of the fingerprints, all sharing the same upper half.
    """
    rng = np.random.default_rng(1)
    base_fingerprints = make_random_fingerprints(500)

    def make_flip_masks(count, max_flips, bit_width=64):
        bits = np.uint64(1) << rng.integers(0, bit_width, (count, max_flips)).astype(
            np.uint64
        )
        return np.bitwise_or.reduce(
            bits * (rng.random((count, max_flips)) < 0.7), axis=1
        )

    chain = np.bitwise_xor.accumulate(make_flip_masks(200, 3))
    cluster = base_fingerprints[0] ^ make_flip_masks(900, 8, bit_width=16)
    return np.unique(
        np.concatenate(
            [
                base_fingerprints,
                base_fingerprints ^ make_flip_masks(500, 5),
                chain,
                cluster,
                np.array([0, 2**64 - 1], np.uint64),
            ]
        )
    )


def expected_components(doc_ids, fingerprints, max_distance=3):
    """Return (component_id, n_near) for each row by comparing all pairs of fingerprints."""
    fingerprints = np.array(fingerprints, np.uint64)
    component_ids = np.array(doc_ids)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while (
        (
            propagated_ids := np.where(
                adjacency, component_ids, component_ids.max()
            ).min(axis=1)
        )
        != component_ids
    ).any():
        component_ids = propagated_ids
    neighbor_counts = (
        np.bitwise_count(fingerprints[:, None] ^ np.unique(fingerprints))
        <= max_distance
    ).sum(axis=1) - 1
    return list(zip(component_ids.tolist(), neighbor_counts.tolist()))


def expected_rows(rows):
    doc_ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    return sorted(
        (*row, *component)
        for *row, component in zip(
            doc_ids, fingerprints, expected_components(doc_ids, fingerprints)
        )
    )


@pytest.mark.parametrize(
    ("trees", "max_distance"), [(1, 3), (2, 3), (2, 4), (3, 5), (2, 0)]
)
def test_vantage_trees_find_each_pair_exactly_once(trees, max_distance):
    fingerprints = make_edge_case_fingerprints()
    shards = (
        Shard(fingerprints, Part(tree_index, trees, max_distance))
        for tree_index in range(trees)
    )
    actual = np.hstack(
        [
            pairs
            for shard in shards
            for pairs in shard.pairs(fingerprints, resident=True)
        ]
    )
    expected = np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    )
    assert sorted(map(sorted, actual.T.tolist())) == expected.tolist()


def test_fraction_of_leaves_visited_decreases_with_tree_size():
    def measure_visited_fraction(count):
        tree = VantageTree.grow(make_random_fingerprints(count), Part(0, 2, 3), 48)
        return (
            sum(
                len(rows)
                for rows, *_ in tree.visits(
                    make_random_fingerprints(500, 1), resident=False
                )
            )
            / 500
            / tree.leaves
        )

    assert (
        measure_visited_fraction(200_000)
        < 0.01
        < measure_visited_fraction(20_000)
        < 0.04
        < measure_visited_fraction(2000)
    )


def test_dense_cluster_is_partitioned_evenly():
    cluster = np.arange(2**14, dtype=np.uint64)
    tree = VantageTree.grow(
        cluster[make_random_fingerprints(2**14) % 16 == 0], Part(1, 2, 3), 64
    )
    assert np.bincount(tree.home_leaves(cluster)).max() < 1.5 * 64 * 16


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("trees", [1, 2])
def test_components_across_overlapping_shards_match_brute_force(spark, trees):
    fingerprints = np.append(make_edge_case_fingerprints(), np.zeros(700, np.uint64))
    doc_ids = np.random.default_rng(2).permutation(len(fingerprints)).tolist()
    signed_fingerprints = fingerprints.view(np.int64).tolist()
    df = create_small_dataframe(
        spark,
        [*zip(doc_ids, signed_fingerprints), (None, 1), (-1, None)],
        "doc_id bigint, fingerprint bigint",
    )
    expected = sorted(
        (*row, *component)
        for *row, component in zip(
            doc_ids, signed_fingerprints, expected_components(doc_ids, fingerprints)
        )
    )
    assert (
        collect_sorted_rows(fingerprint_components(df, trees=trees, shard_size=130))
        == expected
    )


def test_single_shingle_fingerprint_equals_its_hash_and_tied_bits_are_zero(spark):
    fingerprints_df = simhash_fingerprints(
        make_documents_df(spark, [(1, " Größe\tÉTÉ\n"), (2, "a b c d")])
    )
    hashes = (
        spark.range(1)
        .select(*(xxhash64(lit(text)) for text in ("größe ÉtÉ", "a b c", "b c d")))
        .first()
    )
    assert collect_sorted_rows(fingerprints_df) == [
        (1, hashes[0]),
        (2, hashes[1] & hashes[2]),
    ]


def test_handles_edge_case_rows_near_duplicates_and_huge_text(spark):
    rows = [
        *make_edge_case_rows(),
        *[(1, make_random_text(1, 3000))] * 2,
        (2, make_random_text(1, 3000).upper() + " more"),
        (2, make_random_text(2, 50)),
    ]
    rows += [(3, huge_text()), (4, f"{huge_text()} {'the very end ' * 3000}")]
    df = make_documents_df(spark, rows)
    actual = sorted(
        (doc_id, fingerprint % 2**64, *rest)
        for doc_id, fingerprint, *rest in simhash_components(df).collect()
    )
    assert actual == expected_rows(rows)
    assert {(2, 1), (2, 2), (4, 4), (-5, -(2**63))} <= {
        (row[0], row[2]) for row in actual
    }


def test_deduplication_keeps_one_row_per_component(spark):
    df = make_documents_df(
        spark,
        [
            *[(1, make_random_text(1, 3000))] * 2,
            (2, make_random_text(1, 3000) + " more"),
            (3, None),
            (4, " "),
            (5, "x"),
        ],
    )
    deduplicated_df = drop_simhash_duplicates(df)
    assert deduplicated_df.columns == df.columns and collect_sorted_rows(
        deduplicated_df.select("doc_id")
    ) == [(1,), (3,), (5,)]


def test_empty_table(spark):
    assert simhash_components(make_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, small):
    rows = [
        (row["doc_id"], row["text"]) for row in stored(small, "documents").to_pylist()
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", *rest)
        for doc_id, fingerprint, *rest in expected_rows(rows)
    ]
    assert collect_sorted_rows(jobs.simhash_dedup(spark, small)) == expected
