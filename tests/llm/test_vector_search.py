import numpy as np
import pyarrow as pa
import pytest

from foresift.llm import jobs
from foresift.llm.sql import BEST_INNER_PRODUCTS_SQL
from foresift.llm.vector_search import build_impact_index, integer_vectors, search_top_k
from foresift.llm.vector_search.impact_block import ImpactBlock, index_block
from foresift.sources.storage import materialize, create_small_dataframe
from tests.llm.corpora import run_sql, add_conflicting_columns
from tests.support import NAN, assert_tables_equal, collect_sorted_rows


def make_impact_block(vectors, levels=24):
    arrays = index_block(np.arange(len(vectors)), vectors, levels)
    return ImpactBlock(pa.table({name: [array] for name, array in arrays.items()}))


def make_vectors_df(spark, rows):
    embeddings_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id bigint, embedding array<float>")
    )
    return materialize(integer_vectors(embeddings_df))


@pytest.mark.parametrize("levels", [1, 3, 24, 1000])
def test_block_search_is_exact_regardless_of_impact_quantization(levels):
    rng = np.random.default_rng(levels)
    vectors = rng.integers(-90, 90, (600, 12)) * (rng.random((600, 12)) < 0.6)
    vectors[:200], vectors[200] = vectors[0], 0
    block = make_impact_block(vectors, levels)
    for query_id in range(190, 260):
        expected = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(vectors @ vectors[query_id])
            if vec_id != query_id
        )[:5]
        assert [
            (-score, vec_id)
            for vec_id, score in zip(*block.top(vectors[query_id], 5, query_id))
        ] == expected


def test_early_termination_skips_postings():
    vectors = (np.random.default_rng(0).normal(size=(4000, 32)) ** 3 * 20).astype(
        np.int64
    )
    block = make_impact_block(vectors)
    for query_id in range(20):
        block.top(vectors[query_id], 5, query_id)
    assert 0 < block.postings_read < 0.5 * 20 * np.count_nonzero(vectors)


def test_dense_search_reads_under_two_thirds_of_postings_and_fewer_with_score_threshold():
    vectors = (np.random.default_rng(2).normal(size=(64_000, 64)) * 32).astype(np.int64)
    baseline_block = make_impact_block(vectors[:2000])
    threshold_block = make_impact_block(vectors[:2000])
    for query in vectors[-20:]:
        threshold = np.sort(vectors[:-20] @ query)[-5]
        results = baseline_block.top(query, 5, None), threshold_block.top(
            query, 5, None, threshold
        )
        assert (
            len(
                {
                    tuple(hit for hit in zip(*result) if hit[1] >= threshold)
                    for result in results
                }
            )
            == 1
        )
    assert (
        threshold_block.postings_read
        < 0.85 * baseline_block.postings_read
        < 0.85 * 2 / 3 * 20 * np.count_nonzero(vectors[:2000])
    )


def test_search_across_blocks_matches_brute_force(spark):
    points = np.random.default_rng(1).normal(size=(300, 8)).astype(np.float32)
    points[::3] = points[0]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    quantized = np.floor(256 * points.astype(float)).astype(int)
    index = build_impact_index(vectors_df, block_vectors=40)
    result_df = search_top_k(
        index, vectors_df.filter("vec_id < 30"), 4, block_queries=8
    )
    scores = quantized @ quantized.T
    top_ids = {
        query_id: [
            vec_id
            for vec_id in np.argsort(-scores[query_id], kind="stable")
            if vec_id != query_id
        ][:4]
        for query_id in range(30)
    }
    expected = [
        (query_id, rank, vec_id, scores[query_id, vec_id])
        for query_id in top_ids
        for rank, vec_id in enumerate(top_ids[query_id], 1)
    ]
    assert collect_sorted_rows(result_df) == expected


def test_edge_case_vectors(spark):
    rows = [
        (1, [1.0, -0.001]),
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (3, []),
        (4, [0.0, 1.0, 9.0]),
    ]
    rows += [
        (None, [1.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [NAN, 1.0]),
        (8, [float("inf")]),
        (9, [1e30, NAN]),
    ]
    vectors_df = make_vectors_df(spark, rows)
    result_df = search_top_k(
        build_impact_index(vectors_df, block_vectors=1),
        vectors_df.filter("vec_id NOT IN (2, 4)"),
        5,
    )
    expected = [
        (1, 1, 2, 32768),
        (1, 2, 3, 0),
        (1, 3, 4, -256),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
        (3, 3, 4, 0),
    ]
    assert collect_sorted_rows(result_df) == expected


def search_first_vector_top_k(spark, embeddings, k):
    vectors_df = make_vectors_df(spark, enumerate(embeddings))
    return [
        row[2:]
        for row in collect_sorted_rows(
            search_top_k(
                build_impact_index(vectors_df), vectors_df.filter("vec_id = 0"), k
            )
        )
    ]


def test_search_includes_large_magnitude_vectors(spark):
    vectors_with_outlier = [[1, 0], [0.5, 0], [1e7, 0], [0.1, 0]]
    assert search_first_vector_top_k(spark, vectors_with_outlier, 5) == [
        (2, 655_360_000_000),
        (1, 32768),
        (3, 6400),
    ]
    huge = 2.0**54
    cancelling_vectors = [
        [huge, huge, 1],
        [huge, -huge, 3],
        [-huge, -huge, 9],
        [-2 * huge, 0, 0],
        [0, 0, 2],
    ]
    assert search_first_vector_top_k(spark, cancelling_vectors, 2) == [
        (1, 3 * 256**2),
        (4, 2 * 256**2),
    ]


@pytest.mark.parametrize(
    ("other", "what"), [(1e30, "component of vector 1"), (1e15, "score of query 0")]
)
def test_raises_on_component_or_score_overflow(spark, other, what):
    with pytest.raises(Exception, match=what):
        search_first_vector_top_k(spark, [[1.0], [other]], 5)


def test_empty_table(spark):
    vectors_df = make_vectors_df(spark, [])
    assert search_top_k(build_impact_index(vectors_df), vectors_df, 5).isEmpty()


def test_job_matches_reference_sql(spark, small):
    assert_tables_equal(
        jobs.top_k_search(spark, small), run_sql(BEST_INNER_PRODUCTS_SQL, small)
    )
