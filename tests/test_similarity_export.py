"""Test that the full similarity matrix is computed in large tiles, each emitted one slice at a time."""

import numpy as np
import pyarrow as pa

from foresift.operators.arrays import to_lists
from foresift.operators.measures import CoRatedCosine
from foresift.operators.neighbors import similarity_matrix
from foresift.operators.tiles import TriangularTiling


def make_user_vectors_df(spark, num_users):
    rng = np.random.default_rng(5)
    ratings = rng.integers(1, 6, (num_users, 4)).astype(float)
    return spark.createDataFrame(
        pa.table({"id": rng.permutation(num_users), "vector": to_lists(ratings)})
    )


def test_consecutive_pairs_mostly_differ_in_only_one_id(spark):
    pairs = similarity_matrix(make_user_vectors_df(spark, 400), CoRatedCosine).toArrow()
    assert (
        pairs.group_by(["id", "other_id"]).aggregate([]).num_rows
        == pairs.num_rows
        == 400 * 399 // 2
    )
    id_changes = sum(
        np.count_nonzero(np.diff(pairs[column].to_numpy()))
        for column in ("id", "other_id")
    )
    assert id_changes < 1.05 * pairs.num_rows


def test_tiling_uses_max_block_size_of_measure(spark, monkeypatch):
    block_counts = []
    original_left = TriangularTiling.left
    monkeypatch.setattr(
        TriangularTiling,
        "left",
        lambda tiling, *args: block_counts.append(tiling.right_blocks)
        or original_left(tiling, *args),
    )
    similarity_matrix(
        make_user_vectors_df(spark, 5 * CoRatedCosine.block_rows), CoRatedCosine
    )
    assert block_counts == [5]
