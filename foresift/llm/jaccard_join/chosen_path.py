"""Candidate generation with the Chosen Path algorithm (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket. A bucket samples ``1 / threshold`` sketch positions on average and, for
each position, splits its sets by their MinHash value there. A pair at the threshold therefore collides in one child
bucket on average, whereas less similar pairs are quickly separated. Splitting stops once a bucket is small enough to
compare by brute force, or so dense that splitting would not shrink it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    expr,
    floor,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from foresift.llm.common.arrays import (
    bounded_spans,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    rebatch_by_key,
)
from foresift.llm.common.components import union_edges
from foresift.llm.common.staging import Staging
from foresift.operators.joins import join_lookup

SKETCH_SIZE = 128
_PROBED_POSITIONS = 32
_DENSE_FRACTION = 0.75
_EXPECTED_DEPTH = 8
_PAIR_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class ChosenPaths:
    threshold: float
    recall: float
    bucket_sets: int
    task_sets: int
    seed: int

    def candidate_groups(self, sketches: DataFrame, staging: Staging) -> DataFrame:
        """Return candidate groups as ``(root, set_id)`` rows, given ``(set_id, sketch, low_bytes)`` rows.

        Runs are repeated until a pair at the threshold is found with probability ``recall``, even if it has to
        collide at every level down to the deepest bucket.
        """
        results, depths = [], []
        while self.recall_after(depths) < self.recall:
            max_depth = max(depths, default=_EXPECTED_DEPTH)
            extra_runs = next(
                num_runs
                for num_runs in count(1)
                if self.recall_after(depths + [max_depth] * num_runs) >= self.recall
            )
            groups = self._search(
                sketches, range(len(depths), len(depths) + extra_runs), staging
            ).groupBy("root", "set_id")
            results.append(staging.store(groups.agg(F.max("depth").alias("depth"))))
            depths += [results[-1].agg(F.max("depth")).first()[0] or 1] * extra_runs
        return reduce(DataFrame.union, results).select("root", "set_id").dropna()

    def recall_after(self, depths: Sequence[int]) -> float:
        """Return the probability that runs of these depths find a pair whose similarity equals the threshold."""
        match_counts = np.arange(SKETCH_SIZE + 1)
        min_draws, extra_draw_prob = divmod(1 / self.threshold, 1)
        miss_prob = np.ones(len(match_counts))
        for depth in depths:
            survival_prob = 1.0
            for _ in range(depth):
                failure_prob = 1 - match_counts / SKETCH_SIZE * survival_prob
                survival_prob = 1 - failure_prob**min_draws * (
                    1 - extra_draw_prob + extra_draw_prob * failure_prob
                )
            miss_prob *= 1 - survival_prob
        return float(
            (self._agreement_odds() * (1 - miss_prob))[self._least_agreement() :].sum()
        )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial distribution of the number of matching sketch positions for a pair at the threshold."""
        match_prob = self.threshold
        num_positions = SKETCH_SIZE
        return np.array(
            [
                math.comb(num_positions, n)
                * match_prob**n
                * (1 - match_prob) ** (num_positions - n)
                for n in range(num_positions + 1)
            ]
        )

    def _least_agreement(self) -> int:
        """Return the sketch filter's minimum match count, set to cause at most a quarter of the allowed misses."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 4)
        )

    def _search(self, sketches: DataFrame, runs: range, staging: Staging) -> DataFrame:
        """Search each bucket locally if it fits in one task, first splitting larger buckets across the cluster."""
        root_paths = array(*(xxhash64(lit(self.seed), lit(run)) for run in runs))
        members = self._split(
            sketches.withColumn("path", explode(root_paths)).withColumn("depth", lit(0))
        )
        results = []
        while True:
            bucket_sizes = members.groupBy("path").count()
            oversized_paths = staging.store(
                bucket_sizes.filter(col("count") > self.task_sets).select("path")
            )
            small_buckets = join_lookup(
                members.drop("sketch"), oversized_paths, "path", "left_anti"
            )
            sorted_buckets = small_buckets.repartition("path").sortWithinPartitions(
                "path", "set_id"
            )
            results.append(
                sorted_buckets.mapInArrow(
                    self._finish, "root bigint, set_id bigint, depth int"
                )
            )
            if oversized_paths.count() == 0:
                return reduce(DataFrame.union, results)
            large_buckets = staging.store(
                join_lookup(members, oversized_paths, "path", "left_semi")
            )
            bucket_stats = staging.store(
                large_buckets.groupBy("path").agg(
                    F.min("set_id").alias("root"), _mean_similarity()
                )
            )
            large_buckets = join_lookup(large_buckets, bucket_stats, "path")
            is_dense = col("similarity") >= _DENSE_FRACTION * self.threshold
            results.append(
                large_buckets.filter(is_dense).select("root", "set_id", "depth")
            )
            members = self._split(large_buckets.filter(~is_dense))

    def _split(self, members: DataFrame) -> DataFrame:
        uniform_sample = pmod(xxhash64("path"), lit(2**30)) / 2**30
        draws = members.withColumn(
            "draw",
            explode(sequence(lit(1), floor(uniform_sample + 1 / self.threshold))),
        )
        min_hash = get(
            "sketch", pmod(xxhash64("path", "draw"), lit(SKETCH_SIZE)).cast("int")
        )
        path = xxhash64("path", "draw", min_hash).alias("path")
        return draws.select(
            path, expr("depth + 1 AS depth"), "set_id", "sketch", "low_bytes"
        )

    def _finish(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each bucket's components of similar sketches, plus a null-id row with each batch's maximum depth."""
        min_matches = self._least_agreement()
        for batch in rebatch_by_key(batches, "path", 2**14):
            paths = batch["path"].to_numpy()
            ids = batch["set_id"].to_numpy()
            sketches = flatten_bytes(batch["low_bytes"])[0].reshape(len(ids), -1)
            roots = np.arange(len(ids))
            stack = [(np.arange(len(ids)), paths, batch["depth"][0].as_py())]
            max_depth = 0
            while stack:
                rows, paths, depth = stack.pop()
                sizes = np.diff(
                    np.flatnonzero(run_start_mask(paths)), append=len(paths)
                )
                is_small = sizes <= self.bucket_sets
                max_depth = max(max_depth, depth)
                _brute_force(
                    sketches,
                    rows[np.repeat(is_small, sizes)],
                    sizes[is_small],
                    min_matches,
                    roots,
                )
                for start, size in zip(
                    lengths_to_offsets(sizes)[:-1][~is_small],
                    sizes[~is_small],
                    strict=True,
                ):
                    bucket = rows[start : start + size]
                    if (
                        np.mean((2 * (sketches[bucket] & 1).mean(axis=0) - 1) ** 2)
                        >= _DENSE_FRACTION * self.threshold
                    ):
                        union_edges(roots, bucket, np.full(size, bucket[0]))
                        continue
                    rng = np.random.default_rng(int(paths[start]) % 2**64)
                    for _ in range(int(rng.random() + 1 / self.threshold)):
                        child_paths = sketches[
                            bucket, rng.integers(SKETCH_SIZE)
                        ] + rng.integers(2**62)
                        order = np.argsort(child_paths, kind="stable")
                        stack.append((bucket[order], child_paths[order], depth + 1))
            grouped_indices = pa.array(
                [None, *np.flatnonzero(np.bincount(roots)[roots] > 1).tolist()],
                pa.int64(),
            )
            groups = pa.record_batch({"root": ids[roots], "set_id": ids}).take(
                grouped_indices
            )
            yield groups.append_column(
                "depth", pa.repeat(pa.scalar(max_depth, pa.int32()), len(groups))
            )


def _brute_force(
    sketches: np.ndarray,
    rows: np.ndarray,
    sizes: np.ndarray,
    min_matches: int,
    roots: np.ndarray,
) -> None:
    """Union the pairs in each consecutive bucket of ``rows`` that match in at least ``min_matches`` sketch positions."""
    positions = np.arange(len(rows))
    pair_counts = np.repeat(np.cumsum(sizes), sizes) - positions - 1
    for start, end in bounded_spans(pair_counts, _PAIR_BATCH_SIZE):
        span = slice(start, end)
        left = np.repeat(rows[span], pair_counts[span])
        right = rows[concat_ranges(positions[span] + 1, pair_counts[span])]
        is_disconnected = roots[left] != roots[right]
        left = left[is_disconnected]
        right = right[is_disconnected]
        is_similar = (sketches[left] == sketches[right]).sum(
            axis=1, dtype=np.uint8
        ) >= min_matches
        union_edges(roots, left[is_similar], right[is_similar])


def _mean_similarity() -> Column:
    """Estimate mean similarity from bit frequencies, as sketch bits match with probability ``(1 + similarity) / 2``."""
    bit_biases = (
        avg(get("sketch", position).bitwiseAND(1)) * 2 - 1
        for position in range(_PROBED_POSITIONS)
    )
    return (sum(bias * bias for bias in bit_biases) / _PROBED_POSITIONS).alias(
        "similarity"
    )
