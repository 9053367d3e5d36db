"""Arrow/NumPy conversions for use inside tasks, and aggregation of per-partition results."""

from __future__ import annotations

import math
import pickle
import uuid
import zlib
from base64 import b64decode, b64encode
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

ArrowColumn = pa.Array | pa.ChunkedArray
Batches = Iterator[pa.RecordBatch]
Term = Callable[[pa.RecordBatch], np.ndarray]

_FAN_IN = 256
_MAX_GATHERED_BYTES = 256 * 2**20
# Limit on the total size of task results returned to the driver per scan, since there may be hundreds of scans.
_MAX_RETURNED_BYTES = 4 * 2**20
# Up to this k, repeated argmax passes are faster than np.partition.
_MAX_SCANS = 24
_CHUNK_CELLS = 2**17


def flat_values(column: ArrowColumn) -> np.ndarray:
    return pc.list_flatten(column).to_numpy()


def list_lengths(column: ArrowColumn) -> np.ndarray:
    return pc.list_value_length(column).to_numpy()


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    values = flat_values(column)
    return values.reshape(len(column), len(values) // len(column))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width,
        np.ascontiguousarray(matrix).ravel(),
    )


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand all ranges ``[start, start + length)``, yielding (range indices, values) in chunks of whole ranges."""
    ends = np.cumsum(lengths, dtype=np.int64)
    first = 0
    while first < len(ends):
        offset = ends[first] - lengths[first]
        chunk = slice(
            first, max(np.searchsorted(ends, offset + _CHUNK_CELLS, "right"), first + 1)
        )
        shifts = np.repeat(starts[chunk] + lengths[chunk] - ends[chunk], lengths[chunk])
        yield np.repeat(
            np.arange(first, chunk.stop), lengths[chunk]
        ), shifts + np.arange(offset, ends[chunk][-1])
        first = chunk.stop


class SparseRows:
    """Sparse rows of ascending ``terms`` and their ``weights``, indexed consecutively across the input tables."""

    def __init__(self, *tables: pa.Table):
        self.lengths = np.concatenate(
            [list_lengths(table["terms"]) for table in tables]
        )
        self.terms = np.concatenate([flat_values(table["terms"]) for table in tables])
        self.weights = np.concatenate(
            [flat_values(table["weights"]) for table in tables]
        )
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.owners = np.repeat(np.arange(len(self.lengths)), self.lengths)
        vocabulary = pc.unique(self.terms).sort()
        self.columns = pc.index_in(self.terms, vocabulary).to_numpy()
        self.width = len(vocabulary)
        self._cells = self.owners * self.width + self.columns

    def common(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Intersect pairs of rows, yielding the pair index and both entry indices for each shared term, in order.

        The shorter row's terms are looked up in the longer row, so the left and right entries may be swapped. A pair
        is never split across chunks.
        """
        shorter, longer = np.where(
            self.lengths[left] <= self.lengths[right], [left, right], [right, left]
        )
        for pair_idx, entry_idx in expand_ranges(
            self.starts[shorter], self.lengths[shorter]
        ):
            lookup_keys = longer[pair_idx] * self.width + self.columns[entry_idx]
            other_idx = np.searchsorted(self._cells, lookup_keys)
            matches = np.flatnonzero(
                self._cells.take(other_idx, mode="clip") == lookup_keys
            )
            yield pair_idx[matches], entry_idx[matches], other_idx[matches]


def sparse_times_dense(
    lengths: np.ndarray, indices: np.ndarray, values: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Multiply a sparse matrix, given as row ``lengths``, column ``indices`` and ``values``, by a dense matrix.

    Rows of equal length are multiplied as a batch, so each entry is visited once for all output columns.
    """
    product = np.zeros((len(lengths), dense.shape[1]))
    starts = np.cumsum(lengths) - lengths
    by_length = np.argsort(lengths, kind="stable")
    for rows in np.split(by_length, np.flatnonzero(np.diff(lengths[by_length])) + 1):
        length = int(lengths[rows].max(initial=0))
        for batch in np.array_split(
            rows,
            min(len(rows), len(rows) * length * dense.shape[1] // _CHUNK_CELLS) or 1,
        ):
            entries = starts[batch, None] + np.arange(length)
            product[batch] = (
                values[entries][:, None] @ dense.take(indices[entries], axis=0)
            )[:, 0]
    return product


def top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column, rank and value of each row's top ``k`` scores, breaking ties by lower column index.

    Scores of ``-inf`` are never selected. The input matrix may be modified in place.
    """
    rows = np.arange(len(scores))
    k = min(k, scores.shape[1])
    if k > _MAX_SCANS:
        threshold = np.partition(scores, -k, axis=1)[:, -k, None]
        selected = scores > threshold
        tied = scores == threshold
        selected |= tied & (
            tied.cumsum(axis=1, dtype=np.int32)
            <= k - selected.sum(axis=1, keepdims=True)
        )
        columns = np.nonzero(selected)[1].reshape(-1, k)
        columns = columns[
            rows[:, None],
            np.argsort(-scores[rows[:, None], columns], axis=1, kind="stable"),
        ]
        top_scores = scores[rows[:, None], columns]
    else:
        columns = np.empty((len(rows), k), dtype=np.int64)
        top_scores = np.empty((len(rows), k))
        for rank in range(k):
            columns[:, rank] = best_columns = scores.argmax(axis=1)
            top_scores[:, rank] = scores[rows, best_columns]
            scores[rows, best_columns] = -np.inf
    row, rank = np.nonzero(top_scores > -np.inf)
    return row, columns[row, rank], (rank + 1).astype(np.int32), top_scores[row, rank]


def sum_over_batches(
    df: DataFrame, term: Term, shape: tuple[int, ...], fan_in: int = _FAN_IN
) -> np.ndarray:
    """Apply ``term`` to each batch of a materialized DataFrame and sum the resulting arrays of fixed ``shape``.

    Partition sums are combined by tree aggregation, which limits how many of them any one process collects.
    """
    fan_in = _effective_fan_in(shape, fan_in)
    return _sum_partial_totals(shape, _partial_sums(df, term, shape, fan_in).toArrow())


def _partial_sums(
    df: DataFrame, term: Term, shape: tuple[int, ...], fan_in: int
) -> DataFrame:
    """Reduce ``df`` to at most ``fan_in`` rows of partial sums."""
    totals = df.mapInArrow(partial(_sum_partition, term, shape), "total binary")
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        shuffled = totals.withColumn("part", spark_partition_id()).repartitionById(
            num_partitions, "part"
        )
        totals = shuffled.mapInArrow(
            partial(_sum_partition, partial(_sum_partial_totals, shape), shape),
            "total binary",
        )
    return totals


class RepeatedScan:
    """Run :func:`sum_over_batches` repeatedly on one DataFrame without the planning overhead of many short scans.

    The scan is planned once. Each ``term`` is sent to the tasks as a local property, so it must be small and picklable.
    """

    def __init__(self, df: DataFrame, fan_in: int = _FAN_IN):
        self.stored = df
        self.fan_in = fan_in
        self._property = f"foresift.scan.{uuid.uuid4().hex}"
        self._totals = df.mapInArrow(
            partial(_sum_batches_from_local_property, self._property), "total binary"
        )

    def sum(self, term: Term, shape: tuple[int, ...]) -> np.ndarray:
        # Tree aggregation needs a fresh plan, or Spark would reuse stale shuffle files from the first run.
        if self.stored.rdd.getNumPartitions() > _effective_fan_in(shape, self.fan_in):
            return sum_over_batches(self.stored, term, shape, self.fan_in)
        sc = self.stored.sparkSession.sparkContext
        sc.setLocalProperty(
            self._property,
            b64encode(zlib.compress(pickle.dumps((term, shape)), 1)).decode(),
        )
        try:
            return _sum_partial_totals(shape, self._totals.toArrow())
        finally:
            sc.setLocalProperty(self._property, None)

    def conclude(
        self,
        term: Term,
        shape: tuple[int, ...],
        conclusion: Callable[[np.ndarray], Any],
    ) -> Any:
        """Apply the finalizer ``conclusion`` to the sum and return its result, which must be small.

        The finalizer runs on an executor if the partial sums are too large to collect to the driver.
        """
        if (
            self.stored.rdd.getNumPartitions() * 8 * math.prod(shape)
            <= _MAX_RETURNED_BYTES
        ):
            return conclusion(self.sum(term, shape))
        totals = _partial_sums(
            self.stored, term, shape, _effective_fan_in(shape, self.fan_in)
        ).repartition(1)
        ((payload,),) = totals.mapInArrow(
            partial(_finalise_sum, conclusion, shape), "conclusion binary"
        ).collect()
        return pickle.loads(payload)


def _finalise_sum(
    conclusion: Callable[[np.ndarray], Any], shape: tuple[int, ...], batches: Batches
) -> Batches:
    total = sum(
        (_sum_partial_totals(shape, batch) for batch in batches), np.zeros(shape)
    )
    yield pa.record_batch({"conclusion": [cloudpickle.dumps(conclusion(total))]})


def _effective_fan_in(shape: tuple[int, ...], fan_in: int) -> int:
    return max(2, min(fan_in, _MAX_GATHERED_BYTES // (8 * math.prod(shape))))


def _sum_partition(term: Term, shape: tuple[int, ...], batches: Batches) -> Batches:
    total = np.zeros(shape)
    for batch in batches:
        total += term(batch)
    yield pa.record_batch({"total": [total.tobytes()]})


def _sum_batches_from_local_property(name: str, batches: Batches) -> Batches:
    return _sum_partition(
        *pickle.loads(
            zlib.decompress(b64decode(TaskContext.get().getLocalProperty(name)))
        ),
        batches,
    )


def _sum_partial_totals(
    shape: tuple[int, ...], totals: pa.RecordBatch | pa.Table
) -> np.ndarray:
    return sum(
        (np.frombuffer(total.as_buffer()).reshape(shape) for total in totals["total"]),
        np.zeros(shape),
    )
