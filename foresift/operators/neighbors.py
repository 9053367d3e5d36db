"""Exact and approximate k-nearest-neighbour search over vectors.

A vector table has a unique bigint ``id``, a unique bigint tie-breaker ``tie`` (the lower value wins on equal scores),
and the columns required by its :class:`~foresift.operators.measures.Measure`. It is scanned several times, so it
should be stored or materialised.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    desc,
    explode,
    lit,
    log1p,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from foresift.functions.numeric import DEFAULT_SEED, seeded_hash, seeded_uniform
from foresift.operators.arrays import top_k_per_row, to_matrix
from foresift.operators.joins import join_lookup
from foresift.operators.measures import Measure
from foresift.operators.ordering import top_k_per_group, with_row_numbers
from foresift.operators.tiles import TILE_COLUMN, Tiling, TriangularTiling, iter_strips
from foresift.sources.storage import materialize

log = logging.getLogger(__name__)

SortKey = Callable[[Column], Column]

NEIGHBOR_SCHEMA = "id bigint, neighbor_rank int, neighbor_id bigint, score double, merit double, neighbor_tie bigint"
RESULT_COLUMNS = ("id", "neighbor_rank", "neighbor_id", "score")
_MIRRORED_STRIP_ROWS = 512
_MIN_DEDUP_FRACTION = 0.1
_MAX_DUPLICATE_GROUP_SIZE = 1024
_PROBE_COUNT = 400
_EXACT_SEARCH_SPLITS = 8
_ORDERINGS_PER_PASS = 6


def nearest_in_tile(
    measure: type[Measure],
    k: int,
    rows: pa.Table,
    candidates: pa.Table,
    both_ways: bool = False,
) -> Iterator[dict]:
    """Yield the top ``k`` candidates for each row of a tile.

    With ``both_ways``, off-diagonal tiles also yield the top ``k`` rows for each candidate.
    """
    rows = rows.sort_by("tie")
    candidates = candidates.sort_by("tie")
    scorer = measure(candidates)
    ties = candidates["tie"].to_numpy()
    query_ties = rows["tie"].to_numpy()
    depths = (
        rows["depth"].to_numpy()
        if "depth" in rows.column_names
        else np.full(rows.num_rows, k)
    )
    search_reverse = both_ways and query_ties[0] != ties[0]
    reverse_top_k = []

    def build_batch(
        queries: pa.Table,
        others: pa.Table,
        row: np.ndarray,
        col: np.ndarray,
        **extra: np.ndarray,
    ) -> dict:
        ids, other_ids, other_ties = (
            array.to_numpy() for array in (queries["id"], others["id"], others["tie"])
        )
        return {
            "id": ids[row],
            "neighbor_id": other_ids[col],
            "neighbor_tie": other_ties[col],
            **extra,
        }

    for strip in iter_strips(
        rows.num_rows, len(ties), _MIRRORED_STRIP_ROWS if search_reverse else 1
    ):
        max_depth = int(depths[strip].max())
        scores = scorer.scores(
            rows[strip], wanted=None if search_reverse else max_depth + 1
        )
        merit = measure.merit(scores)
        positions = np.searchsorted(ties, query_ties[strip]).clip(max=len(ties) - 1)
        self_matches = np.flatnonzero(ties[positions] == query_ties[strip])
        merit[self_matches, positions[self_matches]] = -np.inf
        if search_reverse:
            col, row, _, merits = top_k_per_row(merit.T.copy(), k)
            reverse_top_k = _merge_top_k_per_row(
                k, reverse_top_k, [col, row + strip.start, merits, scores[row, col]]
            )
        row, col, rank, merits = top_k_per_row(merit, max_depth)
        row, col, rank, merits = (
            values[rank <= depths[strip][row]] for values in (row, col, rank, merits)
        )
        yield build_batch(
            rows[strip],
            candidates,
            row,
            col,
            neighbor_rank=rank,
            score=scores[row, col],
            merit=merits,
        )
    if search_reverse:
        row, col, merits, scores = reverse_top_k
        yield build_batch(
            candidates,
            rows,
            row,
            col,
            neighbor_rank=_rank_within_rows(row),
            score=scores,
            merit=merits,
        )


def _merge_top_k_per_row(
    k: int, existing: list[np.ndarray], incoming: list[np.ndarray]
) -> list[np.ndarray]:
    """Merge two top-k lists of [row, column, merit, score] arrays. The sort is stable, so ``existing`` wins ties."""
    combined = (
        [np.concatenate(pair) for pair in zip(existing, incoming)]
        if existing
        else incoming
    )
    order = np.lexsort((-combined[2], combined[0]))
    order = order[_rank_within_rows(combined[0][order]) <= k]
    return [values[order] for values in combined]


def _rank_within_rows(sorted_rows: np.ndarray) -> np.ndarray:
    return (
        np.arange(len(sorted_rows)) - np.searchsorted(sorted_rows, sorted_rows) + 1
    ).astype(np.int32)


def merge_neighbors(df: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        df.drop("neighbor_rank"),
        ["id"],
        [desc("merit"), "neighbor_tie"],
        k,
        "neighbor_rank",
    )


def nearest(
    vectors: DataFrame, measure: type[Measure], k: int, queries: DataFrame | None = None
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of each vector, or of each row of the vector table ``queries``.

    Self-matches are excluded. Each tile emits only ``k`` candidates per row, so the cross product is never
    materialised. An optional ``depth`` column limits the number of neighbours per query. Without ``queries``, each pair
    of blocks is scored once for both directions, and large groups of identical vectors are deduplicated.
    """
    if queries is None:
        return search_deduplicated(
            vectors, measure, k, partial(_search_triangle, measure, k)
        )
    neighbors = _search_rectangle(
        measure, k, vectors, vectors.count(), queries, queries.count()
    )
    if "depth" in queries.columns:
        neighbors = join_lookup(neighbors, queries.select("id", "depth"), "id").filter(
            "neighbor_rank <= depth"
        )
    return neighbors.select(*RESULT_COLUMNS)


def _search_rectangle(
    measure: type[Measure],
    k: int,
    vectors: DataFrame,
    size: int,
    queries: DataFrame,
    num_queries: int,
) -> DataFrame:
    tiling = Tiling.covering(
        vectors.sparkSession, num_queries, size, measure.block_rows
    )
    kernel = partial(nearest_in_tile, measure, k)
    neighbors = tiling.apply(
        tiling.left(queries, "id"), tiling.right(vectors, "id"), kernel, NEIGHBOR_SCHEMA
    )
    return neighbors if tiling.right_blocks == 1 else merge_neighbors(neighbors, k)


def _search_triangle(
    measure: type[Measure], k: int, vectors: DataFrame, size: int
) -> DataFrame:
    if size <= measure.block_rows:
        return _search_rectangle(measure, k, vectors, size, vectors, size).select(
            *RESULT_COLUMNS
        )
    tiling = TriangularTiling.of(vectors.sparkSession, size, measure.block_rows)
    kernel = partial(nearest_in_tile, measure, k, both_ways=True)
    neighbors = tiling.apply(
        tiling.left(vectors, "id"), tiling.right(vectors, "id"), kernel, NEIGHBOR_SCHEMA
    )
    return merge_neighbors(neighbors, k).select(*RESULT_COLUMNS)


def search_deduplicated(
    vectors: DataFrame,
    measure: type[Measure],
    k: int,
    search: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Return the result of ``search(vectors, size)``, skipping redundant work for duplicate vectors.

    Only the first ``k + 1`` vectors of a duplicate group can appear as neighbours. All later vectors in the group
    share the neighbour list of the one ranked ``k + 2``.
    """
    keyed = vectors.withColumn(
        "crowd", struct(*(xxhash64(lit(salt), *measure.columns) for salt in (1, 2)))
    )
    group_sizes = keyed.groupBy("crowd").count()
    agg_exprs = (
        "coalesce(sum(count), 0)",
        f"sum(greatest(count - {k + 2}, 0))",
        "max(count)",
    )
    size, num_redundant, max_group_size = group_sizes.selectExpr(*agg_exprs).first()
    if not size or (
        num_redundant < _MIN_DEDUP_FRACTION * size
        and max_group_size <= _MAX_DUPLICATE_GROUP_SIZE
    ):
        return search(vectors, size)
    deduplicated = materialize(
        top_k_per_group(keyed, ["crowd"], ["tie"], k + 2, "place")
    )
    neighbors = materialize(
        search(deduplicated.select(*vectors.columns), size - num_redundant)
    )
    group_neighbors = (
        deduplicated.filter(F.col("place") == k + 2)
        .select("id", "crowd")
        .join(neighbors, "id")
        .drop("id")
    )
    duplicates = keyed.select("id", "crowd").join(
        deduplicated.select("id"), "id", "left_anti"
    )
    return neighbors.unionByName(
        join_lookup(duplicates, materialize(group_neighbors), "crowd").select(
            *RESULT_COLUMNS
        )
    )


def similarity_matrix(
    vectors: DataFrame, measure: type[Measure], include_diagonal: bool = False
) -> DataFrame:
    """Return the sparse upper triangle of the ``score`` matrix: pairs with ``id < other_id`` and ``overlap > 0``.

    The output can be quadratic in the number of vectors, so prefer :func:`nearest` unless the whole matrix is needed.
    With ``include_diagonal``, each vector is also paired with itself.
    """
    is_ordered = np.less_equal if include_diagonal else np.less

    def score_tile(rows: pa.Table, candidates: pa.Table) -> Iterator[dict]:
        # Sorting makes each row's id a single run in each id column, which compresses well on disk.
        candidates = candidates.sort_by("id")
        scorer = measure(candidates)
        ids = candidates["id"].to_numpy()
        off_diagonal = rows["id"][0].as_py() not in ids
        for strip in iter_strips(rows.num_rows, len(ids)):
            query_ids = rows[strip]["id"].to_numpy()
            overlaps = scorer.overlaps(rows[strip])
            row, col = np.nonzero(
                (overlaps > 0) & (off_diagonal or is_ordered(query_ids[:, None], ids))
            )
            yield {
                "id": np.minimum(query_ids[row], ids[col]),
                "other_id": np.maximum(query_ids[row], ids[col]),
                "overlap": overlaps[row, col].astype(np.int32),
                "score": scorer.scores(rows[strip])[row, col],
            }

    tiling = TriangularTiling.of(
        vectors.sparkSession, vectors.count(), measure.block_rows
    )
    schema = "id bigint, other_id bigint, overlap int, score double"
    return tiling.stream(
        tiling.left(vectors, "id"), tiling.right(vectors, "id"), score_tile, schema
    )


def approximate_nearest_neighbors(
    vectors: DataFrame,
    measure: type[Measure],
    k: int,
    sort_key: SortKey,
    block_rows: int,
    tolerance: float = 0.05,
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per vector, with exact scores, in near-linear time.

    Vectors are sorted by several random locality-sensitive keys and compared only within blocks of consecutive rows.
    Blocks are assigned by position, so duplicate vectors cannot skew their size.

    An exact search on a few hundred probe vectors provides a baseline. More orderings with larger blocks are added
    until the probes' total score is within ``tolerance`` of that baseline. If this becomes as expensive as comparing
    all pairs, a warning is logged and the search falls back to exact results for one random eighth of the vectors at
    a time, until the tolerance is met. The remaining vectors keep their approximate results.
    """
    size = vectors.count()
    block_rows = max(block_rows, 2 * (k + 1))
    if size <= block_rows:
        return nearest(vectors, measure, k)
    is_probe = probes_among(size)
    split_id = pmod(seeded_hash("id", "share"), lit(_EXACT_SEARCH_SPLITS))
    exact_total = _total_score(nearest(vectors, measure, k, vectors.filter(is_probe)))

    def exceeds_tolerance(df: DataFrame) -> bool:
        return (
            abs(_total_score(df.filter(is_probe)) - exact_total)
            > tolerance * exact_total
        )

    num_orderings, num_compared, best = 0, 0, None
    while best is None or (num_compared < size and exceeds_tolerance(best)):
        ordering_ids = range(num_orderings, num_orderings + _ORDERINGS_PER_PASS)
        neighbors = _search_orderings(
            vectors, size, measure, k, sort_key, ordering_ids, block_rows
        )
        combined = neighbors if best is None else neighbors.unionByName(best)
        best = materialize(
            merge_neighbors(
                combined.repartition("id").dropDuplicates(["id", "neighbor_id"]), k
            )
        )
        num_orderings = ordering_ids.stop
        num_compared = num_compared + len(ordering_ids) * block_rows
        block_rows = min(2 * block_rows, max(measure.block_rows, block_rows))
    for i in range(_EXACT_SEARCH_SPLITS):
        if num_compared < size or not exceeds_tolerance(best):
            break
        log.warning(
            "%d orderings miss the tolerance; eighth %d of the vectors is made exact",
            num_orderings,
            i + 1,
        )
        exact = nearest(vectors, measure, k, vectors.filter(split_id == i))
        best = materialize(
            best.filter(split_id != i).select(*RESULT_COLUMNS).unionByName(exact)
        )
    return best.select(*RESULT_COLUMNS)


def probes_among(size: int) -> Column:
    """Return a predicate that samples a few hundred of ``size`` vectors for estimating approximation error."""
    return seeded_uniform("id", "probe") * size < _PROBE_COUNT


def _total_score(neighbors: DataFrame) -> float:
    return neighbors.agg(F.sum("score")).collect()[0][0] or 0.0


def _search_orderings(
    vectors: DataFrame,
    size: int,
    measure: type[Measure],
    k: int,
    sort_key: SortKey,
    numbers: range,
    block_rows: int,
) -> DataFrame:
    exploded = vectors.withColumn("ordering", explode(lit(list(numbers))))
    keys = {
        "key": sort_key(F.col("ordering")),
        "shuffled": seeded_hash(struct("id", "ordering"), "ordering"),
    }
    numbered = with_row_numbers(
        materialize(exploded.withColumns(keys)),
        ["ordering", *keys, "id"],
        "position",
        start=0,
    )
    num_blocks = math.ceil(size / block_rows)
    # Each ordering occupies exactly ``size`` positions, so no block spans two orderings.
    tiled = numbered.selectExpr(
        *vectors.columns,
        f"CAST(CAST(position AS decimal(18)) * {num_blocks} DIV {size} AS int) AS {TILE_COLUMN}",
    )
    return Tiling(len(numbers), num_blocks).apply(
        tiled, tiled, partial(nearest_in_tile, measure, k), NEIGHBOR_SCHEMA
    )


def heavy_term_key(ordering: Column) -> Column:
    """Build a sort key for sparse vectors by sampling three terms in proportion to their squared weights.

    Within an ordering, a term gets the same random draw in every vector.
    """

    def draw_priority(term: Column, weight: Column) -> Column:
        priority = -log1p(-seeded_uniform(struct(term, ordering), "term")) / (
            weight * weight
        )
        return struct(priority.alias("wait"), term.alias("term"))

    return F.slice(
        sort_array(zip_with("terms", "weights", draw_priority))["term"], 1, 3
    )


def build_cross_polytope_key(
    vectors: DataFrame, dimensions: int, seed: int = DEFAULT_SEED
) -> SortKey:
    """Build a sort key for dense vectors using cross-polytope hashing (Andoni et al., 2015).

    Each digit of the key identifies which of 16 random directions is closest to the mean-centred vector, so vectors
    with a common hash prefix sort together.
    """
    means = vectors.selectExpr(
        *(f"coalesce(avg(vector[{i}]), 0)" for i in range(dimensions))
    )
    center = np.array(means.collect()[0])
    num_digits = 12
    num_axes = 8

    @arrow_udf("bigint")
    def hash_vectors(vector: pa.Array, ordering: pa.Array) -> pa.Array:
        centered = to_matrix(vector) - center
        ordering_ids = ordering.to_numpy()
        hashes = np.zeros(len(centered), dtype=np.int64)
        for ordering_id in np.unique(ordering_ids):
            mask = ordering_ids == ordering_id
            for basis in np.random.default_rng([seed, ordering_id]).normal(
                size=(num_digits, dimensions, num_axes)
            ):
                projections = centered[mask] @ basis
                hashes[mask] = hashes[mask] * 2 * num_axes + np.hstack(
                    [projections, -projections]
                ).argmax(axis=1)
        return pa.array(hashes)

    return lambda ordering: hash_vectors("vector", ordering)
