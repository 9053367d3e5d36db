"""Nearest neighbours by cosine similarity over co-rated movies, for vector tables of ``terms`` and ``weights``.

Each query carries its current k-th best score as a threshold, and :mod:`~foresift.operators.rating_bitmaps` prunes
candidates that cannot beat it at two levels. A block-level index selects the tiles that the query is shuffled to.
Within each tile, a candidate-level index selects the pairs to score.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    size,
)

from foresift.operators.arrays import SparseRows, flat_values, list_lengths
from foresift.operators.joins import join_lookup
from foresift.operators.measures import RoughCoRatedCosine
from foresift.operators.neighbors import NEIGHBOR_SCHEMA, merge_neighbors, probes_among
from foresift.operators.ordering import top_k_per_group, with_row_numbers
from foresift.operators.rating_bitmaps import FINE_CUTS, RatingBitmaps
from foresift.operators.shortlists import Shortlists, with_kth_best_thresholds
from foresift.operators.tiles import (
    TILE_COLUMN,
    SearchCost,
    Tiling,
    iter_strips,
    apply_to_routed_blocks,
)
from foresift.session import run_concurrently
from foresift.sources.storage import materialize

log = logging.getLogger(__name__)

_CORATED_NEIGHBOR_SCHEMA = f"{NEIGHBOR_SCHEMA}, shared bigint"
_VECTOR_COLUMNS = ("id", "tie", "terms", "weights")
_GROWTH_FACTOR = 4
_SPARSE_PAGES = (64, 384)
_FIRST_PAGE = 256
_LARGEST_PAGE = 4096
_CANDIDATE_BATCH_SIZE = 2**20
# Scoring a single pair costs as much as this many cells of a matrix product.
_CELLS_PER_PAIR = 16
_LEAST_INDEXED_BLOCKS, _BLOCKS_PER_INDEX = 8, 256
_FIRST_TIER, _TIER_GROWTH = 128, 1.5


@dataclass(frozen=True)
class CoRatedSearch:
    """Top-``k`` neighbour search over blocks of ``block_rows`` candidates.

    If ``places`` is set, similarities are rounded to that many decimal places for ranking. Results have the columns
    of ``neighbors.NEIGHBOR_SCHEMA`` plus ``shared``, the number of co-rated movies.
    """

    k: int
    places: int | None = None
    block_rows: int = 2**14
    cost: SearchCost | None = None

    def nearest(self, vectors: DataFrame) -> DataFrame:
        """Return the exact nearest neighbours in a materialised vector table.

        Pairs with fewer co-rated movies tend to score higher, so users with the fewest ratings are searched first to
        raise the pruning thresholds early.
        """
        if (num_vectors := vectors.count()) <= self.block_rows:
            return self._meet_all(
                vectors, num_vectors, self._possible_neighbors(vectors), num_vectors
            )
        ranges = self.growing_ranges(vectors, size("terms"))
        neighbors = self._meet_all(
            vectors, num_vectors, next(ranges)[0], self.block_rows
        )
        for candidates, _ in ranges:
            neighbors = self.improve(materialize(neighbors), vectors, candidates)
        return neighbors

    def approximately_nearest(self, vectors: DataFrame, tolerance: float) -> DataFrame:
        """Return approximate neighbours from an exact search over only the users with the fewest ratings.

        The candidate cutoff is chosen so that probe queries lose at most a ``tolerance`` fraction of their total
        similarity. No similarity exceeds 1, so the cutoff stops growing once it yields a mean of ``1 - tolerance``.
        Each movie's sparsest raters are also searched, so every query gets as many neighbours as possible.
        """
        num_vectors = vectors.count()
        candidates = self._in_order(self._possible_neighbors(vectors), size("terms"))
        raters = candidates.select("position", explode("terms").alias("movie"))
        cutoff, sparsest_raters = run_concurrently(
            vectors.sparkSession,
            lambda: self._candidates_needed(
                vectors.filter(probes_among(num_vectors)),
                candidates,
                num_vectors,
                tolerance,
            ),
            lambda: materialize(
                top_k_per_group(raters, ["movie"], ["position"], self.k + 1, "place")
            ),
        )
        log.info(
            "all %d are compared with the %d who rated least, and a few more",
            num_vectors,
            cutoff,
        )
        extra_candidates = join_lookup(
            candidates,
            sparsest_raters.filter(col("position") >= cutoff),
            "position",
            "left_semi",
        )
        selected = candidates.filter(col("position") < cutoff).unionByName(
            extra_candidates
        )
        return self._meet_all(vectors, num_vectors, selected, selected.count())

    def growing_ranges(
        self,
        users: DataFrame,
        *order_by: Column | str,
        vectors_of: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Iterator[tuple[DataFrame, bool]]:
        """Yield ``(candidates, is_last)`` for growing ranges of eligible users, ordered by ``order_by`` and ``tie``.

        ``users`` must be a vector table unless ``vectors_of`` is given to build the vectors for each range. In that
        case it only needs the sort columns, and ranges that the search never reaches are never built.
        """
        candidates = self._in_order(
            users if vectors_of else self._possible_neighbors(users), *order_by
        )
        num_candidates = candidates.count()
        start = 0
        end = self.block_rows
        while start < num_candidates:
            batch = candidates.filter(col("position").between(start, end - 1))
            if vectors_of:
                batch = materialize(self._possible_neighbors(vectors_of(batch)))
            yield batch.select(*_VECTOR_COLUMNS), end >= num_candidates
            start, end = end, _GROWTH_FACTOR * end

    def improve(
        self, neighbors: DataFrame, queries: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Search ``candidates`` for each query and merge the matches into its current top-k ``neighbors``.

        ``neighbors`` and ``candidates`` must be materialised.
        """
        queries = materialize(
            with_kth_best_thresholds(
                queries.select(*_VECTOR_COLUMNS), neighbors, self.k
            )
        )
        num_candidates = candidates.count()
        if num_candidates < _LEAST_INDEXED_BLOCKS * self.block_rows:
            matches = self._meet_all(
                queries, queries.count(), candidates, num_candidates
            )
        else:
            candidate_blocks = _assign_blocks_by_ratings(candidates, self.block_rows)
            routes = self._promising_blocks(
                queries,
                _summarize_blocks(candidate_blocks),
                math.ceil(num_candidates / self.block_rows),
            )
            matches = apply_to_routed_blocks(
                routes,
                queries,
                candidate_blocks,
                max(self.block_rows, _LARGEST_PAGE),
                self._search_tile,
                _CORATED_NEIGHBOR_SCHEMA,
            )
        combined = (
            matches.unionByName(neighbors)
            .repartition("id")
            .dropDuplicates(["id", "neighbor_id"])
        )
        return merge_neighbors(combined, self.k)

    def _possible_neighbors(self, vectors: DataFrame) -> DataFrame:
        """Keep the first ``k + 1`` users per distinct rating vector, since the rest always lose the tie-break."""
        profiles = vectors.withColumn(
            "profile",
            expr("struct(xxhash64(terms, weights), xxhash64(weights, terms))"),
        )
        return top_k_per_group(
            profiles, ["profile"], ["tie"], self.k + 1, "place"
        ).select(*vectors.columns)

    def _in_order(self, users: DataFrame, *order_by: Column | str) -> DataFrame:
        return with_row_numbers(users, [*order_by, "tie"], "position", start=0)

    def _meet_all(
        self,
        queries: DataFrame,
        num_queries: int,
        candidates: DataFrame,
        num_candidates: int,
    ) -> DataFrame:
        tiling = Tiling.covering(
            queries.sparkSession, num_queries, num_candidates, self.block_rows
        )
        matches = tiling.apply(
            tiling.left(queries, "id"),
            tiling.right(candidates, "id"),
            self._search_tile,
            _CORATED_NEIGHBOR_SCHEMA,
        )
        return matches if tiling.right_blocks == 1 else merge_neighbors(matches, self.k)

    def _promising_blocks(
        self, queries: DataFrame, summaries: DataFrame, num_blocks: int
    ) -> DataFrame:
        """Return ``(id, block)`` rows for the blocks in which a candidate may beat the query's threshold."""

        def route_queries(
            tile_queries: pa.Table, tile_summaries: pa.Table
        ) -> Iterator[dict]:
            row_indices = np.repeat(
                np.arange(len(tile_summaries)), list_lengths(tile_summaries["terms"])
            )
            entries = (
                flat_values(tile_summaries[name]) for name in ("terms", "low", "high")
            )
            index = RatingBitmaps(len(tile_summaries), row_indices, *entries)
            vectors = SparseRows(tile_queries)
            top_k = Shortlists(tile_queries, tile_summaries, 1)
            for strip in (
                np.arange(strip.start, strip.stop)
                for strip in iter_strips(len(tile_queries), len(tile_summaries))
            ):
                allow_single_overlap = top_k.admit(strip, 1.0, top_k.ties.min())
                eligible = index.contenders(
                    vectors, strip, top_k.bar[strip], allow_single_overlap, FINE_CUTS
                )
                row, block = np.nonzero(
                    eligible & top_k.admit(strip[:, None], self._ceiling, top_k.ties)
                )
                yield {
                    "id": tile_queries["id"].to_numpy()[strip[row]],
                    "block": tile_summaries["block"].to_numpy()[block],
                }

        query_tiling = Tiling.covering(
            queries.sparkSession,
            queries.count(),
            1,
            max(self.block_rows, _LARGEST_PAGE),
        )
        tiling = Tiling(
            query_tiling.left_blocks, math.ceil(num_blocks / _BLOCKS_PER_INDEX)
        )
        return tiling.apply(
            tiling.left(queries, "id"),
            tiling.right(summaries, "block"),
            route_queries,
            "id long, block long",
        )

    def _candidates_needed(
        self,
        probes: DataFrame,
        candidates: DataFrame,
        num_vectors: int,
        tolerance: float,
    ) -> int:
        """Return the smallest tier boundary at which the probes' similarity loss is within ``tolerance``.

        Each tier of positions is searched separately, so one pass gives the results for every prefix of tiers.
        """
        steps = math.ceil(math.log(max(num_vectors / _FIRST_TIER, 1), _TIER_GROWTH))
        boundaries = [round(_FIRST_TIER * _TIER_GROWTH**step) for step in range(steps)]

        def get_tier(position_col: str) -> Column:
            return expr(
                " + ".join(
                    [
                        "0",
                        *(
                            f"int({position_col} >= {boundary})"
                            for boundary in boundaries
                        ),
                    ]
                )
            )

        tiling = Tiling(1, steps + num_vectors // self.block_rows + 1)
        tile = (get_tier("position") + expr(f"position DIV {self.block_rows}")).cast(
            "int"
        )
        tiled_candidates = candidates.withColumns(
            {"id": col("position"), TILE_COLUMN: tile}
        )
        matches = tiling.apply(
            tiling.left(probes, "id"),
            tiled_candidates,
            self._search_tile,
            _CORATED_NEIGHBOR_SCHEMA,
        )
        matches = matches.withColumn("tier", get_tier("neighbor_id"))
        matches = top_k_per_group(
            matches, ["id", "tier"], [desc("score")], self.k, "nth"
        )
        ids, tiers, ranks, scores = map(
            np.array, matches.select("id", "tier", "nth", "score").toArrow().columns
        )
        probe_ids, probe_indices = np.unique(ids, return_inverse=True)
        top_scores = np.zeros((len(probe_ids), (steps + 1) * self.k))
        top_scores[probe_indices, tiers * self.k + ranks - 1] = scores
        totals = np.array(
            [
                np.sort(top_scores[:, : (n + 1) * self.k])[:, -self.k :].sum()
                for n in range(steps + 1)
            ]
        )
        return [*boundaries, num_vectors][
            np.argmax(totals >= (1 - tolerance) * totals[-1])
        ]

    @property
    def _ceiling(self) -> float:
        """Upper bound on scores. Without rounding, the cosine of proportional ratings can slightly exceed 1."""
        return 1 + 1e-12 if self.places is None else 1.0

    def _search_tile(self, queries: pa.Table, candidates: pa.Table) -> Iterator[dict]:
        vectors = SparseRows(queries, candidates)
        top_k = Shortlists(queries, candidates, self.k)
        num_compared = 0
        for columns in _paginate_candidates(
            list_lengths(candidates["terms"]), top_k.ties
        ):
            page = _CandidatePage(candidates, columns)
            min_tiebreaker = top_k.ties[columns].min()
            active_rows = np.flatnonzero(
                top_k.admit(np.arange(len(queries)), self._ceiling, min_tiebreaker)
            )
            for strip in iter_strips(
                len(active_rows), len(columns), _CANDIDATE_BATCH_SIZE // len(columns)
            ):
                rows = active_rows[strip]
                eligible = page.bitmaps.contenders(
                    vectors,
                    rows,
                    top_k.bar[rows],
                    top_k.admit(rows, 1.0, min_tiebreaker),
                )
                if (at_max_score := top_k.bar[rows] >= self._ceiling).any():
                    eligible[at_max_score] &= (
                        top_k.ties[columns] < top_k.bar_tie[rows[at_max_score], None]
                    )
                counts = eligible.sum(axis=1, dtype=np.uint16)
                if (
                    needs_prefilter := counts > len(columns) / _CELLS_PER_PAIR + self.k
                ).any():
                    eligible[needs_prefilter] &= page.roughly_good(
                        queries.take(rows[needs_prefilter]),
                        top_k.bar[rows[needs_prefilter]],
                        self.k,
                    )
                num_compared += counts[~needs_prefilter].sum(
                    dtype=int
                ) + needs_prefilter.sum() * len(columns)
                row, page_column = np.divmod(np.flatnonzero(eligible), len(columns))
                scores, _ = _compute_similarities(
                    vectors, rows[row], len(queries) + columns[page_column]
                )
                top_k.offer(
                    rows[row],
                    columns[page_column],
                    scores if self.places is None else scores.round(self.places),
                )
        if self.cost:
            self.cost.add(len(queries) * len(candidates), num_compared)
        row, column = top_k.pairs()
        yield top_k.found() | dict(
            zip(
                ("score", "shared"),
                _compute_similarities(vectors, row, len(queries) + column),
            )
        )


@dataclass
class _CandidatePage:
    """A page of a tile's candidates, selected by ``columns`` and indexed lazily when a query needs it."""

    hosts: pa.Table
    columns: np.ndarray

    @cached_property
    def bitmaps(self) -> RatingBitmaps:
        rows = SparseRows(self.hosts.take(self.columns))
        return RatingBitmaps(
            len(self.columns), rows.owners, rows.terms, rows.weights, rows.weights
        )

    @cached_property
    def products(self) -> RoughCoRatedCosine:
        return RoughCoRatedCosine(self.hosts.take(self.columns))

    def roughly_good(
        self, queries: pa.Table, thresholds: np.ndarray, k: int
    ) -> np.ndarray:
        """Prefilter by approximate score, for queries where bitmap pruning leaves many candidates.

        Return a mask of pairs that reach the query's threshold within rounding error. On smaller pages they must also
        be within rounding error of the page's top ``k``, allowing for a self-match.
        """
        approx_scores = self.products.scores(queries)
        error_bound = (
            4 * np.finfo(approx_scores.dtype).eps * (list_lengths(queries["terms"]) + 4)
        )
        if k < len(self.columns) < _LARGEST_PAGE:
            thresholds = np.maximum(
                thresholds, np.partition(approx_scores, -k - 1, axis=1)[:, -k - 1]
            )
        return (
            approx_scores
            >= (thresholds - error_bound).astype(approx_scores.dtype)[:, None]
        )


def _paginate_candidates(
    lengths: np.ndarray, tiebreakers: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield pages of candidate indices.

    The sparsest candidates come first to raise the thresholds. The rest follow in growing pages in tie-break order,
    so that queries can terminate early.
    """
    *sparse_pages, remaining = np.split(
        np.lexsort((tiebreakers, lengths)), np.cumsum(_SPARSE_PAGES)
    )
    yield from filter(len, sparse_pages)
    remaining = remaining[np.argsort(tiebreakers[remaining])]
    page_size = _FIRST_PAGE
    while len(remaining):
        yield remaining[:page_size]
        remaining = remaining[page_size:]
        page_size = min(4 * page_size, _LARGEST_PAGE)


def _compute_similarities(
    vectors: SparseRows, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's cosine similarity and co-rated movie count. Pairs must share at least one movie."""
    sums = np.zeros((4, len(left)))
    for pair, left_entry, right_entry in vectors.common(left, right):
        left_weights = vectors.weights[left_entry]
        right_weights = vectors.weights[right_entry]
        for total, values in zip(
            sums,
            (
                left_weights * right_weights,
                left_weights * left_weights,
                right_weights * right_weights,
                1.0,
            ),
        ):
            np.add.at(total, pair, values)
    return sums[0] / (np.sqrt(sums[1]) * np.sqrt(sums[2])), sums[3].astype(np.int64)


def _assign_blocks_by_ratings(
    candidates: DataFrame, block_rows: int, num_movies: int = 16
) -> DataFrame:
    """Assign blocks by sorting on the ``num_movies`` most-rated movies, so that a block shares some of its ratings."""
    rating_counts = (
        candidates.select(explode("terms").alias("movie")).groupBy("movie").count()
    )
    top_movies = [
        row.movie
        for row in rating_counts.orderBy(desc("count"), "movie").head(num_movies)
    ]
    sort_keys = [
        get("weights", array_position("terms", movie).cast("int") - 1)
        for movie in top_movies
    ]
    numbered = with_row_numbers(
        candidates, [*sort_keys, get("terms", 0), "tie"], "position", start=0
    )
    return numbered.selectExpr(*_VECTOR_COLUMNS, f"position DIV {block_rows} AS block")


def _summarize_blocks(candidates: DataFrame) -> DataFrame:
    """Return each block's minimum ``tie``, its rated movies and their rating bounds.

    The bounds are the minimum and maximum rating if every member rated the movie, and 0 and infinity otherwise.
    """
    blocks = candidates.groupBy("block").agg(
        count("*").alias("members"), F.min("tie").alias("tie")
    )
    entries = candidates.selectExpr(
        "block", "inline(arrays_zip(terms, weights)) AS (movie, rating)"
    )
    ranges = entries.groupBy("block", "movie").agg(
        count("*").alias("raters"),
        F.min("rating").alias("low"),
        F.max("rating").alias("high"),
    )
    entry = expr(
        "if(raters = members, struct(movie, low, high), struct(movie, 0D AS low, double('inf') AS high))"
    )
    summaries = (
        ranges.join(blocks, "block")
        .groupBy("block", "tie")
        .agg(collect_list(entry).alias("rated"))
    )
    return summaries.selectExpr(
        "block", "tie", "rated.movie AS terms", "rated.low AS low", "rated.high AS high"
    )
