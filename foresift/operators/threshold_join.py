"""All-pairs similarity join that counts the pairs of sparse unit vectors meeting a cosine threshold.

Terms are sorted by ascending document frequency. A term's suffix norm (the ``rest`` column) is the L2 norm of the
vector from that term onward. The cosine of two vectors is bounded by the product of their suffix norms at their first
shared term (Anastasiu and Karypis, 2014), so two filters can prune most pairs:

* Prefix filter: a vector is indexed only by terms whose suffix norm meets the threshold. A very frequent term, such as
  a genre, sorts last and has a low weight, so few vectors are indexed by it.
* Norm filter: for each term, two vectors are compared only if the product of their suffix norms meets the threshold.

Terms are partitioned into bands, and a vector is shuffled once to each band that indexes it. A band too large for one
task is split into blocks by descending suffix norm, and the norm filter prunes the block pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    shiftleft,
    sort_array,
    sqrt,
    struct,
)

from foresift.functions.numeric import COMPARISON_PLACES
from foresift.operators.arrays import SparseRows, expand_ranges, flat_values
from foresift.operators.joins import join_lookup
from foresift.operators.ordering import with_row_numbers, with_running_totals
from foresift.operators.tiles import TILE_COLUMN, SearchCost, Tiling, iter_strips
from foresift.sources.storage import materialize, get_shuffle_partitions

# Per-vector overhead, in terms, so that the block size limits the number of vectors as well as the number of terms.
_ROW_OVERHEAD = 32
_ROUNDING_MARGIN = 1e-7


def count_cosine_links(
    vectors: DataFrame,
    threshold: float,
    block_terms: int = 2**17,
    cost: SearchCost | None = None,
) -> DataFrame:
    """Count each vector's links: other rows whose cosine, rounded to 9 decimal places, is at least ``threshold``.

    ``vectors`` must be materialized, with ``id``, ``copies``, non-negative int ``terms`` and positive, L2-normalized
    ``weights``. For each ``id`` with a link, returns the link count ``linked_rows`` and the sum of those rows' copies,
    ``linked_copies``. Counts are exact. Pairs are aggregated without being shuffled, in tasks that each hold two blocks
    of about ``block_terms`` terms.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    floor = max(threshold - _ROUNDING_MARGIN, 0)
    sorted_vectors = materialize(_order_terms_by_rarity(vectors, floor))
    bands = _choose_band_count(sorted_vectors, block_terms)
    prefix_index = sorted_vectors.selectExpr(
        "id",
        "load",
        "inline(slice(arrays_zip(terms, rests), 1, prefix)) AS (term, rest)",
    )
    prefix_index = prefix_index.groupBy(
        "id", "load", (col("term") % bands).alias("band")
    ).agg(F.max("rest").alias("rest"))
    assignments = with_running_totals(
        prefix_index, ["band"], [desc("rest"), "id"], ["load"]
    )
    assignments = materialize(
        assignments.selectExpr(
            "id", "band", "rest", f"(running_load - load) DIV {block_terms} AS block"
        )
    )

    blocks = assignments.groupBy("band", "block").agg(F.max("rest"))
    tiles = blocks.toDF("band", "left", "left_rest").join(
        blocks.toDF("band", "right", "right_rest"), "band"
    )
    tiles = tiles.filter(
        (col("left") <= col("right")) & (col("left_rest") * col("right_rest") >= floor)
    )
    tiles = with_row_numbers(tiles, ["band", "left", "right"], TILE_COLUMN, start=0)

    def build_side(side: str, other_side: str) -> DataFrame:
        replicated = join_lookup(
            assignments, tiles.withColumnRenamed(side, "block"), ["band", "block"]
        )
        candidates = replicated.filter(col("rest") * col(f"{other_side}_rest") >= floor)
        return candidates.selectExpr(
            "id", "band", "block", f"int({TILE_COLUMN}) AS {TILE_COLUMN}"
        ).join(sorted_vectors.hint("merge"), "id")

    kernel = partial(_count_links_in_tile, threshold, floor, bands, cost)
    count_columns = ("linked_rows", "linked_copies")
    schema = "id bigint, linked_rows bigint, linked_copies bigint"
    tiling = Tiling(get_shuffle_partitions(vectors.sparkSession), 1)
    partial_counts = tiling.apply(
        build_side("left", "right"), build_side("right", "left"), kernel, schema
    )
    return partial_counts.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def _order_terms_by_rarity(vectors: DataFrame, floor: float) -> DataFrame:
    """Renumber terms by document frequency, and add suffix norms (``rests``) and the indexed ``prefix`` length."""
    entries = vectors.selectExpr(
        "id", "copies", "inline(arrays_zip(terms, weights)) AS (term, weight)"
    )
    term_order = materialize(
        entries.groupBy("term").agg(
            (shiftleft(count("*"), 31) + col("term")).alias("rarity")
        )
    )
    suffix_window = (
        Window.partitionBy("id")
        .orderBy(desc("rarity"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    suffix_norm = sqrt(F.sum(col("weight") ** 2).over(suffix_window))
    packed = (
        join_lookup(entries, term_order, "term")
        .withColumn("rest", suffix_norm)
        .groupBy("id", "copies")
        .agg(
            sort_array(collect_list(struct("rarity", "weight", "rest"))).alias(
                "entries"
            ),
            count_if(col("rest") >= floor).cast("int").alias("prefix"),
            (count("*") + _ROW_OVERHEAD).alias("load"),
        )
    )
    array_exprs = (
        "entries.rarity AS terms",
        "entries.weight AS weights",
        "entries.rest AS rests",
    )
    return packed.selectExpr("id", "copies", "prefix", "load", *array_exprs)


def _choose_band_count(sorted_vectors: DataFrame, block_terms: int) -> int:
    """Return the power-of-two band count that minimizes the estimated shuffle size.

    More bands mean fewer blocks per band, but more replication of vectors with long prefixes.
    """
    prefix_lengths, loads = (
        np.array(sorted_vectors.groupBy("prefix").sum("load").collect(), float)
        .reshape(-1, 2)
        .T
    )

    def estimate_shuffled_terms(bands: int) -> float:
        band_load = loads @ (1 - (1 - 1 / bands) ** prefix_lengths)
        return bands * band_load * (math.ceil(band_load / block_terms) + 1)

    return min((2**power for power in range(25)), key=estimate_shuffled_terms)


def _count_links_in_tile(
    threshold: float,
    floor: float,
    bands: int,
    cost: SearchCost | None,
    left: pa.Table,
    right: pa.Table,
) -> Iterator[dict]:
    """Count the links in a tile. To deduplicate across bands, a pair counts only in its first shared term's band."""
    rows = SparseRows(left, right)
    band = left["band"][0].as_py()
    combined = pa.concat_tables([left, right])
    ids = combined["id"].to_numpy()
    copies = combined["copies"].to_numpy()
    compared = 0
    linked_rows, linked_copies = np.zeros((2, len(combined)), np.int64)
    for left_idx, right_idx in _generate_candidate_pairs(
        rows,
        flat_values(combined["rests"]),
        rows.terms % bands == band,
        len(left),
        floor,
    ):
        if left["block"][0] == right["block"][0]:
            left_idx, right_idx = np.compress(
                ids[left_idx] < ids[right_idx], [left_idx, right_idx], axis=1
            )
        cosines = np.zeros(len(left_idx))
        first_shared_term = np.full(len(left_idx), np.iinfo(np.int64).max)
        for pair, left_entry, right_entry in rows.common(left_idx, right_idx):
            np.add.at(
                cosines, pair, rows.weights[left_entry] * rows.weights[right_entry]
            )
            np.minimum.at(first_shared_term, pair, rows.terms[left_entry])
        is_match = (cosines.round(COMPARISON_PLACES) >= threshold) & (
            first_shared_term % bands == band
        )
        endpoints = np.compress(is_match, [left_idx, right_idx], axis=1)
        compared = compared + len(left_idx)
        np.add.at(linked_rows, endpoints.ravel(), 1)
        np.add.at(linked_copies, endpoints.ravel(), copies[endpoints[::-1].ravel()])
    if cost:
        cost.add(len(left) * len(right), compared)
    has_links = linked_rows > 0
    yield {
        "id": ids[has_links],
        "linked_rows": linked_rows[has_links],
        "linked_copies": linked_copies[has_links],
    }


def _generate_candidate_pairs(
    rows: SparseRows,
    suffix_norms: np.ndarray,
    in_band: np.ndarray,
    left_count: int,
    floor: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of distinct (left, right) row index pairs that pass both filters for a term in the band."""
    indexed_entries = np.flatnonzero(in_band & (suffix_norms >= floor))
    right_count = len(rows.lengths) - left_count
    probes, postings = np.split(
        indexed_entries, [np.searchsorted(rows.owners[indexed_entries], left_count)]
    )
    # Sort by term, then by descending suffix norm, so the postings that pass the norm filter are contiguous.
    sort_keys = 2.0 * rows.columns - suffix_norms
    residual_norms = np.sqrt(np.maximum(suffix_norms**2 - rows.weights**2, 0))
    postings = postings[np.argsort(sort_keys[postings])]
    starts = np.searchsorted(sort_keys[postings], 2.0 * rows.columns[probes] - 1.5)
    ends = np.searchsorted(
        sort_keys[postings],
        2.0 * rows.columns[probes] - floor / suffix_norms[probes],
        "right",
    )
    for strip in iter_strips(left_count, right_count):
        is_candidate = np.zeros((strip.stop - strip.start, right_count), bool)
        probe_slice = slice(
            *np.searchsorted(rows.owners[probes], [strip.start, strip.stop])
        )
        for probe, posting in expand_ranges(
            starts[probe_slice], ends[probe_slice] - starts[probe_slice]
        ):
            left_entry = probes[probe_slice][probe]
            right_entry = postings[posting]
            passes_bound = (
                rows.weights[left_entry] * rows.weights[right_entry]
                + residual_norms[left_entry] * residual_norms[right_entry]
                >= floor
            )
            is_candidate[
                rows.owners[left_entry[passes_bound]] - strip.start,
                rows.owners[right_entry[passes_bound]] - left_count,
            ] = True
        row, column = np.divmod(np.flatnonzero(is_candidate), right_count)
        yield row + strip.start, column + left_count
