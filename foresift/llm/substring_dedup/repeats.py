"""Find every duplicate byte window in a corpus using many independent suffix indexes.

Texts are split into segments by anchor (``segments``). A segment whose anchor is unique cannot contain a duplicate.
The rest are partitioned by anchor, and each task builds the Burrows-Wheeler transform of its segments
(``collection_bwt``) to find the first occurrence of each window; all other windows in those segments are duplicates.
Hashes only determine where bytes are compared, so a collision costs time but never changes the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, length, sort_array, struct

from foresift.llm.common.arrays import (
    binary_column,
    rebatch_by_bytes,
    flatten_bytes,
    lengths_to_offsets,
    owners,
    concat_ranges,
    argsort_rows,
    run_start_mask,
    mix64,
    rebatch_by_key,
)
from foresift.llm.common.documents import DOCUMENT_KEY, text_hash, select_texts
from foresift.llm.common.files import scratch_folder
from foresift.llm.common.staging import Staging
from foresift.llm.common.words import marked_spans
from foresift.llm.substring_dedup.collection_bwt import build_bwt, first_occurrences
from foresift.llm.substring_dedup.segments import MAX_WINDOW_BYTES, split_into_segments
from foresift.sources.storage import materialize, get_shuffle_partitions

_OCCURRENCE_DTYPE = np.dtype(
    [
        ("anchor", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<u4"),
        ("windows", "<u2"),
        ("again", "?"),
    ]
)
_TEXT_BYTES_PER_BUCKET = 2**24
_SLICES_PER_MESSAGE = 8
_BATCH_BYTES = 2**21
# Size tasks slightly below the capacity of one index, so few need a second index for a small remainder.
_FILL_FACTOR = 0.9
_LOCATION_SCHEMA = "doc_id bigint, text_hash bigint, start bigint"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"

Batches = Iterator[pa.RecordBatch]


def remove_repeats(
    documents: DataFrame,
    *,
    min_bytes: int = 100,
    anchor_segments: int = 1024,
    collection_bytes: int = 2**24,
) -> DataFrame:
    """Remove every byte of a UTF-8 text covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Earlier means in a smaller ``doc_id``, or at a smaller offset in the same text, including overlaps. Substrings
    never span documents and are matched against the original input. If more than ``anchor_segments`` distinct segments
    share an anchor, they are split again with longer anchors, which spreads a common passage over many tasks. Each
    index holds ``collection_bytes / min_bytes`` segments and writes one file per column regardless of its size, so
    larger indexes mean fewer files and more memory.

    Returns, for each row, ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed ranges, as byte
    offsets ``start`` and ``end``) and ``kept`` (the remaining bytes, which may split a multi-byte character).

    A null text is treated as empty, and a text shorter than ``min_bytes`` is unchanged. Duplicate rows count as one
    document and get the same result; different texts with the same id are ordered by hash. Rows without an id and
    extra columns are ignored, and an empty input produces an empty result. Long texts are never truncated.
    """
    if not 1 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_WINDOW_BYTES}")
    spark = documents.sparkSession
    texts = select_texts(documents, text_hash())
    anchor_lengths = sorted(
        {math.ceil(fraction * min_bytes) for fraction in (0.4, 0.75, 0.94, 1)}
    )
    with Staging(spark) as staging:
        candidates = _collect_runs_per_text(
            _find_candidate_windows(texts, min_bytes, anchor_lengths[0]), ["doc_id"]
        )
        with_candidates = texts.join(
            staging.store(candidates).hint("shuffle_hash"), "doc_id"
        )
        regions = staging.store(
            with_candidates.mapInArrow(
                partial(_extract_candidate_regions, min_bytes),
                f"{_LOCATION_SCHEMA}, bytes binary",
            )
        )

        segments = deduplicate_segments(
            regions, min_bytes, anchor_lengths, anchor_segments, staging
        )
        n_partitions = max(
            get_shuffle_partitions(spark),
            math.ceil(segments.count() * min_bytes / (_FILL_FACTOR * collection_bytes)),
        )
        partitioned = segments.repartition(n_partitions, "anchor").sortWithinPartitions(
            "anchor"
        )
        find_first_runs = partial(
            _find_first_windows, min_bytes, collection_bytes, staging.uri
        )
        first_runs = staging.store(
            partitioned.mapInArrow(find_first_runs, f"{_LOCATION_SCHEMA}, end bigint")
        )

        candidate_runs = regions.select(
            *DOCUMENT_KEY, "start", col("start") + length("bytes") - min_bytes + 1
        )
        runs = materialize(
            _collect_runs_per_text(
                first_runs.union(candidate_runs.distinct()), DOCUMENT_KEY
            )
        )
    return texts.join(runs.hint("shuffle_hash"), DOCUMENT_KEY, "left").mapInArrow(
        partial(_remove_duplicate_spans, min_bytes), _RESULT_SCHEMA
    )


def _collect_runs_per_text(runs: DataFrame, key_cols: list[str]) -> DataFrame:
    """Collect each text's runs ``[start, end)`` of window positions. Their number is bounded by its size in bytes."""
    return runs.groupBy(*key_cols).agg(
        *(sort_array(collect_list(name)).alias(f"{name}s") for name in ("start", "end"))
    )


def _find_candidate_windows(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once.

    Occurrences are packed for the shuffle, with one binary row per bucket for each chunk of a task's input.
    """
    total_length = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_buckets = max(
        math.ceil(total_length / _TEXT_BYTES_PER_BUCKET),
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def extract_occurrences(batch: pa.RecordBatch) -> np.ndarray:
        segments = split_into_segments(
            *flatten_bytes(batch["text"]), window, anchor_bytes
        )
        doc_ids = batch["doc_id"].to_numpy()[segments.text]
        is_duplicate = np.zeros(len(segments.text), bool)
        fields = [
            segments.anchor,
            doc_ids,
            segments.start,
            segments.windows,
            is_duplicate,
        ]
        return np.rec.fromarrays(fields, dtype=_OCCURRENCE_DTYPE)

    def pack_by_bucket(batches: Batches) -> Batches:
        slices = map(extract_occurrences, rebatch_by_bytes(batches, "text"))
        while parts := list(islice(slices, _SLICES_PER_MESSAGE)):
            records = np.concatenate(parts)
            records["again"], is_representative = _mark_duplicates(records["anchor"])
            # One occurrence per anchor is enough to detect duplicates across tasks. Spread the rest to avoid skew.
            bucket_ids = (
                np.where(
                    is_representative,
                    records["anchor"],
                    mix64(records["doc_id"] + records["start"]).view(np.int64),
                )
                % n_buckets
            )
            buckets, sizes = np.unique(bucket_ids, return_counts=True)
            yield pa.record_batch(
                {
                    "bucket": buckets,
                    "seen": binary_column(
                        records[argsort_rows(bucket_ids)], lengths_to_offsets(sizes)
                    ),
                }
            )

    def select_candidates(packed: pa.Table) -> pa.Table:
        records = flatten_bytes(packed["seen"])[0].view(_OCCURRENCE_DTYPE)
        records = records[records["again"] | _mark_duplicates(records["anchor"])[0]]
        starts = records["start"].astype(np.int64)
        return pa.table(
            {
                "doc_id": records["doc_id"].copy(),
                "start": starts,
                "end": starts + records["windows"],
            }
        )

    packed = texts.drop("text_hash").mapInArrow(
        pack_by_bucket, "bucket bigint, seen binary"
    )
    return packed.groupBy("bucket").applyInArrow(
        select_candidates, "doc_id bigint, start bigint, end bigint"
    )


def _mark_duplicates(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all values that occur more than once, and one representative of each distinct value."""
    order = np.argsort(anchors)
    is_run_start = run_start_mask(anchors[order])
    is_duplicate, is_representative = np.empty((2, len(anchors)), bool)
    is_duplicate[order], is_representative[order] = (
        ~(is_run_start & np.roll(is_run_start, -1)),
        is_run_start,
    )
    return is_duplicate, is_representative


def _merge_runs(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent runs, given their sorted starts and sorted ends."""
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return list(
        zip(starts[is_gap[:-1]].tolist(), ends[is_gap[1:]].tolist(), strict=True)
    )


def _rows_with_runs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, int, bytes, np.ndarray | None, np.ndarray | None]]:
    runs = (batch[name].to_numpy(zero_copy_only=False) for name in ("starts", "ends"))
    return zip(
        *(batch[name].to_pylist() for name in (*DOCUMENT_KEY, "text")),
        *runs,
        strict=True,
    )


def _extract_candidate_regions(window: int, batches: Batches) -> Batches:
    """Yield the bytes covered by each maximal run of candidate windows."""
    for batch in rebatch_by_bytes(batches, "text"):
        regions = [
            {
                "doc_id": doc_id,
                "text_hash": content_hash,
                "start": start,
                "bytes": text[start : end + window - 1],
            }
            for doc_id, content_hash, text, starts, ends in _rows_with_runs(batch)
            for start, end in _merge_runs(starts, ends)
            if start + window <= len(text)
        ]
        if regions:
            yield pa.RecordBatch.from_pylist(regions)


def deduplicate_segments(
    regions: DataFrame,
    window: int,
    anchor_lengths: list[int],
    anchor_segments: int,
    staging: Staging,
) -> DataFrame:
    """Return each distinct segment at its earliest location, with at most ``anchor_segments`` segments per anchor.

    Segments of skewed anchors are split again with longer anchors. Equal windows have equal anchors at every length,
    so they stay together. The longest anchor is the window itself, which leaves a single segment per anchor.
    """
    completed = []
    for anchor_bytes in anchor_lengths:
        raw_segments = regions.mapInArrow(
            partial(_segment_regions, window, anchor_bytes),
            f"anchor bigint, bytes binary, {_LOCATION_SCHEMA}",
        )
        earliest = raw_segments.groupBy("anchor", "bytes").agg(
            F.min(struct(*DOCUMENT_KEY, "start")).alias("location")
        )
        segments = staging.store(earliest.select("anchor", "bytes", "location.*"))
        skewed_anchors = staging.store(
            segments.groupBy("anchor").count().filter(col("count") > anchor_segments)
        )
        if anchor_bytes == window or skewed_anchors.isEmpty():
            break
        completed.append(segments.join(skewed_anchors, "anchor", "left_anti"))
        regions = segments.join(skewed_anchors, "anchor", "left_semi").repartition(
            get_shuffle_partitions(staging.spark)
        )
    return reduce(DataFrame.union, completed, segments)


def _segment_regions(window: int, anchor_bytes: int, batches: Batches) -> Batches:
    # Segments with fewer windows overlap more, so shrink the input batches as the anchor gets longer.
    for batch in rebatch_by_bytes(
        batches, "bytes", 2**20 * (window - anchor_bytes + 1) // window
    ):
        data, offsets = flatten_bytes(batch["bytes"])
        segments = split_into_segments(data, offsets, window, anchor_bytes)
        batch_size = max(_BATCH_BYTES // window, 1)
        for batch_start in range(0, len(segments.text), batch_size):
            text_idx, start, n_windows, anchor = (
                column[batch_start : batch_start + batch_size] for column in segments
            )
            lengths = n_windows + window - 1
            yield pa.record_batch(
                {
                    "anchor": anchor,
                    "bytes": binary_column(
                        data[concat_ranges(offsets[text_idx] + start, lengths)],
                        lengths_to_offsets(lengths),
                    ),
                    "doc_id": batch["doc_id"].take(text_idx),
                    "text_hash": batch["text_hash"].take(text_idx),
                    "start": batch["start"].to_numpy()[text_idx] + start,
                }
            )


def _find_first_windows(
    window: int, collection_bytes: int, shared_folder: str, batches: Batches
) -> Batches:
    """Yield the runs of windows that are first occurrences. Input segments must be sorted by anchor."""

    def build_runs(
        segments: pa.RecordBatch, start_offset: np.ndarray | int, end_offset: np.ndarray
    ) -> pa.RecordBatch:
        starts = segments["start"].to_numpy()
        doc_keys = {name: segments[name] for name in DOCUMENT_KEY}
        return pa.record_batch(
            {**doc_keys, "start": starts + start_offset, "end": starts + end_offset}
        )

    with scratch_folder(shared_folder) as fs:
        for batch in rebatch_by_key(
            batches, "anchor", max(collection_bytes // window, 1)
        ):
            shares_anchor = _mark_duplicates(batch["anchor"].to_numpy())[0]
            singletons, collection = batch.filter(~shares_anchor), batch.filter(
                shares_anchor
            )
            yield build_runs(
                singletons,
                0,
                np.diff(flatten_bytes(singletons["bytes"])[1]) - window + 1,
            )
            if len(collection):
                collection = collection.sort_by(
                    [(name, "ascending") for name in DOCUMENT_KEY]
                )
                text_rank = np.cumsum(
                    run_start_mask(
                        *(collection[name].to_numpy() for name in DOCUMENT_KEY)
                    )
                )
                data, offsets = flatten_bytes(collection["bytes"])
                n_windows, positions = (
                    np.diff(offsets) - window + 1,
                    text_rank << 31 | collection["start"].to_numpy(),
                )
                is_first = first_occurrences(
                    build_bwt(data, offsets, window, fs), n_windows, window, positions
                )
                starts, ends, span_offsets = marked_spans(
                    is_first, lengths_to_offsets(n_windows)
                )
                segment_idx = owners(np.diff(span_offsets))
                base_offsets = lengths_to_offsets(n_windows)[segment_idx]
                yield build_runs(
                    collection.take(segment_idx),
                    starts - base_offsets,
                    ends - base_offsets,
                )


def _remove_duplicate_spans(window: int, batches: Batches) -> Batches:
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in rebatch_by_bytes(batches, "text"):
        removed_spans, deduplicated = [], []
        for _, _, text, starts, ends in _rows_with_runs(batch):
            spans = [] if starts is None else _removed_spans(starts, ends, window)
            bounds = [0, *(bound for span in spans for bound in span), len(text)]
            removed_spans.append(spans)
            deduplicated.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(bounds[::2], bounds[1::2], strict=True)
                )
            )
        sizes = np.diff(flatten_bytes(batch["text"])[1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "n_removed": sizes - list(map(len, deduplicated)),
                "spans": pa.array(removed_spans, span_type),
                "kept": pa.array(deduplicated, pa.binary()),
            }
        )


def _removed_spans(
    starts: np.ndarray, ends: np.ndarray, window: int
) -> list[tuple[int, int]]:
    """Return the byte spans covered by duplicate windows.

    First-occurrence runs are nested in candidate runs, so each boundary toggles between duplicate and non-duplicate.
    """
    dup_starts, dup_ends = np.sort(np.concatenate([starts, ends])).reshape(-1, 2).T
    return _merge_runs(
        dup_starts[dup_starts < dup_ends], dup_ends[dup_starts < dup_ends] + window - 1
    )
