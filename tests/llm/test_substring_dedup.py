import hashlib
import os
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foresift.llm import jobs
from foresift.llm.common.arrays import flatten_bytes
from foresift.llm.common.files import scratch_folder
from foresift.llm.common.staging import Staging
from foresift.llm.substring_dedup import remove_repeats
from foresift.llm.substring_dedup.collection_bwt import (
    BwtPart,
    build_bwt,
    first_occurrences,
)
from foresift.llm.substring_dedup.repeats import deduplicate_segments
from foresift.llm.substring_dedup.segments import split_into_segments
from foresift.sources.storage import create_small_dataframe
from tests.llm.corpora import make_documents_df, make_edge_case_rows, make_random_text
from tests.support import collect_sorted_rows, stored

STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=9).map(bytes)


def brute_force_dedup(rows, window):
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed[start : start + window] = True
            seen.add(data[start : start + window])
        n_spans = sum(is_removed for is_removed, _ in groupby(removed.tolist()))
        results.append(
            (
                doc_id,
                len(data),
                removed.sum(),
                n_spans,
                np.frombuffer(data, np.uint8)[~removed].tobytes(),
            )
        )
    return results


def collect_summary(result_df):
    return collect_sorted_rows(
        result_df.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")
    )


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(STRINGS, min_size=1), st.sampled_from([3, 16, 999]))
def test_bwt_and_lcp_match_naive_suffix_sort(tmp_path_factory, strings, buffer_rows):
    strings.sort(key=len, reverse=True)
    suffixes = sorted(
        (text[start:], n, start)
        for n, text in enumerate(strings)
        for start in range(len(text) + 1)
    )
    with scratch_folder(tmp_path_factory.getbasetemp().as_uri()) as files:
        parts = list(
            build_bwt(*flatten_bytes(pa.array(strings)), 0, files, buffer_rows)
        )
    merged = BwtPart(*map(np.concatenate, zip(*parts)))
    assert max(len(part.bwt) for part in parts) <= buffer_rows
    assert merged.bwt.tolist() == [
        strings[n][start - 1] if start else 0 for _, n, start in suffixes
    ]
    assert merged.lcp[1:].tolist() == [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert list(zip(merged.string, merged.column)) == [
        suffix[1:] for suffix in suffixes
    ]


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(STRINGS.filter(lambda text: len(text) > 1), min_size=1),
    st.sampled_from([2, 7, 999]),
)
def test_finds_first_occurrences_across_bwt_parts(
    tmp_path_factory, strings, buffer_rows
):
    bigrams = [
        text[start : start + 2] for text in strings for start in range(len(text) - 1)
    ]
    data, offsets = flatten_bytes(pa.array(strings))
    with scratch_folder(tmp_path_factory.getbasetemp().as_uri()) as files:
        is_first = first_occurrences(
            build_bwt(data, offsets, 2, files, buffer_rows),
            np.diff(offsets) - 1,
            2,
            offsets,
        )
    assert is_first.tolist() == [
        bigram not in bigrams[:n] for n, bigram in enumerate(bigrams)
    ]


@pytest.mark.parametrize(("window", "anchor_bytes"), [(100, 40), (100, 100), (6, 3)])
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    window, anchor_bytes
):
    texts = [
        text.encode()
        for text in (
            make_random_text(1, 9000),
            "",
            "short",
            "ab" * 200,
            "z" + make_random_text(1, 9000),
        )
    ]
    anchors, covered = {}, []
    for text_idx, start, n_windows, anchor in zip(
        *split_into_segments(*flatten_bytes(pa.array(texts)), window, anchor_bytes)
    ):
        for position in range(start, start + n_windows):
            covered.append((text_idx, position))
            assert (
                anchors.setdefault(
                    texts[text_idx][position : position + window], anchor
                )
                == anchor
            )
    assert covered == [
        (n, start)
        for n, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]


@pytest.mark.parametrize(
    ("window", "anchor_segments"), [(100, 4096), (100, 3), (7, 4096), (300, 4096)]
)
def test_remove_repeats_matches_brute_force(spark, window, anchor_segments):
    passage = make_random_text("passage", 70) + " ñ€"
    repeated = make_random_text("twice", 60)
    rows = [
        *make_edge_case_rows(),
        *(
            (n, f"{make_random_text(n, 25)} {passage[n:]} {make_random_text(-n, 8)}")
            for n in range(40)
        ),
    ]
    rows += [
        (50, repeated + repeated),
        (51, repeated[:100]),
        (52, repeated[100:199]),
        (53, repeated[199:]),
        (54, "ab" * 400),
    ]
    result_df = remove_repeats(
        make_documents_df(spark, rows),
        min_bytes=window,
        anchor_segments=anchor_segments,
    )
    assert collect_summary(result_df) == brute_force_dedup(rows, window)


def test_task_can_build_multiple_indexes(spark):
    rows = [
        (
            n,
            f"{make_random_text(n, 9)} {make_random_text(n % 5, 40)[n:]} {make_random_text(-n, 9)}",
        )
        for n in range(20)
    ]
    result_df = remove_repeats(
        make_documents_df(spark, rows), min_bytes=30, collection_bytes=900
    )
    assert collect_summary(result_df) == brute_force_dedup(rows, 30)


def test_frequent_passage_does_not_cause_anchor_skew(spark):
    rows = [
        (
            n,
            0,
            0,
            f"{make_random_text(n, 20)} {make_random_text('common', 14)} {make_random_text(-n, 20)}".encode(),
        )
        for n in range(200)
    ]
    regions_df = create_small_dataframe(
        spark, rows, "doc_id bigint, text_hash bigint, start bigint, bytes binary"
    )
    with Staging(spark) as staging:
        segments_df = deduplicate_segments(
            regions_df, 100, [40, 75, 94, 100], 20, staging
        )
        assert (
            segments_df.groupBy("anchor").count().agg({"count": "max"}).first()[0] <= 20
        )


def test_handles_duplicate_doc_ids(spark):
    text = make_random_text(1, 40)
    other_text = make_random_text(2, 30)
    result = collect_summary(
        remove_repeats(
            make_documents_df(
                spark, [(1, text), (1, text), (2, text), (2, other_text), (2, "tiny")]
            )
        )
    )
    expected = [
        (1, text.encode()),
        (1, text.encode()),
        (2, b""),
        (2, b"tiny"),
        (2, other_text.encode()),
    ]
    assert sorted((row[0], row[4]) for row in result) == expected


def test_empty_table(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, tiny):
    rows = [
        (row["doc_id"], row["text"]) for row in stored(tiny, "documents").to_pylist()
    ]
    expected = [
        (*row[:4], hashlib.sha256(row[4]).hexdigest())
        for row in brute_force_dedup(rows, 100)
    ]
    assert collect_sorted_rows(jobs.substring_dedup(spark, tiny)) == expected
