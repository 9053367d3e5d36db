"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

The column-by-column construction follows Bauer, Cox and Rosone (2013), with the LCP computation of Cox, Garofalo,
Rosone and Sciortino (2016). Each row represents one suffix, in sorted order. Its low byte holds the symbol before that
suffix and its remaining bits hold the LCP with the previous row. Each pass reads the previous pass's file sequentially
and writes a new one, inserting one more suffix of every string.

A string is added in the pass for its last column, so all strings finish in the same pass and no byte value has to be
reserved as an end marker. Every file is streamed rather than loaded in full, including the final one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from foresift.llm.common.arrays import lengths_to_offsets

_ALPHABET = np.arange(256, dtype=np.uint8)


class BwtPart(NamedTuple):
    """A chunk of consecutive rows of the final BWT. For a full-string suffix, ``bwt`` holds 0 instead of an end marker.

    ``places`` holds the row offsets of the long suffixes, and ``string`` and ``column`` give where each one starts.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    places: np.ndarray
    string: np.ndarray
    column: np.ndarray


class _Insertions(NamedTuple):
    """Suffixes to insert, sorted by row, with their string ids and their LCP with the rows above and below."""

    row: np.ndarray
    string: np.ndarray
    above: np.ndarray
    below: np.ndarray


def build_bwt(
    data: np.ndarray,
    offsets: np.ndarray,
    width: int,
    fs: FileSystem,
    buffer_rows: int = 2**18,
) -> Iterator[BwtPart]:
    """Build the BWT of a non-empty collection and locate its long suffixes (those of at least ``width`` bytes).

    Each pass buffers ``buffer_rows`` rows of its two files on ``fs``, and the result is yielded in parts of that size.
    """
    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[longest_first]
    lengths = np.diff(offsets)[longest_first]
    dtype = np.dtype("<u2" if lengths[0] < 256 else "<u4")
    pending = _Insertions(*np.zeros((4, 0), np.int64))
    n_rows = 0
    long_suffixes = _LongSuffixes(len(lengths), int(lengths[0]) + 1)
    fs.open_output_stream(f"column-{lengths[0] + 1}").close()
    for column in range(lengths[0], -1, -1):
        # The empty suffixes of newly added strings sort after existing empty suffixes and before all non-empty ones.
        n_strings = np.count_nonzero(lengths >= column)
        new_ids = np.arange(len(pending.row), n_strings)
        empty_suffixes = _Insertions(
            new_ids, new_ids, np.zeros_like(new_ids), np.zeros_like(new_ids)
        )
        pending = _Insertions(
            *np.concatenate(
                [empty_suffixes, pending._replace(row=pending.row + n_strings)], axis=1
            )
        )
        symbols = (
            data[starts[pending.string] + column - 1]
            if column
            else np.zeros(n_strings, np.uint8)
        )
        n_rows += n_strings
        extension = _Extension(pending.string, symbols, dtype)
        previous_path = f"column-{column + 1}"
        with fs.open_input_stream(previous_path) as source, fs.open_output_stream(
            f"column-{column}"
        ) as sink:
            for start in range(0, n_rows, buffer_rows):
                rows, inserted = _merge_insertions(
                    source,
                    pending,
                    symbols,
                    start,
                    min(start + buffer_rows, n_rows),
                    dtype,
                )
                sink.write(rows)
                extension.scan(rows, pending.row[inserted] - start, inserted)
        fs.delete_file(previous_path)
        long_suffixes.insert(
            pending.row,
            longest_first[pending.string],
            column,
            lengths[pending.string] >= column + width,
        )
        pending = extension.insertions() if column else pending
    with fs.open_input_stream("column-0") as bwt_file:
        for start in range(0, n_rows, buffer_rows):
            rows = np.frombuffer(
                bwt_file.read(min(buffer_rows, n_rows - start) * dtype.itemsize), dtype
            )
            yield BwtPart(
                rows.astype(np.uint8),
                rows >> 8,
                *long_suffixes.among(start, start + len(rows)),
            )
    fs.delete_file("column-0")


class _LongSuffixes:
    """A sparse suffix array: the sorted rows of the long suffixes, each with its string and column packed together."""

    def __init__(self, n_strings: int, columns: int):
        self.columns = columns
        self.dtype = np.min_scalar_type(n_strings * columns)
        self.rows, self.origins = np.zeros((2, 0), self.dtype)

    def insert(
        self, rows: np.ndarray, string_ids: np.ndarray, column: int, is_long: np.ndarray
    ) -> None:
        """Shift the stored rows to account for one pass's insertions, then add the long suffixes among them."""
        if not len(self.rows) and not is_long.any():
            return
        insert_at = np.searchsorted(
            self.rows, (rows - np.arange(len(rows))).astype(self.dtype)
        )
        gap_sizes = np.diff(insert_at, prepend=0, append=len(self.rows))
        self.rows += np.repeat(np.arange(len(gap_sizes), dtype=self.dtype), gap_sizes)
        self.rows = np.insert(self.rows, insert_at[is_long], rows[is_long])
        self.origins = np.insert(
            self.origins,
            insert_at[is_long],
            string_ids[is_long] * self.columns + column,
        )

    def among(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the relative row offsets, string ids and columns of the long suffixes in rows ``[start, end)``."""
        in_range = slice(
            *np.searchsorted(self.rows, np.array([start, end], self.dtype))
        )
        return self.rows[in_range].astype(np.intp) - start, *np.divmod(
            self.origins[in_range].astype(np.intp), self.columns
        )


def _merge_insertions(
    source: pa.NativeFile,
    pending: _Insertions,
    symbols: np.ndarray,
    start: int,
    end: int,
    dtype: np.dtype,
) -> tuple[np.ndarray, np.ndarray]:
    """Return rows ``[start, end)`` of the next file and the indices of the insertions merged into them."""
    inserted = np.arange(*np.searchsorted(pending.row, [start, end]))
    rows = np.zeros(end - start, dtype)
    is_existing = np.ones(end - start, bool)
    is_existing[pending.row[inserted] - start] = False
    rows[is_existing] = np.frombuffer(
        source.read((len(rows) - len(inserted)) * dtype.itemsize), dtype
    )
    preceding = slice(*np.searchsorted(pending.row, [start - 1, end - 1]))
    successors = pending.row[preceding] + 1 - start
    rows[successors] = pending.below[preceding] << 8 | rows[successors] & 255
    rows[pending.row[inserted] - start] = (
        pending.above[inserted] << 8 | symbols[inserted]
    )
    return rows, inserted


class _Extension:
    """Computes, in one streaming pass, the row of each new suffix once its preceding symbol is prepended.

    Its rank among the suffixes starting with that symbol is the number of equal symbols in earlier rows. Its LCP with
    either neighbour is one plus the minimum LCP up to the nearest row with an equal symbol, or 0 if there is none.
    Only the last row for each symbol is needed from earlier buffers, so only those rows are carried over.
    """

    def __init__(self, string_ids: np.ndarray, symbols: np.ndarray, dtype: np.dtype):
        self.strings, self.symbols = string_ids, symbols
        self.rank, self.above, self.below = np.zeros((3, len(string_ids)), np.int64)
        self.seen = np.zeros(256, np.int64)
        self.carried = np.zeros(0, dtype), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def scan(self, rows: np.ndarray, offsets: np.ndarray, inserted: np.ndarray) -> None:
        """Process the next buffer. ``inserted`` holds the indices of its insertions, and ``offsets`` their rows."""
        carried_rows, carried_offsets, carried_inserted = self.carried
        current = slice(len(carried_offsets), None)
        offsets = np.append(carried_offsets, offsets + len(carried_rows))
        inserted = np.append(carried_inserted, inserted)
        rows = np.append(carried_rows, rows)
        symbols = rows.astype(np.uint8)
        is_new = np.zeros(len(rows), bool)
        is_new[offsets] = True
        by_symbol = np.argsort(symbols, kind="stable")
        bounds = np.append(
            np.searchsorted(symbols, _ALPHABET, sorter=by_symbol), len(rows)
        )
        new_symbols = symbols[offsets]
        sorted_idx = np.empty(len(offsets), np.int64)
        sorted_idx[np.argsort(new_symbols, kind="stable")] = np.flatnonzero(
            is_new.take(by_symbol, mode="clip")
        )

        has_match = sorted_idx > bounds[new_symbols]
        self.above[inserted[has_match]] = 1 + _range_min_lcp(
            rows, by_symbol[sorted_idx[has_match] - 1], offsets[has_match]
        )
        has_match = sorted_idx + 1 < bounds[1:][new_symbols]
        self.below[inserted[has_match]] = 1 + _range_min_lcp(
            rows, offsets[has_match], by_symbol[sorted_idx[has_match] + 1]
        )
        base_counts = np.maximum(self.seen - 1, 0)
        self.rank[inserted[current]] = (
            (base_counts - bounds[:-1])[new_symbols] + sorted_idx
        )[current]
        self.seen = base_counts + np.diff(bounds)

        last_offsets = np.sort(by_symbol[bounds[1:][self.seen > 0] - 1])
        summary_rows = (
            np.minimum.reduceat(rows, np.append(0, last_offsets[:-1] + 1)) >> 8 << 8
            | symbols[last_offsets]
        )
        self.carried = (
            summary_rows,
            np.searchsorted(last_offsets, offsets[~has_match]),
            inserted[~has_match],
        )

    def insertions(self) -> _Insertions:
        """Return the insertions for the next pass, with rows relative to the first non-empty suffix."""
        rows = lengths_to_offsets(self.seen)[self.symbols] + self.rank
        order = np.argsort(self.symbols, kind="stable")
        return _Insertions(
            rows[order], self.strings[order], self.above[order], self.below[order]
        )


def _range_min_lcp(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the LCP of each pair of rows. Pairs are visited in reverse so ``reduceat`` skips the gaps between them."""
    bounds = np.column_stack([ends, starts]).ravel()[::-1] + 1
    return np.minimum.reduceat(np.append(rows, rows[:1]), bounds)[-2::-2] >> 8


def first_occurrences(
    parts: Iterator[BwtPart], n_windows: np.ndarray, width: int, positions: np.ndarray
) -> np.ndarray:
    """Return a first-occurrence mask over the ``n_windows[i]`` substrings of ``width`` bytes in each string i.

    ``positions`` gives the start of each string in the corpus. Equal substrings are prefixes of suffixes in adjacent
    rows with an LCP of at least ``width``. If such a run continues into the next part, its earliest occurrence so far
    is carried over.
    """
    offsets = lengths_to_offsets(n_windows)
    is_first, carried_idx, carried_pos = np.zeros(offsets[-1], bool), *np.zeros(
        (2, 0), np.int64
    )
    for part in parts:
        if len(part.places):
            is_start = np.append(
                np.ones(len(carried_idx), bool), part.lcp[part.places] < width
            )
            window_idx = np.append(carried_idx, offsets[part.string] + part.column)
            window_pos = np.append(carried_pos, positions[part.string] + part.column)
            is_earliest = (
                window_pos
                == np.minimum.reduceat(window_pos, np.flatnonzero(is_start))[
                    np.cumsum(is_start) - 1
                ]
            )
            is_first[window_idx] = is_earliest
            carried_idx = window_idx[is_earliest][-1:]
            carried_pos = window_pos[is_earliest][-1:]
    return is_first
