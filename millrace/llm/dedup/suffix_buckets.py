"""Duplicate window detection within one bucket of range-partitioned suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from millrace.llm.common.arrays import (
    unflatten_bytes,
    ragged_range,
    mix64,
    slices_by_count,
)
from millrace.llm.dedup.string_sorting import (
    WORD_BYTES,
    multikey_quicksort,
    word_offsets,
)
from millrace.llm.dedup.suffixes import Suffixes

# A null `window` marks a confirmed duplicate span. Otherwise `window` holds the span's bytes: it is
# the first occurrence in this bucket, but another bucket may have an earlier one.
MATCH_SCHEMA = "doc_id bigint, start int, end int, window binary"

_ROWS_AT_ONCE = 1 << 13
_WINDOWS_AT_ONCE = 1 << 19


def find_duplicates_in_bucket(
    suffixes: Suffixes, splitters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield confirmed duplicates and cross-bucket candidates. `suffixes` must be sorted by origin.

    `splitters` are the unsalted keys that separate this bucket from its neighbours.
    """
    distinct, duplicates = _sort_and_deduplicate(suffixes)
    starts = duplicates["anchor"] - duplicates["before"]
    yield _merge_confirmed_spans(
        duplicates["doc_id"], starts, duplicates["anchor"] + duplicates["after"]
    )

    # A window can have a duplicate only if its bytes from the anchor onward prefix another suffix.
    # The longest common prefix (LCP) is always with a neighbour in sort order or with a splitter.
    heads = suffixes.heads
    boundary_lcp = np.zeros(len(suffixes), int)
    neighbour_lcp = np.zeros(len(suffixes), int)
    for chunk in slices_by_count(len(distinct), _ROWS_AT_ONCE):
        rows = distinct[max(chunk.start - 1, 0) : chunk.stop]
        chunk_heads = heads[rows]
        lcp = common_prefix_length(chunk_heads[:-1], chunk_heads[1:])
        for side in (rows[:-1], rows[1:]):
            neighbour_lcp[side] = np.maximum(neighbour_lcp[side], lcp)
        for splitter in splitters:
            boundary_lcp[rows] = np.maximum(
                boundary_lcp[rows], common_prefix_length(chunk_heads, splitter)
            )

    for offsets in _candidate_windows(
        suffixes, np.maximum(neighbour_lcp, boundary_lcp)
    ):
        yield from _compare_windows(suffixes, offsets, boundary_lcp)


def _sort_and_deduplicate(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the distinct rows in sort order, and the origins of the duplicates."""
    width = suffixes.rows.shape[1]
    anchor_column = suffixes.anchor_column
    key_offsets = word_offsets(anchor_column, width) + word_offsets(0, anchor_column)
    starts = np.arange(len(suffixes)) * width
    order, is_first = multikey_quicksort(suffixes.rows.ravel(), starts, key_offsets)
    origins = suffixes.origins[order]

    def differs_from_previous(*fields: str) -> np.ndarray:
        differs = [origins[field][1:] != origins[field][:-1] for field in fields]
        return np.concatenate([[True], np.any(differs, axis=0)])

    # Zero bytes in the text look like padding, and a repeated input row must not match itself.
    is_first |= differs_from_previous("before", "after")
    return (
        order[is_first],
        suffixes.origins[
            np.sort(order[~is_first & differs_from_previous("doc_id", "anchor")])
        ],
    )


def common_prefix_length(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the number of leading bytes each row shares with its counterpart in `others`."""
    differs = rows != others
    return np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])


def _candidate_windows(suffixes: Suffixes, lcp: np.ndarray) -> Iterator[np.ndarray]:
    """Return offsets into the flattened rows of windows ending within `lcp` bytes of their anchor.

    Offsets come in bounded-size batches, each ascending, with equal windows in the same batch.
    """
    origins = suffixes.origins
    window = suffixes.window
    width = suffixes.rows.shape[1]
    counts = origins["before"] + np.minimum(origins["after"], lcp) - window + 1
    rows = np.flatnonzero(counts > 0)
    counts, starts = (
        counts[rows],
        rows * width + suffixes.anchor_column - origins["before"][rows],
    )
    batches = [[] for _ in range(-(-counts.sum() // _WINDOWS_AT_ONCE))]

    word_view = np.ndarray(
        suffixes.rows.size - WORD_BYTES + 1, "<u8", suffixes.rows, strides=1
    )
    offset_dtype = np.min_scalar_type(suffixes.rows.size)
    for chunk in slices_by_count(len(rows), _ROWS_AT_ONCE):
        offsets = ragged_range(starts[chunk], counts[chunk])
        hashes = mix64(
            mix64(word_view[offsets]) + word_view[offsets + window - WORD_BYTES]
        )
        batch_ids = hashes % np.uint64(len(batches))
        for batch_id, batch in enumerate(batches):
            batch.append(offsets[batch_ids == batch_id].astype(offset_dtype))
    return (np.concatenate(batch).astype(np.int64) for batch in batches)


def _compare_windows(
    suffixes: Suffixes, offsets: np.ndarray, boundary_lcp: np.ndarray
) -> Iterator[pa.RecordBatch]:
    data = suffixes.rows.ravel()
    window = suffixes.window
    order, is_first = multikey_quicksort(data, offsets, word_offsets(0, window))
    first_occurrence = np.empty(len(offsets), np.int64)
    first_occurrence[order] = order[is_first][np.cumsum(is_first) - 1]

    rows, columns = np.divmod(offsets, suffixes.rows.shape[1])
    relative_starts = columns - suffixes.anchor_column
    origins = suffixes.origins[rows]
    doc_ids = origins["doc_id"]
    starts = origins["anchor"] + relative_starts
    is_duplicate = (doc_ids != doc_ids[first_occurrence]) | (
        starts != starts[first_occurrence]
    )
    yield _merge_confirmed_spans(
        doc_ids[is_duplicate], starts[is_duplicate], starts[is_duplicate] + window
    )

    is_candidate = (first_occurrence == np.arange(len(offsets))) & (
        relative_starts + window <= boundary_lcp[rows]
    )
    texts = sliding_window_view(data, window)[offsets[is_candidate]]
    windows = unflatten_bytes(texts.ravel(), np.arange(len(texts) + 1) * window)
    yield _build_match_batch(
        doc_ids[is_candidate],
        starts[is_candidate],
        starts[is_candidate] + window,
        windows,
    )


def _merge_confirmed_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans into confirmed matches. The spans must be sorted."""
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] > ends[:-1])
    group_starts = np.flatnonzero(is_group_start)
    starts = np.minimum.reduceat(starts, group_starts)
    ends = np.maximum.reduceat(ends, group_starts)
    return _build_match_batch(
        doc_ids[group_starts], starts, ends, pa.nulls(len(group_starts))
    )


def _build_match_batch(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, windows: pa.Array
) -> pa.RecordBatch:
    columns = [
        doc_ids,
        starts.astype(np.int32),
        ends.astype(np.int32),
        windows.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "start", "end", "window"])
