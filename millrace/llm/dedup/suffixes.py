"""Minimizer-based selection of a sparse suffix set that suffices to find every duplicate window.

A window is a fixed-length substring. Its anchor, or minimizer, is the position whose prefix has the
smallest hash (Roberts et al., "Reducing storage requirements for biological sequence comparison",
2004). Equal windows have anchors at the same offset, so the suffixes at those anchors sort next to
each other. Adjacent windows usually share an anchor, so with 100-byte windows only one suffix in 43
needs sorting. Each suffix stores the bytes of all windows that share its anchor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from millrace.llm.common.arrays import (
    compress_records,
    decompress_records,
    slices_by_count,
)
from millrace.llm.dedup.string_sorting import WORD_BYTES

# Length of the prefix that is hashed to select an anchor.
PREFIX_BYTES = 2 * WORD_BYTES
MIN_WINDOW = PREFIX_BYTES + WORD_BYTES
MAX_WINDOW = 1000

# Document ID, anchor offset in the document, and bytes stored before and from the anchor onward.
ORIGIN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("anchor", "<i4"), ("before", "<i2"), ("after", "<i2")]
)

_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
# Anchors are computed in chunks that fit in the CPU cache and whose offsets fit in 16 bits.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFF)
_MAX_ROW_BYTES = 48 << 20


@dataclass(frozen=True)
class Suffixes:
    """Suffixes stored as zero-padded byte rows, with their anchors aligned in one column."""

    window: int
    rows: np.ndarray
    origins: np.ndarray

    def __len__(self) -> int:
        return len(self.origins)

    def __getitem__(self, selection: np.ndarray | slice) -> Suffixes:
        return Suffixes(self.window, self.rows[selection], self.origins[selection])

    @property
    def anchor_column(self) -> int:
        return self.window - PREFIX_BYTES

    @property
    def heads(self) -> np.ndarray:
        """The bytes of each row from the anchor onward."""
        return self.rows[:, self.anchor_column :]

    def sort_keys(self) -> np.ndarray:
        """Return `heads` as byte strings with a salt appended, so equal ones can span buckets."""
        salts = self.lots().astype(">u8").view(np.uint8).reshape(-1, WORD_BYTES)
        return np.hstack([self.heads, salts]).view(key_dtype(self.window)).ravel()

    def lots(self) -> np.ndarray:
        """Return a pseudorandom 64-bit salt per suffix, derived only from its origin."""
        return hash_origins(self.origins)

    def compressed(self) -> tuple[bytes, bytes]:
        """Compress the unpadded rows and the origins into separate payloads."""
        unpadded = self.rows[_text_column_mask(self.origins, self.window)]
        return zstandard.compress(unpadded, 3), compress_records(self.origins)

    @staticmethod
    def expanded(
        window: int, texts: Sequence[bytes], origins: Sequence[bytes]
    ) -> Suffixes:
        """Decompress and merge payloads from `compressed`, sorting the suffixes by origin."""
        parts = [decompress_records(blob, ORIGIN_DTYPE) for blob in origins]
        all_origins = np.concatenate(parts)
        order = np.lexsort((all_origins["anchor"], all_origins["doc_id"]))
        positions = np.split(
            np.argsort(order), np.cumsum([len(part) for part in parts])
        )
        rows = np.empty((len(all_origins), row_width(window)), np.uint8)
        for text, part, part_positions in zip(texts, parts, positions):
            part_rows = np.zeros((len(part), row_width(window)), np.uint8)
            part_rows[_text_column_mask(part, window)] = np.frombuffer(
                zstandard.decompress(text), np.uint8
            )
            rows[part_positions] = part_rows
        return Suffixes(window, rows, all_origins[order])


@dataclass(frozen=True)
class AnchoredText:
    """Concatenated texts, with the buffer offset and origin of each anchor."""

    window: int
    data: np.ndarray
    places: np.ndarray
    origins: np.ndarray

    @staticmethod
    def of(
        data: np.ndarray,
        bounds: np.ndarray,
        doc_ids: np.ndarray,
        starts: np.ndarray,
        window: int,
    ) -> AnchoredText:
        """Find the anchor of every window. `starts` gives each text's offset in its document.

        Every text must be at least one window long.
        """
        anchors = _window_anchors(data, window)
        # A run of windows ends where the anchor changes and where windows start or stop crossing
        # from one text into the next.
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[bounds[:-1]] = is_boundary[bounds[1:] - window + 1] = True
        run_bounds = np.flatnonzero(is_boundary)
        run_starts = run_bounds[:-1]
        run_ends = run_bounds[1:] - 1 + window
        text_ids = np.searchsorted(bounds, run_starts, "right") - 1
        in_bounds = run_ends <= bounds[text_ids + 1]
        run_starts = run_starts[in_bounds]
        run_ends = run_ends[in_bounds]
        text_ids = text_ids[in_bounds]

        offsets = anchors[run_starts]
        origins = np.empty(len(offsets), ORIGIN_DTYPE)
        origins["doc_id"], origins["anchor"] = (
            doc_ids[text_ids],
            starts[text_ids] + offsets - bounds[text_ids],
        )
        origins["before"], origins["after"] = offsets - run_starts, run_ends - offsets
        return AnchoredText(window, data, offsets, origins)

    def suffixes(
        self, selection: np.ndarray | slice = slice(None)
    ) -> Iterator[Suffixes]:
        """Yield the selected suffixes in batches, since periodic text has one anchor per period."""
        width = row_width(self.window)
        row_view = sliding_window_view(
            np.pad(self.data, (self.window - PREFIX_BYTES, self.window)), width
        )
        offsets = self.places[selection]
        origins = self.origins[selection]
        for chunk in slices_by_count(len(offsets), _MAX_ROW_BYTES // width):
            rows = row_view[offsets[chunk]]
            rows *= _text_column_mask(origins[chunk], self.window)
            yield Suffixes(self.window, rows, origins[chunk])


def row_width(window: int) -> int:
    return 2 * window - PREFIX_BYTES


def key_dtype(window: int) -> np.dtype:
    return np.dtype(f"S{window + WORD_BYTES}")


def hash_origins(origins: np.ndarray) -> np.ndarray:
    mixed = origins["doc_id"].astype(np.uint64) * _MULTIPLIERS[0]
    return ((mixed ^ mixed >> 32) + origins["anchor"].astype(np.uint64)) * _MULTIPLIERS[
        1
    ]


def _text_column_mask(origins: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the columns in each suffix row that hold text rather than padding."""
    step_masks = (
        np.arange(row_width(window)) >= np.arange(row_width(window) + 1)[:, None]
    )
    mask = step_masks[window - PREFIX_BYTES - origins["before"]]
    mask ^= step_masks[window - PREFIX_BYTES + origins["after"]]
    return mask


def _window_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's anchor: the leftmost position with the smallest prefix hash."""
    word_view = np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=1)
    num_candidates = window - PREFIX_BYTES + 1
    positions = np.arange(_CHUNK_SIZE + num_candidates, dtype=np.uint64)
    anchors = np.empty(len(data) - window + 1, np.int32)
    for chunk in slices_by_count(len(anchors), _CHUNK_SIZE):
        words = (
            word_view[chunk.start : chunk.stop + window - WORD_BYTES] * _MULTIPLIERS[0]
        )
        min_hashes = (words[:-WORD_BYTES] ^ words[WORD_BYTES:] >> 29) * _MULTIPLIERS[
            1
        ] & ~_POSITION_MASK
        min_hashes |= positions[: len(min_hashes)]
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        anchors[chunk] = (min_hashes & _POSITION_MASK) + np.uint64(chunk.start)
    return anchors
