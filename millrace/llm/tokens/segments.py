"""Encode text in segments, such as words, whose token ids are independent of context."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa

from millrace.llm.common.arrays import unflatten_bytes, flatten_to_bytes, python_values

# Binary representation of a token id.
ID_TYPE = np.dtype("<u4")
# Bytes of text that a task encodes at a time.
SLICE_BYTES = 8 << 20

_MAX_CACHE_BYTES = 128 << 20
_ENTRY_OVERHEAD_BYTES = 130


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Combine each pair of adjacent bytes into a uint16, with the first as the high byte."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


class SegmentEncoder:
    """Encodes each distinct segment once and keeps the results in a memory-bounded cache.

    `separable` is a lookup table, indexed by `byte_pairs` values, that marks whether a segment ends
    between two bytes. `encode` returns one byte string of `ID_TYPE` token ids per segment.
    """

    def __init__(
        self, separable: np.ndarray, encode: Callable[[list[str]], Iterable[bytes]]
    ):
        self._separable = separable
        self._encode = encode
        self._known: dict[bytes, bytes] = {}
        self._held_bytes = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[byte_pairs(data)]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = unflatten_bytes(data, boundaries).dictionary_encode()
        encoded = pa.array(
            self._look_up(python_values(segments.dictionary)), pa.large_binary()
        )
        ids, offsets = flatten_to_bytes(encoded.take(segments.indices))
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, segments: list[bytes]) -> list[bytes]:
        if self._held_bytes > _MAX_CACHE_BYTES:
            self._known, self._held_bytes = {}, 0
        cache = self._known
        if misses := [segment for segment in segments if segment not in cache]:
            ids = list(
                self._encode([segment.decode(errors="replace") for segment in misses])
            )
            cache.update(zip(misses, ids, strict=True))
            self._held_bytes += sum(
                map(len, misses + ids)
            ) + _ENTRY_OVERHEAD_BYTES * len(misses)
        return list(map(cache.__getitem__, segments))
