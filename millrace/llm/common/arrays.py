"""Executor-side Arrow and NumPy conversions that avoid creating a Python object per value."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Invert `flatten_to_bytes`. Offsets are measured in elements of `data`, not bytes."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slices_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most `max_bytes`. An oversized text gets its own slice."""
    _, offsets = flatten_to_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield slice(start, int(stop))
        start = int(stop)


def slices_by_count(count: int, batch_size: int) -> Iterator[slice]:
    """Split `count` items into consecutive slices of at most `batch_size`."""
    return (
        slice(start, min(start + batch_size, count))
        for start in range(0, count, batch_size)
    )


def python_values(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary array to a list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_range(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each `(start, count)` pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def compress_records(records: np.ndarray) -> bytes:
    """Compress a numeric or structured array, byte-shuffled so unused high bytes compress away."""
    byte_planes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize).T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def decompress_records(blob: bytes, dtype: np.dtype | type) -> np.ndarray:
    """Decompress the output of `compress_records` into an array of `dtype`."""
    byte_planes = np.frombuffer(zstandard.decompress(blob), np.uint8)
    return (
        byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).ravel()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so each input bit affects all 64 output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
