"""Word shingles and their document frequencies across a corpus.

A corpus has about as many distinct shingles as words, too many to collect or broadcast the counts.
Documents are hash-partitioned into blocks. Each block requests the counts of its distinct shingles
from the owner of each hash range, once per shingle however common, and receives them in request
order. With too many owners to query directly, `relays` aggregate requests and return the counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from millrace.llm.common.arrays import (
    compress_records,
    decompress_records,
    counts_to_offsets,
    python_values,
    ragged_range,
    mix64,
)
from millrace.llm.common.frames import hash_bucket
from millrace.llm.common.relays import compute_hop_strides, route_next_hop

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Per-document overhead in a block, in addition to its text.
_ROW_BYTES = 16
# One requested shingle: its delta-encoded hash and the requester's local document frequency.
_REQUEST_DTYPE = np.dtype([("step", "<u8"), ("documents", "<i8")])
# Routing keys must match the block ID's type, since equal keys of different types hash differently.
_MESSAGE_SCHEMA = "owner int, asker int, parcel binary"


@dataclass(frozen=True)
class ShingleBlock:
    """Sparse shingle counts for a block of texts, with the `distinct` hashes in ascending order.

    There is one entry per (text, shingle) pair, sorted by both: the `text` index, the `shingle`
    index, and the `count` of occurrences in that text.
    """

    distinct: np.ndarray
    text: np.ndarray
    shingle: np.ndarray
    count: np.ndarray

    @staticmethod
    def of(texts: pa.Array, size: int) -> ShingleBlock:
        hashes, shingles_per_text = _shingle_hashes(texts, size)
        distinct, shingle_ids = np.unique(hashes, return_inverse=True)
        pairs = np.arange(len(texts)).repeat(shingles_per_text) << 32 | shingle_ids
        pairs, counts = np.unique(pairs, return_counts=True)
        return ShingleBlock(distinct, pairs >> 32, pairs & 0xFFFFFFFF, counts)


def map_with_doc_frequencies(
    docs: DataFrame,
    process: Callable[[np.ndarray, ShingleBlock, np.ndarray, int], pa.Table],
    schema: str,
    *,
    size: int,
    block_bytes: int,
    fan_out: int,
) -> DataFrame:
    """Apply `process` to blocks of `docs`, whose `doc_id` and `text` must be non-null.

    `process` receives the block's document IDs, its shingles, the corpus-wide document frequency
    of each distinct shingle, and the total number of documents.
    """
    num_docs, total_bytes = docs.agg(
        F.count("*"), F.sum(F.octet_length("text") + _ROW_BYTES)
    ).first()
    num_blocks = max(-(-(total_bytes or 0) // block_bytes), 1)
    first_stride, *remaining_strides = compute_hop_strides(num_blocks, fan_out)

    def build_shingles(block: pa.Table) -> ShingleBlock:
        return ShingleBlock.of(block["text"].combine_chunks(), size)

    def request_counts(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        shingles = build_shingles(block)
        return _build_requests(
            key[0].as_py(),
            shingles.distinct,
            np.bincount(shingles.shingle),
            num_blocks,
            first_stride,
        )

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return process(
            block["doc_id"].to_numpy(),
            build_shingles(block),
            _decode_doc_frequencies(responses),
            num_docs,
        )

    # Spark reuses one shuffle of the texts for both consumers.
    blocks = docs.withColumn("block", hash_bucket(num_blocks, "doc_id")).groupBy(
        "block"
    )
    responses = _resolve_requests(
        blocks.applyInArrow(request_counts, _MESSAGE_SCHEMA),
        num_blocks,
        remaining_strides,
    )
    return blocks.cogroup(responses.groupBy("asker")).applyInArrow(
        process_block, schema
    )


def _shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased `size`-word shingles and the shingle count per text.

    A text with fewer words, including an empty one, produces a single shingle.
    """
    tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    words = tokens.values.cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, python_values(words.dictionary)), np.uint64
    )

    # Zero-pad each text so that no shingle extends into the next.
    words_per_text = np.diff(tokens.offsets.to_numpy())
    starts = counts_to_offsets(words_per_text + size)
    padded = np.zeros(starts[-1] + size, np.uint64)
    padded[ragged_range(starts[:-1], words_per_text)] = vocab_hashes[
        words.indices.to_numpy()
    ]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(size):
        rolling_hashes *= _MULTIPLIER
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    shingles_per_text = np.maximum(words_per_text - size + 1, 1)
    return (
        mix64(rolling_hashes[ragged_range(starts[:-1], shingles_per_text)]),
        shingles_per_text,
    )


def _resolve_requests(
    requests: DataFrame, num_owners: int, strides: Sequence[int]
) -> DataFrame:
    """Return each request's response from its owner, using relays for any remaining hops."""

    def forward_requests(relay_key: tuple[pa.Scalar], messages: pa.Table) -> pa.Table:
        batch = _RequestBatch(messages)
        return _build_requests(
            relay_key[0].as_py(),
            batch.distinct,
            batch.documents,
            num_owners,
            strides[0],
        )

    def forward_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
        return _RequestBatch(messages).replies(_decode_doc_frequencies(responses))

    def respond(messages: pa.Table) -> pa.Table:
        batch = _RequestBatch(messages)
        return batch.replies(batch.documents)

    by_owner = requests.groupBy("owner")
    if not strides:
        return by_owner.applyInArrow(respond, _MESSAGE_SCHEMA)
    responses = _resolve_requests(
        by_owner.applyInArrow(forward_requests, _MESSAGE_SCHEMA),
        num_owners,
        strides[1:],
    )
    return by_owner.cogroup(responses.groupBy("asker")).applyInArrow(
        forward_responses, _MESSAGE_SCHEMA
    )


def _build_requests(
    requester: int,
    hashes: np.ndarray,
    doc_frequencies: np.ndarray,
    num_owners: int,
    stride: int,
) -> pa.Table:
    """Build one request per next hop from ascending `hashes` and their local `doc_frequencies`."""
    next_hops = route_next_hop(
        ((hashes >> 32) * np.uint64(num_owners) >> 32).astype(np.int64),
        requester,
        stride,
    )
    group_starts = np.flatnonzero(np.diff(next_hops, prepend=-1))
    records = np.empty(len(hashes), _REQUEST_DTYPE)
    records["step"][1:] = np.diff(hashes)
    records["step"][group_starts] = hashes[group_starts]
    records["documents"] = doc_frequencies
    payloads = [compress_records(part) for part in np.split(records, group_starts[1:])]
    requesters = np.full(len(group_starts), requester, np.int32)
    return pa.table(
        {
            "owner": next_hops[group_starts].astype(np.int32),
            "asker": requesters,
            "parcel": payloads,
        }
    )


def _decode_doc_frequencies(responses: pa.Table) -> np.ndarray:
    """Decode the document frequencies returned to one requester, in the order of its hashes."""
    payloads = python_values(responses.sort_by("owner")["parcel"])
    return np.concatenate(
        [decompress_records(payload, np.int64) for payload in payloads]
    )


class _RequestBatch:
    """Aggregated requests: their `distinct` hashes and the summed `documents` count for each."""

    def __init__(self, requests: pa.Table):
        decoded = [
            decompress_records(payload, _REQUEST_DTYPE)
            for payload in python_values(requests["parcel"])
        ]
        hashes = np.concatenate([np.cumsum(part["step"]) for part in decoded])
        self.distinct, self._numbers = np.unique(hashes, return_inverse=True)
        partial_counts = np.concatenate([part["documents"] for part in decoded])
        self.documents = np.bincount(self._numbers, partial_counts).astype(np.int64)
        self._addresses = requests.select(["owner", "asker"])
        self._ends = np.cumsum([len(part) for part in decoded])

    def replies(self, doc_frequencies: np.ndarray) -> pa.Table:
        """Build one response per request from the corpus-wide document frequency of each hash."""
        responses = np.split(doc_frequencies[self._numbers], self._ends[:-1])
        payloads = pa.array(
            [compress_records(response) for response in responses], pa.binary()
        )
        return self._addresses.append_column("parcel", payloads)
