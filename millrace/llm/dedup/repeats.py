"""Exact substring deduplication across a corpus, using a distributed suffix sort.

The result matches Lee et al., "Deduplicating training data makes language models better" (2022),
with the first occurrence kept. Matching is exact: it compares bytes, never hashes.

1. Sample the suffixes to choose splitters that range-partition them into equal-sized buckets.
2. Sort each bucket in one task and find the duplicate windows within it (`suffix_buckets`).
3. Compare windows that may have duplicates beyond a splitter across buckets, one copy per bucket.

This handles skew: a passage shared by a third of the corpus is spread over as many tasks as needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from millrace.functions.columns import evaluate_once
from millrace.llm.common.arrays import (
    flatten_to_bytes,
    python_values,
    mix64,
    slices_by_size,
    slices_by_count,
)
from millrace.llm.common.expressions import let, find_uncovered_spans
from millrace.llm.common.frames import hash_bucket, store, unique_column_name
from millrace.llm.common.relays import FAN_OUT, compute_hop_strides, route_next_hop
from millrace.llm.dedup.string_sorting import WORD_BYTES
from millrace.llm.dedup.suffix_buckets import (
    MATCH_SCHEMA,
    common_prefix_length,
    find_duplicates_in_bucket,
)
from millrace.llm.dedup.suffixes import (
    PREFIX_BYTES,
    MAX_WINDOW,
    MIN_WINDOW,
    AnchoredText,
    Suffixes,
    key_dtype,
    hash_origins,
)
from millrace.session import get_shuffle_partitions

WINDOW = 100
SUFFIXES_PER_BUCKET = 150_000

_SAMPLES_PER_BUCKET = 32
_MAX_RANGES = 1 << 15
_SEGMENT_BYTES = 1 << 20
_SLICE_BYTES = 8 << 20
_ROWS_AT_ONCE = 1 << 13
_MESSAGE_SCHEMA = "stop int, texts binary, origins binary"


def cut_duplicate_spans(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
    fan_out: int = FAN_OUT,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every `window`-byte substring of the UTF-8 text that also occurs earlier.

    Earlier means in a document with a smaller integer `key`, or at a lower offset in the same text.
    Occurrences may overlap but never cross documents. Adds or replaces two columns: `removed`, the
    maximal removed spans as `(start, end)`, and `kept`, the remaining bytes. With
    `whole_characters`, partially removed characters are dropped from `kept` entirely.

    Null text is treated as empty. Rows with a null key are excluded from matching and keep all
    their text. Rows sharing a key are one document: duplicate rows do not match each other, and a
    span removed from one is removed from all. `bucket_suffixes` sets how many suffixes a task
    sorts, at about 500 bytes of memory each, and `fan_out` sets how many `relays` it sends to.
    Neither affects the result.
    """
    if not MIN_WINDOW <= window <= MAX_WINDOW:
        raise ValueError(f"a window must have {MIN_WINDOW} to {MAX_WINDOW} bytes")
    data = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    spans = _find_duplicate_spans(
        _segments(docs, key, data, window), window, bucket_suffixes, fan_out
    )

    join_key = unique_column_name(docs, "owner")
    spans_col = unique_column_name(docs, "found")
    spans_by_doc = spans.groupBy(F.col("doc_id").alias(join_key)).agg(
        F.collect_list(F.struct("start", "end")).alias(spans_col)
    )
    result = let(
        data,
        lambda text_bytes: _remove_spans(
            text_bytes, F.coalesce(spans_col, F.array()), whole_characters
        ),
    )
    return (
        docs.join(spans_by_doc, F.col(key) == F.col(join_key), "left")
        .withColumn(spans_col, evaluate_once(result))
        .withColumns({name: F.col(spans_col)[name] for name in ("removed", "kept")})
        .drop(join_key, spans_col)
    )


def deduplicate_substrings(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Deduplicate the text column with `cut_duplicate_spans`, dropping rows that become empty.

    Texts remain valid UTF-8. Rows without duplicate spans, null and empty included, are unchanged.
    """
    rows = docs.select(
        F.col(key).alias("doc_id"),
        F.col(text).alias("text"),
        F.struct("*").alias("row"),
    ).withColumn("row", F.col("row").withField(text, F.lit("")))
    is_unchanged = F.size("removed") == 0
    deduped_text = F.when(is_unchanged, F.col("text")).otherwise(
        F.col("kept").cast("string")
    )
    return (
        cut_duplicate_spans(rows, window=window, whole_characters=True)
        .filter(is_unchanged | (F.length("kept") > 0))
        .select(F.col("row").withField(text, deduped_text).alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class _RangePartitioner:
    """Partitions suffixes by sort key. For huge corpora, each range has `fanned` hash buckets."""

    splitters: np.ndarray
    fanned: int

    @property
    def buckets(self) -> int:
        return (len(self.splitters) + 1) * self.fanned

    def bucket_of(self, suffixes: Suffixes) -> np.ndarray:
        range_ids = np.searchsorted(self.splitters, suffixes.sort_keys(), "right")
        if self.fanned == 1:
            return range_ids
        chunks = slices_by_count(len(suffixes), _ROWS_AT_ONCE)
        hashes = np.concatenate(
            [self._fan_lots(suffixes[chunk], range_ids[chunk]) for chunk in chunks]
        )
        return range_ids * self.fanned + (
            mix64(hashes) % np.uint64(self.fanned)
        ).astype(np.int64)

    def borders(self, bucket: int) -> np.ndarray:
        """Return the unsalted splitters on either side of a bucket."""
        range_id = bucket // self.fanned
        return self._heads[max(range_id - 1, 0) : range_id + 1]

    @property
    def _heads(self) -> np.ndarray:
        return self.splitters.view(np.uint8).reshape(-1, self.splitters.itemsize)[
            :, :-WORD_BYTES
        ]

    def _fan_lots(self, suffixes: Suffixes, range_ids: np.ndarray) -> np.ndarray:
        """Hash the longest prefix that co-locates equal windows not compared across buckets.

        Such windows extend at least one byte past their suffix's common prefix with a splitter. A
        suffix with no such window can go to any bucket.
        """
        heads = suffixes.heads
        boundaries = [
            self._heads.take(range_ids + offset, axis=0, mode="clip")
            for offset in (-1, 0)
        ]
        boundary_lcp = np.maximum(
            *[common_prefix_length(heads, boundary) for boundary in boundaries]
        )
        columns = np.arange(suffixes.window)
        prefixes = heads * (
            columns < np.maximum(boundary_lcp + 1, PREFIX_BYTES)[:, None]
        )
        hashes = prefixes @ mix64(columns.astype(np.uint64) + 1)
        return np.where(
            boundary_lcp >= suffixes.origins["after"], suffixes.lots(), hashes
        )


def _segments(docs: DataFrame, key: str, data: Column, window: int) -> DataFrame:
    """Split texts into bounded-length segments that overlap so each window is in exactly one."""
    last_start = F.length("data") - window
    return (
        docs.select(F.col(key).cast("bigint").alias("doc_id"), data.alias("data"))
        .filter(F.isnotnull("doc_id") & (last_start >= 0))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(_SEGMENT_BYTES)))
        )
        .withColumn(
            "data", F.substring("data", F.col("start") + 1, _SEGMENT_BYTES + window - 1)
        )
    )


def _iter_anchored_texts(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[AnchoredText]:
    for batch in batches:
        for rows in slices_by_size(batch["data"], _SLICE_BYTES):
            doc_ids, starts = (
                batch[name][rows].to_numpy() for name in ("doc_id", "start")
            )
            yield AnchoredText.of(
                *flatten_to_bytes(batch["data"][rows]), doc_ids, starts, window
            )


def _build_range_partitioner(
    segments: DataFrame, window: int, bucket_suffixes: int
) -> _RangePartitioner:
    """Choose splitters from a sample, collecting at most about a million keys to the driver."""
    sample_interval = max(bucket_suffixes // _SAMPLES_PER_BUCKET, 1)

    def sample_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in _iter_anchored_texts(batches, window):
            for sampled in text.suffixes(
                mix64(hash_origins(text.origins)) % sample_interval == 0
            ):
                yield pa.record_batch(
                    {"key": pa.array(sampled.sort_keys().tolist(), pa.binary())}
                )

    sample = store(segments.mapInArrow(sample_suffixes, "key binary"))
    num_buckets = max(-(-sample.count() * sample_interval // bucket_suffixes), 1)
    buckets_per_range = -(-num_buckets // _MAX_RANGES)
    sampled_keys = python_values(
        sample.filter(hash_bucket(buckets_per_range, "key") == 0).toArrow()["key"]
    )
    keys = np.sort(np.array(sampled_keys, key_dtype(window)))
    num_ranges = min(-(-num_buckets // buckets_per_range), len(keys))
    splitters = keys[np.arange(1, num_ranges) * len(keys) // max(num_ranges, 1)]

    # A splitter shorter than the anchor prefix never separates equal windows. Only prefixes common
    # enough to fill more than one range need full keys, and therefore a cross-bucket comparison.
    truncated = splitters.astype(f"S{PREFIX_BYTES - 1}")
    _, group_ids, group_sizes = np.unique(
        truncated, return_inverse=True, return_counts=True
    )
    return _RangePartitioner(
        np.where(group_sizes[group_ids] > 1, splitters, truncated), buckets_per_range
    )


def _find_duplicate_spans(
    segments: DataFrame, window: int, bucket_suffixes: int, fan_out: int
) -> DataFrame:
    """Return possibly overlapping spans that together cover exactly the duplicate windows."""
    partitioner = _build_range_partitioner(segments, window, bucket_suffixes)
    first_stride, *remaining_strides = compute_hop_strides(partitioner.buckets, fan_out)

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sender = TaskContext.get().partitionId()
        for text in _iter_anchored_texts(batches, window):
            for suffixes in text.suffixes():
                yield _serialize_suffixes(suffixes, partitioner, sender, first_stride)

    def sort_bucket(bucket_key: tuple[pa.Scalar], messages: pa.Table) -> pa.Table:
        boundaries = partitioner.borders(bucket_key[0].as_py())
        return pa.Table.from_batches(
            find_duplicates_in_bucket(
                _deserialize_suffixes(messages, window), boundaries
            )
        )

    messages = segments.mapInArrow(partition_suffixes, _MESSAGE_SCHEMA)
    for stride in remaining_strides:
        messages = _forward_messages(messages, partitioner, window, stride)
    matches = store(
        _group_by_destination(messages).applyInArrow(sort_bucket, MATCH_SCHEMA)
    )
    occurrence_rank = F.dense_rank().over(
        Window.partitionBy("window").orderBy("doc_id", "start")
    )
    cross_bucket = (
        matches.filter(F.isnotnull("window"))
        .withColumn("turn", occurrence_rank)
        .filter("turn > 1")
    )
    within_bucket = matches.filter(F.isnull("window"))
    return within_bucket.unionByName(cross_bucket.drop("turn")).drop("window")


def _serialize_suffixes(
    suffixes: Suffixes, partitioner: _RangePartitioner, sender: int, stride: int
) -> pa.RecordBatch:
    """Group suffixes by the next hop toward their bucket and compress each group into a message."""
    next_hops = route_next_hop(partitioner.bucket_of(suffixes), sender, stride).astype(
        np.int32
    )
    order = np.argsort(next_hops, kind="stable")
    destinations, group_starts = np.unique(next_hops[order], return_index=True)
    texts, origins = zip(
        *[suffixes[rows].compressed() for rows in np.split(order, group_starts[1:])]
    )
    return pa.record_batch({"stop": destinations, "texts": texts, "origins": origins})


def _deserialize_suffixes(messages: pa.Table, window: int) -> Suffixes:
    texts = python_values(messages["texts"])
    origins = python_values(messages["origins"])
    return Suffixes.expanded(window, texts, origins)


def _group_by_destination(messages: DataFrame) -> GroupedData:
    """Assign the equal-sized destinations to partitions round-robin; hashing would cause skew."""
    return messages.repartitionById(
        get_shuffle_partitions(messages.sparkSession), "stop"
    ).groupBy("stop")


def _forward_messages(
    messages: DataFrame, partitioner: _RangePartitioner, window: int, stride: int
) -> DataFrame:
    def forward(relay_key: tuple[pa.Scalar], received: pa.Table) -> pa.Table:
        return pa.table(
            _serialize_suffixes(
                _deserialize_suffixes(received, window),
                partitioner,
                relay_key[0].as_py(),
                stride,
            )
        )

    return _group_by_destination(messages).applyInArrow(forward, _MESSAGE_SCHEMA)


def _remove_spans(data: Column, spans: Column, whole_characters: bool) -> Column:
    def align_offset(offset: Column, direction: int) -> Column:
        """Move to the nearest UTF-8 character boundary in `direction`, if `whole_characters`."""

        def is_char_start(position: Column) -> Column:
            return ~F.substring(data, position + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )

        if not whole_characters:
            return offset
        boundaries = F.filter(F.sequence(offset, offset + 3 * direction), is_char_start)
        return F.coalesce(F.get(boundaries, 0), offset)

    def extract_text(gap: Column) -> Column:
        start = align_offset(gap["start"], 1)
        end = align_offset(gap["end"], -1)
        return F.substring(data, start + 1, end - start).cast("string")

    def build_result(gaps: Column) -> Column:
        def get_preceding_span(gap: Column, prev_index: Column) -> Column:
            return F.struct(
                F.get(gaps, prev_index)["end"].alias("start"), gap["start"].alias("end")
            )

        removed = F.transform(F.slice(gaps, 2, F.size(gaps)), get_preceding_span)
        kept = F.array_join(F.transform(gaps, extract_text), "").cast("binary")
        return F.struct(removed.alias("removed"), kept.alias("kept"))

    def remove(valid_spans: Column) -> Column:
        return let(
            find_uncovered_spans(
                valid_spans["start"], valid_spans["end"], F.length(data)
            ),
            build_result,
        )

    return let(F.filter(spans, lambda span: span["end"] <= F.length(data)), remove)
