"""Pack tokenized documents into training sequences with little padding.

Only a histogram of chunk lengths is collected to the driver. The packing plan built from it maps
rank ranges within each length bucket to sequences, so chunks are assigned to sequences with a
join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.columns import evaluate_once
from millrace.llm.common.frames import add_index_within_group, store, unique_column_name
from millrace.llm.tokens.packing_plan import PackingPattern, plan_packing
from millrace.llm.tokens.segments import ID_TYPE

WINDOW = 4096
EOS_ID = 2

_BYTES_PER_ID = ID_TYPE.itemsize
_ASSIGNMENT_COLUMNS = (
    "size",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
)


def chunk_documents(
    docs: DataFrame,
    ids: Column,
    *,
    window: int = WINDOW,
    eos_id: int = EOS_ID,
    key: str = "doc_id",
) -> DataFrame:
    """Append `eos_id` to each document's `ids` and split documents that exceed the window.

    `ids` is a binary column as returned by `tokenize_to_bytes`. Returns one row per chunk with
    `doc_id`, `start` and `length` in tokens, `doc_tokens` and the chunk's `ids`. A null or empty
    document yields only the EOS id. Each input row is treated as a separate document, even if its
    key is null or duplicated.
    """
    ids_with_eos = F.concat(F.coalesce(ids, F.lit(b"")), F.lit(_ids_to_bytes([eos_id])))
    num_tokens = (F.length("ids") / _BYTES_PER_ID).cast("bigint")
    start = F.col("start")
    return (
        docs.select(
            F.col(key).alias("doc_id"), evaluate_once(ids_with_eos).alias("ids")
        )
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), num_tokens - 1, F.lit(window)))
        )
        .select(
            "doc_id",
            "start",
            F.least(num_tokens - start, F.lit(window)).alias("length"),
            num_tokens.alias("doc_tokens"),
            F.substring(
                "ids", (start * _BYTES_PER_ID + 1).cast("int"), window * _BYTES_PER_ID
            ).alias("ids"),
        )
    )


def pack_chunks(
    chunks: DataFrame,
    *,
    window: int = WINDOW,
    depth: int = 3,
    length_classes: int = 512,
) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset`, packed contiguously from 0.

    `chunks` is the output of `chunk_documents` for the same window. Only `doc_id`, `start` and
    `length` are read; other columns are shuffled once. Lengths are grouped into at most
    `length_classes` equal-width buckets, which adds half a bucket width of padding per chunk on
    average. The least squares solver combines up to `depth` chunks per sequence. Chunks of equal
    length are ordered by a hash of `doc_id` and `start`. Empty input returns no rows.
    """
    bucket_width = -(-window // length_classes)
    capacity = window // bucket_width
    chunk_id_col = unique_column_name(chunks, "piece")
    stored_df = store(chunks.withColumn(chunk_id_col, F.monotonically_increasing_id()))

    length = F.col("length")
    size = F.when(
        length.between(1, window),
        F.least(F.ceil(length / bucket_width), F.lit(capacity)),
    )
    sizes_df = stored_df.select(
        chunk_id_col, "doc_id", "start", "length", size.alias("size")
    )
    patterns = plan_packing(_size_histogram(sizes_df, capacity), depth)

    # Safe to broadcast: at most a few rows per length bucket, regardless of the number of chunks.
    assignments_df = F.broadcast(_build_assignments(chunks.sparkSession, patterns))
    relative_rank = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", relative_rank, F.col("per_sequence")
    )
    window_spec = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    placements_df = (
        add_index_within_group(sizes_df, "size", ["doc_id", "start"], "rank")
        .join(assignments_df, "size")
        .filter((relative_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .withColumn("sequence_id", sequence_id)
        .select(
            chunk_id_col,
            "sequence_id",
            (F.sum(length).over(window_spec) - length).alias("offset"),
        )
    )
    return (
        stored_df.drop("sequence_id", "offset")
        .join(placements_df, chunk_id_col)
        .drop(chunk_id_col)
    )


def assemble_sequences(
    packed_df: DataFrame, *, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `ids` padded to the window, a `tokens` count and chunk `offsets`.

    Training needs the offsets to mask attention and reset positions at document boundaries.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(chunks, F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            F.rpad(ids, window * _BYTES_PER_ID, F.lit(_ids_to_bytes([pad_id]))).alias(
                "ids"
            ),
            "tokens",
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def _size_histogram(sizes_df: DataFrame, capacity: int) -> np.ndarray:
    counts = dict(sizes_df.groupBy("size").count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces are empty or longer than the window")
    return np.array([counts.get(size, 0) for size in range(capacity + 1)])


def _build_assignments(
    spark: SparkSession, patterns: list[PackingPattern]
) -> DataFrame:
    """Return the range of chunk ranks assigned to each size in each pattern."""
    assignments, next_rank, first_sequence = [], {}, 0
    for pattern in patterns:
        for size, count in pattern.sizes.items():
            first_rank = next_rank.get(size, 0)
            next_rank[size] = first_rank + count * pattern.repeats
            assignments.append(
                (size, first_rank, next_rank[size], count, first_sequence)
            )
        first_sequence += pattern.repeats
    columns = np.array(assignments, np.int64).reshape(-1, len(_ASSIGNMENT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_ASSIGNMENT_COLUMNS, columns))))
