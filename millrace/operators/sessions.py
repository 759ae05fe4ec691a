"""Sessionization based on an inactivity gap.

Spark's built-in `session_window` sorts all rows of a key in one task. Here rows are pre-aggregated
map-side and then merged within bounded time buckets, so a hot key, or even a single unbounded
session, is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.epochs import floor_to

_GAPS_PER_BUCKET = 1_024


def sessionize(
    df: DataFrame, keys: Sequence[str], time: str, gap: int, sums: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key and session, spanning from its first row until `gap` after its last.

    Rows exactly `gap` apart share a session. `sums` maps output columns to the expressions to sum.
    """
    bucket_size = _GAPS_PER_BUCKET * max(gap, 1)
    bucket = floor_to("session_start", bucket_size)
    spans = pre_aggregate_sessions(df, keys, time, gap, sums).withColumn(
        "_stretch", bucket
    )
    partial_sessions = merge_sessions(spans, [*keys, "_stretch"], list(sums))
    # Only the first and last sessions in a bucket can extend into another bucket.
    is_complete = (F.col("session_start") >= bucket + gap) & (
        F.col("session_end") < bucket + bucket_size
    )
    partial_sessions = partial_sessions.withColumn(
        "_stretch", F.when(is_complete, bucket)
    )
    return merge_sessions(partial_sessions, [*keys, "_stretch"], list(sums)).drop(
        "_stretch"
    )


def pre_aggregate_sessions(
    df: DataFrame, keys: Sequence[str], time: str, gap: int, sums: Mapping[str, Column]
) -> DataFrame:
    """Aggregate rows into at most one session per key and `gap`-sized period, without sorting."""
    return (
        df.filter(F.isnotnull(time))
        .groupBy(*keys, floor_to(time, max(gap, 1)).alias("_period"))
        .agg(
            F.min(time).alias("session_start"),
            (F.max(time) + gap).alias("session_end"),
            *[F.sum(expr).alias(name) for name, expr in sums.items()],
        )
        .drop("_period")
    )


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's overlapping or touching sessions, summing `sum_cols`."""
    start = F.col("session_start")
    prev_max_end = F.col("_reach")
    window = Window.partitionBy(*keys).orderBy(start)
    preceding, cumulative = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    return (
        sessions.withColumn("_reach", F.max("session_end").over(preceding))
        .withColumn(
            "_opened",
            F.max(F.when(prev_max_end.isNull() | (start > prev_max_end), start)).over(
                cumulative
            ),
        )
        .groupBy(*keys, F.col("_opened").alias("session_start"))
        .agg(
            F.max("session_end").alias("session_end"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
    )
