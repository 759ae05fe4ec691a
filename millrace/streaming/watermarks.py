"""Window aggregations and joins whose state is bounded by Spark's native watermark.

The watermark advances once per micro-batch, so a row may still be counted after an earlier row in
the same batch has closed its window. Use `operators.lateness` for exact per-row watermarks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import all_of
from millrace.functions.epochs import period_number
from millrace.operators.windows import WINDOW_BOUND_COLUMNS, Windows, assign_windows

EVENT_TIME = "event_time"
_SALT_COLUMNS = ("_left_part", "_right_part")

# Spark's watermark starts at the Unix epoch and treats anything earlier as late. Map each time
# unit to one millisecond and add a large offset so that any realistic time is after the epoch.
_EVENT_TIME_OFFSET = 2**52
_MAX_EVENT_TIME = 2**52 - 2**32


def as_event_time(time: Column) -> Column:
    """Convert an integer time to a timestamp suitable for watermarking."""
    return F.timestamp_millis(time + _EVENT_TIME_OFFSET)


def with_event_time(stream: DataFrame, time: str, delay: int = 0) -> DataFrame:
    """Add `event_time`, with a watermark `delay` behind the maximum `time` seen."""
    timestamped = stream.withColumn(EVENT_TIME, as_event_time(F.col(time)))
    return timestamped.withWatermark(EVENT_TIME, f"{delay} milliseconds")


def watermarked_window_aggregate(
    stream: DataFrame,
    keys: Sequence[str],
    time: str,
    windows: Windows,
    *aggregates: Column,
    delay: int,
    end_of_input: DataFrame | None = None,
) -> DataFrame:
    """Aggregate by key and window in append mode, emitting once the watermark passes window end.

    A row on the `end_of_input` stream closes all remaining windows.
    """
    if end_of_input is not None:
        sentinel = end_of_input.select(F.lit(_MAX_EVENT_TIME).alias(time))
        stream = stream.unionByName(sentinel, allowMissingColumns=True)
    size, slide, offset = (
        f"{millis} milliseconds"
        for millis in (windows.size, windows.slide, _EVENT_TIME_OFFSET % windows.slide)
    )
    aggregated = (
        with_event_time(stream, time, delay)
        .groupBy(*keys, F.window(EVENT_TIME, size, slide, offset))
        .agg(*aggregates)
    )
    bounds = (
        F.unix_millis(F.col("window")[bound]) - _EVENT_TIME_OFFSET
        for bound in ("start", "end")
    )
    return aggregated.withColumns(dict(zip(WINDOW_BOUND_COLUMNS, bounds))).drop(
        "window"
    )


def processing_time_aggregate(
    stream: DataFrame, keys: Sequence[str], windows: Windows, *aggregates: Column
) -> DataFrame:
    """Aggregate in update mode by processing time (each micro-batch's start, in epoch seconds)."""
    timestamped = stream.withColumn("_now", F.unix_seconds(F.current_timestamp()))
    # An open window's start lags the clock by less than its size, so only past windows are evicted.
    windowed = with_event_time(
        assign_windows(timestamped, "_now", windows),
        WINDOW_BOUND_COLUMNS[0],
        windows.size,
    )
    return (
        windowed.groupBy(*keys, *WINDOW_BOUND_COLUMNS, EVENT_TIME)
        .agg(*aggregates)
        .drop(EVENT_TIME)
    )


def watermarked_interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    between: tuple[int, int],
    *,
    delay: int,
    parts: int = 2,
) -> DataFrame:
    """Run a stream-stream `interval_join`, evicting and dropping rows more than `delay` late.

    Spark cannot split a stream's skewed keys at runtime, so each side is salted into `parts` and
    replicated across the other side's salts. This spreads a hot key over `parts` squared groups at
    the cost of `parts` times the state. `parts` must not change when a stream resumes.
    """
    if parts < 1:
        raise ValueError(f"cannot deal rows into {parts} parts")
    lower, upper = between
    width = upper - lower + 1
    left, right = _salt_rows(left, parts, *_SALT_COLUMNS), _salt_rows(
        right, parts, *reversed(_SALT_COLUMNS)
    )
    buckets = F.sequence(
        *[period_number(F.col(time_cols[0]) + bound, width) for bound in between]
    )
    left = with_event_time(left, time_cols[0], delay).withColumn(
        "_bucket", F.explode(buckets)
    )
    right = with_event_time(right, time_cols[1], delay)
    right = right.withColumn("_bucket", period_number(time_cols[1], width))
    keys_match = all_of(
        left[name] == right[name] for name in (*keys, "_bucket", *_SALT_COLUMNS)
    )
    earliest, latest = (
        left[EVENT_TIME] + F.expr(f"INTERVAL {n} MILLISECONDS") for n in between
    )
    joined = left.join(right, keys_match & right[EVENT_TIME].between(earliest, latest))
    return joined.drop(*[right[key] for key in keys]).drop(
        EVENT_TIME, "_bucket", *_SALT_COLUMNS
    )


def _salt_rows(
    df: DataFrame, parts: int, salt_col: str, other_salt_col: str
) -> DataFrame:
    """Assign each row a hash-based salt and replicate it for every salt of the other join side."""
    salted = df.withColumn(salt_col, F.pmod(F.hash("*"), F.lit(parts)))
    return salted.withColumn(other_salt_col, F.explode(F.lit(list(range(parts)))))
