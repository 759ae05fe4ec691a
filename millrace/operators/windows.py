"""Tumbling and sliding time windows, and count-based windows.

Times, sizes and slides are integers in a common unit chosen by the caller. Time windows only
require grouping, so `assign_windows` and `window_aggregate` also accept streaming DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import as_column
from millrace.functions.epochs import floor_to, period_number
from millrace.session import get_shuffle_partitions

WINDOW_BOUND_COLUMNS = ("window_start", "window_end")
SPAN_COLUMNS = ("first_start", "last_start")

# Up to this many windows per row, exploding rows is cheaper than a second shuffle.
_MAX_DIRECT_OVERLAP = 5
_BLOCK_WINDOW_LENGTHS = 16


@dataclass(frozen=True)
class Windows:
    """Half-open intervals of length `size` that start at every multiple of `slide`."""

    size: int
    slide: int

    def __post_init__(self) -> None:
        if self.size <= 0 or self.slide <= 0:
            raise ValueError(f"size and slide must be positive: {self}")

    @classmethod
    def tumbling(cls, size: int) -> Windows:
        """Create contiguous, non-overlapping windows."""
        return cls(size, size)

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain the same timestamp."""
        return math.ceil(self.size / self.slide)

    @property
    def pane(self) -> int:
        """The pane length, chosen so that no window boundary falls inside a pane."""
        return math.gcd(self.size, self.slide)

    def first_start(self, time: Column | str) -> Column:
        """Return the start of the earliest window that ends after `time`."""
        return floor_to(as_column(time) + (self.slide - self.size), self.slide)

    def last_start(self, time: Column | str) -> Column:
        """Return the start of the latest window that starts at or before `time`."""
        return floor_to(time, self.slide)

    def starts_between(self, first: Column, last: Column) -> Column:
        """Return the array of window starts from `first` to `last`, or null if there are none."""
        return F.when(first <= last, F.sequence(first, last, F.lit(self.slide)))


def assign_windows(df: DataFrame, time: str, windows: Windows) -> DataFrame:
    """Emit each row once per window containing its timestamp, adding the window bounds."""
    start = windows.last_start(time)
    if windows.size != windows.slide:
        start = F.explode(windows.starts_between(windows.first_start(time), start))
    return _with_bounds(df.filter(F.isnotnull(time)), start, windows)


def window_aggregate(
    df: DataFrame, keys: Sequence[str], time: str, windows: Windows, *aggregates: Column
) -> DataFrame:
    """Return one row per key and non-empty window, with the keys, bounds and aggregates."""
    return (
        assign_windows(df, time, windows)
        .groupBy(*keys, *WINDOW_BOUND_COLUMNS)
        .agg(*aggregates)
    )


def pane_counts(
    df: DataFrame, keys: Sequence[str], time: str, windows: Windows, count_col: str
) -> DataFrame:
    """Count rows per key and pane; `time` becomes the pane's start."""
    pane = floor_to(time, windows.pane).alias(time)
    return (
        df.filter(F.isnotnull(time))
        .groupBy(*keys, pane)
        .agg(F.count("*").alias(count_col))
    )


def with_window_span(df: DataFrame, time: str, windows: Windows) -> DataFrame:
    """Add each row's *span*: the `first_start` and `last_start` of the windows containing it."""
    span = {
        "first_start": windows.first_start(time),
        "last_start": windows.last_start(time),
    }
    return df.filter(F.isnotnull(time)).withColumns(span)


def split_spans(
    spans: DataFrame, windows: Windows, windows_per_block: int
) -> DataFrame:
    """Split spans into one segment per `_block` of `windows_per_block` consecutive windows."""
    blocks = Windows.tumbling(windows_per_block * windows.slide)
    first = F.col("first_start")
    last = F.col("last_start")
    block = F.col("_block")
    clipped_span = {
        "first_start": F.greatest(first, block),
        "last_start": F.least(last, block + (blocks.size - windows.slide)),
    }
    block_starts = F.explode(blocks.starts_between(blocks.last_start(first), last))
    return (
        spans.filter(first <= last)
        .withColumn("_block", block_starts)
        .withColumns(clipped_span)
    )


def sum_spans(
    spans: DataFrame, keys: Sequence[str], windows: Windows, count_col: str
) -> DataFrame:
    """Sum spans with positive counts into non-overlapping spans with a total per key.

    Totals change only at span boundaries, so a running sum over those boundaries avoids exploding
    rows per window. The sum is partitioned into time blocks of a few window lengths, so group
    size is bounded regardless of traffic volume or history length.
    """
    # A fixed partition count stops Spark from coalescing small partitions that will grow manyfold.
    segments = (
        split_spans(spans, windows, _BLOCK_WINDOW_LENGTHS * windows.overlap)
        .groupBy(*keys, "_block", *SPAN_COLUMNS)
        .agg(F.sum(count_col).alias("_count"))
        .repartition(get_shuffle_partitions(spans.sparkSession), *keys, "_block")
    )
    count = F.col("_count")
    end = F.col("last_start") + windows.slide
    deltas = F.stack(F.lit(2), "first_start", count, end, -count).alias(
        "first_start", "_change"
    )
    window_spec = Window.partitionBy(*keys, "_block").orderBy("first_start")
    totals = segments.select(*keys, "_block", deltas).select(
        *keys,
        "first_start",
        (F.lead("first_start").over(window_spec) - windows.slide).alias("last_start"),
        F.sum("_change")
        .over(window_spec.rowsBetween(Window.unboundedPreceding, 0))
        .alias(count_col),
    )
    return totals.filter(
        (F.col(count_col) > 0) & (F.col("first_start") <= F.col("last_start"))
    )


def window_counts(
    df: DataFrame, keys: Sequence[str], time: str, windows: Windows, count_col: str
) -> DataFrame:
    """Count rows per key and window. High-overlap batch input is exploded after the shuffle."""
    if df.isStreaming or windows.overlap <= _MAX_DIRECT_OVERLAP:
        return window_aggregate(df, keys, time, windows, F.count("*").alias(count_col))
    spans = with_window_span(df, time, windows).withColumn(count_col, F.lit(1))
    starts = F.explode(windows.starts_between(*map(F.col, SPAN_COLUMNS)))
    counts = _with_bounds(sum_spans(spans, keys, windows, count_col), starts, windows)
    return counts.select(*keys, *WINDOW_BOUND_COLUMNS, count_col)


def window_distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    windows: Windows,
    value_col: str,
    count_col: str,
) -> DataFrame:
    """Count distinct non-null values exactly. Spark partitions a hot window by value."""
    return window_aggregate(
        df, keys, time, windows, F.count_distinct(value_col).alias(count_col)
    )


def aggregate_count_windows(
    df: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    windows: Windows,
    *aggregates: Column,
) -> DataFrame:
    """After every `slide` rows of a key, aggregate its last `size` rows, or all if it has fewer.

    `row_number_col` is the 1-based row number per key, as produced by `running_count`. Windows
    are numbered from 1 in `window_no`; those whose last row has not arrived are dropped.
    """
    row_number = F.col(row_number_col)
    first = period_number(row_number + (windows.slide - 1), windows.slide)
    last = period_number(row_number + (windows.size - 1), windows.slide)
    return (
        df.withColumn(
            "window_no", F.explode(F.when(first <= last, F.sequence(first, last)))
        )
        .groupBy(*keys, "window_no")
        .agg(F.max(row_number).alias("_last_row"), *aggregates)
        .filter(F.col("_last_row") == F.col("window_no") * windows.slide)
        .drop("_last_row")
    )


def _with_bounds(df: DataFrame, start: Column, windows: Windows) -> DataFrame:
    with_start = df.withColumn("window_start", start)
    return with_start.withColumn("window_end", F.col("window_start") + windows.size)
