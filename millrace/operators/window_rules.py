"""Window aggregation with user-defined aggregates and window functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import as_column, all_not_null
from millrace.functions.epochs import floor_to
from millrace.operators.windows import WINDOW_BOUND_COLUMNS, Windows, window_aggregate

# Block size in window lengths. At this size, fewer than a quarter of panes fall in two blocks.
_BLOCK_WINDOW_LENGTHS = 4


class MergeableAggregate(Protocol):
    """An aggregate defined by four Column expressions, which Spark evaluates in the JVM.

    `add` and `merge` must return the same type as `start`, and their result must not depend on
    how the values are ordered or partitioned.
    """

    def start(self) -> Column:
        """Return the initial, empty state."""

    def add(self, state: Column, value: Column) -> Column:
        """Return the state updated with one value."""

    def merge(self, state: Column, other: Column) -> Column:
        """Merge two partial states."""

    def result(self, state: Column) -> Mapping[str, Column]:
        """Return the output columns, keyed by name."""


@dataclass(frozen=True)
class WindowContext:
    """Input to a `WindowFunction`: a struct of the keys, the window bounds and an array of rows."""

    key: Column
    start: Column
    end: Column
    rows: Column


WindowFunction = Callable[[WindowContext], Mapping[str, Column]]


def fold_windows(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    windows: Windows,
    value: Column | str,
    aggregate: MergeableAggregate,
) -> DataFrame:
    """Apply `aggregate` to the non-null values of each key and window.

    Values are pre-aggregated map-side, per pane and Arrow batch, so no value list exceeds one
    batch even for a hot window. Only the partial states are shuffled, once per short block of
    consecutive windows rather than once per window.
    """
    pane = floor_to(time, windows.pane).alias("_pane")
    values = df.select(*keys, pane, as_column(value).alias("_value")).filter(
        all_not_null("_value")
    )
    list_schema = values.withColumn("_value", F.array("_value")).schema
    state_expr = F.aggregate("_value", aggregate.start(), aggregate.add)
    partial_states = values.mapInArrow(_collect_list_per_batch, list_schema).withColumn(
        "_state", state_expr
    )
    panes = F.collect_list(F.struct("_pane", "_state")).alias("_panes")
    blocks = window_aggregate(
        partial_states, keys, "_pane", _enclosing_windows(windows), panes
    )
    states = _merge_per_window(blocks, windows, aggregate)
    return _select_window_results(states, keys, aggregate.result(F.col("_state")))


def apply_to_windows(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    windows: Windows,
    order: Sequence[str],
    rule: WindowFunction,
) -> DataFrame:
    """Apply `rule` to all rows of each key and window, sorted by `order`.

    Each window must fit in memory. Prefer `fold_windows` if the rule can run incrementally.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    sorted_rows = F.sort_array(F.collect_list(F.struct(*order, *other_cols))).alias(
        "_rows"
    )
    grouped = window_aggregate(df, keys, time, windows, sorted_rows)
    context = WindowContext(
        F.struct(*keys), *map(F.col, WINDOW_BOUND_COLUMNS), F.col("_rows")
    )
    return _select_window_results(grouped, keys, rule(context))


def _collect_list_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Collect each batch's last column into lists keyed by the rest, avoiding a groupBy shuffle."""
    for batch in batches:
        *keys, value_col = batch.schema.names
        indexed = pa.table(
            [*batch.columns[:-1], np.arange(len(batch))], [*keys, value_col]
        )
        groups = indexed.group_by(keys, use_threads=False).aggregate(
            [(value_col, "list")]
        )
        for grouped_batch in groups.to_batches():
            indices = grouped_batch[f"{value_col}_list"]
            lists = pa.ListArray.from_arrays(
                indices.offsets, batch[value_col].take(indices.values)
            )
            yield grouped_batch.select(keys).append_column(value_col, lists)


def _enclosing_windows(windows: Windows) -> Windows:
    """Return larger windows such that each of `windows` is fully contained in exactly one."""
    slide = _BLOCK_WINDOW_LENGTHS * windows.overlap * windows.slide
    return Windows(slide - windows.slide + windows.size, slide)


def _merge_per_window(
    blocks: DataFrame, windows: Windows, aggregate: MergeableAggregate
) -> DataFrame:
    """Explode blocks into their non-empty windows and merge each window's pane states."""
    start, end = map(F.col, WINDOW_BOUND_COLUMNS)

    def is_in_window(pane: Column) -> Column:
        return (pane["_pane"] >= start) & (pane["_pane"] < end)

    starts = windows.starts_between(start, end - windows.size)
    states = F.filter("_panes", is_in_window)["_state"]
    return (
        blocks.withColumn("window_start", F.explode(starts))
        .withColumn("window_end", start + windows.size)
        .filter(F.exists("_panes", is_in_window))
        .withColumn("_state", F.aggregate(states, aggregate.start(), aggregate.merge))
    )


def _select_window_results(
    df: DataFrame, keys: Sequence[str], results: Mapping[str, Column]
) -> DataFrame:
    return df.select(
        *keys,
        *WINDOW_BOUND_COLUMNS,
        *[expr.alias(name) for name, expr in results.items()],
    )
