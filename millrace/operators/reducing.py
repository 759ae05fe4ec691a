"""Running aggregation with a user-defined combine function."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.keyed_rules import KeyedRule, apply_rule
from millrace.operators.slicing import SLICE
from millrace.operators.timeline import Timeline

CombineFn = Callable[[Any, Any], Any]

_IS_GROUP_START = "_opens_group"
_SEED = "_is_seed"


def running_reduce(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    combine: CombineFn,
    output_col: str,
    *,
    associative: bool = False,
) -> DataFrame:
    """Add a running reduction of each key's non-null values using `combine(acc, value)`.

    By default, any function gives the same result as a sequential loop. Setting `associative` is
    much faster and distributes each hot key across many tasks. In that mode, `combine` must accept
    partial results as well as values and be vectorized over NumPy arrays, like `numpy.add`. It
    does not need to be commutative.
    """
    if associative:
        return _reduce_in_slices(rows, keys, order, value_col, combine, output_col)

    def update_state(state: tuple | None, row: tuple) -> tuple[tuple, list[tuple]]:
        acc = row[-1] if state is None else combine(state[0], row[-1])
        return (acc,), [(*row[:-1], acc)]

    input_df = rows.select(
        *rows.drop(output_col).columns, F.col(value_col).alias(output_col)
    )
    schema = input_df.schema.toNullable()
    rule = KeyedRule(update_state, schema[-1:].toDDL(), schema.toDDL())
    return apply_rule(input_df, keys, order, rule)


def _reduce_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    combine: CombineFn,
    output_col: str,
) -> DataFrame:
    """Reduce in parallel, seeding each hot-key slice with the aggregate of the preceding slices."""
    timeline = Timeline.of(rows.withColumn(output_col, F.col(value_col)), keys, order)
    scan = partial(_running_reduce_groups, column=output_col, combine=combine)
    slice_keys = timeline.slice_keys
    sliced = timeline.sliced
    if not timeline.cuts:
        return scan(sliced, slice_keys, order)

    hot_rows = sliced.filter(timeline.cuts.is_hot).select(
        *slice_keys, *order, output_col
    )
    last = F.max_by(output_col, F.struct(*order)).alias(output_col)
    totals = scan(
        scan(hot_rows, slice_keys, order).groupBy(*slice_keys).agg(last), keys, [SLICE]
    )
    prev_total = F.lag(output_col).over(Window.partitionBy(*keys).orderBy(SLICE))
    # Seed rows have null order columns, so they sort first within their slice.
    seeds = totals.withColumns({output_col: prev_total, _SEED: F.lit(True)}).filter(
        F.isnotnull(output_col)
    )
    seeded = scan(
        sliced.unionByName(seeds, allowMissingColumns=True), slice_keys, order
    )
    return seeded.filter(F.isnull(_SEED)).drop(_SEED, SLICE)


def _running_reduce_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    column: str,
    combine: CombineFn,
) -> DataFrame:
    """Replace `column` with its running reduction, streaming each group in Arrow batches."""
    is_group_start = F.lag(F.lit(False), default=True).over(
        Window.partitionBy(*keys).orderBy(*order)
    )
    ordered = rows.withColumn(_IS_GROUP_START, is_group_start).sortWithinPartitions(
        *keys, *order
    )
    return ordered.mapInArrow(
        partial(_running_reduce_batches, column=column, combine=combine), rows.schema
    )


def _running_reduce_batches(
    batches: Iterator[pa.RecordBatch], column: str, combine: CombineFn
) -> Iterator[pa.RecordBatch]:
    acc = None
    for batch in batches:
        values = batch[column].to_numpy(zero_copy_only=False, writable=True)
        is_group_start = batch[_IS_GROUP_START].to_numpy(zero_copy_only=False)
        if not is_group_start[0]:
            values[:1] = combine(acc, values[:1])
        _prefix_scan_in_place(values, is_group_start, combine)
        acc = values[-1:]
        field = batch.schema.field(column)
        reduced = pa.array(values, field.type)
        index = batch.schema.get_field_index(column)
        yield batch.set_column(index, field, reduced).drop_columns([_IS_GROUP_START])


def _prefix_scan_in_place(
    values: np.ndarray, is_group_start: np.ndarray, combine: CombineFn
) -> None:
    """Run a segmented prefix scan over all groups in a batch, doubling the stride on each pass."""
    indices = np.arange(len(values))
    offset_in_group = indices - np.maximum.accumulate(
        np.where(is_group_start, indices, 0)
    )
    stride = 1
    while (indices := indices[offset_in_group[indices] >= stride]).size:
        values[indices] = combine(values[indices - stride], values[indices])
        stride *= 2
