"""Range pruning and deduplication against a stream's stored history."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from millrace.functions.columns import any_of
from millrace.operators.joins import join_on_keys
from millrace.session import get_shuffle_partitions
from millrace.sinks.tables import HistoryTable
from millrace.streaming.batches import MicroBatch

_MAX_PERIODS = 10_000
_EVEN_PERIODS = 5_000
_MAX_RANGES = 6


def build_range_filter(
    df: DataFrame, column: str, *, margin: int = 0, period: int | None = None
) -> Column:
    """Build a filter on `column` from `compute_value_ranges` for Parquet predicate pushdown."""
    ranges = compute_value_ranges(df, column, margin=margin, period=period)
    return any_of(F.col(column).between(low, high) for low, high in ranges)


def compute_value_ranges(
    df: DataFrame, column: str, *, margin: int = 0, period: int | None = None
) -> list[tuple[int, ...]]:
    """Return a few inclusive ranges covering the column's values in `df`, padded by `margin`.

    Values are bucketed by `period` so that one outlier, such as a reset clock, does not stretch a
    range over years. With no period, or too many buckets, the full range is divided evenly.
    """
    non_null = df.filter(F.isnotnull(column))
    bounds = [
        (F.min(column) - margin).alias("low"),
        (F.max(column) + margin).alias("high"),
    ]

    def collect_bucket_ranges(width: int) -> list[Row]:
        buckets = non_null.groupBy(
            F.call_function("div", F.col(column), F.lit(width))
        ).agg(*bounds)
        return buckets.orderBy("low").limit(_MAX_PERIODS).collect()

    ranges = [] if period is None else collect_bucket_ranges(period)
    if period is None or len(ranges) == _MAX_PERIODS:
        low, high = non_null.agg(*bounds).first()
        ranges = (
            []
            if low is None
            else collect_bucket_ranges((high - low) // _EVEN_PERIODS + 1)
        )
    if not ranges:
        return []

    gaps = [(current.high, following.low) for current, following in pairwise(ranges)]
    widest_gaps = sorted(
        nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    endpoints = chain([ranges[0].low], *widest_gaps, [ranges[-1].high])
    return list(batched(endpoints, 2))


def deduplicate_across_batches(
    batch: MicroBatch, df: DataFrame, keys: Sequence[str], *, period: int | None = None
) -> DataFrame:
    """Return the distinct rows of `df` whose keys appear in no earlier batch. Keys never expire.

    The first key is used to prune history reads. It must be non-null and should increase over time.
    """
    history = HistoryTable(batch.state / "seen", df.select(*keys).schema, keys)
    seen_keys = history.read(before=batch.id).filter(
        build_range_filter(df, keys[0], period=period)
    )
    new_rows = batch.keep(join_on_keys(df.distinct(), seen_keys, keys, "left_anti"))
    history.write(new_rows, batch.id)
    return new_rows


def flag_first_occurrences(
    batch: MicroBatch, keys: Sequence[str], order: str, output_col: str
) -> DataFrame:
    """Flag each key's first row in the stream. Summing the flags gives a running distinct count.

    Flags are joined back on the unique `order` column to avoid sorting or joining on a hot key.
    """
    first_rows = batch.keep(batch.rows.groupBy(*keys).agg(F.min(order).alias(order)))
    flags = deduplicate_across_batches(batch, first_rows, keys).select(
        order, F.lit(True).alias(output_col)
    )
    # A fixed partition count stops Spark coalescing millions of narrow rows into one sort task.
    rows = batch.rows.repartition(
        get_shuffle_partitions(batch.rows.sparkSession), order
    )
    return rows.join(flags, order, "left").fillna(False, [output_col])
