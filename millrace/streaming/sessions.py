"""Incremental sessionization in which late rows can extend and merge stored sessions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import any_of
from millrace.functions.epochs import period_number
from millrace.operators.joins import join_on_keys
from millrace.operators.sessions import merge_sessions, pre_aggregate_sessions
from millrace.sinks.tables import UpsertTable
from millrace.streaming.batches import MicroBatch
from millrace.streaming.history import compute_value_ranges


def update_sessions(
    batch: MicroBatch,
    table: UpsertTable,
    keys: Sequence[str],
    time: str,
    gap: int,
    sums: Mapping[str, Column],
) -> None:
    """Merge the batch's rows into `table`, which is keyed by `session_end` and `keys`.

    `sums` maps each of the table's other columns to the per-row expression to sum. Only affected
    sessions are rewritten. Even a hot key contributes at most one new and one stored row to the
    merge per `gap` of the batch's time range.
    """
    spans = batch.keep(pre_aggregate_sessions(batch.rows, keys, time, gap, sums))
    overlapping = batch.keep(
        _find_overlapping_sessions(batch, table, spans, keys, max(gap, 1))
    )
    merged = merge_sessions(spans.unionByName(overlapping), keys, list(sums))
    table.write(merged, batch.id, removed=overlapping)


def _find_overlapping_sessions(
    batch: MicroBatch,
    table: UpsertTable,
    spans: DataFrame,
    keys: Sequence[str],
    period: int,
) -> DataFrame:
    """Return stored sessions that overlap or adjoin a span. Spans must be under two periods."""
    start = F.col("session_start")
    end = F.col("session_end")
    ranges = compute_value_ranges(
        spans, "session_start", margin=2 * period, period=period
    )
    in_range = any_of((start <= high) & (end >= low) for low, high in ranges)
    stored = table.lookup(spans.select(*keys), before=batch.id).filter(in_range)

    periods = F.explode(
        F.sequence(period_number(start, period), period_number(end, period))
    )
    bucketed = spans.select(
        *keys, periods.alias("_period"), start.alias("_from"), end.alias("_to")
    )
    joined = join_on_keys(
        stored.withColumn("_period", periods), bucketed, [*keys, "_period"], "inner"
    )
    overlaps = (start <= F.col("_to")) & (end >= F.col("_from"))
    return joined.filter(overlaps).select(*stored.columns).distinct()
