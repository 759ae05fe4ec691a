"""Reconciliation, interval joins and pattern matching across micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import interval_join
from millrace.operators.lateness import WATERMARK, with_watermark
from millrace.operators.reconciliation import WAITING, reconcile
from millrace.sinks.tables import AppendTable, HistoryTable, SnapshotTable, UpsertTable
from millrace.streaming.batches import MicroBatch
from millrace.streaming.history import build_range_filter

# Bucket width for pruning stored rows, as a multiple of the join's time margin.
_PERIOD_MARGINS = 100


def reconcile_batch(
    batch: MicroBatch, keys: Sequence[str], order: Sequence[str], side: str
) -> DataFrame:
    """Return the rows `reconcile` matches or replaces in this batch. State holds unmatched rows."""
    state_table = UpsertTable(batch.state / "waiting", batch.rows.schema, keys)
    prev_waiting = batch.keep(
        state_table.lookup(batch.rows.select(*keys), before=batch.id)
    )
    combined = batch.rows.unionByName(prev_waiting)
    outcomes = batch.keep(
        reconcile(combined, keys, order, side, spread_like=batch.rows)
    )
    is_waiting = F.col("outcome") == WAITING
    state_table.write(outcomes.filter(is_waiting), batch.id, removed=prev_waiting)
    return outcomes.filter(~is_waiting)


def read_nearby_history(batch: MicroBatch, time: str, margin: int) -> DataFrame:
    """Store this batch and return a superset of the earlier rows within `margin` of its times.

    History never expires, so no row is dropped as late. Reads are pruned by time range.
    """
    history = HistoryTable(batch.state / "join_rows", batch.rows.schema, [time])
    history.write(batch.rows, batch.id)
    in_range = build_range_filter(
        batch.rows, time, margin=margin, period=_PERIOD_MARGINS * (margin + 1)
    )
    return history.read(before=batch.id).filter(in_range)


def incremental_interval_join(
    new_rows: DataFrame,
    history: DataFrame,
    is_left: Column,
    keys: Sequence[str],
    time: str,
    between: tuple[int, int],
) -> DataFrame:
    """Return `interval_join` pairs with at least one new row, as `left` and `right` structs."""

    def join_sides(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        left, right = (
            df.select(
                *keys, F.col(time).alias(f"_{side}_time"), F.struct("*").alias(side)
            )
            for side, df in (
                ("left", left_df.filter(is_left)),
                ("right", right_df.filter(~is_left)),
            )
        )
        joined = interval_join(
            left, right, keys, ("_left_time", "_right_time"), between
        )
        return joined.select(*keys, "left", "right")

    return join_sides(new_rows, new_rows.unionByName(history)).union(
        join_sides(history, new_rows)
    )


def settled_matches(
    batch: MicroBatch,
    order: tuple[str, str],
    match: Callable[[DataFrame], DataFrame],
    start_time: Column,
    *,
    within: int,
    delay: int,
    latest_possible: Column | None = None,
    late: AppendTable | None = None,
) -> DataFrame:
    """Match a pattern bounded by `within` on a stream, emitting each result once, when final.

    `order` names the event-time and arrival-order columns. An event is dropped, and written to
    `late`, if an earlier arrival's timestamp is at least `delay` ahead of it. `latest_possible`
    caps how far an event advances the clock, so one bad timestamp cannot make all later ones late.

    `match` finds matches in a DataFrame of events, and `start_time` is the time of a match's first
    event. A match is final once no further accepted event can fall within its time range, so state
    holds only the events from the last `within + delay`.
    """
    time, arrival = order
    capped_time = (
        F.col(time) if latest_possible is None else F.least(time, latest_possible)
    )
    clock = batch.advance_clock(capped_time)
    watermarked = with_watermark(
        batch.rows, capped_time, arrival, delay, latest_before=clock.before
    )
    is_on_time = F.isnull(WATERMARK) | (F.col(time) > F.col(WATERMARK))
    if late is not None:
        late.write(batch.keep(watermarked).filter(~is_on_time), batch.id)
    accepted = watermarked.filter(is_on_time).drop(WATERMARK)

    state_table = SnapshotTable(batch.state / "held_events", batch.rows.schema)
    events = batch.keep(accepted.unionByName(state_table.read(before=batch.id)))
    retention = within - 1 + delay
    state_table.write(
        events.filter(~clock.has_reached(F.col(time) + retention)), batch.id
    )
    return match(events).filter(clock.has_reached(start_time + retention))
