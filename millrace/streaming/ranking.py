"""Streaming top-N over sliding windows, updated incrementally or emitted once on close."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.lateness import WATERMARK, with_watermark
from millrace.operators.ranking import top_n, top_n_of_spans
from millrace.operators.windows import (
    Windows,
    assign_windows,
    pane_counts,
    with_window_span,
)
from millrace.sinks.tables import CounterTable, SnapshotTable, UpsertTable
from millrace.streaming.batches import MicroBatch
from millrace.streaming.history import build_range_filter


def update_top_n(
    batch: MicroBatch,
    table: UpsertTable,
    item_cols: Sequence[str],
    time: str,
    windows: Windows,
    count_col: str,
    n: int,
) -> None:
    """Upsert the top `n` of every affected window, however old, into `table` by `window_end`.

    Counts only increase, so the new top `n` comes from the previous top `n` and this batch's items,
    and only the latter are recounted. State holds one count per item and pane, not per window.
    """
    new_counts = batch.keep(
        pane_counts(batch.rows, item_cols, time, windows, count_col)
    )
    state_table = CounterTable(
        batch.state / "panes", new_counts.schema, [time, *item_cols]
    )
    state_table.write(new_counts, batch.id)

    in_range = build_range_filter(
        new_counts, time, margin=windows.size, period=windows.size
    )
    prev_counts = state_table.lookup(
        new_counts.select(*item_cols), before=batch.id
    ).filter(in_range)
    spans = with_window_span(new_counts.unionByName(prev_counts), time, windows)
    batch_top_n = top_n_of_spans(spans, item_cols, windows, count_col, n)

    affected = assign_windows(new_counts.select(time).distinct(), time, windows).select(
        "window_end"
    )
    candidates = (
        batch_top_n.join(affected, "window_end", "left_semi")
        .unionByName(table.lookup(affected, before=batch.id))
        .groupBy("window_end", *item_cols)
        .agg(F.max(count_col).alias(count_col))
    )
    table.write(
        top_n(candidates, ["window_end"], [F.desc(count_col), *item_cols], n), batch.id
    )


def rank_closed_windows(
    batch: MicroBatch,
    item_cols: Sequence[str],
    order: tuple[str, str],
    windows: Windows,
    count_col: str,
    n: int,
    *,
    delay: int,
) -> DataFrame:
    """Return the final top `n` for each window closed by this batch.

    `order` names the event-time and arrival-order columns. A window closes when a row arrives with
    a timestamp at least `delay` past its end. Later rows count only toward windows that are still
    open. State holds the counts of open windows.
    """
    time, arrival = order
    first = F.col("first_start")
    last = F.col("last_start")
    clock = batch.advance_clock(time)
    watermarked = with_watermark(
        batch.rows, time, arrival, delay, latest_before=clock.before
    )
    accepted = with_window_span(watermarked, time, windows).select(
        *item_cols,
        F.greatest(first, windows.first_start(WATERMARK)).alias("first_start"),
        last,
        F.lit(1).cast("bigint").alias(count_col),
    )

    state_table = SnapshotTable(batch.state / "open_windows", accepted.schema)
    spans = accepted.filter(first <= last).unionByName(
        state_table.read(before=batch.id)
    )
    if batch.is_last:
        return top_n_of_spans(spans, item_cols, windows, count_col, n)

    spans = batch.keep(
        spans.groupBy(*item_cols, first, last).agg(F.sum(count_col).alias(count_col))
    )
    first_open = windows.first_start(F.lit(clock.after).cast("bigint") - delay)
    open_spans = spans.withColumn("first_start", F.greatest(first, first_open))
    state_table.write(open_spans.filter(first <= last), batch.id)
    closed_spans = spans.withColumn(
        "last_start", F.least(last, first_open - windows.slide)
    )
    return top_n_of_spans(closed_spans, item_cols, windows, count_col, n)
