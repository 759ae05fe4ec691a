"""Streaming windows that fire on close and again for each accepted late row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.lateness import number_firings, window_is_closed, with_watermark
from millrace.operators.windows import Windows, assign_windows
from millrace.sinks.tables import SnapshotTable
from millrace.streaming.batches import MicroBatch


def emit_due_firings(
    batch: MicroBatch,
    keys: Sequence[str],
    order: tuple[str, str],
    windows: Windows,
    output_col: str,
    *,
    delay: int,
    lateness: int,
) -> DataFrame:
    """Return the `window_firings` rows triggered by this batch.

    State holds the past and pending firings of windows that still accept rows.
    """
    time, arrival = order
    window_keys = [*keys, "window_start"]
    clock = batch.advance_clock(time)
    watermarked = with_watermark(
        batch.rows, time, arrival, delay, latest_before=clock.before
    )
    accepted = assign_windows(watermarked, time, windows).filter(
        ~window_is_closed(lateness)
    )
    new_firings = accepted.select(
        *window_keys,
        F.when(window_is_closed(), F.col(arrival)).alias(arrival),
        F.lit(1).cast("bigint").alias("count"),
        F.lit(False).alias("has_fired"),
    )

    state_table = SnapshotTable(batch.state / "firings", new_firings.schema)
    firings = batch.keep(
        new_firings.unionByName(state_table.read(before=batch.id))
        .groupBy(*window_keys, arrival, "has_fired")
        .agg(F.sum("count").alias("count"))
    )
    closing_time = F.col("window_start") + (windows.size + delay)
    is_closed = clock.has_reached(closing_time)
    unexpired = firings.filter(~clock.has_reached(closing_time + lateness))
    state_table.write(unexpired.withColumn("has_fired", is_closed), batch.id)

    numbered = number_firings(
        firings.filter(is_closed), window_keys, arrival, output_col
    )
    return numbered.filter(~F.col("has_fired")).select(
        *window_keys, "firing_no", arrival, output_col
    )
