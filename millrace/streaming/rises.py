"""Detect sustained rises in a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import join_on_keys
from millrace.operators.rises import FALLS, flag_decreases, compute_rise_deadlines
from millrace.operators.timeline import Timeline
from millrace.sinks.tables import UpsertTable
from millrace.streaming.batches import MicroBatch


def fire_rise_deadlines(
    batch: MicroBatch,
    keys: Sequence[str],
    order: str,
    time: str,
    level: str,
    duration: int,
) -> DataFrame:
    """Return the keys, originating `order` and `deadline` of each deadline fired by this batch.

    State holds one row per key: its latest level, plus the order and time of the reading that set
    its pending deadline (null if there is none). Prepending that row to the key's new readings
    restores the deadline.
    """
    readings = batch.rows.select(*keys, order, time, level)
    state_table = UpsertTable(batch.state / "levels", readings.schema, keys)
    if batch.is_last:
        pending = state_table.read().filter(F.isnotnull(order))
        return pending.select(*keys, order, (F.col(time) + duration).alias("deadline"))

    prev_state = state_table.lookup(readings.select(*keys), before=batch.id)
    rows = readings.unionByName(
        prev_state.withColumn("_disarmed", F.isnull(order)), allowMissingColumns=True
    )
    timeline = flag_decreases(
        Timeline.of(rows, keys, [order], spread_like=readings), level
    )
    timeline = timeline.with_columns(**{FALLS: F.coalesce("_disarmed", FALLS)})
    deadlines = batch.keep(compute_rise_deadlines(timeline, time, duration))

    latest_levels = readings.groupBy(*keys).agg(F.max_by(level, order).alias(level))
    pending_readings = deadlines.filter("pending").select(*keys, order, time)
    state_table.write(
        join_on_keys(latest_levels, pending_readings, keys, "left"), batch.id
    )
    return deadlines.filter(~F.col("pending")).select(*keys, order, "deadline")
