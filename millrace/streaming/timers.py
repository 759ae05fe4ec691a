"""Event-time timers that fire when the stream clock reaches their due time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import join_on_keys
from millrace.sinks.tables import SnapshotTable
from millrace.streaming.batches import BatchClock, MicroBatch


def fire_timers(
    batch: MicroBatch,
    requests: DataFrame,
    keys: Sequence[str],
    due_col: str,
    clock: BatchClock,
) -> DataFrame:
    """Register a timer per request and return all new or existing timers that are due.

    Requests replace pending timers with the same keys. State holds only pending timers.
    """
    state_table = SnapshotTable(batch.state / "timers", requests.schema)
    retained = join_on_keys(
        state_table.read(before=batch.id), requests.select(*keys), keys, "left_anti"
    )
    timers = batch.keep(requests.unionByName(retained))
    is_due = clock.has_reached(F.col(due_col))
    state_table.write(timers.filter(~is_due), batch.id)
    return timers.filter(is_due)
