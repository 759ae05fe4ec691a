"""Streaming running aggregates that emit a result per row rather than per batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.measures import Measure
from millrace.operators.timeline import Timeline
from millrace.sinks.tables import UpsertTable
from millrace.streaming.batches import MicroBatch


def scan_batch(
    batch: MicroBatch, keys: Sequence[str], order: str, **measures: Measure
) -> DataFrame:
    """Apply `Timeline.scan` to this batch, resuming from the state of earlier batches.

    State holds one row per key with each measure's running value. Its `order` is null, so it sorts
    before the key's new rows and seeds the aggregates.
    """
    if any(measure.backwards for measure in measures.values()):
        raise ValueError("a stream cannot look at rows that have not arrived")
    inputs = batch.rows.withColumns(
        {name: measure.value for name, measure in measures.items()}
    )
    measures = {
        name: replace(measure, value=F.col(name)) for name, measure in measures.items()
    }
    aggs = [
        measure.of_slice(F.struct(order)).alias(name)
        for name, measure in measures.items()
    ]

    state_table = UpsertTable(
        batch.state / "measures", inputs.groupBy(*keys).agg(*aggs).schema, keys
    )
    prev_state = state_table.lookup(batch.rows.select(*keys), before=batch.id)
    rows = inputs.unionByName(batch.keep(prev_state), allowMissingColumns=True)
    # A global aggregate returns a row even for an empty batch; it must not overwrite the state.
    new_state = rows.groupBy(*keys).agg(*aggs, F.count("*").alias("_rows"))
    state_table.write(new_state.filter(F.col("_rows") > 0), batch.id)
    timeline = Timeline.of(rows, keys, [order], spread_like=batch.rows)
    return timeline.scan(**measures).rows.filter(F.isnotnull(order))
