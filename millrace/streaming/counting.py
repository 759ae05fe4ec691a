"""Row numbering and count windows across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import join_on_keys
from millrace.operators.ranking import top_n
from millrace.operators.running import running_count
from millrace.operators.windows import Windows, aggregate_count_windows
from millrace.sinks.tables import CounterTable, UpsertTable
from millrace.streaming.batches import MicroBatch
from millrace.streaming.history import build_range_filter


def number_first_rows(
    batch: MicroBatch, keys: Sequence[str], order: str, limit: int, output_col: str
) -> DataFrame:
    """Number and return the batch's rows that are among the stream's first `limit` per key.

    A hot key's remaining rows are never shuffled. The first key must identify a period, such as
    a day, so that stored counts for other periods can be skipped.
    """
    first_rows = batch.keep(top_n(batch.rows, keys, [order], limit))
    batch_counts = first_rows.groupBy(*keys).agg(F.count("*").alias(output_col))
    state_table = CounterTable(batch.state / "row_counts", batch_counts.schema, keys)
    state_table.write(batch_counts, batch.id)

    prev_counts = state_table.lookup(first_rows.select(*keys), before=batch.id)
    prev_counts = prev_counts.filter(build_range_filter(first_rows, keys[0], period=1))
    row_num = F.coalesce(output_col, F.lit(0)) + F.col("rank")
    numbered = join_on_keys(first_rows, prev_counts, keys, "left").withColumn(
        output_col, row_num
    )
    return numbered.filter(F.col(output_col) <= limit).drop("rank")


def aggregate_completed_count_windows(
    batch: MicroBatch,
    keys: Sequence[str],
    order: str,
    windows: Windows,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate the count windows completed by this batch. State holds each key's latest rows."""
    row_num_col = "row_number"
    schema = batch.rows.withColumn(row_num_col, F.lit(0).cast("bigint")).schema
    state_table = UpsertTable(batch.state / "window_tails", schema, keys)
    buffered = batch.keep(state_table.lookup(batch.rows.select(*keys), before=batch.id))
    prev_counts = buffered.groupBy(*keys).agg(F.max(row_num_col).alias(row_num_col))
    new_rows = running_count(
        batch.rows, keys, [order], row_num_col, opening=prev_counts
    )
    rows = batch.keep(
        new_rows.withColumn("_is_new", F.lit(True)).unionByName(
            buffered, allowMissingColumns=True
        )
    )
    state_table.write(top_n(rows, keys, [F.desc(row_num_col)], windows.size), batch.id)
    completed = aggregate_count_windows(
        rows, keys, row_num_col, windows, F.max("_is_new").alias("_new"), *aggregates
    )
    return completed.filter("_new").drop("_new")
