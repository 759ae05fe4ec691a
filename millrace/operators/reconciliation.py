"""One-to-one reconciliation of two feeds in arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.measures import next_value, forward_fill, previous
from millrace.operators.timeline import Timeline

PAIRED = "paired"
REPLACED = "replaced"
WAITING = "waiting"


def reconcile(
    feed: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    side_col: str,
    *,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Pair each key's rows across the two values of `side_col`, using each row at most once.

    An incoming row is paired with the other side's waiting row. If there is none, it waits,
    replacing any waiting row on its own side. Returns every row that waited, with its `outcome`
    (paired, replaced or waiting) and, if paired, the matching row in the `partner` struct.

    No stateful iteration is needed: when two consecutive rows have the same side, the second one
    always waits. As long as the sides then alternate, rows on that side wait and rows on the other
    side are paired with them.
    """
    side, next_row = F.col(side_col), F.col("partner")
    is_run_start = F.coalesce(F.col("_previous_side") == side, F.lit(True))
    scanned = (
        Timeline.of(feed, keys, order, spread_like=spread_like)
        .scan(
            _previous_side=previous(side), partner=next_value(F.struct(*feed.columns))
        )
        .scan(_waiting_side=forward_fill(F.when(is_run_start, side)))
    )
    is_paired = next_row[side_col] != side
    outcome = (
        F.when(next_row.isNull(), WAITING).when(is_paired, PAIRED).otherwise(REPLACED)
    )
    return scanned.rows.filter(F.col("_waiting_side") == side).select(
        *feed.columns,
        outcome.alias("outcome"),
        F.when(is_paired, next_row).alias("partner"),
    )
