"""Per-row watermark simulation and late data handling for event-time windows.

Spark's own watermark advances once per micro-batch, so what it drops depends on batch boundaries.
Here, each row's watermark depends only on the rows that arrived before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.epochs import period_number
from millrace.operators.measures import (
    count_so_far,
    max_before,
    min_onwards,
    sum_so_far,
)
from millrace.operators.timeline import Timeline
from millrace.operators.windows import Windows, assign_windows
from millrace.scratch import materialize

WATERMARK = "watermark"

# Per-window and per-period summary rows are narrow, so one task can sort many of them.
_SUMMARY_SLICE_ROWS = 250_000


def with_watermark(
    rows: DataFrame,
    time: Column | str,
    order: str,
    delay: int = 0,
    *,
    latest_before: int | None = None,
) -> DataFrame:
    """Add a `watermark` column: the maximum event time of all earlier rows, minus `delay`.

    It is null for the first row, unless `latest_before` gives the maximum time of earlier input.
    """
    scanned_df = Timeline.of(rows, [], [order]).scan(_latest=max_before(time)).rows
    max_event_time = F.greatest(F.col("_latest"), F.lit(latest_before))
    return scanned_df.withColumn(WATERMARK, max_event_time - delay).drop("_latest")


def with_periodic_watermark(
    rows: DataFrame, time: str, arrival_col: str, period: int, delay: int = 0
) -> DataFrame:
    """Add a `watermark` column that advances only at the end of each `period` of arrival time."""
    rows = rows.withColumn("_period", period_number(arrival_col, period))
    periods_df = rows.groupBy("_period").agg((F.max(time) - delay).alias(WATERMARK))
    watermarks_df = (
        _summary_timeline(periods_df, "_period")
        .scan(watermark=max_before(WATERMARK))
        .rows
    )
    return rows.join(materialize(watermarks_df), "_period", "left").drop("_period")


def window_is_closed(lateness: int = 0) -> Column:
    """Return whether the row's watermark is at least `lateness` past its `window_end`."""
    return F.coalesce(F.col(WATERMARK) >= F.col("window_end") + lateness, F.lit(False))


def flag_late_rows(
    rows: DataFrame, order: tuple[str, str], windows: Windows, **delays: int
) -> DataFrame:
    """Assign windows and add one late flag for each named delay.

    A row is late if an earlier arrival had an event time at least that delay past its window's end.
    `order` names the event time and arrival order columns. This matches `window_is_closed` without
    sorting or shuffling the rows: an aggregate finds the arrival that closes each window, and each
    row looks it up.
    """
    time_col, arrival_col = order
    windowed_df = assign_windows(rows, time_col, windows)
    # Map each arrival to its own window and, for each delay, to the last window it would close.
    last_closed = {
        name: windows.last_start(F.col(time_col) - (delays[name] + windows.size))
        for name in delays
    }
    first_arrivals_df = (
        windowed_df.groupBy(time_col, F.col("window_start").alias("_own"))
        .agg(F.min(arrival_col).alias(arrival_col))
        .withColumns(last_closed)
        .unpivot(arrival_col, ["_own", *delays], "_mark", "window_start")
        .groupBy("window_start")
        .agg(
            *[
                F.min(F.when(F.col("_mark") == name, F.col(arrival_col))).alias(name)
                for name in delays
            ]
        )
    )
    timeline = _summary_timeline(first_arrivals_df, "window_start")
    closing_arrivals_df = materialize(
        timeline.scan(**{name: min_onwards(name) for name in delays}).rows
    )
    flags = {
        name: (F.col(arrival_col) > F.col(name)).eqNullSafe(True) for name in delays
    }
    return windowed_df.join(closing_arrivals_df, "window_start", "left").withColumns(
        flags
    )


def window_firings(
    rows: DataFrame,
    keys: Sequence[str],
    order: tuple[str, str],
    windows: Windows,
    output_col: str,
    *,
    delay: int,
    lateness: int,
) -> DataFrame:
    """Return the window firings for a watermark `delay` and an allowed `lateness`.

    A window fires once for all its on-time rows, with a null arrival position, and again for each
    late row, with that row's position. `firing_no` starts at 1 and `output_col` holds the window's
    running row count.
    """
    window_keys = [*keys, "window_start"]
    arrival_col = order[1]
    flagged_df = flag_late_rows(
        rows, order, windows, _late=delay, _dropped=delay + lateness
    )
    trigger = F.when(F.col("_late"), F.col(arrival_col)).alias(arrival_col)
    firings_df = (
        flagged_df.filter(~F.col("_dropped")).groupBy(*window_keys, trigger).count()
    )
    numbered_df = number_firings(
        firings_df,
        window_keys,
        arrival_col,
        output_col,
        late_rows=flagged_df.filter("_late"),
    )
    return numbered_df.select(*window_keys, "firing_no", arrival_col, output_col)


def number_firings(
    firings_df: DataFrame,
    window_keys: Sequence[str],
    arrival_col: str,
    output_col: str,
    *,
    late_rows: DataFrame | None = None,
) -> DataFrame:
    """Add `firing_no` and `output_col`, the running total of `count` over each window's firings."""
    late_rows = (
        firings_df.filter(F.isnotnull(arrival_col)) if late_rows is None else late_rows
    )
    timeline = Timeline.of(
        firings_df, window_keys, [arrival_col], spread_like=late_rows
    )
    return timeline.scan(
        **{"firing_no": count_so_far(), output_col: sum_so_far("count")}
    ).rows


def compute_drops_by_delay(
    rows: DataFrame,
    keys: Sequence[str],
    order: tuple[str, str],
    windows: Windows,
    delays: Sequence[int],
) -> DataFrame:
    """Count total `rows`, `dropped` rows and `windows_affected` for every `delay` at once."""
    dropped_cols = [f"_lost_{index}" for index in range(len(delays))]
    per_window_df = (
        flag_late_rows(rows, order, windows, **dict(zip(dropped_cols, delays)))
        .groupBy(*keys, "window_start")
        .agg(
            F.count("*").alias("rows"),
            *[F.count_if(name).alias(name) for name in dropped_cols],
        )
    )
    delay_stats = [
        F.struct(
            F.lit(delay).alias("delay"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(name), F.lit(0)).alias("dropped"),
            F.count_if(F.col(name) > 0).alias("windows_affected"),
        )
        for delay, name in zip(delays, dropped_cols)
    ]
    return per_window_df.agg(F.array(*delay_stats).alias("_outcomes")).select(
        F.inline("_outcomes")
    )


def _summary_timeline(summary_df: DataFrame, period_col: str) -> Timeline:
    return Timeline.of(
        materialize(summary_df), [], [period_col], min_slice_rows=_SUMMARY_SLICE_ROWS
    )
