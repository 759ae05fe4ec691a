"""Per-sensor aggregations over time windows, session windows and count windows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.running import running_count
from millrace.operators.sessions import sessionize
from millrace.operators.window_rules import (
    MergeableAggregate,
    WindowFunction,
    WindowContext,
    apply_to_windows,
    fold_windows,
)
from millrace.operators.windows import Windows, aggregate_count_windows, window_counts
from millrace.plans.sensors.readings import (
    SENSOR_KEYS,
    identified,
    filter_valid_readings,
    measured_levels,
    read_valid_levels,
    read_timestamped_readings,
)
from millrace.sinks.tables import AppendTable, UpsertTable
from millrace.sources.logs import EVENT_TIME_ORDER, SENSOR_READINGS, read_log
from millrace.streaming.batches import MicroBatch
from millrace.streaming.counting import aggregate_completed_count_windows
from millrace.streaming.feeds import REPLAY, Feed
from millrace.streaming.jobs import StreamJob
from millrace.streaming.watermarks import processing_time_aggregate


class LevelSummary:
    """A `MergeableAggregate` that computes the count, sum and maximum of water levels."""

    def start(self) -> Column:
        return self._state(F.lit(0).cast("bigint"), F.lit(0.0), F.lit(float("-inf")))

    def add(self, state: Column, value: Column) -> Column:
        return self._state(
            state["n"] + 1, state["sum"] + value, F.greatest(state["max"], value)
        )

    def merge(self, state: Column, other: Column) -> Column:
        max_level = F.greatest(state["max"], other["max"])
        return self._state(
            state["n"] + other["n"], state["sum"] + other["sum"], max_level
        )

    def result(self, state: Column) -> Mapping[str, Column]:
        return {
            "readings": state["n"],
            "total_vc": state["sum"],
            "max_vc": state["max"],
        }

    @staticmethod
    def _state(count: Column, total: Column, max_level: Column) -> Column:
        return F.struct(count.alias("n"), total.alias("sum"), max_level.alias("max"))


LEVEL_SUMMARY = LevelSummary()


def list_levels(window: WindowContext) -> Mapping[str, Column]:
    """Return a window's reading count and array of levels. Implements `WindowFunction`."""
    return {"readings": F.size(window.rows).cast("bigint"), "levels": window.rows["vc"]}


def sensor_tumbling_counts(
    spark: SparkSession, input_dir: str, *, size: int = 5
) -> DataFrame:
    """Count each sensor's readings per tumbling event-time window."""
    readings = read_timestamped_readings(spark, input_dir)
    return window_counts(
        readings, SENSOR_KEYS, "ts", Windows.tumbling(size), "readings"
    )


def sensor_sliding_counts(
    spark: SparkSession, input_dir: str, *, size: int = 10, slide: int = 3
) -> DataFrame:
    """Count each sensor's readings per sliding event-time window."""
    readings = read_timestamped_readings(spark, input_dir)
    return window_counts(readings, SENSOR_KEYS, "ts", Windows(size, slide), "readings")


def sensor_sessions(spark: SparkSession, input_dir: str, *, gap: int = 3) -> DataFrame:
    """Group each sensor's readings into sessions separated by more than `gap` seconds."""
    readings = read_timestamped_readings(spark, input_dir)
    return sessionize(readings, SENSOR_KEYS, "ts", gap, {"readings": F.lit(1)})


def wall_clock_window_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    size: int = 5,
) -> DataFrame:
    """Count each sensor's readings per processing-time window to monitor throughput.

    Windows vary between runs, but a sensor's counts always sum to its total number of readings.
    """
    job = StreamJob(spark, input_dir, output_dir, feed)
    counts = UpsertTable(
        job.output / "counts",
        "sensor_id string, window_start bigint, window_end bigint, readings bigint",
        ["window_start", "sensor_id"],
    )
    readings = job.read(SENSOR_READINGS, identified)
    count_expr = F.count("*").alias("readings")
    windowed = processing_time_aggregate(
        readings, SENSOR_KEYS, Windows.tumbling(size), count_expr
    )
    return job.fill(counts, windowed, "update")


def tumbling_count_windows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    size: int = 5,
) -> DataFrame:
    """Aggregate each sensor's stream in tumbling count windows, emitting every `size` readings."""
    job = StreamJob(spark, input_dir, output_dir, feed)
    summaries = AppendTable(
        job.output / "groups",
        "sensor_id string, window_no bigint, first_seq bigint, last_seq bigint, total_vc double",
    )

    def append_completed_windows(batch: MicroBatch) -> None:
        completed = aggregate_completed_count_windows(
            batch, SENSOR_KEYS, "seq", Windows.tumbling(size), *_summary_aggregates()
        )
        summaries.write(completed, batch.id)

    levels = job.read(
        SENSOR_READINGS, lambda readings: measured_levels(readings).drop("ts")
    )
    job.run(levels, append_completed_windows, ordered_by=["seq"])
    return summaries.read()


def sliding_count_windows(
    spark: SparkSession, input_dir: str, *, size: int = 3, slide: int = 2
) -> DataFrame:
    """Aggregate each sensor's last `size` readings after every `slide` readings."""
    numbered = running_count(
        read_valid_levels(spark, input_dir), SENSOR_KEYS, ["seq"], "reading_no"
    )
    summaries = aggregate_count_windows(
        numbered,
        SENSOR_KEYS,
        "reading_no",
        Windows(size, slide),
        *_summary_aggregates(),
    )
    return summaries.drop("window_no")


def custom_window_aggregate(
    spark: SparkSession,
    input_dir: str,
    *,
    aggregate: MergeableAggregate = LEVEL_SUMMARY,
    size_ms: int = 5_000,
    slide_ms: int = 2_000,
) -> DataFrame:
    """Apply a custom `aggregate` to each sensor's levels over sliding arrival-time windows."""
    readings = filter_valid_readings(read_log(spark, input_dir, SENSOR_READINGS))
    windows = Windows(size_ms, slide_ms)
    aggregated = fold_windows(
        readings, SENSOR_KEYS, "arrival_ms", windows, "vc", aggregate
    )
    return aggregated.drop("window_start").withColumnRenamed(
        "window_end", "window_end_ms"
    )


def whole_window_contents(
    spark: SparkSession,
    input_dir: str,
    *,
    rule: WindowFunction = list_levels,
    size: int = 5,
) -> DataFrame:
    """Apply `rule` to all of a sensor's readings in each tumbling window, in event-time order."""
    readings = read_valid_levels(spark, input_dir)
    return apply_to_windows(
        readings, SENSOR_KEYS, "ts", Windows.tumbling(size), EVENT_TIME_ORDER, rule
    )


def _summary_aggregates() -> list[Column]:
    return [
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count("*").alias("readings"),
        F.sum("vc").alias("total_vc"),
    ]
