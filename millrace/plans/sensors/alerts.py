"""Alerts for high and rising water levels, and per-sensor timers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.epochs import HOUR, MINUTE
from millrace.operators.measures import next_value, previous
from millrace.operators.rises import find_sustained_rises
from millrace.operators.sessions import sessionize
from millrace.operators.timeline import Timeline
from millrace.plans.sensors.readings import (
    SENSOR_KEYS,
    identified,
    measured_levels,
    read_valid_levels,
    read_timestamped_readings,
)
from millrace.scratch import materialize
from millrace.sinks.tables import AppendTable
from millrace.sources.logs import EVENT_TIME_ORDER, SENSOR_READINGS, read_log
from millrace.streaming.batches import MicroBatch
from millrace.streaming.feeds import REPLAY, Feed, Replay
from millrace.streaming.history import deduplicate_across_batches
from millrace.streaming.jobs import StreamJob
from millrace.streaming.rises import fire_rise_deadlines
from millrace.streaming.timers import fire_timers

RISE_SECONDS = 5

_REPLAY_WITH_RESTART = Replay(restart_every=2)


def high_water_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    above: float = 5.0,
) -> DataFrame:
    """Append all readings to `readings`, and those over the `above` threshold also to `alerts`."""
    job = StreamJob(spark, input_dir, output_dir, feed)
    schema = "seq bigint, sensor_id string, ts bigint, vc double"
    readings_sink = AppendTable(job.output / "readings", f"{schema}, alerted boolean")
    alerts_sink = AppendTable(job.output / "alerts", schema)

    def process_batch(batch: MicroBatch) -> None:
        readings_sink.write(batch.rows, batch.id)
        alerts_sink.write(batch.rows.filter("alerted"), batch.id)

    levels = job.read(SENSOR_READINGS, measured_levels)
    job.run(levels.withColumn("alerted", F.col("vc") > above), process_batch)
    return readings_sink.read()


def sustained_rise_alerts(
    spark: SparkSession, input_dir: str, *, duration: int = RISE_SECONDS
) -> DataFrame:
    """Alert when a level does not fall for `duration` of event time. Data gaps count as rising."""
    readings = read_valid_levels(spark, input_dir)
    return _as_alerts(
        find_sustained_rises(
            readings, SENSOR_KEYS, EVENT_TIME_ORDER, "ts", "vc", duration
        )
    )


def sustained_rise_resumable(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = _REPLAY_WITH_RESTART,
    duration: int = RISE_SECONDS,
) -> DataFrame:
    """Alert on sustained water-level rises in a stream, processing readings in arrival order.

    Levels and deadlines are checkpointed with every batch. The default replay stops partway and
    resumes.
    """
    job = StreamJob(spark, input_dir, output_dir, feed)
    sink = AppendTable(
        job.output / "alerts", "sensor_id string, armed_seq bigint, alert_ts bigint"
    )

    def process_batch(batch: MicroBatch) -> None:
        sink.write(
            _as_alerts(
                fire_rise_deadlines(batch, SENSOR_KEYS, "seq", "ts", "vc", duration)
            ),
            batch.id,
        )

    job.run(
        job.read(SENSOR_READINGS, measured_levels),
        process_batch,
        last_batch=True,
        ordered_by=["seq"],
    )
    return sink.read()


def level_jump_alerts(
    spark: SparkSession, input_dir: str, *, jump: float = 10.0
) -> DataFrame:
    """Alert when consecutive levels differ by more than `jump`, indicating a surge or a fault."""
    timeline = Timeline.of(
        read_valid_levels(spark, input_dir), SENSOR_KEYS, EVENT_TIME_ORDER
    )
    lagged = timeline.scan(previous_vc=previous("vc")).rows
    return lagged.filter(F.abs(F.col("vc") - F.col("previous_vc")) > jump)


def silent_sensor_alerts(
    spark: SparkSession, input_dir: str, *, silence_ms: int = 1000 * HOUR
) -> DataFrame:
    """Alert when a sensor is inactive for more than `silence_ms`, and report when it resumed.

    Uses collector arrival times, since sensor clocks may be wrong. `resumed_ms` is null if the
    sensor is still inactive. The log's latest arrival time is treated as the current time.
    """
    readings = identified(read_log(spark, input_dir, SENSOR_READINGS), "arrival_ms")
    sessions = materialize(
        sessionize(readings, SENSOR_KEYS, "arrival_ms", silence_ms, {})
    )
    (now,) = sessions.agg(F.max("session_end") - silence_ms).first()
    timeline = Timeline.of(sessions, SENSOR_KEYS, ["session_start"])
    gaps = timeline.scan(resumed_ms=next_value("session_start")).rows
    return gaps.filter(F.col("session_end") < F.lit(now)).select(
        *SENSOR_KEYS,
        (F.col("session_end") - silence_ms).alias("last_ms"),
        F.col("session_end").alias("alert_ms"),
        "resumed_ms",
    )


def delayed_reminders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    delay_ms: int = 5_000,
) -> DataFrame:
    """Fire a reminder `delay_ms` after each reading arrives, deduplicated by sensor and due time.

    The clock is the latest arrival time in the stream.
    """
    job = StreamJob(spark, input_dir, output_dir, feed)
    sink = AppendTable(job.output / "reminders", "sensor_id string, due_ms bigint")
    timer_keys = ["due_ms", "sensor_id"]

    def process_batch(batch: MicroBatch) -> None:
        clock = batch.advance_clock("arrival_ms")
        timers = batch.rows.select(
            "sensor_id", (F.col("arrival_ms") + delay_ms).alias("due_ms")
        )
        new_timers = deduplicate_across_batches(
            batch, timers, timer_keys, period=1000 * MINUTE
        )
        sink.write(
            fire_timers(batch, new_timers, timer_keys, "due_ms", clock), batch.id
        )

    readings = job.read(SENSOR_READINGS, lambda df: identified(df, "arrival_ms"))
    job.run(readings, process_batch, last_batch=True)
    return sink.read()


def first_reading_deadline(
    spark: SparkSession, input_dir: str, *, delay: int = 1
) -> DataFrame:
    """Return one deadline per sensor: the event time of its first-arriving reading plus `delay`."""
    return (
        read_timestamped_readings(spark, input_dir)
        .groupBy(*SENSOR_KEYS)
        .agg(
            F.min("seq").alias("first_seq"),
            (F.min_by("ts", "seq") + delay).alias("deadline_ts"),
        )
    )


def _as_alerts(deadlines: DataFrame) -> DataFrame:
    return deadlines.selectExpr("sensor_id", "seq AS armed_seq", "deadline AS alert_ts")
