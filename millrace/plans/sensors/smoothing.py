"""Apply a custom stateful rule per sensor. The default is a smoothed alarm with hysteresis."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.keyed_rules import KeyedRule, apply_rule
from millrace.plans.sensors.readings import (
    SENSOR_KEYS,
    measured_levels,
    read_valid_levels,
)
from millrace.sinks.tables import AppendTable
from millrace.sources.logs import SENSOR_READINGS
from millrace.streaming.batches import MicroBatch
from millrace.streaming.feeds import REPLAY, Feed
from millrace.streaming.jobs import StreamJob
from millrace.streaming.rules import apply_rule_to_batch

# Smoothed levels, in centimetres, that trigger and clear the alarm. The gap prevents flapping.
ALARM_FROM, ALL_CLEAR_BELOW = 40, 30


def _smooth(state: tuple | None, reading: Any) -> tuple[tuple, list[tuple]]:
    smoothed, alarm_active = reading.vc, False
    if state is not None:
        smoothed = 0.5 * state[0] + 0.5 * reading.vc
        alarm_active = state[1]
    alarm_active = smoothed >= (ALL_CLEAR_BELOW if alarm_active else ALARM_FROM)
    return (smoothed, alarm_active), [
        (reading.seq, reading.sensor_id, smoothed, alarm_active)
    ]


SMOOTHED_ALARM_RULE = KeyedRule(
    _smooth,
    state="smoothed_vc double, alarm boolean",
    output="seq bigint, sensor_id string, smoothed_vc double, alarm boolean",
)


def smoothed_level_alarms(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    rule: KeyedRule = SMOOTHED_ALARM_RULE,
) -> DataFrame:
    """Append the sensor's smoothed level and alarm state to `alarms` for each streamed reading.

    Smoothing uses an exponential moving average with alpha = 0.5. The alarm triggers at 40 cm and
    clears only below 30 cm. A custom `rule` replaces both the smoothing and the alarm logic, and
    receives each sensor's `seq, sensor_id, ts, vc` rows in arrival order.
    """
    job = StreamJob(spark, input_dir, output_dir, feed)
    alarms = AppendTable(job.output / "alarms", rule.output)

    def append_alarms(batch: MicroBatch) -> None:
        alarms.write(apply_rule_to_batch(batch, SENSOR_KEYS, "seq", rule), batch.id)

    job.run(
        job.read(SENSOR_READINGS, measured_levels), append_alarms, ordered_by=["seq"]
    )
    return alarms.read()


def smoothed_level_history(
    spark: SparkSession, input_dir: str, *, rule: KeyedRule = SMOOTHED_ALARM_RULE
) -> DataFrame:
    """Run the batch equivalent of `smoothed_level_alarms`, for example to backtest a rule."""
    return apply_rule(read_valid_levels(spark, input_dir), SENSOR_KEYS, ["seq"], rule)
