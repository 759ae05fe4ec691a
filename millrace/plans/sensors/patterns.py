"""Pattern matching across sensors. All readings form one sequence, ordered by time and arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.patterns import (
    Step,
    match_followed_by_any,
    match_sequence,
    match_times,
    match_until,
)
from millrace.plans.sensors.readings import read_valid_levels
from millrace.sources.logs import EVENT_TIME_ORDER

# Two gauges on the same river.
FIRST_GAUGE, SECOND_GAUGE = "sensor_1", "sensor_2"


def pattern_single_event(
    spark: SparkSession, input_dir: str, *, sensor: str = FIRST_GAUGE
) -> DataFrame:
    """Match every reading from `sensor` with a single pattern step named `begin`."""
    step = Step("begin", _is_from_sensor(sensor))
    matches = match_sequence(
        read_valid_levels(spark, input_dir), [], EVENT_TIME_ORDER, [step]
    )
    return matches.select(
        "begin.seq", F.lit(step.name).alias("step"), "begin.ts", "begin.vc"
    )


def pattern_next(
    spark: SparkSession,
    input_dir: str,
    *,
    sensor: str = FIRST_GAUGE,
    level: float = 60.0,
) -> DataFrame:
    """Find readings from `sensor` immediately followed by any sensor's reading at `level`."""
    steps = [
        Step("first", _is_from_sensor(sensor)),
        Step("second", F.col("vc") == level, adjacent=True),
    ]
    matches = match_sequence(
        read_valid_levels(spark, input_dir), [], EVENT_TIME_ORDER, steps
    )
    return matches.select(
        *_pair_columns(), F.col("second.sensor_id").alias("second_sensor_id")
    )


def pattern_followed_by(
    spark: SparkSession,
    input_dir: str,
    *,
    sensor: str = FIRST_GAUGE,
    other: str = SECOND_GAUGE,
) -> DataFrame:
    """Pair each reading from `sensor` with the first subsequent reading from `other`."""
    steps = _sensor_pair_pattern(sensor, other)
    matches = match_sequence(
        read_valid_levels(spark, input_dir).drop("vc"), [], EVENT_TIME_ORDER, steps
    )
    return matches.select(*_pair_columns())


def pattern_followed_by_any(
    spark: SparkSession,
    input_dir: str,
    *,
    sensor: str = FIRST_GAUGE,
    other: str = SECOND_GAUGE,
    within: int = 3,
) -> DataFrame:
    """Pair each reading from `sensor` with every later one from `other` within the time limit."""
    readings = read_valid_levels(spark, input_dir).drop("vc")
    matches = match_followed_by_any(
        readings, [], EVENT_TIME_ORDER, *_sensor_pair_pattern(sensor, other), within
    )
    return matches.select(*_pair_columns())


def pattern_within(
    spark: SparkSession, input_dir: str, *, sensor: str = FIRST_GAUGE, within: int = 3
) -> DataFrame:
    """Find pairs of consecutive readings from `sensor` less than `within` seconds apart."""
    readings = read_valid_levels(spark, input_dir).drop("vc")
    matches = match_sequence(
        readings, [], EVENT_TIME_ORDER, _sensor_pair_pattern(sensor, sensor), within
    )
    return matches.select(*_pair_columns())


def pattern_times(
    spark: SparkSession,
    input_dir: str,
    *,
    sensor: str = FIRST_GAUGE,
    times: tuple[int, int] = (2, 3),
) -> DataFrame:
    """Return each run of `sensor` readings whose length is in the `times` range, with its levels."""
    step = Step("run", _is_from_sensor(sensor))
    return match_times(
        read_valid_levels(spark, input_dir), [], EVENT_TIME_ORDER, step, times
    ).select(
        F.element_at("run", 1)["seq"].alias("first_seq"),
        F.size("run").alias("readings"),
        F.element_at("run", -1)["seq"].alias("last_seq"),
        F.col("run.vc").alias("levels"),
    )


def pattern_until(
    spark: SparkSession,
    input_dir: str,
    *,
    sensor: str = FIRST_GAUGE,
    stop_above: float = 30.0,
) -> DataFrame:
    """Find every run of readings from `sensor` during which no sensor exceeds `stop_above`."""
    readings = read_valid_levels(spark, input_dir)
    runs = match_until(
        readings,
        [],
        EVENT_TIME_ORDER,
        _is_from_sensor(sensor),
        F.col("vc") > stop_above,
    )
    return runs.selectExpr(
        "first.seq AS first_seq", "last.seq AS last_seq", "events AS readings"
    )


def _is_from_sensor(sensor: str) -> Column:
    return F.col("sensor_id") == sensor


def _sensor_pair_pattern(sensor: str, other: str) -> list[Step]:
    return [
        Step("first", _is_from_sensor(sensor)),
        Step("second", _is_from_sensor(other)),
    ]


def _pair_columns() -> list[Column]:
    return [
        F.col("first.seq").alias("first_seq"),
        F.col("second.seq").alias("second_seq"),
        (F.col("second.ts") - F.col("first.ts")).alias("gap_seconds"),
    ]
