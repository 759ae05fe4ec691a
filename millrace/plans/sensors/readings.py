"""Input filters for sensor jobs. Sensor IDs are compared exactly; an empty string is a valid ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.columns import is_finite, all_not_null
from millrace.sources.logs import SENSOR_READINGS, read_log

SENSOR_KEYS = ("sensor_id",)


def identified(readings: DataFrame, *more: str) -> DataFrame:
    """Drop rows with a null sensor ID and select `seq`, `sensor_id` and the columns in `more`."""
    return readings.filter(all_not_null("sensor_id")).select("seq", "sensor_id", *more)


def stamped(readings: DataFrame, *more: str) -> DataFrame:
    """Drop rows with a null sensor ID or timestamp; select `seq`, `sensor_id`, `ts` and `more`."""
    return readings.filter(all_not_null("sensor_id", "ts")).select(
        "seq", "sensor_id", "ts", *more
    )


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null sensor ID, a non-null timestamp and a finite level."""
    return readings.filter(all_not_null("sensor_id", "ts") & is_finite("vc"))


def measured_levels(readings: DataFrame) -> DataFrame:
    """Return the `seq`, `sensor_id`, `ts` and `vc` columns of the valid readings."""
    return filter_valid_readings(readings).drop("arrival_ms")


def read_timestamped_readings(
    spark: SparkSession, input_dir: str, *more: str
) -> DataFrame:
    """Read the sensor log, keeping rows with a sensor ID and timestamp (see `stamped`)."""
    return stamped(read_log(spark, input_dir, SENSOR_READINGS), *more)


def read_valid_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the sensor log, keeping only valid readings (see `measured_levels`)."""
    return measured_levels(read_log(spark, input_dir, SENSOR_READINGS))
