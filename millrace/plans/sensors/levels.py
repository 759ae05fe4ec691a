"""Water level jobs: routing by severity band, running aggregates and per-sensor profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.keyed import collect_latest_rows
from millrace.operators.measures import Measure, first_so_far, max_so_far
from millrace.operators.reducing import CombineFn, running_reduce
from millrace.operators.routing import ROUTE, assign_routes, select_routes
from millrace.operators.running import running_sum
from millrace.operators.timeline import Timeline
from millrace.plans.sensors.readings import (
    SENSOR_KEYS,
    measured_levels,
    read_valid_levels,
)
from millrace.scratch import output_folder
from millrace.sinks.files import write_table
from millrace.sinks.tables import AppendTable, UpsertTable
from millrace.sources.logs import SENSOR_READINGS
from millrace.streaming.batches import MicroBatch
from millrace.streaming.feeds import REPLAY, Feed
from millrace.streaming.jobs import StreamJob
from millrace.streaming.scans import scan_batch

# Inclusive lower bound, in centimetres, of each band above normal.
_BAND_THRESHOLDS = {"alarm": 40, "warn": 30}
BANDS = (*_BAND_THRESHOLDS, "normal")
_BAND_COUNT_COLUMNS = {band: f"{band}_count" for band in BANDS}


def route_by_level(readings: DataFrame) -> DataFrame:
    """Add a `route` column that classifies each reading as alarm, warn or normal."""
    conditions = {
        band: F.col("vc") >= threshold for band, threshold in _BAND_THRESHOLDS.items()
    }
    return assign_routes(readings, conditions, default="normal")


def sensor_level_routing(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `readings` table, partitioned by `route` (alarm, warn or normal)."""
    routed = route_by_level(read_valid_levels(spark, input_dir))
    return write_table(
        routed, output_folder(spark, output_dir) / "readings", split_by=ROUTE
    )


def below_alarm_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the union of the normal and warn routes."""
    routed = route_by_level(read_valid_levels(spark, input_dir))
    return select_routes(routed, "normal", "warn").drop("seq")


def sensor_running_max(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the sensor's running maximum level and first timestamp for each reading."""
    timeline = Timeline.of(read_valid_levels(spark, input_dir), SENSOR_KEYS, ["seq"])
    return timeline.scan(**_peak_measures()).rows.drop("ts", "vc")


def sensor_running_max_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
) -> DataFrame:
    """Append the sensor's running maximum level to `peaks` for each streamed reading."""
    job = StreamJob(spark, input_dir, output_dir, feed)
    peaks = AppendTable(
        job.output / "peaks",
        "seq bigint, sensor_id string, first_ts bigint, max_vc double",
    )

    def append_peaks(batch: MicroBatch) -> None:
        peaks.write(scan_batch(batch, SENSOR_KEYS, "seq", **_peak_measures()), batch.id)

    job.run(
        job.read(SENSOR_READINGS, measured_levels), append_peaks, ordered_by=["seq"]
    )
    return peaks.read()


def sensor_running_sum(
    spark: SparkSession,
    input_dir: str,
    *,
    combine: CombineFn | None = None,
    associative: bool = False,
) -> DataFrame:
    """Compute the running sum of each sensor's levels in arrival order.

    `combine(acc, level)` replaces addition. See `running_reduce` for `combine` and `associative`.
    """
    levels = read_valid_levels(spark, input_dir).drop("ts")
    if combine is None:
        return running_sum(levels, SENSOR_KEYS, ["seq"], "vc", "total_vc").drop("vc")
    return running_reduce(
        levels, SENSOR_KEYS, ["seq"], "vc", combine, "total_vc", associative=associative
    ).drop("vc")


def sensor_state_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    recent: int = 5,
) -> DataFrame:
    """Maintain each sensor's profile: latest level, last `recent` levels and counts per band.

    Each micro-batch upserts the changed profiles into the `profiles` table.
    """
    job = StreamJob(spark, input_dir, output_dir, feed)
    profiles = UpsertTable(
        job.output / "profiles",
        "sensor_id string, recent array<struct<seq: bigint, vc: double>>, "
        "alarm_count bigint, warn_count bigint, normal_count bigint",
        SENSOR_KEYS,
    )

    def upsert_profiles(batch: MicroBatch) -> None:
        existing = profiles.lookup(batch.rows.select(*SENSOR_KEYS), before=batch.id)
        profiles.write(_merge_profiles(existing, batch.rows, recent), batch.id)

    levels = job.read(
        SENSOR_READINGS, lambda readings: measured_levels(readings).drop("ts")
    )
    job.run(levels, upsert_profiles)
    latest = F.element_at("recent", -1)
    return profiles.read().select(
        *SENSOR_KEYS,
        latest["seq"].alias("last_seq"),
        latest["vc"].alias("last_vc"),
        F.col("recent.vc").alias("recent_vc"),
        *_BAND_COUNT_COLUMNS.values(),
    )


def _peak_measures() -> dict[str, Measure]:
    return {"first_ts": first_so_far("ts"), "max_vc": max_so_far("vc")}


def _merge_profiles(existing: DataFrame, readings: DataFrame, recent: int) -> DataFrame:
    band_flags = [
        (F.col(ROUTE) == band).cast("int").alias(name)
        for band, name in _BAND_COUNT_COLUMNS.items()
    ]
    counts = (
        route_by_level(readings)
        .select(*SENSOR_KEYS, *band_flags)
        .unionByName(existing.drop("recent"))
        .groupBy(*SENSOR_KEYS)
        .agg(*[F.sum(name).alias(name) for name in _BAND_COUNT_COLUMNS.values()])
    )
    levels = readings.unionByName(existing.select(*SENSOR_KEYS, F.inline("recent")))
    return collect_latest_rows(levels, SENSOR_KEYS, "seq", recent, "recent").join(
        counts, list(SENSOR_KEYS)
    )
