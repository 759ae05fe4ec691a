"""Expose sensor readings as named tables and views for SQL access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.measures import count_so_far
from millrace.operators.running import counts_to_changelog
from millrace.plans.sensors.readings import (
    identified,
    measured_levels,
    read_valid_levels,
)
from millrace.scratch import output_folder
from millrace.sinks.tables import AppendTable
from millrace.sources.file_tables import (
    LOSSLESS_CSV_OPTIONS,
    register_csv_table,
    register_raw_table,
)
from millrace.sources.logs import SENSOR_READINGS
from millrace.streaming.batches import MicroBatch
from millrace.streaming.feeds import REPLAY, Feed
from millrace.streaming.jobs import StreamJob
from millrace.streaming.scans import scan_batch

_SENSOR_FILE_SCHEMA = "id string, timestamp bigint, vc double"


def sensor_table_select(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    sensor: str = "sensor_2",
) -> DataFrame:
    """Register the stream as the view `sensor_stream` and append `sensor`'s rows to `selected`."""
    job = StreamJob(spark, input_dir, output_dir, feed)
    readings = job.read(SENSOR_READINGS, measured_levels)
    readings.selectExpr("sensor_id AS id", "ts", "vc").createOrReplaceTempView(
        "sensor_stream"
    )
    filtered = spark.table("sensor_stream").filter(F.col("id") == sensor)
    sink = AppendTable(job.output / "selected", "id string, vc double, ts bigint")
    return job.fill(sink, filtered, "append")


def sensor_count_changelog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
) -> DataFrame:
    """Write a changelog of per-sensor reading counts, with a retraction and insert per update."""
    job = StreamJob(spark, input_dir, output_dir, feed)
    changelog = AppendTable(
        job.output / "changes", "seq bigint, is_add boolean, id string, ct bigint"
    )

    def append_changes(batch: MicroBatch) -> None:
        running_counts = scan_batch(batch, ["id"], "seq", ct=count_so_far())
        changelog.write(counts_to_changelog(running_counts, "ct"), batch.id)

    job.run(
        job.read(SENSOR_READINGS, _readings_with_id), append_changes, ordered_by=["seq"]
    )
    return changelog.read()


def sensor_count_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
) -> DataFrame:
    """Maintain per-sensor reading counts in a CSV table that each micro-batch overwrites.

    The `counts` directory contains only the latest snapshot. SQL can query the live counts through
    the streaming view `sensor_counts` and the snapshot through `saved_sensor_counts`, which is
    registered before the stream starts.
    """
    job = StreamJob(spark, input_dir, output_dir, feed)
    counts = (
        job.read(SENSOR_READINGS, _readings_with_id)
        .groupBy("id")
        .agg(F.count("*").alias("ct"))
    )
    counts.createOrReplaceTempView("sensor_counts")
    snapshot_dir = job.output / "counts"
    register_csv_table("saved_sensor_counts", "id string, ct bigint", snapshot_dir)

    def overwrite_counts(batch: MicroBatch) -> None:
        writer = batch.rows.write.options(**LOSSLESS_CSV_OPTIONS)
        versions = batch.state / "counts"
        versions.publish(
            f"batch={batch.id}", lambda staging: writer.csv(staging.path), snapshot_dir
        )
        spark.catalog.refreshTable("saved_sensor_counts")

    job.run(
        spark.sql("SELECT id, ct FROM sensor_counts"),
        overwrite_counts,
        output_mode="complete",
    )
    return spark.table("saved_sensor_counts")


def csv_table_insert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the valid readings to the CSV table `sensor_files` using `INSERT INTO`."""
    read_valid_levels(spark, input_dir).createOrReplaceTempView("measured_readings")
    table_dir = output_folder(spark, output_dir) / "sensor_files"
    register_csv_table("sensor_files", _SENSOR_FILE_SCHEMA, table_dir)
    spark.sql(
        "INSERT INTO sensor_files SELECT sensor_id, ts, vc FROM measured_readings"
    )
    return spark.table("sensor_files")


def csv_table_query(
    spark: SparkSession, input_dir: str, *, sql: str = "SELECT * FROM raw_sensor_files"
) -> DataFrame:
    """Register the valid rows of the raw sensor files as `raw_sensor_files` and run `sql`."""
    register_raw_table(
        spark, "raw_sensor_files", _SENSOR_FILE_SCHEMA, input_dir, required=("id",)
    )
    return spark.sql(sql)


def _readings_with_id(readings: DataFrame) -> DataFrame:
    return identified(readings).withColumnRenamed("sensor_id", "id")
