"""Retry-safe exports of text lines and sensor readings to external systems.

Each job persists its exported rows under its output directory. Jobs that accept a `writer` also
use it to send the same rows to an external store; see `millrace.sinks.writers`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.formatting import shortest_decimal
from millrace.operators.keyed import last_row_per_key
from millrace.plans.sensors.readings import measured_levels, read_valid_levels
from millrace.scratch import output_folder
from millrace.sinks.documents import DocumentIndex
from millrace.sinks.jdbc import insert_missing_rows
from millrace.sinks.tables import AppendTable, VersionedTable
from millrace.sinks.topics import lines_as_messages, open_topic_table
from millrace.sinks.writers import RowWriter, write_rows
from millrace.sources.logs import KEY_VALUE_LINES, SENSOR_READINGS, TEXT_LINES, read_log
from millrace.sources.records import is_ok, parse_records
from millrace.streaming.batches import MicroBatch
from millrace.streaming.feeds import REPLAY, Feed
from millrace.streaming.jobs import StreamJob

# Text format of a reading in the search index: sensor ID, timestamp and level.
_DOCUMENT_FORMAT = "WaterSensor(%s,%d,%s)"


def line_topic_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = "lines",
    publication: int = 0,
) -> DataFrame:
    """Publish every line as an unkeyed message and return the topic's payloads.

    Reruns with the same `publication` number are idempotent.
    """
    topic_table = open_topic_table(output_folder(spark, output_dir), topic)
    topic_table.write(
        lines_as_messages(read_log(spark, input_dir, TEXT_LINES)), publication
    )
    return topic_table.read().select(F.col("value").cast("string"))


def key_value_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    writer: RowWriter | None = None,
) -> DataFrame:
    """Upsert a stream of `field value` lines, keeping the row with the highest `seq` per field.

    Lines missing either part go to `quarantine`. `writer` receives the latest stored row for
    every field in a batch.
    """
    job = StreamJob(spark, input_dir, output_dir, feed)
    store = VersionedTable(
        job.output / "fields",
        "field string, value string, last_seq bigint",
        ["field"],
        "last_seq",
    )
    quarantine = AppendTable(
        job.output / "quarantine", "seq bigint, line string, status string"
    )

    def upsert_batch(batch: MicroBatch) -> None:
        updates = batch.rows.filter(is_ok()).select(
            "field", "value", F.col("seq").alias("last_seq")
        )
        quarantine.write(batch.rows.filter(~is_ok()), batch.id)
        store.write(last_row_per_key(updates, ["field"], "last_seq"), batch.id)
        if writer is not None:
            write_rows(
                store.lookup(updates.select("field"), before=batch.id + 1), writer
            )

    lines = job.read(KEY_VALUE_LINES)
    parsed = parse_records(
        lines, "field string, value string", " ", required=("field", "value")
    )
    job.run(parsed, upsert_batch)
    return store.read()


def sensor_document_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    index: str = "readings",
    writer: RowWriter | None = None,
) -> DataFrame:
    """Export each reading as a JSON document with a single `data` field, using `seq` as its ID."""
    text = F.format_string(
        _DOCUMENT_FORMAT, "sensor_id", "ts", shortest_decimal(F.col("vc"))
    )
    documents = read_valid_levels(spark, input_dir).select(
        F.col("seq").alias("doc_id"), F.struct(text.alias("data")).alias("document")
    )
    document_index = DocumentIndex(
        output_folder(spark, output_dir), index, "data string"
    )
    document_index.put(documents)
    if writer is not None:
        write_rows(documents, writer)
    return document_index.read().select("doc_id", "document.data")


def sensor_database_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    table: str = "sensor",
    jdbc_url: str | None = None,
    writer: RowWriter | None = None,
) -> DataFrame:
    """Insert a stream of readings into a table exactly once, even across restarts.

    `writer` and the table of the same name at `jdbc_url` receive `seq, id, ts, vc`, so they can
    deduplicate replayed batches on `seq`.
    """
    job = StreamJob(spark, input_dir, output_dir, feed)
    output_table = AppendTable(job.output / table, "id string, ts bigint, vc double")

    def insert_batch(batch: MicroBatch) -> None:
        if jdbc_url is not None:
            insert_missing_rows(batch.rows, jdbc_url, table, "seq")
        if writer is not None:
            write_rows(batch.rows, writer)
        output_table.write(batch.rows, batch.id)

    readings = job.read(SENSOR_READINGS, measured_levels)
    job.run(
        readings.select("seq", F.col("sensor_id").alias("id"), "ts", "vc"), insert_batch
    )
    return output_table.read()
