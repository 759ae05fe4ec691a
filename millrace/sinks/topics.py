"""Sinks that publish text lines as messages to Kafka or to a file-backed topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.locations import Location
from millrace.sinks.tables import AppendTable


def lines_as_messages(lines: DataFrame, *, keep_null: bool = False) -> DataFrame:
    """Convert each `line` to a message with a null `key` and a UTF-8 encoded `value`."""
    return lines.filter(F.isnotnull("line") | keep_null).select(
        F.lit(None).cast("binary").alias("key"),
        F.col("line").cast("binary").alias("value"),
    )


def open_topic_table(root: Location, topic: str) -> AppendTable:
    """Open the table backing `topic`. Republishing a batch does not create duplicates."""
    return AppendTable(root / topic, "key binary, value binary")


def write_kafka(
    messages: DataFrame,
    servers: str,
    topic: str,
    *,
    connector: str = "kafka",
    **options: str,
) -> StreamingQuery | None:
    """Publish messages to Kafka with at-least-once delivery. Requires Spark's Kafka connector.

    For a streaming DataFrame, this starts and returns the query; pass a `checkpointLocation`.
    """
    kafka_options = {"kafka.bootstrap.servers": servers, "topic": topic, **options}
    if messages.isStreaming:
        return messages.writeStream.start(format=connector, **kafka_options)
    return messages.write.save(format=connector, **kafka_options)
