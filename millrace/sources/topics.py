"""Read text lines from a Kafka topic. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# `seq` packs the Kafka partition into its low bits and the offset into the remaining bits.
_PARTITION_BITS = 16


def messages_as_lines(messages: DataFrame) -> DataFrame:
    """Convert Kafka records to `seq`, `line` and `arrival_ms` columns.

    `seq` is stable across redeliveries and increases monotonically within each partition.
    """
    return messages.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias("seq"),
        F.col("value").cast("string").alias("line"),
        F.unix_millis("timestamp").alias("arrival_ms"),
    )


def read_kafka(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream lines from `topic`, starting at the latest offsets unless overridden in `options`."""
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
    }
    return messages_as_lines(
        spark.readStream.load(format="kafka", **{**defaults, **options})
    )
