"""Readers for directories of plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.scratch import materialize


def read_lines(spark: SparkSession, path: str, *, streaming: bool = False) -> DataFrame:
    """Read the files at `path` as one row per `line`. Streaming reads also pick up new files."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path).withColumnRenamed("value", "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read each `line` with its `file` and the file modification time as `arrival_ms`.

    `seq` numbers the lines by file path and position, regardless of how Spark splits the files.
    Lines are counted locally within each split, so only one row per split is globally sorted.
    """
    metadata = F.col("_metadata")
    split_keys = ["file", "_split"]
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            metadata["file_path"].alias("file"),
            metadata["file_block_start"].alias("_split"),
            F.monotonically_increasing_id().alias("seq"),
            F.unix_millis(metadata["file_modification_time"]).alias("arrival_ms"),
            F.col("value").alias("line"),
        )
    )
    line_count = F.count("*")
    start_seq = F.sum(line_count).over(Window.orderBy(*split_keys)) - line_count
    offsets = materialize(
        lines.groupBy(*split_keys).agg((start_seq - F.min("seq")).alias("_shift"))
    )
    numbered = lines.join(offsets, split_keys).withColumn(
        "seq", F.col("seq") + F.col("_shift")
    )
    return numbered.drop("_split", "_shift")
