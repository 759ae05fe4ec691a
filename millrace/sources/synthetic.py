"""Seeded synthetic events for testing jobs at scale before real data is available."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Choices = Mapping[str, Sequence]


def generate_events(
    spark: SparkSession, num_rows: int, columns: Choices, seed: int = 0
) -> DataFrame:
    """Generate rows with `seq` and `columns`, each sampled uniformly from its range or list."""
    return _with_random_columns(spark.range(num_rows).toDF("seq"), columns, seed)


def generate_event_stream(
    spark: SparkSession, rows_per_batch: int, columns: Choices, seed: int = 0
) -> DataFrame:
    """Generate the same rows as `generate_events` as an unbounded stream."""
    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=rows_per_batch
    )
    return _with_random_columns(
        rate_stream.select(F.col("value").alias("seq")), columns, seed
    )


def _with_random_columns(df: DataFrame, columns: Choices, seed: int) -> DataFrame:
    return df.withColumns(
        {name: _random_column(name, columns[name], seed) for name in columns}
    )


def _random_column(name: str, choices: Sequence, seed: int) -> Column:
    index = F.pmod(F.xxhash64("seq", F.lit(name), F.lit(seed)), len(choices))
    if isinstance(choices, range):
        return index * choices.step + choices.start
    return F.get(F.lit(list(choices)), index.cast("int"))
