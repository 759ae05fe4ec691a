"""Jobs that write logs as independently readable shards under `shards/shard=<n>`.

There is no shuffle: each task writes its own rows across all shards, so a hot key skews shard
size without creating a straggler task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.routing import SHARD, with_shard
from millrace.scratch import output_folder
from millrace.sinks.files import write_table
from millrace.sources.logs import SENSOR_READINGS, USER_BEHAVIOR, read_log


def shard_by_sensor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    shards: int = 16,
) -> DataFrame:
    """Shard the readings by sensor ID and return each row's shard assignment."""
    sharded = with_shard(
        read_log(spark, input_dir, SENSOR_READINGS), ["sensor_id"], shards
    )
    written = write_table(
        sharded, output_folder(spark, output_dir) / "shards", split_by=SHARD
    )
    return written.select("seq", "sensor_id", SHARD)


def rebalance_behavior(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    shards: int = 16,
) -> DataFrame:
    """Shard the user behavior log evenly and return each row's shard assignment."""
    sharded = with_shard(read_log(spark, input_dir, USER_BEHAVIOR), ["seq"], shards)
    written = write_table(
        sharded, output_folder(spark, output_dir) / "shards", split_by=SHARD
    )
    return written.select("seq", "item_id", SHARD)
