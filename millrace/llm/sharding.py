"""Assign rows to shards using jump consistent hashing.

See Lamping and Veach, "A fast, minimal memory, consistent hash algorithm" (2014). A key's shard
depends only on the key and the shard count, so there is no hash ring to store. Growing from n to
n + 1 shards moves about 1 / (n + 1) of the rows, all of them to the new shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.common.frames import add_index_within_group

# The multiplier of the paper's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_consistent_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard for each 64-bit key. Each key takes about `ln(num_shards)` iterations."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * _MULTIPLIER + 1
        next_shard = np.floor(
            (shard_ids[active_indices] + 1) * (2.0**31 / ((state >> 33) + 1))
        )
        in_range = next_shard < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shard[in_range]
    return shard_ids


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the key's shard, from 0 to `num_shards - 1`.

    Keys are hashed as strings, so widening the key type does not change shard assignments. Null is
    treated like any other key.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError(f"there cannot be {num_shards} shards")

    @F.arrow_udf("int")
    def jump(keys: pa.Array) -> pa.Array:
        return pa.array(jump_consistent_hash(keys.to_numpy(), num_shards))

    # Make the result non-nullable so that joins do not evaluate the UDF again for a null check.
    return F.coalesce(jump(F.xxhash64(key.cast("string"))), F.lit(0))


def assign_shards(df: DataFrame, num_shards: int, *, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Rows with the same key share a shard but get distinct slots. Existing columns with the same
    names are overwritten, and empty input produces empty output.
    """
    sharded_df = df.withColumn("shard", shard_for_key(F.col(key), num_shards))
    return add_index_within_group(sharded_df, "shard", [key], "slot")


def rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, *, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to `new_num_shards`, with their new `shard`."""
    if new_num_shards < num_shards:
        raise ValueError("shards can only be appended")
    return df.withColumn("shard", shard_for_key(F.col(key), new_num_shards)).filter(
        F.col("shard") >= num_shards
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to `shard=<n>` partition directories, sorted by slot.

    Large shards are written by multiple tasks. The output path must not already exist.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
