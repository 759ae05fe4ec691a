"""Stateless operators that route, union, explode and shard DataFrames. All support streaming."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUTE = "route"
SHARD = "shard"


def assign_routes(
    df: DataFrame, rules: Mapping[str, Column], default: str
) -> DataFrame:
    """Add a `route` column with the name of the first matching rule, or `default` if none match."""
    cases = [F.when(condition, name) for name, condition in rules.items()]
    return df.withColumn(ROUTE, F.coalesce(*cases, F.lit(default)))


def select_routes(df: DataFrame, *routes: str) -> DataFrame:
    """Return the rows assigned to any of `routes`, in a single pass."""
    return df.filter(F.col(ROUTE).isin(*routes))


def tagged_union(feeds: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union all feeds by column name, with the feed name in `tag_col`. Missing columns are null."""
    tagged = [
        feed.select(F.lit(name).alias(tag_col), "*") for name, feed in feeds.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)


def flat_map(
    df: DataFrame,
    column: str,
    rule: Callable[[Column], Column],
    position_col: str,
    output_col: str,
) -> DataFrame:
    """Replace `column` by exploding the array that `rule` returns for it.

    Each element is stored in `output_col`, with its 1-based position in `position_col`.
    """
    other_cols = [name for name in df.columns if name != column]
    exploded = df.select(
        *other_cols, F.posexplode(rule(F.col(column))).alias(position_col, output_col)
    )
    return exploded.withColumn(position_col, F.col(position_col) + 1)


def with_shard(df: DataFrame, keys: Sequence[str], num_shards: int) -> DataFrame:
    """Add a deterministic `shard` column, from 0 to `num_shards - 1`, by hashing `keys`.

    Sharding by a unique column distributes rows evenly and, unlike random assignment, keeps a row
    in the same shard when its task is retried.
    """
    return df.withColumn(SHARD, F.pmod(F.xxhash64(*keys), num_shards).cast("int"))
