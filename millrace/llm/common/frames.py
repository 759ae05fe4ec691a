"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.scratch import materialize, temporary_tables
from millrace.session import default_settings, get_shuffle_partitions

# Shuffle files are never read again once a result is materialized, so clean them up without
# waiting for garbage collection.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def store(rows: DataFrame) -> DataFrame:
    """Materialize to the shared directory to truncate lineage, and clean up shuffle files."""
    with default_settings(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize(rows)


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate tables."""
    outer_context = copy_context()
    with temporary_tables():
        return outer_context.run(store, compute())


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic bucket ID in `[0, num_buckets)`."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")


def add_index_within_group(
    rows: DataFrame, group_col: str, id_cols: Sequence[str], index_col: str
) -> DataFrame:
    """Add `index_col`, a contiguous zero-based row index within each non-null `group_col` group.

    To avoid skew from large groups, rows are salted with a hash of `id_cols` and numbered within
    each salt bucket. Each bucket is then offset by the row count of the group's preceding buckets.
    """
    salt_col = unique_column_name(rows, "lane")
    offset_col = unique_column_name(rows, "first")
    salted_df = rows.withColumn(
        salt_col, hash_bucket(get_shuffle_partitions(rows.sparkSession), *id_cols)
    )
    counts_df = salted_df.groupBy(group_col, salt_col).agg(
        F.count("*").alias(offset_col)
    )
    offset = F.sum(offset_col).over(
        Window.partitionBy(group_col).orderBy(salt_col)
    ) - F.col(offset_col)
    local_index = (
        F.row_number().over(Window.partitionBy(group_col, salt_col).orderBy(*id_cols))
        - 1
    )
    return (
        salted_df.withColumn(index_col, local_index)
        .join(counts_df.withColumn(offset_col, offset), [group_col, salt_col])
        .withColumn(index_col, F.col(index_col) + F.col(offset_col))
        .drop(salt_col, offset_col)
    )
