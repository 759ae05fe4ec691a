"""Idempotent inserts into a relational table over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def insert_missing_rows(
    df: DataFrame,
    url: str,
    table: str,
    id_col: str,
    *,
    connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Insert the rows whose numeric `id_col` is not yet in the table, which must already exist.

    The write is idempotent, so a restarted stream can safely replay its last batch. Only IDs
    within the range of `df` are read back. Make `id_col` the primary key so that the database
    also rejects duplicates from a task that runs twice.
    """
    min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return
    jdbc_properties = {**(properties or {}), "numPartitions": str(connections)}
    existing = df.sparkSession.read.jdbc(
        url, table, id_col, min_id, max_id + 1, connections, properties=jdbc_properties
    )
    existing_ids = existing.filter(F.col(id_col).between(min_id, max_id)).select(id_col)
    df.join(existing_ids, id_col, "left_anti").write.jdbc(
        url, table, "append", jdbc_properties
    )
