"""Intermediate tables in the folder that all executors share, `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from millrace.locations import Location
from millrace.sinks.files import write_table


class _ScratchTable(Location):
    """A uniquely named directory written by this process. No other location is ever deleted."""

    def discard(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


_temporary_tables: ContextVar[list[_ScratchTable] | None] = ContextVar(
    "temporary_tables", default=None
)


def scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique, unused path that is accessible to all executors."""
    return Location(spark, _scratch_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None) -> Location:
    """Return the job's output location: `output_dir`, or a scratch directory if it is None."""
    return (
        scratch_folder(spark, "output")
        if output_dir is None
        else Location(spark, output_dir)
    )


def materialize(df: DataFrame, *, split_by: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch directory and read it back.

    This truncates lineage in a way that survives executor loss, and gives Spark size statistics.
    """
    location = _ScratchTable(
        df.sparkSession, scratch_folder(df.sparkSession, "table").path
    )
    if (tables := _temporary_tables.get()) is not None:
        tables.append(location)
    return write_table(df, location, split_by=split_by)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Track the tables that `materialize` writes in this context and delete them on exit."""
    tables: list[_ScratchTable] = []
    token = _temporary_tables.set(tables)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for table in tables:
            table.discard()


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_scratch_folder().name


@cache
def _local_scratch_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="millrace-", ignore_cleanup_errors=True)
