"""Execution of user-defined Python code in tasks, for logic that Column expressions cannot cover."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class RecordMapper(ABC):
    """Transforms batches of records, with setup and teardown hooks that run once per task."""

    def open(self, partition_id: int) -> None:
        """Acquire any resources that `map` needs."""

    @abstractmethod
    def map(self, records: pd.DataFrame) -> pd.DataFrame:
        """Transform one batch of input records into zero or more output records."""

    def close(self) -> None:
        """Release the resources acquired in `open`. Also called when `map` fails."""


def map_records(
    df: DataFrame, mapper: RecordMapper, schema: StructType | str
) -> DataFrame:
    """Apply a copy of `mapper` to each partition of a batch or streaming DataFrame."""
    return df.mapInPandas(partial(_run_mapper, mapper), schema)


def _run_mapper(
    mapper: RecordMapper, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    mapper.open(TaskContext.get().partitionId())
    try:
        yield from map(mapper.map, batches)
    finally:
        mapper.close()
