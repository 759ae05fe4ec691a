"""File-backed tables with exactly-once batch writes.

Batch `n` is committed by a single rename to the immutable directory `batch=n`. Rewriting a batch
is a no-op, and `read(before=n)` returns the table as it was before batch `n`. A micro-batch that
fails after writing only some of its tables can therefore be retried safely.

Each table stores metadata in its directory so that other programs can open it with `read_table`.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from millrace.locations import Location, WorkFolder
from millrace.operators.joins import join_on_keys
from millrace.operators.keyed import last_row_per_key
from millrace.session import empty_dataframe

_BATCH = "batch"
_TOMBSTONE = "_removed"
_METADATA_FILE = "_table.json"


class AppendTable:
    """An append-only table of all batches' rows. Any Spark reader can load its directory."""

    def __init__(
        self,
        folder: Location,
        schema: StructType | str,
        *,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.folder = folder
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._format = {"format": file_format, **(options or {})}
        self._arguments = {"file_format": file_format, "options": options}

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the declared columns of `df` as this batch, unless it is already committed."""
        self._commit(self._declared(df), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the table's current contents, or its contents before the given batch."""
        return self._load(self._current(before)).drop(_BATCH)

    def next_batch_id(self) -> int:
        """Return the last committed batch ID plus one, or 0 if there are no batches."""
        return max(self.folder.numbers(_BATCH), default=-1) + 1

    def superseded(self) -> list[Location]:
        """List batch directories no longer needed by new readers or a retry of the last batch."""
        batch_ids = self.folder.numbers(_BATCH)
        required_ids = set(self._current(before=batch_ids[-1])) if batch_ids else set()
        return [self._batch_folder(n) for n in batch_ids[:-1] if n not in required_ids]

    def _batch_folder(self, batch_id: int) -> Location:
        return self.folder / f"{_BATCH}={batch_id}"

    def _current(self, before: int | None) -> list[int]:
        """Return the IDs of the batches that make up the table's contents."""
        return [n for n in self.folder.numbers(_BATCH) if before is None or n < before]

    @property
    def _stored_fields(self) -> list[StructField]:
        return self.schema.fields

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)

    def _load(self, batch_ids: Sequence[int]) -> DataFrame:
        spark = self.folder.spark
        schema = StructType([*self._stored_fields, StructField(_BATCH, LongType())])
        if not batch_ids:
            return empty_dataframe(spark, schema)
        paths = [self._batch_folder(batch_id).path for batch_id in batch_ids]
        return spark.read.load(
            paths, schema=schema, basePath=self.folder.path, **self._format
        )

    def _commit(self, df: DataFrame, batch_id: int) -> None:
        def write_metadata(file: Location) -> None:
            metadata = {"kind": type(self).__name__, "schema": self.schema.toDDL()}
            file.write_text(json.dumps(metadata | self._arguments))

        def write_data(staging_dir: Location) -> None:
            df.write.save(staging_dir.path, **self._format)

        self.folder.commit(_METADATA_FILE, write_metadata)
        self.folder.commit(f"{_BATCH}={batch_id}", write_data)


class _ReplacingTable(AppendTable, ABC):
    """A table in which a batch can supersede earlier batches.

    In a job's `WorkFolder`, which has no external readers, superseded batches are retired.
    """

    @abstractmethod
    def _first_covered(self, batch_id: int) -> int:
        """Return the ID of the earliest batch that this batch covers."""

    def _current(self, before: int | None) -> list[int]:
        batch_ids = []
        batch_id = self.next_batch_id() if before is None else before
        while (batch_id := batch_id - 1) >= 0:
            if self._batch_folder(batch_id).exists():
                batch_ids.append(batch_id)
                batch_id = self._first_covered(batch_id)
        return batch_ids

    def _commit(self, df: DataFrame, batch_id: int) -> None:
        super()._commit(df, batch_id)
        if isinstance(self.folder, WorkFolder):
            for batch_dir in self.superseded():
                batch_dir.retire()


class SnapshotTable(_ReplacingTable):
    """A table in which each batch is a full snapshot. Suitable for tables that stay small."""

    def _first_covered(self, batch_id: int) -> int:
        return 0


class KeyedTable(_ReplacingTable, ABC):
    """A merge-on-read table whose batches contain changes by key.

    With `merge_every=16`, every 16th batch also compacts the previous 15, every 256th the previous
    255, and so on. Both the number of directories to read and the write amplification grow only
    logarithmically with the number of batches.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType | str,
        keys: Sequence[str],
        *,
        merge_every: int = 16,
        **storage_options,
    ):
        if merge_every < 2:
            raise ValueError("a merge takes at least two batches")
        super().__init__(folder, schema, **storage_options)
        self.keys = list(keys)
        self._merge_every = merge_every
        self._arguments |= {"keys": self.keys, "merge_every": merge_every}

    def read(self, before: int | None = None) -> DataFrame:
        batch_ids = self._current(before)
        return self._contents(self._load(batch_ids), len(batch_ids))

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching `keys_df`, which contains a subset of the key columns."""
        batch_ids = self._current(before)
        matched = join_on_keys(
            self._load(batch_ids), keys_df.distinct(), keys_df.columns, "left_semi"
        )
        return self._contents(matched, len(batch_ids))

    @abstractmethod
    def _merge(self, changes: DataFrame) -> DataFrame:
        """Merge the changes from multiple batches into a single batch of changes."""

    def _contents(self, changes: DataFrame, num_batches: int) -> DataFrame:
        """Resolve the full change history, stored in `num_batches` batches, into table rows."""
        return self._merge(changes)

    def _first_covered(self, batch_id: int) -> int:
        num_covered = 1
        while (batch_id + 1) % (num_covered * self._merge_every) == 0:
            num_covered *= self._merge_every
        return batch_id + 1 - num_covered

    def _commit(self, df: DataFrame, batch_id: int) -> None:
        first_id = self._first_covered(batch_id)
        if first_id < batch_id:
            covered_ids = [n for n in self._current(before=batch_id) if n >= first_id]
            changes = df.withColumn(_BATCH, F.lit(batch_id)).unionByName(
                self._load(covered_ids)
            )
            merged = (
                self._merge(changes)
                if first_id
                else self._contents(changes, len(covered_ids) + 1)
            )
            # Sort by key so that filters on the leading key can skip most data pages.
            df = merged.sortWithinPartitions(*self.keys)
        super()._commit(df, batch_id)


class UpsertTable(KeyedTable):
    """A table in which a batch's rows for a key replace all earlier rows for that key."""

    def write(
        self, df: DataFrame, batch_id: int, *, removed: DataFrame | None = None
    ) -> None:
        """Upsert `df` and delete the keys in `removed` that are not also in `df`."""
        changes = self._declared(df).withColumn(_TOMBSTONE, F.lit(None).cast("boolean"))
        if removed is not None:
            tombstones = removed.select(*self.keys, F.lit(True).alias(_TOMBSTONE))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(changes, batch_id)

    @property
    def _stored_fields(self) -> list[StructField]:
        return [*self.schema.fields, StructField(_TOMBSTONE, BooleanType())]

    def _merge(self, changes: DataFrame) -> DataFrame:
        recency_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(_BATCH))
        )
        return (
            changes.withColumn("_age", recency_rank)
            .filter(F.col("_age") == 1)
            .drop("_age", _BATCH)
        )

    def _contents(self, changes: DataFrame, num_batches: int) -> DataFrame:
        latest = self._merge(changes) if num_batches > 1 else changes
        return latest.filter(F.isnull(_TOMBSTONE)).select(*self.schema.names)


class VersionedTable(KeyedTable):
    """A table that keeps the row with the highest `version` per key, regardless of batch order."""

    def __init__(
        self,
        folder: Location,
        schema: StructType | str,
        keys: Sequence[str],
        version: str,
        **storage_options,
    ):
        super().__init__(folder, schema, keys, **storage_options)
        self._version = self._arguments["version"] = version

    def _merge(self, changes: DataFrame) -> DataFrame:
        return last_row_per_key(changes.drop(_BATCH), self.keys, self._version)


class CounterTable(KeyedTable):
    """A table that sums its non-key columns per key across batches."""

    def _merge(self, changes: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        return changes.groupBy(*self.keys).agg(*sums).select(*self.schema.names)


class HistoryTable(KeyedTable):
    """A table that retains the rows of all batches, compacted into a few directories."""

    def _merge(self, changes: DataFrame) -> DataFrame:
        return changes.drop(_BATCH)


_TABLE_TYPES = (
    AppendTable,
    SnapshotTable,
    UpsertTable,
    VersionedTable,
    CounterTable,
    HistoryTable,
)


def open_table(spark: SparkSession, path: str) -> AppendTable:
    """Open the table at `path` using its stored metadata."""
    folder = Location(spark, path)
    metadata = json.loads((folder / _METADATA_FILE).read_text())
    table_cls = {cls.__name__: cls for cls in _TABLE_TYPES}[metadata.pop("kind")]
    return table_cls(folder, **metadata)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of the table at `path`. Safe to call while its job is running."""
    return open_table(spark, path).read()
