"""Per-partition writers for external data stores.

A task can run twice, so these writers are intended for idempotent writes. Clients are created by
a `connect` factory, which keeps client dependencies and credentials out of the library.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, Row

_ROWS_PER_WRITE = 1_000


class RowWriter(ABC):
    """A writer that is opened once per task, receives its rows in chunks, and is then closed."""

    def open(self) -> None:
        """Acquire the resources that `write` needs."""

    @abstractmethod
    def write(self, rows: Sequence[Row]) -> None:
        """Durably write a chunk of rows."""

    def close(self) -> None:
        """Release the resources acquired by `open`. Also called when `write` fails."""


def write_rows(rows: DataFrame, writer: RowWriter) -> None:
    """Write each partition using its own copy of `writer`."""
    rows.foreachPartition(partial(_feed, writer))


def _feed(writer: RowWriter, rows: Iterator[Row]) -> None:
    writer.open()
    try:
        while chunk := list(islice(rows, _ROWS_PER_WRITE)):
            writer.write(chunk)
    finally:
        writer.close()


class _ClientWriter(RowWriter, ABC):
    def __init__(self, connect: Callable[[], Any]):
        self._connect = connect
        self._client = None

    def open(self) -> None:
        self._client = self._connect()

    def close(self) -> None:
        self._client.close()


class SqlStatementWriter(_ClientWriter):
    """Executes a parameterised statement per row on a DB-API connection.

    The statement should ignore or replace rows whose primary key already exists.
    """

    def __init__(self, connect: Callable[[], Any], statement: str):
        super().__init__(connect)
        self._statement = statement

    def write(self, rows: Sequence[Row]) -> None:
        self._client.cursor().executemany(self._statement, [tuple(row) for row in rows])
        self._client.commit()


class RedisHashWriter(_ClientWriter):
    """Writes each row's `field` and `value` to a single Redis hash.

    Write order across tasks is not guaranteed, so pass one row per field.
    """

    def __init__(self, connect: Callable[[], Any], hash_name: str):
        super().__init__(connect)
        self._hash_name = hash_name

    def write(self, rows: Sequence[Row]) -> None:
        self._client.hset(
            self._hash_name, mapping={row["field"]: row["value"] for row in rows}
        )


class ElasticsearchWriter(_ClientWriter):
    """Bulk-indexes each row's `document` in Elasticsearch under its `doc_id`."""

    def __init__(self, connect: Callable[[], Any], index: str):
        super().__init__(connect)
        self._index = index

    def write(self, rows: Sequence[Row]) -> None:
        operations = []
        for row in rows:
            operations.append(
                {"index": {"_index": self._index, "_id": str(row["doc_id"])}}
            )
            operations.append(row["document"].asDict(recursive=True))
        if self._client.bulk(operations=operations)["errors"]:
            raise RuntimeError(f"the index {self._index} rejected some documents")
