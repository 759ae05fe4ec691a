"""A directory of JSON documents that emulates a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.locations import Location
from millrace.sinks.tables import UpsertTable


class DocumentIndex:
    """Documents keyed by ID, stored as JSON lines like `{"doc_id": 1, "document": {...}}`."""

    def __init__(self, root: Location, name: str, fields: str):
        """`fields` is the document schema as a DDL string (`name type, ...`)."""
        schema = f"doc_id bigint, document struct<{fields}>"
        self._table = UpsertTable(root / name, schema, ["doc_id"], file_format="json")

    def put(self, documents: DataFrame) -> None:
        """Upsert each `document` by `doc_id`, skipping unchanged documents."""
        changed = documents.join(self.read(), ["doc_id", "document"], "left_anti")
        self._table.write(changed, self._table.next_batch_id())

    def read(self) -> DataFrame:
        """Return the latest document for each ID."""
        return self._table.read()
