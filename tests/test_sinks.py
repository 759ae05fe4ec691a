import json
import random
import uuid
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from millrace.locations import Location
from millrace.scratch import materialize, scratch_folder, temporary_tables
from millrace.sinks.documents import DocumentIndex
from millrace.sinks.files import write_table
from millrace.sinks.jdbc import insert_missing_rows
from millrace.sinks.tables import (
    AppendTable,
    CounterTable,
    SnapshotTable,
    UpsertTable,
    VersionedTable,
    read_table,
)
from millrace.sinks.writers import RedisHashWriter, ElasticsearchWriter, write_rows
from tests.comparing import create_dataframe, in_order, collect_sorted_rows

SCHEMA = "key string, n bigint"


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, tmp_path / "table")


@pytest.fixture
def frame(spark):
    return lambda *rows: create_dataframe(spark, rows, SCHEMA)


def test_append_table_writes_are_idempotent_and_atomic(spark, folder, frame):
    table = AppendTable(folder, SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.write(frame(("a", 1)), 0)
    table.write(frame(("again", 1)), 0)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.write(frame(("b", 1), ("c", 0)).withColumn("n", F.expr("1 div n")), 1)
    table.write(frame(("d", 2)), 1)
    assert collect_sorted_rows(table.read(before=1)) == [("a", 1)]
    assert collect_sorted_rows(spark.read.parquet(folder.path)) == [
        ("a", 1, 0),
        ("d", 2, 1),
    ]


def test_snapshot_table_returns_only_latest_batch(spark, folder, frame):
    table = SnapshotTable(folder, SCHEMA, file_format="csv", options={"sep": ";"})
    for batch_id in range(3):
        table.write(frame(("a", batch_id)), batch_id)
    assert collect_sorted_rows(read_table(spark, folder.path)) == [("a", 2)]
    assert [location.path for location in table.superseded()] == [
        f"{folder.path}/batch=0"
    ]


@pytest.mark.parametrize("merge_every", [2, 3, 16])
def test_upserts_and_deletes_survive_compaction(spark, folder, frame, merge_every):
    table = UpsertTable(folder, SCHEMA, ["key"], merge_every=merge_every)
    rng, keys, expected = random.Random(1), [None, *"abcde"], []
    for batch_id in (0, 1, 2, 4, 5, 6, 7, 8, 9):
        upserts = [
            (key, batch_id + offset)
            for key in rng.sample(keys, 2)
            for offset in (0, 100)
        ]
        deletes = [(key, 0) for key in rng.sample(keys, 2)]
        table.write(frame(*upserts), batch_id, removed=frame(*deletes))
        assert collect_sorted_rows(table.read(before=batch_id)) == expected
        expected = in_order(
            upserts + [row for row in expected if row[0] not in dict(upserts + deletes)]
        )
    assert collect_sorted_rows(read_table(spark, folder.path)) == expected
    lookup_keys_df = frame((None, 0), (None, 0), ("a", 0)).select("key")
    assert collect_sorted_rows(table.lookup(lookup_keys_df)) == [
        row for row in expected if row[0] in (None, "a")
    ]


def test_counter_table_sums_increments_from_compacted_batches(spark, folder, frame):
    table = CounterTable(folder, SCHEMA, ["key"], merge_every=2)
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        table.write(frame(("a", 1), (None, batch_id)), batch_id)
    totals_df = read_table(spark, folder.path)
    assert collect_sorted_rows(totals_df) == [(None, 21), ("a", 7)]
    assert {Path(file).parent.name[-1] for file in totals_df.inputFiles()} == set("356")
    assert [location.path[-1] for location in table.superseded()] == list("0124")


def test_versioned_table_keeps_highest_version_regardless_of_write_order(
    spark, folder, frame
):
    table = VersionedTable(folder, SCHEMA, ["key"], "n")
    table.write(frame(("a", 9), ("b", 1)), 0)
    table.write(frame(("a", 2), ("b", 3)), 1)
    assert collect_sorted_rows(read_table(spark, folder.path)) == [("a", 9), ("b", 3)]


def test_document_index_upserts_changed_documents(spark, folder):
    index = DocumentIndex(folder, "notes", "text string")
    for text_by_id in ({1: "old", 2: "same"}, {1: "new", 2: "same"}):
        rows = [(doc_id, (text,)) for doc_id, text in text_by_id.items()]
        index.put(
            spark.createDataFrame(rows, "doc_id bigint, document struct<text: string>")
        )
    assert collect_sorted_rows(index.read(), "doc_id", "document.text") == [
        (1, "new"),
        (2, "same"),
    ]


def test_write_table_does_not_overwrite_existing_output(folder, frame):
    written_df = write_table(frame(("a", 1)), folder)
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(frame(("b", 2)), folder)
    assert collect_sorted_rows(written_df) == [("a", 1)]


def test_temporary_tables_deletes_only_tables_materialized_in_scope(spark, frame):
    existing_df = materialize(frame(("a", 1)))
    with temporary_tables():
        output_df = write_table(
            materialize(existing_df), scratch_folder(spark, "output")
        )
        scratch_files = materialize(existing_df).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in scratch_files)
    assert scratch_files and not any(
        Location(spark, file).exists() for file in scratch_files
    )
    assert (
        collect_sorted_rows(existing_df) == collect_sorted_rows(output_df) == [("a", 1)]
    )


def test_jdbc_insert_is_idempotent(spark, jdbc_url, frame):
    frame().write.jdbc(jdbc_url, "counts")
    for rows in ([("a", 1), ("a", 2)], [("a", 2), ("", 3)], []):
        insert_missing_rows(frame(*rows), jdbc_url, "counts", "n", connections=2)
    assert collect_sorted_rows(spark.read.jdbc(jdbc_url, "counts")) == [
        ("", 3),
        ("a", 1),
        ("a", 2),
    ]


@pytest.fixture
def recorder(tmp_path):
    """Return a fake Redis/Elasticsearch client class that saves its calls to disk on close."""

    class RecordingClient:
        def __init__(self):
            self.calls = []

        def hset(self, name, mapping):
            self.calls.append([name, mapping])

        def bulk(self, operations):
            self.calls.append(operations)
            return {"errors": {"data": "refused"} in operations}

        def close(self):
            (tmp_path / uuid.uuid4().hex).write_text(json.dumps(self.calls))

        @staticmethod
        def saved_calls():
            return [
                call
                for path in tmp_path.iterdir()
                for call in json.loads(path.read_text())
            ]

    return RecordingClient


def test_redis_hash_writer_sets_fields(spark, recorder):
    write_rows(
        spark.sql("SELECT 'colour' AS field, '007' AS value"),
        RedisHashWriter(recorder, "shop"),
    )
    assert recorder.saved_calls() == [["shop", {"colour": "007"}]]


def test_elasticsearch_writer_sends_ids_and_raises_on_rejected_documents(
    spark, recorder
):
    def index_document(text):
        document_df = spark.createDataFrame(
            [(5, (text,))], "doc_id bigint, document struct<data: string>"
        )
        write_rows(document_df, ElasticsearchWriter(recorder, "levels"))

    index_document("fine")
    action = {"index": {"_index": "levels", "_id": "5"}}
    assert recorder.saved_calls() == [[action, {"data": "fine"}]]
    with pytest.raises(Exception, match="rejected some documents"):
        index_document("refused")
    assert len(recorder.saved_calls()) == 2
