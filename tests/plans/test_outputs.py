"""Tests for job side outputs, rerun behavior, and user-supplied functions and writers."""

import json
import sqlite3
from contextlib import closing
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.locations import Location
from millrace.operators.user_code import RecordMapper
from millrace.plans.catalog import JOBS
from millrace.plans.ingest.shop import FEED_SCHEMAS
from millrace.plans.specifications import load_specifications
from millrace.sinks.tables import read_table
from millrace.sinks.writers import SqlStatementWriter
from millrace.sources import logs
from millrace.sources.records import MalformedLineError
from millrace.streaming.feeds import Replay
from tests.comparing import (
    assert_matches_sql,
    create_dataframe,
    in_order,
    collect_sorted_rows,
)
from tests.odd_logs import write_logs

SQL_BY_JOB = load_specifications()


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def stored(spark, out):
    """Return a function that reads a job's output table with Spark's standard Parquet reader."""
    return lambda name: spark.read.parquet(f"{out}/{name}").drop("batch")


def test_ingest_writes_typed_table_per_feed_and_quarantines_invalid_lines(
    spark, odd_dir, out, stored
):
    result_df = JOBS["shop_feed_ingest"](spark, odd_dir, out)
    for feed, schema in FEED_SCHEMAS.items():
        feed_df = stored(feed)
        assert ", ".join(map(" ".join, feed_df.dtypes)) == f"seq bigint, {schema}"
        accepted_df = result_df.filter(
            (F.col("feed") == feed) & (F.col("status") == "ok")
        )
        assert collect_sorted_rows(feed_df) == collect_sorted_rows(
            accepted_df, *feed_df.columns
        )
    lines_df = logs.read_log(spark, odd_dir, logs.FEED_LINES).drop("feed")
    rejected_df = result_df.filter("status <> 'ok'").join(lines_df, "seq")
    assert collect_sorted_rows(stored("quarantine")) == collect_sorted_rows(
        rejected_df, "seq", "feed", "status", "line"
    )


def test_strict_ingest_fails_before_writing(spark, odd_dir, out, tmp_path):
    with pytest.raises(MalformedLineError):
        JOBS["shop_feed_ingest"](spark, odd_dir, out, strict=True)
    assert not Location(spark, out).exists()
    valid_input_dir = write_logs(
        tmp_path, {logs.FEED_LINES: [(1, "receipt", "tx,card,7")]}
    )
    assert collect_sorted_rows(
        JOBS["shop_feed_ingest"](spark, valid_input_dir, out, strict=True), "ts"
    ) == [(7,)]


def test_click_output_is_partitioned_by_status(spark, odd_dir, out, stored):
    result_df = JOBS["click_blacklist"](spark, odd_dir, out)
    for status in ("passed", "alert"):
        expected = collect_sorted_rows(
            result_df.filter(F.col("status") == status).drop("status")
        )
        assert (
            expected
            and collect_sorted_rows(stored(f"clicks/status={status}")) == expected
        )


def test_click_cap_resets_at_midnight_only_in_daily_mode(spark, tmp_path):
    clicks = [
        (seq, 1, 1, "p", "c", ts) for seq, ts in enumerate([86_399, 86_399, 86_400, 5])
    ]
    job = partial(
        JOBS["click_blacklist"], spark, write_logs(tmp_path, {logs.AD_CLICKS: clicks})
    )
    daily, lifetime = (
        collect_sorted_rows(job(cap=1, daily=is_daily), "seq", "status")
        for is_daily in (True, False)
    )
    assert daily == list(enumerate(["passed", "alert", "passed", "dropped"]))
    assert lifetime == list(enumerate(["passed", "alert", "dropped", "dropped"]))


def test_click_stream_counts_only_passed_clicks(spark, odd_dir, out, stored):
    JOBS["click_blacklist_stream"](spark, odd_dir, out, feed=Replay(restart_every=2))
    passed_sql = f"SELECT seq, user_id, ad_id, ts FROM ({SQL_BY_JOB['click_blacklist']}) WHERE click_no <= 100"
    assert_matches_sql(stored("passed"), passed_sql, odd_dir)
    counts_df = read_table(spark, f"{out}/click_counts")
    assert_matches_sql(counts_df, SQL_BY_JOB["clean_click_counts"], odd_dir)


def test_every_reading_is_counted_or_routed_to_late_output(spark, odd_dir, out):
    late_df = JOBS["late_reading_diversion"](spark, odd_dir, out)
    projection = "sensor_id, window_start, published AS readings"
    accepted_sql = f"SELECT {projection} FROM ({SQL_BY_JOB['late_backfill_merge']}) WHERE published > 0"
    counts_df = read_table(spark, f"{out}/counts")
    assert_matches_sql(counts_df, accepted_sql, odd_dir)
    accepted_count = counts_df.agg(F.sum("readings")).first()[0]
    assert (
        accepted_count + late_df.count()
        == JOBS["watermark_trace"](spark, odd_dir).count()
    )


@pytest.mark.parametrize(
    ("name", "table", "condition", "key"),
    [
        ("access_log_ingest", "requests", "status = 'ok'", "seq"),
        ("access_log_ingest", "quarantine", "status <> 'ok'", "seq"),
        ("sensor_topic_ingest", "quarantine", "NOT valid", "seq"),
        ("high_water_alerts", "alerts", "alerted", "seq"),
        ("sensor_level_routing", "readings/route=warn", "route = 'warn'", "seq"),
        ("order_status", "orders/outcome=exception", "status <> 'paid'", "order_id"),
        ("timed_out_orders", "creates/outcome=timed_out", "true", "create_seq"),
    ],
)
def test_side_output_can_be_read_independently(
    spark, odd_dir, out, stored, name, table, condition, key
):
    expected = collect_sorted_rows(
        JOBS[name](spark, odd_dir, out).filter(condition), key
    )
    assert expected and collect_sorted_rows(stored(table), key) == expected


@pytest.mark.parametrize(
    "name",
    [
        "line_topic_publish",
        "sensor_document_export",
        "late_backfill_merge",
        "delayed_reminders",
    ],
)
def test_job_is_idempotent(spark, odd_dir, out, name):
    JOBS[name](spark, odd_dir, out)
    assert_matches_sql(JOBS[name](spark, odd_dir, out), SQL_BY_JOB[name], odd_dir)


def test_repeated_insert_appends_rows(spark, odd_dir, out):
    first_run_rows = collect_sorted_rows(JOBS["csv_table_insert"](spark, odd_dir, out))
    assert collect_sorted_rows(
        JOBS["csv_table_insert"](spark, odd_dir, out)
    ) == in_order(first_run_rows * 2)


def test_exported_documents_are_json_with_one_field(spark, tmp_path):
    base_dir = write_logs(tmp_path, {logs.SENSOR_READINGS: [(4, 'a"\\', 9, 12.0, 0)]})
    for _ in range(2):
        JOBS["sensor_document_export"](spark, base_dir, base_dir, index="levels")
    files = (tmp_path / "levels").glob("batch=*/*.json")
    documents = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert documents == [
        {"doc_id": 4, "document": {"data": 'WaterSensor(a"\\,9,12.0)'}}
    ]


def test_timeout_notices_emit_at_deadline_and_retract_on_late_arriving_payment(
    spark, tmp_path, out
):
    events = [(1, "create", 0), (2, "create", 1000), (1, "pay", 900), (2, "pay", 1901)]
    orders = [
        (seq, order_id, event_type, "", ts, 0)
        for seq, (order_id, event_type, ts) in enumerate(events)
    ]
    input_dir = write_logs(tmp_path, {logs.ORDERS: orders})
    feed = Replay(batches=4, stop_after=1)
    batch_results = [
        collect_sorted_rows(
            JOBS["order_timeout_stream"](spark, input_dir, out, feed=feed)
        )
        for _ in events
    ]
    assert batch_results == [
        [],
        [(1, "unpaid", 900)],
        [(1, "paid", 900)],
        [(1, "paid", 900), (2, "paid_late", 1901), (2, "unpaid", 1900)],
    ]


def test_reminder_is_not_emitted_until_due(spark, tmp_path, out):
    readings = [
        (seq, "a", 0, 0.0, arrival_ms)
        for seq, arrival_ms in enumerate([0, 4999, 5000, 0])
    ]
    input_dir = write_logs(tmp_path, {logs.SENSOR_READINGS: readings})
    job = partial(
        JOBS["delayed_reminders"], spark, input_dir, out, feed=Replay(4, stop_after=1)
    )
    batch_results = [
        [due_ms for _, due_ms in collect_sorted_rows(job())] for _ in readings
    ]
    assert batch_results == [[], [], [5000], [5000, 9999, 10000]]


def test_late_event_merges_two_sessions(spark, tmp_path, out):
    actions = [(seq, 1, 1, 1, "pv", ts) for seq, ts in enumerate([0, 3600, 1800])]
    input_dir = write_logs(tmp_path, {logs.USER_BEHAVIOR: actions})
    job = partial(
        JOBS["visit_sessions_stream"], spark, input_dir, out, feed=Replay(stop_after=2)
    )
    assert collect_sorted_rows(job()) == [
        (1, 0, 1800, 1, 1, 0),
        (1, 3600, 5400, 1, 1, 0),
    ]
    assert collect_sorted_rows(job()) == [(1, 0, 5400, 3, 3, 0)]


def test_order_status_and_timeout_jobs_differ_only_at_exact_deadline(spark, tmp_path):
    events = [
        (delay, event_type, ts)
        for delay in (899, 900, 901)
        for event_type, ts in (("create", 0), ("pay", delay))
    ]
    orders = [
        (seq, order_id, event_type, "", ts, 0)
        for seq, (order_id, event_type, ts) in enumerate(events)
    ]
    input_dir = write_logs(tmp_path, {logs.ORDERS: orders})
    statuses = collect_sorted_rows(
        JOBS["order_status"](spark, input_dir), "order_id", "status"
    )
    assert statuses == [(899, "paid"), (900, "paid"), (901, "paid_late")]
    assert collect_sorted_rows(
        JOBS["timed_out_orders"](spark, input_dir), "order_id"
    ) == [(900,), (901,)]


def test_repeated_login_failures_supports_previous_and_first_anchors(spark, tmp_path):
    failures = [(seq, 1, None, "fail", ts) for seq, ts in enumerate([0, 100, 102, 2])]
    input_dir = write_logs(tmp_path, {logs.LOGINS: failures})
    for anchor, expected_pair in {"previous": (1, 2), "first": (0, 3)}.items():
        alerts_df = JOBS["repeated_login_failures"](spark, input_dir, anchor=anchor)
        assert collect_sorted_rows(alerts_df, "previous_seq", "seq") == [expected_pair]


def test_jobs_accept_custom_tokenizer_and_reducer(spark, tmp_path):
    readings = [(seq, "a", 0, level, 0) for seq, level in enumerate([2.0, 3.0, 4.0])]
    lines = [(1, "a b;c", 0)]
    input_dir = write_logs(
        tmp_path, {logs.TEXT_LINES: lines, logs.SENSOR_READINGS: readings}
    )
    tokens_df = JOBS["tokenize_lines"](
        spark, input_dir, rule=lambda line: F.split(line, ";")
    )
    assert collect_sorted_rows(tokens_df) == [(1, 1, "a b"), (1, 2, "c")]
    products_df = JOBS["sensor_running_sum"](spark, input_dir, combine=np.multiply)
    assert collect_sorted_rows(products_df, "total_vc") == [(2.0,), (6.0,), (24.0,)]


def test_ingest_accepts_custom_message_parser(spark, tmp_path):
    class MillimetreParser(RecordMapper):
        def open(self, partition):
            self.per_centimetre = 10

        def map(self, records):
            levels = records["line"].astype(float) / self.per_centimetre
            return records.assign(status="ok", sensor_id="weir", ts=0, vc=levels)

    input_dir = write_logs(
        tmp_path, {logs.SENSOR_LINES: [(1, "25"), (1, "25"), (2, "30")]}
    )
    result_df = JOBS["sensor_topic_ingest"](spark, input_dir, parser=MillimetreParser())
    assert collect_sorted_rows(result_df) == [
        (1, True, "weir", 0, 2.5),
        (2, True, "weir", 0, 3.0),
    ]


def test_custom_writer_receives_every_reading(spark, odd_dir, tmp_path):
    connect = partial(sqlite3.connect, tmp_path / "gauges.db", timeout=60)
    with closing(connect()) as conn:
        conn.execute("CREATE TABLE sensor (seq PRIMARY KEY, id, ts, vc)")
        writer = SqlStatementWriter(
            connect, "INSERT OR IGNORE INTO sensor VALUES (?, ?, ?, ?)"
        )
        loaded_df = JOBS["sensor_database_load"](spark, odd_dir, writer=writer)
        assert in_order(
            conn.execute("SELECT id, ts, vc FROM sensor")
        ) == collect_sorted_rows(loaded_df)


def test_jdbc_load_is_idempotent(spark, odd_dir, jdbc_url):
    schema = "seq bigint, id string, ts bigint, vc double"
    create_dataframe(spark, [], schema).write.jdbc(jdbc_url, "sensor")
    for _ in range(2):
        JOBS["sensor_database_load"](spark, odd_dir, jdbc_url=jdbc_url)
    loaded_df = spark.read.jdbc(jdbc_url, "sensor").drop("seq")
    assert_matches_sql(loaded_df, SQL_BY_JOB["sensor_database_load"], odd_dir)


def test_upsert_writes_latest_value_per_field(spark, odd_dir, tmp_path, out, stored):
    connect = partial(sqlite3.connect, tmp_path / "fields.db", timeout=60)
    with closing(connect()) as conn:
        conn.execute("CREATE TABLE fields (field PRIMARY KEY, value, last_seq)")
        writer = SqlStatementWriter(connect, "REPLACE INTO fields VALUES (?, ?, ?)")
        fields_df = JOBS["key_value_upsert"](spark, odd_dir, out, writer=writer)
        assert in_order(conn.execute("SELECT * FROM fields")) == collect_sorted_rows(
            fields_df
        )
    rejected_sql = (
        "SELECT * FROM kv_lines WHERE regexp_matches(line, '^[^ ]+ [^ ]') IS NOT true"
    )
    assert (
        assert_matches_sql(stored("quarantine").drop("status"), rejected_sql, odd_dir)
        > 0
    )


def test_login_failure_rings_handle_long_chain_and_high_degree_ip(spark, tmp_path):
    edges = [
        (user, f"link {user + offset}") for user in range(500) for offset in (0, 1)
    ]
    edges += [(user, "gateway") for user in range(1000, 3000)]
    failures = [(seq, user, ip, "fail", 0) for seq, (user, ip) in enumerate(edges)]
    rings_df = JOBS["login_failure_rings"](
        spark, write_logs(tmp_path, {logs.LOGINS: failures})
    )
    ring_sizes_df = rings_df.groupBy("ring_id", "ring_users", "ring_addresses").count()
    assert collect_sorted_rows(ring_sizes_df) == [
        (0, 500, 501, 500),
        (1000, 2000, 1, 2000),
    ]
