"""Tests for handling late events and timestamps from clocks that are reset or run ahead."""

from functools import partial

from millrace.plans.catalog import JOBS
from millrace.sources import logs
from millrace.streaming.feeds import Live, Replay
from tests.comparing import collect_sorted_rows
from tests.odd_logs import write_log_file, write_logs

NOW = 1_000_000


def test_late_order_events_are_written_to_side_output(spark, tmp_path):
    events = [
        (1, "create", NOW, NOW),
        (2, "create", NOW + 10**9, NOW),
        (3, "create", NOW + 1, NOW + 1),
        (4, "create", NOW + 2, NOW + 2),
        (5, "create", 7, NOW + 3),
        (6, "create", NOW + 7_000, NOW + 7_000),
        (1, "pay", NOW + 60, NOW + 7_001),
        (7, "create", NOW + 20_000, NOW + 20_000),
        (3, "pay", NOW + 61, NOW + 20_001),
    ]
    orders = [
        (seq, order_id, event_type, "", ts, 1000 * arrival_ts)
        for seq, (order_id, event_type, ts, arrival_ts) in enumerate(events)
    ]
    input_dir = write_logs(tmp_path, {logs.ORDERS: orders})
    timeouts_df = JOBS["timed_out_orders_stream"](spark, input_dir, f"{input_dir}/out")
    assert collect_sorted_rows(timeouts_df, "order_id") == [
        (2,),
        (3,),
        (4,),
        (6,),
        (7,),
    ]
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{input_dir}/out/late_events").drop("batch")
        )
        == orders[4::4]
    )


def test_sensor_inactivity_is_measured_by_arrival_time(spark, tmp_path):
    arrivals = [("a", 7, 0), ("a", NOW, 1), ("b", NOW * NOW, 2), ("b", NOW, 3_600_002)]
    arrivals += [("c", None, 0), ("c", NOW, 3_600_001)]
    readings = [
        (seq, sensor, ts, 0.0, arrival_ms)
        for seq, (sensor, ts, arrival_ms) in enumerate(arrivals)
    ]
    input_dir = write_logs(tmp_path, {logs.SENSOR_READINGS: readings})
    alerts = collect_sorted_rows(JOBS["silent_sensor_alerts"](spark, input_dir))
    assert alerts == [("a", 1, 3_600_001, None), ("c", 0, 3_600_000, 3_600_001)]


def test_watermarked_join_drops_expired_rows(spark, tmp_path):
    ts_by_tx = {"old": 0, "a": NOW, "b": NOW + 1, "c": NOW + 2}
    orders = [
        (seq, 1, "pay", tx, ts, seq) for seq, (tx, ts) in enumerate(ts_by_tx.items())
    ]
    receipts = [
        (seq, tx, "card", ts, seq or 4) for seq, (tx, ts) in enumerate(ts_by_tx.items())
    ]
    input_dir = write_logs(tmp_path, {logs.ORDERS: orders, logs.RECEIPTS: receipts})
    job = partial(
        JOBS["timely_receipts_stream"], spark, input_dir, feed=Replay(batches=8)
    )
    assert collect_sorted_rows(job(), "tx_id") == [("a",), ("b",), ("c",)]
    assert job(delay=2 * NOW).count() == 4


def test_late_event_updates_only_the_affected_session(spark, tmp_path):
    for batch_id, timestamps in enumerate([range(0, 500_000, 10_000), [5, 600_000]]):
        actions = [(ts, 1, 1, 1, "pv", ts) for ts in timestamps]
        file = tmp_path / logs.USER_BEHAVIOR.path(".") / f"{batch_id}.parquet"
        write_log_file(file, logs.USER_BEHAVIOR, actions)
        sessions_df = JOBS["visit_sessions_stream"](
            spark, str(tmp_path), f"{tmp_path}/out", feed=Live()
        )
    assert sessions_df.count() == 51
    changes_df = spark.read.parquet(f"{tmp_path}/out/visits/batch=1")
    assert collect_sorted_rows(changes_df, "session_end", "actions") == [
        (1800, None),
        (1805, 2),
        (601_800, 1),
    ]


def test_window_fires_on_close_and_expired_state_is_evicted(spark, tmp_path):
    readings = [(seq, "a", ts, 0.0, 0) for seq, ts in enumerate([0, 7, 8, 1, 10, 2])]
    input_dir = write_logs(tmp_path, {logs.SENSOR_READINGS: readings})
    feed = Replay(batches=6, stop_after=1)
    job = partial(
        JOBS["late_window_firings_stream"],
        spark,
        input_dir,
        f"{input_dir}/out",
        feed=feed,
    )
    batch_results = [
        collect_sorted_rows(job(), "window_start", "readings") for _ in readings
    ]
    expected_firings = [(0, 1), (0, 2), (5, 2), (10, 1)]
    assert batch_results == [expected_firings[:count] for count in (0, 0, 1, 2, 2, 4)]
    state_df = spark.read.parquet(f"{input_dir}/out/state/firings/batch=4")
    assert collect_sorted_rows(state_df, "window_start") == [(5,), (10,)]
