"""Tests for jobs that ingest raw files or publish to output directories and topics."""

import csv
from functools import partial

import pytest

from millrace.plans.catalog import JOBS
from millrace.sources import logs
from millrace.streaming.feeds import Live, Replay
from tests.comparing import collect_sorted_rows
from tests.odd_logs import write_log_file, write_logs

# Synthetic test data, including the malformed lines.
LANDING_FILES = {
    "behavior/1.csv": "1,20,5,pv,10\n2,30,5,pv,20\n2,30,5,pv,30\n1,20,5,buy,3600\n1,x,5,pv,9\n",
    "ad_click/1.csv": "1,7,North,Town,15\n",
    "login/2.csv": "9,192.0.2.1,fail,52\n",
    "login/1.csv": "9,192.0.2.1,fail,7200\n9,192.0.2.1,fail,50\n",
    "order/1.csv": "4,create,,60\n4,pay,tx4,70\n5,pay,tx5,80\n",
    "receipt/1.csv": "tx4,card,7300\n",
    "weather/1.csv": "rain\n",
}


def test_ingested_raw_files_are_readable_by_downstream_jobs(spark, tmp_path):
    for name, text in LANDING_FILES.items():
        (file := tmp_path / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)
    output_dir = str(tmp_path / "out")
    assert collect_sorted_rows(
        JOBS["landing_files_report"](spark, str(tmp_path / "landing"), output_dir)
    ) == [
        (0, 3, 2, [30, 20], 1, 1, 2, 1),
        (3600, 0, 0, [], 0, 0, 0, 0),
        (7200, 0, 0, [], 0, 0, 0, 0),
    ]
    rejected_rows = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/quarantine"), "status", "line"
    )
    assert rejected_rows == [("bad_number", "1,x,5,pv,9"), ("unknown_feed", "rain")]
    logins_df = logs.read_log(spark, output_dir, logs.LOGINS)
    assert collect_sorted_rows(logins_df, "seq", "ts") == [(6, 7200), (7, 50), (8, 52)]
    assert set(
        collect_sorted_rows(JOBS["hot_items"](spark, output_dir), "rank", "item_id")
    ) == {(1, 30), (2, 20)}


def test_count_snapshot_is_updated_after_every_batch(spark, tmp_path, monkeypatch):
    readings = [(seq, "ab"[seq % 2], 0, 0.0, 0) for seq in range(12)]
    input_dir = write_logs(tmp_path, {logs.SENSOR_READINGS: readings})
    original_refresh = spark.catalog.refreshTable
    snapshots = []

    def refresh_and_capture_snapshot(table_name):
        original_refresh(table_name)
        files = (tmp_path / "out" / "counts").rglob("*.csv")
        csv_rows = sorted(
            row for file in files for row in csv.reader(file.read_text().splitlines())
        )
        assert collect_sorted_rows(spark.table(table_name)) == [
            (sensor, int(count)) for sensor, count in csv_rows
        ]
        snapshots.append(csv_rows)

    monkeypatch.setattr(spark.catalog, "refreshTable", refresh_and_capture_snapshot)
    for feed in (Replay(batches=6, stop_after=3), Replay()):
        JOBS["sensor_count_snapshot"](spark, input_dir, f"{input_dir}/out", feed=feed)
    assert snapshots == [
        [["a", str(count)], ["b", str(count)]] for count in range(1, 7)
    ]
    assert len(list((tmp_path / "out/state/counts").iterdir())) == 2


def test_relay_stores_each_topic_separately_and_publishes_to_kafka(
    spark, tmp_path, monkeypatch
):
    lines = [(1, "a,1,40"), (1, "a,1,40"), (2, "a,1,40"), (3, "a,2,30"), (4, None)]
    write_log_file(tmp_path / "gauges" / "1.parquet", logs.SENSOR_LINES, lines)
    stream_df = spark.readStream.schema(logs.SENSOR_LINES.columns).parquet(
        str(tmp_path / "gauges")
    )
    published = {}
    monkeypatch.setattr(
        "millrace.plans.ingest.gauges.write_kafka",
        lambda messages, servers, topic: published.update(
            {topic: collect_sorted_rows(messages, "value")}
        ),
    )
    expected = {
        "red": [(b"a,1,40",)] * 2,
        "amber": [(b"a,2,30",)],
        "green": [],
        "bad": [(None,)],
    }
    options = {
        "source": "gauges",
        "topics": list(expected),
        "servers": "broker.invalid:9092",
    }
    job = partial(
        JOBS["sensor_topic_relay"], spark, "", str(tmp_path / "out"), **options
    )
    job(feed=Live(sources={"gauges": stream_df}))
    stored = {
        t: collect_sorted_rows(spark.read.parquet(str(tmp_path / "out" / t)), "value")
        for t in expected
    }
    assert published == stored == expected
    with pytest.raises(ValueError, match="only be read live"):
        job()
