import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from millrace.locations import Location
from millrace.plans.sensors.alerts import delayed_reminders
from millrace.plans.sensors.levels import sensor_running_max_stream
from millrace.plans.text.words import word_count_stream
from millrace.scratch import materialize
from millrace.sources.logs import SENSOR_READINGS, TEXT_LINES, SchemaMismatchError
from millrace.sources.text import read_lines
from millrace.streaming.feeds import Live, Replay
from millrace.streaming.jobs import StreamEndedError, StreamJob
from millrace.streaming.timers import fire_timers
from tests.comparing import collect_sorted_rows
from tests.odd_logs import write_log_file, write_logs


def append_log_file(input_dir, log, file_number, rows):
    """Add a file to a live log, setting its mtime so files are read in `file_number` order."""
    path = Path(log.path(str(input_dir))) / f"{file_number}.parquet"
    write_log_file(path, log, rows)
    os.utime(path, (file_number, file_number))


def test_replay_delivers_rows_exactly_once_in_order(spark, odd_dir, tmp_path):
    batches = []
    for feed in (Replay(batches=5, stop_after=2), Replay(restart_every=2), Replay()):
        job = StreamJob(spark, odd_dir, str(tmp_path), feed)
        job.run(
            job.read(TEXT_LINES),
            lambda batch: batches.append(collect_sorted_rows(batch.rows, "seq")),
        )
    assert len(batches) == 5
    assert sum(batches, []) == collect_sorted_rows(
        spark.read.parquet(TEXT_LINES.path(odd_dir)), "seq"
    )


def test_replay_adds_batches_to_respect_row_limit(spark, odd_dir):
    batch_sizes = []
    job = StreamJob(spark, odd_dir, None, Replay(batches=1, batch_rows=90))
    job.run(job.read(TEXT_LINES), lambda batch: batch_sizes.append(batch.rows.count()))
    assert len(batch_sizes) == 4 and max(batch_sizes) <= 90


def test_failed_last_batch_is_retried_with_same_id(spark, odd_dir, tmp_path):
    calls = []

    def process_batch(batch):
        calls.append((batch.id, batch.is_last))
        if len(calls) == 3:
            raise OSError("lost the cluster")

    def run_job():
        job = StreamJob(spark, odd_dir, str(tmp_path), Replay(batches=2))
        job.run(job.read(TEXT_LINES), process_batch, last_batch=True)

    with pytest.raises(OSError, match="lost the cluster"):
        run_job()
    run_job()
    run_job()
    assert calls == [(0, False), (1, False), (2, True), (2, True)]


def test_live_job_processes_only_new_files(spark, tmp_path):
    def run_word_count():
        feed = Live(files_per_batch=1)
        return collect_sorted_rows(
            word_count_stream(spark, str(tmp_path), str(tmp_path / "out"), feed=feed)
        )

    append_log_file(tmp_path, TEXT_LINES, 1, [(1, "a b", 0)])
    assert run_word_count() == [("a", 1), ("b", 1)]
    append_log_file(tmp_path, TEXT_LINES, 2, [(2, "b c", 0)])
    append_log_file(tmp_path, TEXT_LINES, 3, [(3, "c", 0)])
    assert run_word_count() == [("a", 1), ("b", 2), ("c", 2)]
    updates_df = spark.read.parquet(str(tmp_path / "out" / "word_counts" / "batch=2"))
    assert collect_sorted_rows(updates_df, "word", "occurrences") == [("c", 2)]


def test_order_dependent_job_fails_on_out_of_order_batch(spark, tmp_path):
    def run_job():
        return sensor_running_max_stream(
            spark, str(tmp_path), str(tmp_path / "out"), feed=Live()
        )

    append_log_file(tmp_path, SENSOR_READINGS, 1, [(5, "a", 0, 1.0, 0)])
    assert collect_sorted_rows(run_job(), "max_vc") == [(1.0,)]
    append_log_file(
        tmp_path, SENSOR_READINGS, 2, [(4, "a", 0, 2.0, 0), (6, "a", 0, 3.0, 0)]
    )
    with pytest.raises(StreamingQueryException, match="goes back from 5 to 4"):
        run_job()


def test_separate_logs_are_batched_independently_and_staged_after_transform(
    spark, tmp_path
):
    lines = [(seq, "ab"[seq % 2], 0) for seq in range(8)]
    readings = [(seq, "a", 0, 0.0, 0) for seq in (100, 101)]
    input_dir = write_logs(tmp_path, {TEXT_LINES: lines, SENSOR_READINGS: readings})
    job = StreamJob(spark, input_dir, str(tmp_path / "out"), Replay(batches=2))
    batches = []
    filtered_df = job.read(TEXT_LINES, lambda df: df.filter("line = 'a'").select("seq"))
    combined_df = filtered_df.union(job.read(SENSOR_READINGS).select("seq"))
    job.run(
        combined_df,
        lambda batch: batches.append(
            [seq for (seq,) in collect_sorted_rows(batch.rows)]
        ),
    )
    assert batches == [[0, 2, 100], [4, 6, 101]]
    staged_df = spark.read.parquet(str(tmp_path / "out/progress/inbox/text_lines/*"))
    assert collect_sorted_rows(staged_df) == [(0,), (2,), (4,), (6,)]


def test_internal_state_stays_bounded_across_batches_and_failure(spark, tmp_path):
    input_dir = write_logs(
        tmp_path, {TEXT_LINES: [(seq, "", seq) for seq in range(20)]}
    )
    fired_by_batch, failing_batch_ids = {}, [12]

    def process_batch(batch):
        timers_df = batch.rows.selectExpr("seq", "seq + 3 AS due")
        fired_df = fire_timers(
            batch, timers_df, ["seq"], "due", batch.advance_clock("seq")
        )
        fired_by_batch[batch.id] = collect_sorted_rows(fired_df, "seq")
        if batch.id in failing_batch_ids:
            raise OSError(f"lost the cluster in batch {failing_batch_ids.pop()}")

    def run_job():
        job = StreamJob(spark, input_dir, str(tmp_path / "out"), Replay(batches=20))
        job.run(job.read(TEXT_LINES), process_batch, last_batch=True)

    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        run_job()
    run_job()
    # On restart, a new input chunk arrives while the failed batch is retried, so one batch reads two.
    assert len(fired_by_batch) == 20 and sum(fired_by_batch.values(), []) == [
        (seq,) for seq in range(20)
    ]
    # Each run retains state for its last two batches and never cleans up the previous run's state.
    assert Location(spark, tmp_path / "out/state/timers").numbers("batch") == [
        11,
        12,
        18,
        19,
    ]
    assert len(list((tmp_path / "out/state/clock").iterdir())) == 4


def test_polling_job_waits_for_new_files(spark, tmp_path):
    processed_rows = []

    def process_batch(batch):
        processed_rows.extend(collect_sorted_rows(batch.rows, "line"))
        if batch.id == 1:
            raise InterruptedError("seen enough")
        append_log_file(tmp_path, TEXT_LINES, 2, [(2, "later", 0)])

    append_log_file(tmp_path, TEXT_LINES, 1, [(1, "early", 0)])
    job = StreamJob(spark, str(tmp_path), None, Live(poll_every="100 milliseconds"))
    with pytest.raises(StreamingQueryException, match="seen enough"):
        job.run(job.read(TEXT_LINES), process_batch)
    assert processed_rows == [("early",), ("later",)]


def test_ending_live_feed_fires_pending_timers_and_prevents_restart(spark, tmp_path):
    def run_reminders(feed):
        return collect_sorted_rows(
            delayed_reminders(spark, str(tmp_path), str(tmp_path / "out"), feed=feed)
        )

    Path(SENSOR_READINGS.path(str(tmp_path))).mkdir()
    assert run_reminders(Live()) == []
    append_log_file(tmp_path, SENSOR_READINGS, 1, [(1, "a", 0, 0.0, 100)])
    assert run_reminders(Live()) == []
    assert run_reminders(Live(ends=True)) == [("a", 5100)]
    with pytest.raises(StreamEndedError):
        run_reminders(Live())


def test_custom_source_with_matching_schema_can_replace_log(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("x y x\n")
    lines_df = read_lines(spark, str(tmp_path), streaming=True)
    with pytest.raises(
        SchemaMismatchError, match="seq should be bigint but is missing"
    ):
        word_count_stream(spark, "", feed=Live(sources={"text_lines": lines_df}))
    log_df = lines_df.selectExpr("0 AS seq", "line", "0 AS arrival_ms")
    counts_df = word_count_stream(spark, "", feed=Live(sources={"text_lines": log_df}))
    assert collect_sorted_rows(counts_df) == [("x", 2), ("y", 1)]


def test_stream_restores_config_and_cleans_up_caches_and_scratch_tables(spark, odd_dir):
    cached_dfs, scratch_files = [], []

    def process_batch(batch):
        cached_dfs.append(batch.keep(batch.rows))
        scratch_files.extend(materialize(batch.rows).inputFiles())

    original_conf = spark.conf.getAll
    job = StreamJob(spark, odd_dir, None, Replay(batches=1))
    job.run(job.read(TEXT_LINES), process_batch)
    assert spark.conf.getAll == original_conf and not spark.streams.active
    assert cached_dfs and not any(df.storageLevel.useMemory for df in cached_dfs)
    assert scratch_files and not any(
        Location(spark, file).exists() for file in scratch_files
    )


def test_rejects_invalid_feed_options():
    with pytest.raises(ValueError, match="cannot also end"):
        Live(poll_every="1 second", ends=True)
    with pytest.raises(ValueError, match="at least one"):
        Replay(batches=0)
