"""Check that streaming operators match batch results for any micro-batches, even empty ones."""

from collections import Counter
from functools import partial
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from millrace.locations import WorkFolder
from millrace.operators import measures
from millrace.operators.patterns import (
    Step,
    match_followed_by_any,
    match_times,
    match_until,
)
from millrace.operators.running import running_count
from millrace.operators.timeline import Timeline
from millrace.operators.windows import Windows, aggregate_count_windows
from millrace.streaming.batches import MicroBatch
from millrace.streaming.counting import aggregate_completed_count_windows
from millrace.streaming.history import build_range_filter, deduplicate_across_batches
from millrace.streaming.matching import settled_matches
from millrace.streaming.scans import scan_batch
from millrace.streaming.watermarks import watermarked_interval_join
from tests.comparing import create_dataframe, in_order, collect_sorted_rows
from tests.operators.events import ORDER, to_shuffled_dataframe, random_events

EVENTS = random_events(12, size=120)
BATCH_BOUNDARIES = (0, 0, 1, 50, 50, 120)


def run_streaming_operator(spark, state_dir, operator):
    batches = [EVENTS[start:end] for start, end in pairwise(BATCH_BOUNDARIES)]
    results = []
    for batch_id, events in enumerate([*batches, []]):
        batch_df = to_shuffled_dataframe(spark, events)
        state = WorkFolder(spark, state_dir)
        with MicroBatch(
            batch_df, batch_id, state, is_last=batch_id == len(batches)
        ) as batch:
            results += collect_sorted_rows(operator(batch))
    return in_order(results)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_measures_match_batch_results(spark, tmp_path, sliced, keys):
    sparse_seq = F.when(F.col("value") > 7, F.col("seq"))
    running_measures = {
        "count": measures.count_so_far(),
        "sum": measures.sum_so_far("value"),
        "first": measures.first_so_far(sparse_seq),
        "last": measures.forward_fill(sparse_seq),
        "latest_before": measures.max_before("ts"),
        "previous": measures.previous("seq"),
    }
    actual = run_streaming_operator(
        spark,
        tmp_path,
        lambda batch: scan_batch(batch, keys, "seq", **running_measures),
    )
    assert actual == collect_sorted_rows(
        Timeline.of(to_shuffled_dataframe(spark, EVENTS), keys, ["seq"])
        .scan(**running_measures)
        .rows
    )


def test_streaming_scan_rejects_lookahead_measures(spark, tmp_path):
    lookahead_scan = partial(
        scan_batch, keys=[], order="seq", later=measures.next_value("seq")
    )
    with pytest.raises(ValueError, match="not arrived"):
        run_streaming_operator(spark, tmp_path, lookahead_scan)


def test_sliding_count_windows_match_batch_results(spark, tmp_path):
    windows, sum_expr = Windows(3, 2), F.sum("value")
    numbered_df = running_count(
        to_shuffled_dataframe(spark, EVENTS), ["key"], ["seq"], "n"
    )
    actual = run_streaming_operator(
        spark,
        tmp_path,
        lambda batch: aggregate_completed_count_windows(
            batch, ["key"], "seq", windows, sum_expr
        ),
    )
    assert actual == collect_sorted_rows(
        aggregate_count_windows(numbered_df, ["key"], "n", windows, sum_expr)
    )


def any_later(events):
    steps = Step("first", F.col("kind") == "x"), Step("last", F.col("kind") == "y")
    matches_df = match_followed_by_any(events, ["key"], ORDER, *steps, within=6)
    return matches_df.selectExpr(
        "first.ts AS start", "first.seq AS first", "last.seq AS last"
    )


def repeats(events):
    matches_df = match_times(
        events, [], ORDER, Step("run", F.col("kind") == "x"), (2, 3), within=6
    )
    return matches_df.selectExpr("run[0].ts AS start", "run.seq")


def until_stop(events):
    matches_df = match_until(
        events, ["key"], ORDER, F.col("kind") == "x", F.col("value") < -2, within=6
    )
    return matches_df.selectExpr(
        "first.ts AS start", "first.seq AS first", "last.seq AS last"
    )


@pytest.mark.parametrize("match", [any_later, repeats, until_stop])
def test_bounded_patterns_match_batch_results(spark, tmp_path, match):
    on_time_events = [
        event
        for index, event in enumerate(EVENTS)
        if all(earlier.ts < event.ts + 7 for earlier in EVENTS[:index])
    ]
    get_finalized_matches = partial(
        settled_matches, order=ORDER, start_time=F.col("start"), within=6, delay=7
    )
    actual = run_streaming_operator(
        spark, tmp_path, partial(get_finalized_matches, match=match)
    )
    assert actual and actual == collect_sorted_rows(
        match(to_shuffled_dataframe(spark, on_time_events))
    )


def test_range_filter_skips_history_between_distant_timestamps(spark):
    history_df = spark.range(100_000).toDF("ts")

    def get_nearby_timestamps(condition):
        filtered_df = history_df.filter(
            build_range_filter(history_df.filter(condition), "ts", margin=1, period=3)
        )
        return {row.ts for row in filtered_df.collect()}

    assert get_nearby_timestamps("ts IN (7, 90000, 90001)") == {
        6,
        7,
        8,
        89_999,
        90_000,
        90_001,
        90_002,
    }
    assert get_nearby_timestamps("false") == set()
    for step in (5, 1000):
        assert get_nearby_timestamps(f"ts % {step} = 1") >= {
            ts for ts in range(100_000) if ts % step <= 2
        }


def test_deduplication_state_survives_compaction(spark, tmp_path):
    keys_by_batch = {0: [1, 2, 2], 7: [2, 3], 15: [1, 4], 16: [1, 3, 4, 5]}
    deduplicated_rows = []
    for batch_id, keys in keys_by_batch.items():
        batch_df = create_dataframe(spark, [(key,) for key in keys], "key bigint")
        with MicroBatch(batch_df, batch_id, WorkFolder(spark, tmp_path)) as batch:
            deduplicated_rows += collect_sorted_rows(
                deduplicate_across_batches(batch, batch_df, ["key"])
            )
    assert deduplicated_rows == [(1,), (2,), (3,), (4,), (5,)]


def test_interval_join_spreads_hot_key_across_tasks_without_duplicates(
    spark, configure
):
    # Disable AQE and broadcast joins, which are unavailable in stream-stream joins.
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    input_dfs = [
        spark.createDataFrame(
            [("hot", 100, n) for n in range(60)], ["key", f"{side}_ts", side]
        )
        for side in "ab"
    ]
    joined_df = watermarked_interval_join(
        *input_dfs, ["key"], ("a_ts", "b_ts"), (-5, 5), delay=9, parts=4
    )
    actual = collect_sorted_rows(
        joined_df.withColumn("task", F.spark_partition_id()), "a", "b", "task"
    )
    assert [row[:2] for row in actual] == list(product(range(60), repeat=2))
    assert max(Counter(task for *_, task in actual).values()) < 2 * len(actual) / 3
