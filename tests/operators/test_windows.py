import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from millrace.operators.running import running_count
from millrace.operators.sessions import sessionize
from millrace.operators.window_rules import apply_to_windows, fold_windows
from millrace.operators.windows import (
    Windows,
    aggregate_count_windows,
    window_counts,
    window_distinct_counts,
)
from tests.comparing import create_dataframe, in_order, collect_sorted_rows
from tests.operators.events import (
    ORDER,
    Event,
    to_shuffled_dataframe,
    random_events,
    group_events_by_key,
    window_starts,
)

EVENTS = random_events(5)
WINDOW_SPECS = [
    Windows(5, 5),
    Windows(10, 3),
    Windows(2, 5),
    Windows(6, 1),
    Windows(25, 2),
]


def group_events_by_window(windows):
    values_by_window = defaultdict(list)
    for event in sorted(EVENTS, key=lambda event: (event.ts, event.seq)):
        for start in window_starts(event.ts, windows):
            values_by_window[event.key, start, start + windows.size].append(event.value)
    return values_by_window


@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
def test_window_counts(spark, windows):
    df = to_shuffled_dataframe(spark, [*EVENTS, Event(999, "a", None, None, 0)])
    expected = [
        (*window, len(values))
        for window, values in group_events_by_window(windows).items()
    ]
    assert collect_sorted_rows(
        window_counts(df, ["key"], "ts", windows, "n")
    ) == in_order(expected)


def test_window_counts_without_keys(spark):
    windows = Windows(12, 1)
    expected = Counter(
        start for event in EVENTS for start in window_starts(event.ts, windows)
    )
    counts_df = window_counts(
        to_shuffled_dataframe(spark, EVENTS), [], "ts", windows, "n"
    )
    assert collect_sorted_rows(counts_df, "window_start", "n") == sorted(
        expected.items()
    )


def test_window_distinct_counts(spark):
    windows = Windows(10, 3)
    counts_df = window_distinct_counts(
        to_shuffled_dataframe(spark, EVENTS), ["key"], "ts", windows, "value", "n"
    )
    expected = [
        (*window, len(set(values)))
        for window, values in group_events_by_window(windows).items()
    ]
    assert collect_sorted_rows(counts_df) == in_order(expected)


def test_window_size_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        Windows(0, 1)


@pytest.mark.parametrize(
    "windows", [Windows(5, 5), Windows(3, 2), Windows(2, 5)], ids=str
)
def test_count_windows_drop_incomplete_final_window(spark, sliced, windows):
    numbered_df = running_count(
        to_shuffled_dataframe(spark, EVENTS), ["key"], ["seq"], "number"
    )
    result_df = aggregate_count_windows(
        numbered_df, ["key"], "number", windows, F.count("*"), F.sum("value")
    )
    expected = []
    for group in group_events_by_key(EVENTS, ["key"], ["seq"]):
        for window_number, end in enumerate(
            range(windows.slide, len(group) + 1, windows.slide), 1
        ):
            values = [event.value for event in group[:end][-windows.size :]]
            expected.append((group[0].key, window_number, len(values), sum(values)))
    assert collect_sorted_rows(result_df) == in_order(expected)


@pytest.mark.parametrize("gap", [0, 1, 3, 30])
def test_sessionize_matches_reference_implementation(spark, gap):
    events = random_events(6, size=4000)
    expected = []
    for group in group_events_by_key(events, ["key"]):
        for index, event in enumerate(group):
            if index == 0 or event.ts - group[index - 1].ts > gap:
                expected.append([event.key, event.ts, None, 0])
            expected[-1][2:] = event.ts + gap, expected[-1][3] + event.value
    sessions_df = sessionize(
        to_shuffled_dataframe(spark, events),
        ["key"],
        "ts",
        gap,
        {"total": F.col("value")},
    )
    assert collect_sorted_rows(sessions_df) == in_order(map(tuple, expected))


def test_continuous_activity_merges_into_one_session(spark):
    df = spark.range(-30_000, 30_001, 3).toDF("ts")
    assert collect_sorted_rows(sessionize(df, [], "ts", 3, {"n": F.lit(1)})) == [
        (-30_000, 30_003, 20_001)
    ]


class SumOfSquares:
    def start(self):
        return F.lit(0).cast("bigint")

    def add(self, state, value):
        return state + value * value

    def merge(self, state, other):
        return state + other

    def result(self, state):
        return {"squares": state}


@pytest.mark.parametrize("partitions", [1, 7])
def test_mergeable_aggregate_is_independent_of_partitioning(spark, partitions):
    windows = Windows(6, 4)
    df = to_shuffled_dataframe(spark, EVENTS).repartition(partitions)
    expected = [
        (*key, sum(v * v for v in values))
        for key, values in group_events_by_window(windows).items()
    ]
    result_df = fold_windows(df, ["key"], "ts", windows, "value", SumOfSquares())
    assert collect_sorted_rows(result_df) == in_order(expected)


@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
def test_mergeable_aggregate_handles_nulls_duplicates_and_isolated_rows(
    spark, sliced, windows
):
    regular_rows = [(key, ts, ts % 7) for key in (None, "") for ts in range(-130, 130)]
    edge_case_rows = [
        ("a", 5, 3),
        ("a", 5, 3),
        ("a", 10**12, 0),
        ("a", None, 1),
        ("b", 5, None),
    ]
    expected = defaultdict(int)
    for key, ts, value in regular_rows + edge_case_rows:
        for start in [] if None in (ts, value) else window_starts(ts, windows):
            expected[key, start, start + windows.size] += value * value
    df = create_dataframe(
        spark, regular_rows + edge_case_rows, "key string, ts bigint, value bigint"
    )
    result_df = fold_windows(df, ["key"], "ts", windows, "value", SumOfSquares())
    assert collect_sorted_rows(result_df) == in_order(
        (*window, total) for window, total in expected.items()
    )


def test_overlapping_windows_share_shuffled_state(spark, capsys):
    df = spark.range(600, numPartitions=2).toDF("ts")
    result_df = fold_windows(df, [], "ts", Windows(5, 2), "ts", SumOfSquares())
    assert len(result_df.collect()) == 302
    result_df.explain("formatted")
    (shuffle_row_count,) = re.findall(
        r"ShuffleQueryStage.*rowCount=(\d+)\)", capsys.readouterr().out
    )
    assert int(shuffle_row_count) < 302 / 10


def test_window_function_receives_key_bounds_and_ordered_rows(spark):
    def describe_window(view):
        return {
            "who": view.key["key"],
            "span": view.end - view.start,
            "all": view.rows["value"],
        }

    windows = Windows(10, 5)
    result_df = apply_to_windows(
        to_shuffled_dataframe(spark, EVENTS),
        ["key"],
        "ts",
        windows,
        ORDER,
        describe_window,
    )
    expected = [
        (*window, window[0], 10, values)
        for window, values in group_events_by_window(windows).items()
    ]
    assert collect_sorted_rows(result_df) == in_order(expected)
