from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.operators.holdout import is_training_row
from millrace.operators.keyed import (
    first_row_per_key,
    last_row_per_key,
    collect_latest_rows,
)
from millrace.operators.reducing import running_reduce
from millrace.operators.running import (
    counts_to_changelog,
    running_count,
    running_distinct,
    running_max,
)
from tests.comparing import in_order, collect_sorted_rows
from tests.operators.events import (
    ORDER,
    to_shuffled_dataframe,
    random_events,
    group_events_by_key,
)

EVENTS = random_events(4)
TIMELINES_BY_ARRIVAL = group_events_by_key(EVENTS, ["key"], ["seq"])


def compute_running_aggregate(groups, get_value, combine):
    return in_order(
        (event.seq, result)
        for group in groups
        for event, result in zip(group, accumulate(map(get_value, group), combine))
    )


def test_running_count_resumes_from_initial_counts(spark, whole_and_sliced):
    initial_counts = {"hot": 1000, None: 50, "absent": 7}
    initial_df = spark.createDataFrame(
        list(initial_counts.items()), "key string, n bigint"
    )
    result_df = running_count(
        to_shuffled_dataframe(spark, EVENTS), ["key"], ["seq"], "n", opening=initial_df
    )
    expected = [
        (event.seq, count)
        for group in TIMELINES_BY_ARRIVAL
        for count, event in enumerate(group, initial_counts.get(group[0].key, 0) + 1)
    ]
    assert collect_sorted_rows(result_df, "seq", "n") == in_order(expected)


def test_running_max(spark, sliced):
    result_df = running_max(
        to_shuffled_dataframe(spark, EVENTS), ["key"], ["seq"], "ts", "peak"
    )
    assert collect_sorted_rows(result_df, "seq", "peak") == compute_running_aggregate(
        TIMELINES_BY_ARRIVAL, lambda event: event.ts, max
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_distinct_ignores_nulls(spark, whole_and_sliced, keys):
    df = to_shuffled_dataframe(spark, EVENTS).withColumn(
        "value", F.nullif("value", F.lit(0))
    )
    expected = [
        (event.seq, len({other.value for other in group[: index + 1]} - {0}))
        for group in group_events_by_key(EVENTS, keys, ["seq"])
        for index, event in enumerate(group)
    ]
    result_df = running_distinct(df, keys, "seq", "value", "n")
    assert collect_sorted_rows(result_df, "seq", "n") == in_order(expected)


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("combine", [np.add, np.minimum])
def test_running_reduce(spark, whole_and_sliced, keys, combine):
    df = to_shuffled_dataframe(spark, EVENTS)
    result_df = running_reduce(
        df, keys, ORDER, "value", combine, "result", associative=True
    )
    expected = compute_running_aggregate(
        group_events_by_key(EVENTS, keys), lambda event: event.value, combine
    )
    assert collect_sorted_rows(result_df, "seq", "result") == expected


def test_running_reduce_preserves_operand_order(spark, whole_and_sliced):
    df = to_shuffled_dataframe(spark, EVENTS).withColumn(
        "text", F.col("value").cast("string")
    )
    result_df = running_reduce(
        df, ["key"], ["seq"], "text", np.add, "result", associative=True
    )
    expected = compute_running_aggregate(
        TIMELINES_BY_ARRIVAL, lambda event: str(event.value), str.__add__
    )
    assert collect_sorted_rows(result_df, "seq", "result") == expected


@pytest.mark.parametrize(
    "combine",
    [
        lambda a, b: (a + b) / 2,
        lambda a, b: a - b,
        lambda a, b: a + 1e17 * (b % 3 - 1) + b,
    ],
    ids=["mean", "difference", "cancelling sum"],
)
def test_running_reduce_left_folds_non_associative_functions(
    spark, whole_and_sliced, combine
):
    df = to_shuffled_dataframe(spark, EVENTS).withColumn(
        "value", F.col("value").cast("double")
    )
    result_df = running_reduce(df, ["key"], ["seq"], "value", combine, "result")
    assert collect_sorted_rows(result_df, "seq", "result") == compute_running_aggregate(
        TIMELINES_BY_ARRIVAL, lambda e: e.value, combine
    )


def test_changelog_retracts_previous_count_on_update(spark):
    counts_df = spark.createDataFrame([(10, 1), (20, 2)], "seq bigint, n bigint")
    changes = collect_sorted_rows(
        counts_to_changelog(counts_df, "n"), "seq", "is_add", "n"
    )
    assert changes == [(10, True, 1), (20, False, 1), (20, True, 2)]


def test_first_last_and_latest_rows_per_key(spark):
    df = to_shuffled_dataframe(spark, EVENTS)
    assert collect_sorted_rows(first_row_per_key(df, ["key"], "seq")) == in_order(
        group[0] for group in TIMELINES_BY_ARRIVAL
    )
    assert collect_sorted_rows(last_row_per_key(df, ["key"], "seq")) == in_order(
        group[-1] for group in TIMELINES_BY_ARRIVAL
    )
    expected_latest = [
        (group[0].key, [event.value for event in group[-3:]])
        for group in TIMELINES_BY_ARRIVAL
    ]
    assert collect_sorted_rows(
        collect_latest_rows(df, ["key"], "seq", 3, "r"), "key", "r.value"
    ) == in_order(expected_latest)


@pytest.mark.parametrize(
    "share", [Fraction(0), Fraction(1, 3), Fraction(4, 5), Fraction(1)]
)
def test_training_split_is_exactly_the_earliest_fraction(
    spark, whole_and_sliced, share
):
    df = to_shuffled_dataframe(spark, EVENTS)
    (sorted_events,) = group_events_by_key(EVENTS, [])
    train_df = df.filter(is_training_row(df, ORDER, share))
    assert collect_sorted_rows(train_df) == in_order(
        sorted_events[: int(len(sorted_events) * share)]
    )
