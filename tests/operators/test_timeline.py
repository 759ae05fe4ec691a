from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.operators import measures
from millrace.operators.slicing import SLICE, SliceBoundaries
from millrace.operators.timeline import Timeline
from tests.comparing import in_order, collect_sorted_rows
from tests.operators.events import (
    ORDER,
    to_shuffled_dataframe,
    random_events,
    group_events_by_key,
)


@pytest.mark.parametrize("keys", [[], ["key"], ["key", "kind"]])
def test_measures_match_reference_implementation(spark, whole_and_sliced, keys):
    events = random_events(1)
    sparse_seq = F.when(F.col("value") > 7, F.col("seq"))
    measures_by_name = {
        "count": measures.count_so_far(),
        "count_x": measures.count_so_far(F.col("kind") == "x"),
        "sum": measures.sum_so_far("value"),
        "max": measures.max_so_far("seq"),
        "first": measures.first_so_far(sparse_seq),
        "last": measures.forward_fill(sparse_seq),
        "max_before": measures.max_before("seq"),
        "min_onwards": measures.min_onwards("seq"),
        "first_after": measures.first_after(sparse_seq),
        "previous": measures.previous("seq"),
        "following": measures.next_value("seq"),
    }
    expected = []
    for group in group_events_by_key(events, keys):
        for index, event in enumerate(group):
            preceding, prefix, following = (
                group[:index],
                group[: index + 1],
                group[index + 1 :],
            )
            expected.append(
                (
                    event.seq,
                    len(prefix),
                    sum(other.kind == "x" for other in prefix),
                    sum(other.value for other in prefix),
                    max(other.seq for other in prefix),
                    next((other.seq for other in prefix if other.value > 7), None),
                    next(
                        (other.seq for other in reversed(prefix) if other.value > 7),
                        None,
                    ),
                    max((other.seq for other in preceding), default=None),
                    min(other.seq for other in group[index:]),
                    next((other.seq for other in following if other.value > 7), None),
                    preceding[-1].seq if preceding else None,
                    following[0].seq if following else None,
                )
            )
    result = Timeline.of(to_shuffled_dataframe(spark, events), keys, ORDER).scan(
        **measures_by_name
    )
    assert collect_sorted_rows(result.rows, "seq", *measures_by_name) == in_order(
        expected
    )


@pytest.mark.parametrize("size", [1, 3, 12])
def test_trailing_window_spans_multiple_slices(spark, whole_and_sliced, size):
    events = random_events(2)
    expected = [
        (event.seq, [other.seq for other in group[: index + 1][-size:]])
        for group in group_events_by_key(events, ["key"])
        for index, event in enumerate(group)
    ]
    timeline = Timeline.of(to_shuffled_dataframe(spark, events), ["key"], ORDER)
    result = timeline.trailing("recent", F.col("seq"), size)
    assert collect_sorted_rows(result.rows, "seq", "recent") == in_order(expected)


def test_skewed_key_is_sliced_even_with_identical_timestamps(spark):
    df = spark.range(600_000).selectExpr(
        "id AS seq", "if(id % 3 = 0, -1, id % 500) AS key"
    )
    timeline = Timeline.of(df.withColumn("ts", F.lit(7)), ["key"], ORDER)
    slice_sizes = timeline.sliced.groupBy(*timeline.slice_keys).count().collect()
    assert max(row["count"] for row in slice_sizes) < 60_000
    assert {
        key
        for key, num_slices in Counter(row.key for row in slice_sizes).items()
        if num_slices > 1
    } == {-1}


def test_unkeyed_timeline_is_balanced_across_partitions(spark):
    counts_df = (
        Timeline.of(spark.range(1_000_000), [], ["id"])
        .scan(n=measures.count_so_far())
        .rows
    )
    partition_sizes = (
        counts_df.filter("n > 0").groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        len(partition_sizes) == 4
        and max(row["count"] for row in partition_sizes) < 320_000
    )


@pytest.mark.parametrize("cuts", [1, 2, 7, 8, 1000])
def test_slice_id_counts_boundaries_at_or_below_value(spark, cuts):
    boundaries = [3 * index - 20 for index in range(cuts)]
    df = spark.range(-25, 3 * cuts).toDF("seq")
    sliced_df = SliceBoundaries.before("seq", boundaries).assign(df)
    assert all(
        bisect_right(boundaries, row.seq) == row[SLICE] for row in sliced_df.collect()
    )


def test_null_order_values_sort_first(spark, sliced):
    df = spark.range(100).selectExpr("id AS seq", "if(id % 2 = 0, id, null) AS ts")
    numbered_df = Timeline.of(df, [], ORDER).scan(number=measures.count_so_far()).rows
    ordered_seqs = [seq for _, seq in collect_sorted_rows(numbered_df, "number", "seq")]
    assert ordered_seqs == [*range(1, 100, 2), *range(0, 100, 2)]


def test_timeline_requires_integer_order_columns(spark):
    df = to_shuffled_dataframe(spark, random_events(3, size=5))
    with pytest.raises(TypeError, match="whole numbers"):
        Timeline.of(df, [], ["kind"])
    with pytest.raises(ValueError, match="order column"):
        Timeline.of(df, [], [])
