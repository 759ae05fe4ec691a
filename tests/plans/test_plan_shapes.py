"""Tests for the physical plan properties that determine whether jobs scale."""

import re

import pytest

from millrace.plans.catalog import JOBS
from tests.comparing import get_executed_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("below_alarm_readings", 0),
        ("payment_feed_merge", 0),
        ("pattern_single_event", 0),
        ("tokenize_lines", 0),
        ("hourly_page_views", 1),
        ("sensor_sliding_counts", 1),
        ("out_of_order_window_counts", 1),
        ("paid_orders", 1),
        ("sensor_running_sum", 1),
        ("unmatched_payments", 1),
        ("sliding_count_windows", 1),
        ("view_cart_buy_funnel", 2),
    ],
)
def test_jobs_run_in_jvm_with_expected_shuffle_count(spark, odd_dir, name, shuffles):
    plan = get_executed_plan(JOBS[name](spark, odd_dir))
    assert plan.count("ShuffleQueryStage") == shuffles
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(JOBS["hot_items"](spark, odd_dir))
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in plan
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "running_page_views",
        "running_unique_visitors",
        "watermark_trace",
        "pattern_next",
    ],
)
def test_global_ordering_avoids_single_partition_sort(spark, odd_dir, sliced, name):
    plan = get_executed_plan(JOBS[name](spark, odd_dir))
    window_specs = re.findall(r"windowspecdefinition\((.*?), spec", plan)
    row_level_specs = [spec for spec in window_specs if "seq#" in spec]
    assert row_level_specs and all(
        spec.startswith("_slice#") for spec in row_level_specs
    )


def test_running_sum_splits_hot_keys_without_python_udfs(spark, odd_dir, sliced):
    plan = get_executed_plan(JOBS["sensor_running_sum"](spark, odd_dir))
    assert "_slice#" in plan and not re.search("Python|Pandas|Arrow", plan)


def test_custom_aggregate_shuffles_only_partial_aggregates(spark, odd_dir):
    plan = get_executed_plan(JOBS["custom_window_aggregate"](spark, odd_dir))
    after_shuffle, before_shuffle = plan.split("ShuffleQueryStage")
    assert "_value#" in before_shuffle and "_value#" not in after_shuffle
