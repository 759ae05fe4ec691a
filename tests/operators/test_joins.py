import random

import pytest
from pyspark.sql import functions as F

from millrace.operators.components import connected_components, least_node_components
from millrace.operators.joins import flag_partners, interval_join, join_on_keys
from millrace.operators.reconciliation import PAIRED, REPLACED, WAITING, reconcile
from tests.comparing import get_executed_plan, in_order, collect_sorted_rows
from tests.operators.events import (
    to_shuffled_dataframe,
    random_events,
    group_events_by_key,
)

LEFT = random_events(8)
RIGHT = random_events(9, size=120)


@pytest.mark.parametrize("between", [(-5, 5), (0, 0), (2, 3), (-7, -1)], ids=str)
def test_interval_join_includes_bounds_and_excludes_null_keys(spark, between):
    left_df = to_shuffled_dataframe(spark, LEFT).select("key", "seq", "ts")
    right_df = to_shuffled_dataframe(spark, RIGHT).selectExpr(
        "key", "seq AS other", "ts AS other_ts"
    )
    join_args = (left_df, right_df, ["key"], ("ts", "other_ts"), between)
    expected_pairs = [
        (a.seq, b.seq)
        for a in LEFT
        for b in RIGHT
        if a.key is not None
        and a.key == b.key
        and between[0] <= b.ts - a.ts <= between[1]
    ]
    assert collect_sorted_rows(interval_join(*join_args), "seq", "other") == in_order(
        expected_pairs
    )
    expected_flags = [(event.seq, event.seq in dict(expected_pairs)) for event in LEFT]
    assert (
        collect_sorted_rows(flag_partners(*join_args, "paired"), "seq", "paired")
        == expected_flags
    )


def test_join_with_own_aggregate_uses_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    skewed_df = spark.range(90_000).withColumn(
        "key", F.expr("if(id % 2 = 0, null, id % 999)")
    )
    joined_df = join_on_keys(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize("alternation", [0.5, 0.95])
def test_reconcile_keeps_one_pending_event_per_key(
    spark, whole_and_sliced, alternation
):
    rng, events, expected = random.Random(3), [], []
    for group in group_events_by_key(LEFT, ["key"], ["seq"]):
        pending, side = None, "x"
        for event in group:
            side = {"x": "y", "y": "x"}[side] if rng.random() < alternation else side
            events.append(event._replace(kind=side))
            if pending is not None and pending.kind != side:
                expected.append((pending.seq, PAIRED, event.seq))
                pending = None
                continue
            if pending is not None:
                expected.append((pending.seq, REPLACED, None))
            pending = events[-1]
        if pending is not None:
            expected.append((pending.seq, WAITING, None))
    result_df = reconcile(
        to_shuffled_dataframe(spark, events), ["key"], ["seq"], "kind"
    )
    assert collect_sorted_rows(result_df, "seq", "outcome", "partner.seq") == in_order(
        expected
    )


def test_connected_components_handles_long_chain_star_and_pairs(spark):
    chain = random.Random(4).sample(range(-100, 100), 200)
    expected = [chain, list(range(200, 260)), [300, 301], [400, 401]]
    edges = [*zip(chain, chain[1:]), *[(node, 259) for node in range(200, 260)]]
    edges += [(300, 301), (301, 300), (401, 400), (500, 500), (600, None)]
    edges_df = spark.createDataFrame(edges, "one bigint, other bigint")
    labels_df = connected_components(edges_df, "one", "other")
    components = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in components) == sorted(map(sorted, expected))
    assert all(component_id in nodes for component_id, nodes in components)


@pytest.mark.parametrize(
    ("edges", "expected"),
    [([], []), ([(9, 4), (4, 7), (2, 3)], [(2, 2), (3, 2), (4, 4), (7, 4), (9, 4)])],
)
def test_components_are_labeled_by_min_node_id(spark, edges, expected):
    edges_df = spark.createDataFrame(edges, "one bigint, other bigint")
    assert (
        collect_sorted_rows(least_node_components(edges_df, "one", "other")) == expected
    )
