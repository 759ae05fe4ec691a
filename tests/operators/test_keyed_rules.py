from collections import namedtuple
from dataclasses import replace

import pytest

from millrace.locations import WorkFolder
from millrace.operators.keyed_rules import (
    KeyedRule,
    TwoInputRule,
    apply_rule,
    apply_two_input_rule,
)
from millrace.plans.marketing.attribution import (
    LAST_CLICK_RULE,
    ad_purchase_attribution,
)
from millrace.plans.sensors.smoothing import SMOOTHED_ALARM_RULE
from millrace.streaming.batches import MicroBatch
from millrace.streaming.rules import apply_rule_to_batch
from tests.comparing import (
    get_executed_plan,
    create_dataframe,
    in_order,
    collect_sorted_rows,
)
from tests.operators.events import (
    ORDER,
    to_shuffled_dataframe,
    random_events,
    group_events_by_key,
)

EVENTS = random_events(21)
# "balance" depends on unbounded history, emits up to two rows per event and occasionally clears
# its state. "previous" depends only on the preceding event.
RULES = {
    "balance": KeyedRule(
        lambda state, row: (
            None if row.seq % 97 == 0 else ((state or (0,))[0] - row.value,),
            [(row.seq, state and state[0])] * (row.value % 3),
        ),
        "balance bigint",
        "seq bigint, before bigint",
    ),
    "previous": KeyedRule(
        lambda state, row: ((row.kind,), [(row.seq, state and state[0])]),
        "kind string",
        "seq bigint, before string",
    ),
}


def apply_rule_in_python(groups, step):
    outputs = []
    for group in groups:
        state = None
        for event in group:
            state, emitted = step(state, event)
            outputs += emitted
    return in_order(outputs)


@pytest.mark.parametrize(
    ("name", "keys"), [("balance", ["key"]), ("balance", []), ("previous", [])]
)
def test_apply_rule_matches_reference(spark, whole_and_sliced, name, keys):
    result_df = apply_rule(
        to_shuffled_dataframe(spark, EVENTS), keys, ORDER, RULES[name]
    )
    assert collect_sorted_rows(result_df) == apply_rule_in_python(
        group_events_by_key(EVENTS, keys), RULES[name].step
    )


def test_only_unbounded_history_rule_reprocesses_hot_key_unsliced(spark, sliced):
    def uses_unsliced_fallback(name):
        result_df = apply_rule(
            to_shuffled_dataframe(spark, EVENTS), ["key"], ORDER, RULES[name]
        )
        return "MapInArrow" in get_executed_plan(result_df)

    assert uses_unsliced_fallback("balance") and not uses_unsliced_fallback("previous")


def test_alarm_spanning_multiple_slices_avoids_unsliced_fallback(spark, sliced):
    Reading = namedtuple("Reading", "seq sensor_id vc")
    # The smoothed level rises from 20 to 40, holds at 35, and returns to 20.
    levels = [20.0] * 40 + [60.0, 30.0] + [35.0] * 14 + [5.0] + [20.0] * 60
    readings = [Reading(seq, "hot", level) for seq, level in enumerate(levels)]
    readings_df = create_dataframe(
        spark, readings, "seq bigint, sensor_id string, vc double"
    )
    result_df = apply_rule(readings_df, ["sensor_id"], ["seq"], SMOOTHED_ALARM_RULE)
    assert collect_sorted_rows(result_df) == apply_rule_in_python(
        [readings], SMOOTHED_ALARM_RULE.step
    )
    assert "MapInArrow" not in get_executed_plan(result_df)


def test_last_click_propagates_across_slices_with_window_scan(spark, sliced, odd_dir):
    scan_df = ad_purchase_attribution(spark, odd_dir)
    assert "Window" in get_executed_plan(
        scan_df
    ) and "MapInArrow" not in get_executed_plan(scan_df)
    rule_df = ad_purchase_attribution(spark, odd_dir, rule=replace(LAST_CLICK_RULE))
    assert scan_df.dtypes == rule_df.dtypes
    assert collect_sorted_rows(scan_df) == collect_sorted_rows(rule_df) != []


@pytest.mark.parametrize("name", RULES)
def test_streaming_output_matches_batch_reference(spark, tmp_path, sliced, name):
    actual = []
    for batch_id, events in enumerate([EVENTS[:1], EVENTS[1:90], [], EVENTS[90:]]):
        with MicroBatch(
            to_shuffled_dataframe(spark, events), batch_id, WorkFolder(spark, tmp_path)
        ) as batch:
            actual += collect_sorted_rows(
                apply_rule_to_batch(batch, ["key"], "seq", RULES[name])
            )
    assert in_order(actual) == apply_rule_in_python(
        group_events_by_key(EVENTS, ["key"], ["seq"]), RULES[name].step
    )


def test_two_input_rule_shares_state_and_processes_left_first_on_ties(spark):
    rule = TwoInputRule(
        lambda state, row: (([*(state[0] if state else []), row.seq],), []),
        lambda state, row: (
            None,
            [(row.seq, seq) for seq in (state[0] if state else [])],
        ),
        "waiting array<bigint>",
        "taker bigint, taken bigint",
    )
    df = to_shuffled_dataframe(spark, EVENTS)
    input_dfs = df.filter("kind = 'x'").drop("value"), df.filter("kind = 'y'").drop(
        "kind"
    )
    groups = group_events_by_key(
        [e for e in EVENTS if e.kind in ("x", "y")], ["key"], ["ts", "kind", "seq"]
    )
    handlers = {"x": rule.on_left, "y": rule.on_right}
    expected = apply_rule_in_python(
        groups, lambda state, event: handlers[event.kind](state, event)
    )
    assert (
        collect_sorted_rows(apply_two_input_rule(*input_dfs, ["key"], ORDER, rule))
        == expected
    )
