import random

import pytest

from millrace.operators.rises import find_sustained_rises
from tests.comparing import in_order, collect_sorted_rows
from tests.operators.events import (
    ORDER,
    Event,
    to_shuffled_dataframe,
    random_events,
    group_events_by_key,
)


def generate_expected_alerts(events, duration):
    previous_value, rise_start = 0, None
    for event in events:
        if rise_start and event.ts > rise_start.ts + duration:
            yield rise_start.seq, rise_start.ts + duration, False
            rise_start = None
        rise_start = (rise_start or event) if event.value >= previous_value else None
        previous_value = event.value
    if rise_start:
        yield rise_start.seq, rise_start.ts + duration, True


@pytest.mark.parametrize("order", [ORDER, ("seq",)], ids=["by time", "by arrival"])
@pytest.mark.parametrize("fall_rate", [0, 0.05, 0.4])
def test_find_sustained_rises_matches_reference(
    spark, whole_and_sliced, order, fall_rate
):
    rng = random.Random(5)
    events = [
        event._replace(
            value=-99 if rng.random() < fall_rate else getattr(event, order[0]) // 9
        )
        for event in random_events(11, size=300)
    ]
    groups = group_events_by_key(events, ["key"], order)
    alerts_df = find_sustained_rises(
        to_shuffled_dataframe(spark, events), ["key"], order, "ts", "value", 5
    )
    expected = [
        alert for group in groups for alert in generate_expected_alerts(group, 5)
    ]
    assert collect_sorted_rows(alerts_df, "seq", "deadline", "pending") == in_order(
        expected
    )


def test_decrease_cancels_alert_at_deadline_but_not_after(spark):
    decreases = [Event(1, "at", 5, None, 1), Event(1, "after", 6, None, 1)]
    df = to_shuffled_dataframe(
        spark, [Event(0, event.key, 0, None, 2) for event in decreases] + decreases
    )
    alerts_df = find_sustained_rises(df, ["key"], ORDER, "ts", "value", 5)
    assert collect_sorted_rows(alerts_df, "key", "deadline") == [("after", 5)]
