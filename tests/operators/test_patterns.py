import pytest
from pyspark.sql import functions as F

from millrace.operators.patterns import (
    Step,
    match_attempts,
    match_followed_by_any,
    match_sequence,
    match_timeouts,
    match_times,
    match_until,
)
from tests.comparing import in_order, collect_sorted_rows
from tests.operators.events import (
    ORDER,
    Event,
    to_shuffled_dataframe,
    random_events,
    group_events_by_key,
)

EVENTS = random_events(7, size=300)

parametrize_scopes = pytest.mark.parametrize(
    ("keys", "within"), [([], None), (["key"], 6)], ids=str
)


def step(name, kind, adjacent=False):
    return Step(name, F.col("kind") == kind, adjacent)


def is_within_time_limit(first, last, within):
    return within is None or last.ts - first.ts < within


def match_pattern_from(events, index, later, within):
    """Scan forward from `index` and return the seq matched by each step, or None if unmatched."""
    matched_seqs = [events[index].seq]
    first = events[index]
    for kind, adjacent in later:
        candidate_indices = range(index + 1, len(events))[: 1 if adjacent else None]
        index = next((i for i in candidate_indices if events[i].kind == kind), None)
        if index is None or not is_within_time_limit(first, events[index], within):
            break
        matched_seqs.append(events[index].seq)
    return (*matched_seqs, *[None] * (len(later) + 1 - len(matched_seqs)))


@parametrize_scopes
@pytest.mark.parametrize(
    "later",
    [
        [("x", True)],
        [("y", False), ("z", False)],
        [("y", False), ("x", True), ("x", False)],
    ],
    ids=["next", "skipping", "mixed"],
)
def test_match_attempts_matches_reference(spark, whole_and_sliced, keys, within, later):
    steps = [
        step("s0", "x"),
        *[step(f"s{n}", *step_args) for n, step_args in enumerate(later, 1)],
    ]
    result_df = match_attempts(
        to_shuffled_dataframe(spark, EVENTS), keys, ORDER, steps, within
    )
    expected = [
        match_pattern_from(group, index, later, within)
        for group in group_events_by_key(EVENTS, keys)
        for index, event in enumerate(group)
        if event.kind == "x"
    ]
    assert collect_sorted_rows(
        result_df, *[f"{s.name}.seq" for s in steps]
    ) == in_order(expected)


def test_match_exactly_at_deadline_times_out(spark):
    ts_by_key = {"a": 2, "b": 3}
    start_events = [Event(0, key, 0, "x", 0) for key in "abc"]
    df = to_shuffled_dataframe(
        spark,
        start_events + [Event(1, key, ts, "y", 0) for key, ts in ts_by_key.items()],
    )
    pattern_args = (["key"], ORDER, [step("first", "x"), step("second", "y")], 3)
    assert collect_sorted_rows(match_sequence(df, *pattern_args), "key") == [("a",)]
    assert collect_sorted_rows(
        match_timeouts(df, *pattern_args), "key", "deadline"
    ) == [("b", 3), ("c", 3)]


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("within", [None, 4])
@pytest.mark.parametrize("second", ["x", "y"])
def test_match_followed_by_any_matches_reference(spark, sliced, keys, within, second):
    steps = step("first", "x"), step("second", second)
    result_df = match_followed_by_any(
        to_shuffled_dataframe(spark, EVENTS), keys, ORDER, *steps, within
    )
    expected = [
        (first.seq, last.seq)
        for group in group_events_by_key(EVENTS, keys)
        for index, first in enumerate(group)
        for last in group[index + 1 :]
        if (first.kind, last.kind) == ("x", second)
        and is_within_time_limit(first, last, within)
    ]
    assert collect_sorted_rows(result_df, "first.seq", "second.seq") == in_order(
        expected
    )


@parametrize_scopes
def test_match_times_matches_reference(spark, whole_and_sliced, keys, within):
    result_df = match_times(
        to_shuffled_dataframe(spark, EVENTS),
        keys,
        ORDER,
        step("run", "y"),
        (2, 4),
        within,
    )
    expected = [
        ([event.seq for event in group[start : start + length]],)
        for group in group_events_by_key(
            [event for event in EVENTS if event.kind == "y"], keys
        )
        for length in (2, 3, 4)
        for start in range(len(group) - length + 1)
        if is_within_time_limit(group[start], group[start + length - 1], within)
    ]
    assert collect_sorted_rows(result_df, "run.seq") == in_order(expected)


@parametrize_scopes
@pytest.mark.parametrize("stop_every", [7, 400])
def test_match_until_matches_reference(spark, sliced, keys, within, stop_every):
    stop_condition = F.col("seq") % stop_every == 0
    result_df = match_until(
        to_shuffled_dataframe(spark, EVENTS),
        keys,
        ORDER,
        F.col("kind") == "x",
        stop_condition,
        within,
    )
    expected = []
    for group in group_events_by_key(EVENTS, keys):
        run = []
        for event in group:
            if event.seq % stop_every == 0:
                run = []
            elif event.kind == "x":
                run.append(event)
                expected += [
                    (first.seq, event.seq, len(run) - index)
                    for index, first in enumerate(run)
                    if is_within_time_limit(first, event, within)
                ]
    assert collect_sorted_rows(
        result_df, "first.seq", "last.seq", "events"
    ) == in_order(expected)


def test_match_times_rejects_invalid_repeat_range(spark):
    with pytest.raises(ValueError, match="cannot repeat"):
        match_times(
            to_shuffled_dataframe(spark, EVENTS), [], ORDER, step("run", "y"), (3, 2)
        )
