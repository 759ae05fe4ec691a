"""Pattern matching over event sequences.

Events are sorted by `order`, whose first column is the event time, either per key or globally if
there are no keys. Any event may start a match, so matches can overlap. `within` keeps the matches
whose last event occurs strictly less than that long after the first. Matched events are returned
as structs of all non-key columns, so pass only the columns that are needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import any_of, all_not_null
from millrace.functions.epochs import period_number
from millrace.operators.joins import interval_join, join_on_keys
from millrace.operators.measures import (
    count_so_far,
    first_after,
    next_value,
    max_so_far,
)
from millrace.operators.timeline import Timeline
from millrace.session import get_shuffle_partitions

# Start events are joined in blocks of this size, so a long run is not processed by a single task.
_BLOCK_EVENTS = 64


@dataclass(frozen=True)
class Step:
    """One step of a pattern.

    Matches the first subsequent event that satisfies `condition`. If `adjacent` is set, that must
    be the immediately following event (strict contiguity).
    """

    name: str
    condition: Column
    adjacent: bool = False


def match_attempts(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    steps: Sequence[Step],
    within: int | None = None,
) -> DataFrame:
    """Return one row per event matching the first step, with the keys and one struct per step.

    Steps that are unmatched or exceed the time limit are null.
    """
    first_step, *remaining_steps = steps
    if not any(step.adjacent for step in remaining_steps):
        events = events.filter(any_of(step.condition for step in steps))
    event = _as_struct(events, keys)
    if remaining_steps:
        events = _link_next_events(
            Timeline.of(events, keys, order), event, remaining_steps
        )

    step_cols, link = [], F.col("_link")
    for step in remaining_steps:
        matched = link["event"]
        if within is not None:
            matched = F.when(matched[order[0]] - F.col(order[0]) < within, matched)
        step_cols.append(matched.alias(step.name))
        link = link["link"]
    return events.filter(first_step.condition).select(
        *keys, event.alias(first_step.name), *step_cols
    )


def match_sequence(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    steps: Sequence[Step],
    within: int | None = None,
) -> DataFrame:
    """Return the match attempts that complete every step."""
    return match_attempts(events, keys, order, steps, within).filter(
        all_not_null(steps[-1].name)
    )


def match_timeouts(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    steps: Sequence[Step],
    within: int,
) -> DataFrame:
    """Return the match attempts that do not complete in time, with the `deadline` they missed."""
    attempts = match_attempts(events, keys, order, steps, within)
    deadline = F.col(steps[0].name)[order[0]] + within
    return attempts.filter(F.isnull(steps[-1].name)).withColumn("deadline", deadline)


def match_followed_by_any(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first: Step,
    second: Step,
    within: int | None = None,
) -> DataFrame:
    """Pair each event matching the first step with every later event matching the second.

    Without `within`, the output size is quadratic in the number of events per key.
    """
    event = _as_struct(events, keys)
    if within is not None:
        steps = (first, second)
        sides = [
            events.filter(s.condition).select(*keys, event.alias(s.name)) for s in steps
        ]
        start, end = ([F.col(step.name)[name] for name in order] for step in steps)
        pairs = _join_within(*sides, keys, (start[0], end[0]), within)
        return pairs.filter(F.struct(*start) < F.struct(*end)).select(
            *keys, first.name, second.name
        )

    candidates = events.filter(first.condition | second.condition)
    numbered = (
        Timeline.of(candidates, keys, order)
        .scan(_number=count_so_far(first.condition))
        .rows
    )
    prior_start_count = F.col("_number") - F.when(first.condition, 1).otherwise(0)
    starts = numbered.filter(first.condition).select(
        *keys, "_number", event.alias(first.name)
    )
    ends = numbered.filter(second.condition).select(
        *keys,
        F.lit(1).alias("_from"),
        prior_start_count.alias("_to"),
        event.alias(second.name),
    )
    return _join_ranges(starts, ends, keys).select(*keys, first.name, second.name)


def match_times(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    step: Step,
    times: tuple[int, int],
    within: int | None = None,
) -> DataFrame:
    """Return each run of successive events matching `step` as an array.

    `times` gives the inclusive minimum and maximum run length. Non-matching events are skipped.
    """
    min_times, max_times = times
    if not 1 <= min_times <= max_times:
        raise ValueError(f"a step cannot repeat from {min_times} to {max_times} times")
    recent = F.col("_recent")
    length = F.col("_length")
    run = F.col(step.name)
    runs = (
        Timeline.of(events.filter(step.condition), keys, order)
        .trailing("_recent", _as_struct(events, keys), max_times)
        .rows.withColumn(
            "_length", F.explode(F.sequence(F.lit(min_times), F.lit(max_times)))
        )
        .filter(length <= F.size(recent))
        .withColumn(step.name, F.slice(recent, -length, length))
    )
    if within is not None:
        runs = runs.filter(F.col(order[0]) - F.get(run, 0)[order[0]] < within)
    return runs.select(*keys, run)


def match_until(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    condition: Column,
    stop_condition: Column,
    within: int | None = None,
) -> DataFrame:
    """Return each run of one or more successive events matching `condition` with no stop between.

    An event matching `stop_condition` is never part of a run, even if it also matches `condition`.
    Events matching neither are skipped. Each output row has the run's `first` and `last` event and
    its event count in `events`.
    """
    stop_condition = F.coalesce(stop_condition, F.lit(False))
    seq_num = F.col("_number")
    run_events = (
        Timeline.of(events.filter(condition | stop_condition), keys, order)
        .scan(_number=count_so_far(~stop_condition))
        .scan(_stopped_at=max_so_far(F.when(stop_condition, seq_num).otherwise(0)))
        .rows.filter(~stop_condition)
    )
    event = _as_struct(events, keys)
    join_keys = [*keys, "_stopped_at"]
    lower_bound = (F.col("_stopped_at") + 1).alias("_from")
    starts = run_events.select(*join_keys, seq_num, event.alias("first"))
    ends = run_events.select(
        *join_keys, lower_bound, seq_num.alias("_to"), event.alias("last")
    )
    if within is None:
        runs = _join_ranges(starts, ends, join_keys)
    else:
        times = (F.col("first")[order[0]], F.col("last")[order[0]])
        runs = _join_within(starts, ends, join_keys, times, within).filter(
            seq_num <= F.col("_to")
        )
    return runs.select(
        *keys, "first", "last", (F.col("_to") - seq_num + 1).alias("events")
    )


def _as_struct(events: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*[name for name in events.columns if name not in keys])


def _link_next_events(
    timeline: Timeline, event: Column, steps: Sequence[Step]
) -> DataFrame:
    """Add `_link`, a struct of the next event matching `steps[0]` and that event's own link.

    Links are built in reverse step order with one scan per step, which avoids self-joins.
    """
    target = F.struct(event.alias("event"))
    for step in reversed(steps):
        matched = F.when(step.condition, target)
        if step.adjacent:
            timeline = timeline.scan(_link=next_value(F.struct(matched.alias("taken"))))
            timeline = timeline.with_columns(_link=F.col("_link.taken"))
        else:
            timeline = timeline.scan(_link=first_after(matched))
        target = F.struct(event.alias("event"), F.col("_link").alias("link"))
    return timeline.rows


def _join_within(
    starts: DataFrame,
    ends: DataFrame,
    keys: Sequence[str],
    times: tuple[Column, Column],
    within: int,
) -> DataFrame:
    """Join starts to ends on `keys` where the end time is in `[start, start + within)`."""
    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(*keys)
    time_cols = ("_start_time", "_end_time")
    starts, ends = (
        df.withColumns({"_key": join_key, name: time}).drop(*keys)
        for df, name, time in zip((starts, ends), time_cols, times)
    )
    return interval_join(starts, ends, ["_key"], time_cols, (0, within - 1)).select(
        "_key.*", "*"
    )


def _join_ranges(starts: DataFrame, ends: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ends to starts on `keys` where `_number` is between `_from` and `_to`, inclusive.

    Joining by block keeps the cost proportional to the output size and distributes a long run
    across all tasks. The explicit partition count stops Spark from coalescing partitions that are
    about to grow.
    """
    seq_num = F.col("_number")
    lower = F.col("_from")
    upper = F.col("_to")
    blocks = F.sequence(
        period_number(lower, _BLOCK_EVENTS), period_number(upper, _BLOCK_EVENTS)
    )
    starts = starts.withColumn("_block", period_number(seq_num, _BLOCK_EVENTS))
    ends = (
        ends.filter(lower <= upper)
        .repartition(get_shuffle_partitions(ends.sparkSession), *ends.columns)
        .withColumn("_block", F.explode(blocks))
    )
    pairs = join_on_keys(ends, starts, [*keys, "_block"], "inner")
    return pairs.filter(seq_num.between(lower, upper))
