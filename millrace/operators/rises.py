"""Detection of levels that are non-decreasing for a given duration.

A reading at or above the previous one sets a deadline, unless one is already set. A lower reading
cancels it. A reading timestamped after the deadline fires it before being processed. Whether a
reading sets a deadline depends on earlier deadlines, which window functions cannot express.
Instead, each reading points to the one that would fire its deadline, and these chains are
traversed with vectorized pointer doubling.

A decrease resets all state. Each slice of a hot key therefore resolves everything after its first
decrease locally, and defers only the earlier readings that advance event time (at most one per
time unit). A second pass over this small set resolves deadlines across slices.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.measures import previous
from millrace.operators.timeline import Timeline
from millrace.scratch import materialize

FALLS = "falls"

_NOTHING, _FIRED, _PENDING, _DEFERRED = range(4)
_OUTCOME = "_outcome"


def flag_decreases(
    timeline: Timeline, level_col: str, initial_level: float = 0.0
) -> Timeline:
    """Add a `falls` flag that is true when the level is below the key's previous level."""
    prev_level = F.coalesce(F.col(FALLS), F.lit(initial_level))
    return timeline.scan(**{FALLS: previous(level_col)}).with_columns(
        **{FALLS: F.col(level_col) < prev_level}
    )


def compute_rise_deadlines(timeline: Timeline, time: str, duration: int) -> DataFrame:
    """Return the readings that set a deadline that was not cancelled by a decrease.

    The timeline must be flagged by `flag_decreases`. Each output row has its `deadline` and a
    `pending` flag, which is true if the deadline had not fired by the end of the input.
    """
    keys = timeline.cuts.keys
    order = timeline.cuts.order
    evaluate = partial(_evaluate_deadlines, order=order, time=time, duration=duration)
    if timeline.cuts:
        outcomes = materialize(
            evaluate(_defer_slice_prefixes(timeline, time), timeline.slice_keys)
        )
        is_unresolved = timeline.cuts.is_hot & (F.col(_OUTCOME) != _FIRED)
        unresolved = outcomes.filter(is_unresolved).withColumn(
            _OUTCOME, F.lit(_NOTHING)
        )
        outcomes = outcomes.filter(~is_unresolved).unionByName(
            evaluate(unresolved, keys)
        )
    else:
        outcomes = evaluate(timeline.sliced.withColumn(_OUTCOME, F.lit(_NOTHING)), keys)
    return outcomes.select(
        *timeline.rows.drop(FALLS).columns,
        (F.col(time) + duration).alias("deadline"),
        (F.col(_OUTCOME) == _PENDING).alias("pending"),
    )


def find_sustained_rises(
    readings: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    time: str,
    level_col: str,
    duration: int,
) -> DataFrame:
    """Return the readings followed by no decrease for `duration`. See `compute_rise_deadlines`."""
    return compute_rise_deadlines(
        flag_decreases(Timeline.of(readings, keys, order), level_col), time, duration
    )


def _defer_slice_prefixes(timeline: Timeline, time: str) -> DataFrame:
    """Defer each hot-key slice's readings up to its first decrease, dropping redundant ones."""
    preceding_window = timeline.slice_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    in_prefix = timeline.cuts.is_hot & ~_is_true(F.max(FALLS).over(preceding_window))
    time_not_advanced = _is_true(F.col(time) <= F.max(time).over(preceding_window))
    flagged = timeline.sliced.withColumns(
        {
            _OUTCOME: F.when(in_prefix, _DEFERRED).otherwise(_NOTHING),
            "_idle": in_prefix & time_not_advanced & ~F.col(FALLS),
        }
    )
    return flagged.filter(~F.col("_idle")).drop("_idle")


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)


def _evaluate_deadlines(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    order: Sequence[str],
    time: str,
    duration: int,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    is_decrease = F.col(FALLS)
    prev_is_decrease = F.lag(FALLS).over(window)
    # A repeated decrease has no effect, nor does a repeated rise that does not advance event time.
    is_redundant = (is_decrease == prev_is_decrease) & (
        is_decrease | (F.col(time) <= F.lag(time).over(window))
    )
    flagged = rows.withColumns(
        {"_opens": prev_is_decrease.isNull(), "_idle": _is_true(is_redundant)}
    )
    ordered = (
        flagged.filter(~F.col("_idle"))
        .drop("_idle")
        .sortWithinPartitions(*keys, *order)
    )
    evaluated = ordered.mapInArrow(
        partial(_evaluate_deadline_batches, time=time, duration=duration),
        ordered.schema,
    )
    return evaluated.drop("_opens")


def _evaluate_deadline_batches(
    batches: Iterator[pa.RecordBatch], time: str, duration: int
) -> Iterator[pa.RecordBatch]:
    """Yield deferred rows and rows whose deadline fired or is pending at the end of their group."""
    carryover = None
    for batch in batches:
        if carryover is not None:
            batch = pa.concat_batches([carryover, batch])
        outcomes, is_group_start, is_decrease, times = (
            batch[name].to_numpy(zero_copy_only=False, writable=True)
            for name in (_OUTCOME, "_opens", FALLS, time)
        )
        # A run extends up to and including the next decrease, or to the end of its group.
        is_run_start = np.concatenate([[True], is_group_start[1:] | is_decrease[:-1]])
        run_ids = np.cumsum(is_run_start) - 1
        run_end_indices = np.flatnonzero(np.append(is_run_start[1:], True))[run_ids]
        trigger_indices = _find_first_after_deadline(times, times + duration, run_ids)
        fires = trigger_indices <= run_end_indices

        indices = np.arange(len(times))
        chain_starts = np.flatnonzero(is_run_start & (outcomes != _DEFERRED))
        sets_deadline = (
            _reachable_mask(chain_starts, np.where(fires, trigger_indices, indices))
            & ~is_decrease
        )
        is_pending = sets_deadline & ~fires & ~is_decrease[run_end_indices]
        in_last_run = run_end_indices == indices[-1]
        outcomes[sets_deadline & fires] = _FIRED
        outcomes[is_pending & ~in_last_run] = _PENDING
        carryover = batch.filter(is_pending & in_last_run)
        yield _with_outcomes(batch, outcomes)
    if carryover is not None:
        yield _with_outcomes(carryover, [_PENDING] * len(carryover))


def _find_first_after_deadline(
    times: np.ndarray, deadlines: np.ndarray, run_ids: np.ndarray
) -> np.ndarray:
    """For each row, find the first index in its run past its deadline, or the next run's start."""
    unique_times, ranks = np.unique(times, return_inverse=True)
    run_offsets = run_ids * len(unique_times)
    running_max = np.maximum.accumulate(run_offsets + ranks)
    return np.searchsorted(
        running_max, run_offsets + np.searchsorted(unique_times, deadlines, "right")
    )


def _reachable_mask(starts: np.ndarray, pointers: np.ndarray) -> np.ndarray:
    """Return a mask of rows reachable from `starts`. A chain ends at a row pointing to itself."""
    visited = np.zeros(len(pointers), bool)
    visited[starts] = True
    while not visited[targets := pointers[visited]].all():
        visited[targets] = True
        pointers = pointers[pointers]
    return visited


def _with_outcomes(batch: pa.RecordBatch, outcomes: Sequence[int]) -> pa.RecordBatch:
    codes = np.array(outcomes, np.int32)
    index = batch.schema.get_field_index(_OUTCOME)
    updated = batch.set_column(index, batch.schema.field(index), pa.array(codes))
    return updated.filter(pa.array(codes != _NOTHING))
