"""Stateful processing that applies a user-defined rule to each key's rows in order.

Results always match a sequential loop over the key's rows, but hot keys are split where the rule
allows it. Most rules have bounded memory: a moving average or a last click soon stops depending on
old rows. Each slice of a hot key is therefore run speculatively from an empty state to predict its
final state, then rerun from the previous slice's prediction. If every slice ends as predicted, all
predictions are correct by induction. Otherwise, slices whose initial state changed are rerun in
parallel until the states converge. A key falls back to a single task only if it would need more
reruns than it has slices, as with a rule that depends on the full history.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.operators.joins import join_on_keys
from millrace.operators.slicing import SLICE
from millrace.operators.timeline import Timeline
from millrace.scratch import materialize

Step = Callable[[tuple | None, Any], tuple[tuple | None, Iterable[tuple]]]
"""Takes a key's state (initially None) and its next row as a named tuple. Returns the new state and
any number of output rows. It may be called more than once per row, so it must be a pure function."""

STATE, OUTPUT = "_state", "_output"

_OPENS = "_opens"
_CLOSES = "_closes"
_IS_ROW = "_is_row"
_PASS = "_pass"
_INPUT_NUMBER = "input_number"


@dataclass(frozen=True)
class KeyedRule:
    """A `step` function with DDL schemas (`name type, ...`) for its `state` and `output` rows."""

    step: Step
    state: str
    output: str


@dataclass(frozen=True)
class TwoInputRule:
    """Like `KeyedRule`, with one step function per input. Both share the key's state."""

    on_left: Step
    on_right: Step
    state: str
    output: str


def apply_rule(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rule: KeyedRule
) -> DataFrame:
    """Apply `rule` to each key's rows, sorted by `order`, and return the output rows."""
    return extract_outputs(run_rule_with_state(df, keys, order, rule))


def apply_two_input_rule(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order: tuple[str, str],
    rule: TwoInputRule,
) -> DataFrame:
    """Apply `rule` to each key's rows from both inputs and return the output rows.

    `order` names the event time and arrival order columns. At equal times, left rows come first.
    """

    def step(state: tuple | None, row: Any) -> tuple[tuple | None, Iterable[tuple]]:
        return (rule.on_right if row.input_number else rule.on_left)(state, row)

    left, right = (
        side.withColumn(_INPUT_NUMBER, F.lit(n)) for n, side in enumerate([left, right])
    )
    combined_df = left.unionByName(right, allowMissingColumns=True)
    time_col, arrival_col = order
    combined_rule = KeyedRule(step, rule.state, rule.output)
    return apply_rule(
        combined_df, keys, [time_col, _INPUT_NUMBER, arrival_col], combined_rule
    )


def run_rule_with_state(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rule: KeyedRule,
    *,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Run `rule`, resuming from the initial states in `opening` if given.

    Read the result with `extract_outputs` and `extract_states`.
    """
    run = partial(_run_in_groups, order=order, fields=df.columns, rule=rule)
    marked = df.withColumns(
        {_IS_ROW: F.lit(True), STATE: F.lit(None).cast(_parse_schema(rule.state))}
    )
    if opening is not None:
        marked = marked.unionByName(opening, allowMissingColumns=True)
    timeline = Timeline.of(marked, keys, order, spread_like=df)
    if not timeline.cuts:
        return run(marked, keys)

    slice_keys = timeline.slice_keys
    is_hot = timeline.cuts.is_hot
    is_state = F.isnull(OUTPUT)
    slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    # One row per slice with a successor, so the size is bounded by the number of slice boundaries.
    predictions_df = materialize(
        run(timeline.sliced.where(is_hot), slice_keys)
        .where(is_state)
        .select(
            *slice_keys,
            F.col(STATE).alias("_guess"),
            F.lead(SLICE).over(slice_window).alias("_next"),
        )
        .where(F.isnotnull("_next"))
    )
    seeds_df = predictions_df.select(
        *keys, F.col("_next").alias(SLICE), F.col("_guess").alias(STATE)
    )
    seeded_df = timeline.sliced.unionByName(seeds_df, allowMissingColumns=True)
    is_carried_state = is_state & F.isnotnull("_next")

    def run_slices(input_df: DataFrame, pass_number: int) -> DataFrame:
        pass_df = run(input_df, slice_keys).withColumn(_PASS, F.lit(pass_number))
        return materialize(
            join_on_keys(pass_df, F.broadcast(predictions_df), slice_keys, "left")
        )

    def find_changed_seeds(pass_df: DataFrame) -> DataFrame:
        changed_df = pass_df.where(
            is_carried_state & ~F.col(STATE).eqNullSafe(F.col("_guess"))
        )
        return changed_df.select(*keys, "_next", STATE, F.lit(True).alias("_changed"))

    passes = [run_slices(seeded_df, 0)]
    # For each seeded slice, track its initial state, the last pass it ran in and its rerun count.
    progress_df = initial_progress_df = predictions_df.withColumns(
        {_PASS: F.lit(0), "_reruns": F.lit(0)}
    )
    while not (changed_df := find_changed_seeds(passes[-1])).isEmpty():
        progress_df = materialize(
            _schedule_changed_slices(progress_df, changed_df, keys, len(passes))
        )
        predictions_df = progress_df.select(*predictions_df.columns)
        pending_df = progress_df.where((F.col(_PASS) == len(passes)) & ~F.col("_whole"))
        if pending_df.isEmpty():
            break
        seeds_df = pending_df.select(
            *keys, F.col("_next").alias(SLICE), F.col("_guess").alias(STATE)
        )
        stale_df = join_on_keys(
            timeline.sliced.where(is_hot),
            F.broadcast(seeds_df),
            slice_keys,
            "left_semi",
        )
        passes.append(
            run_slices(
                stale_df.unionByName(seeds_df, allowMissingColumns=True), len(passes)
            )
        )

    result_df = reduce(DataFrame.unionByName, passes).where(~is_carried_state)
    if progress_df is initial_progress_df:
        return result_df.select(*keys, STATE, OUTPUT)
    latest_pass_df = progress_df.select(
        *keys, F.col("_next").alias(SLICE), F.col(_PASS).alias("_latest")
    )
    result_df = join_on_keys(result_df, F.broadcast(latest_pass_df), slice_keys, "left")
    result_df = result_df.where(F.col(_PASS) == F.zeroifnull("_latest")).select(
        *keys, STATE, OUTPUT
    )
    fallback_keys_df = progress_df.where("_whole").select(*keys)
    if fallback_keys_df.isEmpty():
        return result_df
    fallback_df = join_on_keys(
        marked.where(is_hot), F.broadcast(fallback_keys_df), keys, "left_semi"
    )
    return join_on_keys(
        result_df, F.broadcast(fallback_keys_df), keys, "left_anti"
    ).union(run(fallback_df, keys))


def extract_outputs(result_df: DataFrame) -> DataFrame:
    """Return the rule's output rows."""
    return result_df.where(F.isnotnull(OUTPUT)).select(f"{OUTPUT}.*")


def extract_states(result_df: DataFrame) -> DataFrame:
    """Return each key with its final state."""
    return result_df.where(F.isnull(OUTPUT)).drop(OUTPUT)


def state_schema(df: DataFrame, keys: Sequence[str], rule: KeyedRule) -> StructType:
    """Return the schema of the `extract_states` result."""
    return StructType([df.schema[key] for key in keys]).add(
        STATE, _parse_schema(rule.state)
    )


def _parse_schema(fields: str) -> StructType:
    return StructType.fromDDL(fields)


def _schedule_changed_slices(
    progress_df: DataFrame, changed_df: DataFrame, keys: Sequence[str], pass_number: int
) -> DataFrame:
    """Schedule changed slices for `pass_number` and flag keys that should run in a single task."""
    is_changed = F.isnotnull("_changed")
    updates = {
        "_guess": F.when(is_changed, F.col(STATE)).otherwise(F.col("_guess")),
        _PASS: F.when(is_changed, pass_number).otherwise(F.col(_PASS)),
        "_reruns": F.col("_reruns") + is_changed.cast("int"),
    }
    return (
        join_on_keys(progress_df, F.broadcast(changed_df), [*keys, "_next"], "left")
        .withColumns(updates)
        .withColumn("_whole", F.avg("_reruns").over(Window.partitionBy(*keys)) > 1)
        .drop(STATE, "_changed")
    )


def _run_in_groups(
    marked: DataFrame,
    groups: Sequence[str],
    *,
    order: Sequence[str],
    fields: Sequence[str],
    rule: KeyedRule,
) -> DataFrame:
    """Stream each group through the rule. State rows have null sort keys, so they come first."""
    group_window = Window.partitionBy(*groups).orderBy(_IS_ROW, *order)
    boundary_flags = {
        _OPENS: F.lag(F.lit(False), default=True).over(group_window),
        _CLOSES: F.lead(F.lit(False), default=True).over(group_window),
    }
    schema = state_schema(marked, groups, rule).add(OUTPUT, _parse_schema(rule.output))
    run = partial(_run, step=rule.step, fields=fields, schema=to_arrow_schema(schema))
    sorted_df = marked.withColumns(boundary_flags).sortWithinPartitions(
        *groups, _IS_ROW, *order
    )
    return sorted_df.mapInArrow(run, schema)


def _run(
    batches: Iterator[pa.RecordBatch],
    step: Step,
    fields: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    *group_fields, state_field, output_field = schema
    row_type = namedtuple("Row", fields, rename=True)
    state = None
    for batch in batches:
        rows = map(row_type, *[batch[name].to_pylist() for name in fields])
        flags = [
            batch[name].to_numpy(zero_copy_only=False)
            for name in (_OPENS, _IS_ROW, _CLOSES)
        ]
        results = []
        for index, (row, is_group_start, is_row, is_group_end) in enumerate(
            zip(rows, *flags)
        ):
            if is_group_start:
                initial_state = batch[STATE][index].as_py()
                state = initial_state and tuple(initial_state.values())
            if is_row:
                state, emitted = step(state, row)
                results += [(index, None, output) for output in emitted]
            if is_group_end:
                results.append((index, state, None))
        if results:
            indices, states, outputs = zip(*results)
            columns = [
                batch[field.name].take(np.array(indices)) for field in group_fields
            ]
            columns += [
                pa.array(states, state_field.type),
                pa.array(outputs, output_field.type),
            ]
            yield pa.record_batch(columns, schema=schema)
