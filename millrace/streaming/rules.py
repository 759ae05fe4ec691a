"""Apply user-defined rules with per-key state to a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.operators.keyed_rules import (
    KeyedRule,
    extract_outputs,
    state_schema,
    extract_states,
    run_rule_with_state,
)
from millrace.sinks.tables import UpsertTable
from millrace.streaming.batches import MicroBatch


def apply_rule_to_batch(
    batch: MicroBatch, keys: Sequence[str], order: str, rule: KeyedRule
) -> DataFrame:
    """Return the `apply_rule` output for this batch, resuming from the state of earlier batches."""
    state_table = UpsertTable(
        batch.state / "rule_states", state_schema(batch.rows, keys, rule), keys
    )
    prev_state = batch.keep(
        state_table.lookup(batch.rows.select(*keys), before=batch.id)
    )
    results = batch.keep(
        run_rule_with_state(batch.rows, keys, [order], rule, opening=prev_state)
    )
    state_table.write(extract_states(results), batch.id)
    return extract_outputs(results)
