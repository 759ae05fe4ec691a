"""The micro-batch context passed to batch handlers."""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import ExitStack
from copy import copy
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.locations import WorkFolder
from millrace.scratch import temporary_tables


class OutOfOrderError(ValueError):
    """Raised when an order-dependent job receives an out-of-order batch."""


@dataclass(frozen=True)
class BatchClock:
    """The stream's maximum event time before and after a batch; None until a row arrives."""

    before: int | None
    after: int | None
    has_ended: bool

    def has_reached(self, time: Column) -> Column:
        """Return whether the clock has reached `time`. Always true at the end of input."""
        if self.has_ended or self.after is None:
            return F.lit(self.has_ended)
        return time <= self.after


class MicroBatch:
    """A micro-batch's `rows` and `id`, plus the `state` directory that persists across batches.

    Jobs can opt in to an extra, empty batch at the end of input, marked with `is_last`.
    """

    def __init__(
        self,
        rows: DataFrame,
        batch_id: int,
        state: WorkFolder,
        *,
        is_last: bool = False,
    ):
        self.rows = rows
        self.id = batch_id
        self.state = state
        self.is_last = is_last
        self._cleanup = ExitStack()

    def __enter__(self) -> MicroBatch:
        self._cleanup.enter_context(temporary_tables())
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cleanup.close()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Cache a reused DataFrame until the batch completes, without truncating its lineage."""
        self._cleanup.callback(rows.persist().unpersist)
        return rows

    def with_rows(self, rows: DataFrame) -> MicroBatch:
        """Return a shallow copy of this batch with transformed `rows` to pass to an operator."""
        batch_copy = copy(self)
        batch_copy.rows = rows
        return batch_copy

    def advance_clock(self, time: Column | str) -> BatchClock:
        """Advance the persisted stream clock to the maximum `time` seen, including this batch."""
        before = self._recall("clock")
        if self.is_last:
            return BatchClock(before, before, has_ended=True)
        after = self.rows.agg(F.greatest(F.max(time), F.lit(before))).first()[0]
        self._note("clock", after)
        return BatchClock(before, after, has_ended=False)

    def require_order(self, order_cols: Sequence[Column | str]) -> None:
        """Raise `OutOfOrderError` if an ordering column is below its maximum in earlier batches."""
        prev_max_values = self._recall("positions") or [None] * len(order_cols)
        bounds = [
            F.struct(F.min(column), F.greatest(F.max(column), F.lit(prev_max)))
            for column, prev_max in zip(order_cols, prev_max_values)
        ]
        min_values, max_values = zip(*self.rows.agg(*bounds).first())
        for batch_min, prev_max in zip(min_values, prev_max_values):
            if None not in (batch_min, prev_max) and batch_min < prev_max:
                raise OutOfOrderError(
                    f"batch {self.id} goes back from {prev_max} to {batch_min}"
                )
        self._note("positions", max_values)

    def _recall(self, name: str) -> object:
        """Load the value the previous batch saved under `name`, or None for the first batch."""
        return (
            json.loads((self.state / name / str(self.id - 1)).read_text())
            if self.id
            else None
        )

    def _note(self, name: str, value: object) -> None:
        state_dir = self.state / name
        state_dir.commit(
            str(self.id), lambda tmp_file: tmp_file.write_text(json.dumps(value))
        )
        (state_dir / str(self.id - 2)).retire()
