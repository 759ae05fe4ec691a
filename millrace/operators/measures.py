"""Running aggregates and lag/lead measures over the rows of a timeline.

Every measure is associative, so it can be computed within one slice of a key and then merged with
a single value carried over from the key's other slices.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.functions.columns import as_column


class FrameBounds(Enum):
    """The window frame of a measure, relative to its scan direction."""

    THROUGH_ROW = auto()
    UNTIL_ROW = auto()
    NEIGHBOUR = auto()


@dataclass(frozen=True)
class Fold:
    """An associative aggregation in the three forms that a sliced scan needs."""

    in_order: Callable[[Column], Column]
    """Aggregates values that are already in scan order."""

    in_any_order: Callable[[Column, Column, bool], Column]
    """Aggregates unordered values, given their positions and whether the scan runs backwards."""

    merge: Callable[[Column, Column], Column]
    """Merges the result of preceding slices with the current slice's; either may be null."""


def _nearest_non_null(value: Column, position: Column, backwards: bool) -> Column:
    agg_fn = F.min_by if backwards else F.max_by
    return agg_fn(value, F.when(value.isNotNull(), position))


_SUM = Fold(F.sum, lambda value, *_: F.sum(value), lambda a, b: F.coalesce(a + b, a, b))
_MAX = Fold(F.max, lambda value, *_: F.max(value), F.greatest)
_MIN = Fold(F.min, lambda value, *_: F.min(value), F.least)
_NEAREST = Fold(
    lambda value: F.last(value, ignorenulls=True),
    _nearest_non_null,
    lambda acc, x: F.coalesce(x, acc),
)
_FARTHEST = Fold(
    lambda value: F.first(value, ignorenulls=True),
    lambda value, position, backwards: _nearest_non_null(
        value, position, not backwards
    ),
    F.coalesce,
)


@dataclass(frozen=True)
class Measure:
    """An aggregate of `value` over the rows preceding each row, or following it if `backwards`."""

    value: Column
    fold: Fold
    reach: FrameBounds = FrameBounds.THROUGH_ROW
    backwards: bool = False

    def within_slice(self, row_window: WindowSpec) -> Column:
        """Compute the measure within one slice, over a window ordered in scan direction."""
        if self.reach is FrameBounds.NEIGHBOUR:
            return F.lag(self.value).over(row_window)
        frame_end = Window.currentRow if self.reach is FrameBounds.THROUGH_ROW else -1
        frame = row_window.rowsBetween(Window.unboundedPreceding, frame_end)
        return self.fold.in_order(self.value).over(frame)

    def of_slice(self, position: Column) -> Column:
        """Return a slice's partial aggregate, which is carried over to subsequent slices."""
        return self.fold.in_any_order(self.value, position, self.backwards)

    def carried(self, partial_agg: Column, slice_window: WindowSpec) -> Column:
        """Combine preceding slices' partial aggregates, over a window ordered in scan direction."""
        return self.fold.in_order(partial_agg).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )


def count_so_far(condition: Column | None = None) -> Measure:
    """Count rows up to and including the current row, optionally filtered by `condition`."""
    increment = F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    return Measure(increment, _SUM)


def sum_so_far(value: Column | str) -> Measure:
    """Return the running sum, including the current row."""
    return Measure(as_column(value), _SUM)


def max_so_far(value: Column | str) -> Measure:
    """Return the running maximum, including the current row."""
    return Measure(as_column(value), _MAX)


def first_so_far(value: Column | str) -> Measure:
    """Return the earliest non-null value up to and including the current row."""
    return Measure(as_column(value), _FARTHEST)


def forward_fill(value: Column | str) -> Measure:
    """Return the latest non-null value up to and including the current row."""
    return Measure(as_column(value), _NEAREST)


def max_before(value: Column | str) -> Measure:
    """Return the maximum value strictly before the current row."""
    return Measure(as_column(value), _MAX, FrameBounds.UNTIL_ROW)


def min_onwards(value: Column | str) -> Measure:
    """Return the minimum value over the current row and all following rows."""
    return Measure(as_column(value), _MIN, backwards=True)


def first_after(value: Column | str) -> Measure:
    """Return the earliest non-null value strictly after the current row."""
    return Measure(as_column(value), _NEAREST, FrameBounds.UNTIL_ROW, backwards=True)


def previous(value: Column | str) -> Measure:
    """Return the previous row's value (lag). It must not be null: wrap nullables in a struct."""
    return Measure(as_column(value), _NEAREST, FrameBounds.NEIGHBOUR)


def next_value(value: Column | str) -> Measure:
    """Return the next row's value (lead). It must not be null: wrap nullables in a struct."""
    return Measure(as_column(value), _NEAREST, FrameBounds.NEIGHBOUR, backwards=True)
