"""Row-level expressions on array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluated once. In a lambda, Spark re-evaluates each reference."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def running_totals(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty array in O(log n) passes.

    Appending one sum at a time to an array would take quadratic time.
    """

    def add_shifted(acc: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return F.transform(acc, lambda x, i: x + F.zeroifnull(F.get(acc, i - offset)))

    def scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
        return F.aggregate(exponents, values, add_shifted)

    return let(numbers, scan)


def find_uncovered_spans(starts: Column, ends: Column, length: Column) -> Column:
    """Return the sorted `(start, end)` gaps in `[0, length)` that are not covered by any span.

    Input spans may overlap and need not be sorted. The first and last gaps are included even when
    empty, so there is always one more gap than there are merged spans.
    """
    gap_starts = F.array_prepend(F.sort_array(ends), 0)
    gap_ends = F.array_append(F.sort_array(starts), length)
    gaps = F.zip_with(
        gap_starts, gap_ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )

    def drop_empty_inner_gaps(all_gaps: Column) -> Column:
        last = F.size(all_gaps) - 1
        return F.filter(
            all_gaps,
            lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == last),
        )

    return let(gaps, drop_empty_inner_gaps)
