"""Column predicates and helpers shared by operators and jobs."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_not_null(*columns: Column | str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return all_of(as_column(column).isNotNull() for column in columns)


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    number = as_column(number)
    return (number > float("-inf")) & (number < float("inf"))


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so it is evaluated only once per row. Use in `select` or `withColumn`.

    Spark pushes filters below projections, duplicating an expensive expression for every
    reference to its column. Wrapping the expression in a generator blocks that pushdown.
    """
    return F.explode(F.array(expr))
