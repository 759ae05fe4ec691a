"""Running (cumulative) aggregates that produce a value for every row.

Each takes the `keys` to group by (empty for the whole table) and the `order` columns to sort by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import as_column
from millrace.operators.measures import max_so_far, sum_so_far
from millrace.operators.timeline import Timeline


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column | str,
    output_col: str,
    *,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Add the running sum of `value` per key.

    `opening` holds the keys and their initial totals in `output_col`. These are unioned in as rows
    that sort first, avoiding a join that would send a hot key to a single task.
    """
    if opening is None:
        return Timeline.of(df, keys, order).scan(**{output_col: sum_so_far(value)}).rows
    amounts = df.withColumn(output_col, as_column(value)).unionByName(
        opening.select(*keys, output_col, F.lit(True).alias("_opening")),
        allowMissingColumns=True,
    )
    summed = Timeline.of(amounts, keys, order, spread_like=df).scan(
        **{output_col: sum_so_far(output_col)}
    )
    return summed.rows.filter(F.isnull("_opening")).drop("_opening")


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    *,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Add a running row count per key, starting at 1 or continuing from the counts in `opening`."""
    return running_sum(df, keys, order, F.lit(1), output_col, opening=opening)


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column | str,
    output_col: str,
) -> DataFrame:
    """Add the running maximum of `value` per key."""
    return Timeline.of(df, keys, order).scan(**{output_col: max_so_far(value)}).rows


def running_distinct(
    df: DataFrame, keys: Sequence[str], order: str, value_col: str, output_col: str
) -> DataFrame:
    """Add an exact running count of distinct non-null values per key.

    Each value's first occurrence is found by aggregation and unioned in as a marker row. Counting
    the markers avoids both collecting a set of values and a skewed join on a frequent value.
    """
    markers = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.min(order).alias(order))
        .select(*keys, order, F.lit(0).alias("_is_row"))
    )
    df = df.withColumn("_is_row", F.lit(1))
    combined = df.unionByName(markers, allowMissingColumns=True)
    timeline = Timeline.of(combined, keys, [order, "_is_row"], spread_like=df)
    counted = timeline.scan(**{output_col: sum_so_far(1 - F.col("_is_row"))})
    return counted.rows.filter(F.col("_is_row") == 1).drop("_is_row")


def counts_to_changelog(df: DataFrame, count_col: str) -> DataFrame:
    """Convert running counts to a changelog: retract (`is_add` false) the old, add the new."""
    changes = df.withColumn("is_add", F.explode(F.lit([False, True])))
    emitted_count = F.when(F.col("is_add"), F.col(count_col)).otherwise(
        F.col(count_col) - 1
    )
    return changes.withColumn(count_col, emitted_count).filter(F.col(count_col) > 0)
