"""Per-key aggregations that select the first, last or latest N rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.ranking import top_n


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the lowest `order` value for each key."""
    return _select_row_per_key(df, keys, F.min_by(_non_key_struct(df, keys), order))


def last_row_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest `order` value for each key."""
    return _select_row_per_key(df, keys, F.max_by(_non_key_struct(df, keys), order))


def collect_latest_rows(
    df: DataFrame, keys: Sequence[str], order: str, n: int, output_col: str
) -> DataFrame:
    """Collect each key's latest `n` rows by `order` into an array sorted in ascending order."""
    value_cols = [column for column in df.columns if column not in (*keys, order)]
    latest_rows = F.sort_array(F.collect_list(F.struct(order, *value_cols))).alias(
        output_col
    )
    return top_n(df, keys, [F.desc(order)], n).groupBy(*keys).agg(latest_rows)


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*[column for column in df.columns if column not in keys])


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    selected_df = df.groupBy(*keys).agg(agg_expr.alias("_row")).select(*keys, "_row.*")
    return selected_df.select(*df.columns)
