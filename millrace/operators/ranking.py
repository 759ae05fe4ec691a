"""Top-N ranking of the most frequent items per window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.windows import (
    SPAN_COLUMNS,
    Windows,
    split_spans,
    sum_spans,
    with_window_span,
)

_MAX_PIECES_PER_SPLIT = 12


def top_n(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `rank`.

    Spark keeps only `n` rows per group in each task before the shuffle, so very large groups are
    safe. This applies for `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (default 1000).
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def sliding_top_n(
    df: DataFrame,
    item_cols: Sequence[str],
    time: str,
    windows: Windows,
    count_col: str,
    n: int,
    *,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the `n` most frequent items per `window_end`, with their `rank` and row count.

    Ties are broken by ascending item. Each group of the `per` columns is ranked separately.
    """
    spans = with_window_span(df, time, windows).withColumn(count_col, F.lit(1))
    return top_n_of_spans(spans, item_cols, windows, count_col, n, per=per)


def top_n_of_spans(
    spans: DataFrame,
    item_cols: Sequence[str],
    windows: Windows,
    count_col: str,
    n: int,
    *,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute `sliding_top_n` for rows that contribute `count_col` to every window in their span.

    Among items whose totals are constant over the same span, only the top `n` can rank in any of
    its windows. Spans are therefore split repeatedly, down to single windows, and pruned after
    each split. The result is exact, and the long tail is never exploded per window.
    """
    lengths = [1]
    while lengths[-1] * _MAX_PIECES_PER_SPLIT <= windows.overlap:
        lengths.append(lengths[-1] * _MAX_PIECES_PER_SPLIT)

    candidates = sum_spans(spans, [*per, *item_cols], windows, count_col)
    for length in reversed(lengths):
        subspans = split_spans(candidates, windows, length)
        candidates = top_n(
            subspans, [*per, *SPAN_COLUMNS], [F.desc(count_col), *item_cols], n
        )
    window_end = (F.col("first_start") + windows.size).alias("window_end")
    return candidates.select(window_end, *per, "rank", *item_cols, count_col)
