"""A chronological train/test split that holds out the latest rows for model evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.slicing import SLICE, SliceBoundaries

TRAINING_SHARE = Fraction(4, 5)


def is_training_row(
    df: DataFrame, order: Sequence[str], train_fraction: Fraction = TRAINING_SHARE
) -> Column:
    """Return a predicate for exactly the first `train_fraction` of rows by `order`, rounded down.

    Only the slice containing the split point is sorted; the others are just counted.
    """
    boundaries = SliceBoundaries.find(df, [], order)
    sliced_df = boundaries.assign(df.select(*order))
    slice_sizes = sorted(sliced_df.groupBy(SLICE).count().collect())
    remaining = int(sum(size for _, size in slice_sizes) * train_fraction)
    slice_window = Window.partitionBy(SLICE).orderBy(*order)
    for slice_id, size in slice_sizes:
        if 0 < remaining <= size:
            ranked_df = sliced_df.withColumn("_rank", F.row_number().over(slice_window))
            cutoff = ranked_df.filter(
                (F.col(SLICE) == slice_id) & (F.col("_rank") == remaining)
            ).first()
            return F.struct(*order) <= F.struct(
                *[F.lit(cutoff[name]).alias(name) for name in order]
            )
        remaining -= size
    return F.lit(False)
