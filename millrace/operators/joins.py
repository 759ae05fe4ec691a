"""Null-safe equi-joins and time interval joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import all_of, any_of, all_not_null
from millrace.functions.epochs import period_number

_BUCKET = "_bucket"


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner or left (outer, semi, anti) join in which null keys match, as in `groupBy`.

    Spark can split a skewed key across tasks even if `right` is aggregated by the same keys.
    A plain join would reuse that aggregate's shuffle, which prevents skew join optimization.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    bounds: tuple[int, int],
) -> DataFrame:
    """Join on `keys` where the right time minus the left time is within `bounds`, inclusive.

    `time_cols` names each side's time column; only the join keys may share names. A time bucket as
    wide as the interval is added to the join key, so a row is compared with rows close in time
    rather than its key's full history, and a hot key is spread across many tasks.
    """
    left_time, right_time = map(F.col, time_cols)
    lower, upper = bounds
    width = _interval_width(bounds)
    candidate_buckets = F.sequence(
        *[period_number(left_time + bound, width) for bound in bounds]
    )
    return (
        left.withColumn(_BUCKET, F.explode(candidate_buckets))
        .join(
            right.withColumn(_BUCKET, period_number(right_time, width)),
            [*keys, _BUCKET],
        )
        .filter(right_time.between(left_time + lower, left_time + upper))
        .drop(_BUCKET)
    )


def flag_partners(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    bounds: tuple[int, int],
    output_col: str,
) -> DataFrame:
    """Flag each left row that has a match under `interval_join`, without building the pairs.

    The interval spans the end of one bucket and the start of the next. It contains a right row if
    and only if it contains the first bucket's latest time or the second bucket's earliest time.
    """
    left_time, right_time = map(F.col, time_cols)
    lower, upper = bounds
    width = _interval_width(bounds)
    right_bucket = period_number(right_time, width)
    extremes_df = (
        right.filter(all_not_null(*keys, right_time))
        .withColumn(_BUCKET, F.explode(F.array(right_bucket - 1, right_bucket)))
        .groupBy(*keys, _BUCKET)
        .agg(
            F.max(F.when(F.col(_BUCKET) == right_bucket, right_time)).alias("_latest"),
            F.min(F.when(F.col(_BUCKET) < right_bucket, right_time)).alias("_next"),
        )
    )
    has_match = any_of(
        F.col(extreme).between(left_time + lower, left_time + upper)
        for extreme in ("_latest", "_next")
    )
    bucketed_df = left.withColumn(_BUCKET, period_number(left_time + lower, width))
    joined_df = join_on_keys(bucketed_df, extremes_df, [*keys, _BUCKET], "left")
    return joined_df.select(
        *left.columns, F.coalesce(has_match, F.lit(False)).alias(output_col)
    )


def _interval_width(bounds: tuple[int, int]) -> int:
    lower, upper = bounds
    if lower > upper:
        raise ValueError(f"the interval from {lower} to {upper} is empty")
    return upper - lower + 1
