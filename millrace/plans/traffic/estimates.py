"""Approximate traffic metrics using sketches whose size is bounded regardless of cardinality."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.epochs import day_start, hour_start
from millrace.plans.traffic.views import page_views
from millrace.scratch import output_folder
from millrace.sinks.files import write_table
from millrace.sources.logs import USER_BEHAVIOR, read_log

# 2 ** 14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
_VISITOR_SKETCH_BITS = 14
# A frequent-items sketch with n entries has a count error below this factor * row count / n.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_visitors_from_sketches(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate hourly, daily and overall unique visitors from `hour_start` and `sketch` columns."""
    period_starts = {
        "hour": F.col("hour_start"),
        "day": day_start("hour_start"),
        "all": F.lit(0),
    }
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), start.cast("bigint").alias("period_start")
        )
        for grain, start in period_starts.items()
    ]
    return (
        hourly_sketches.select(F.inline(F.array(*periods)), "sketch")
        .groupBy("grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"))
    )


def approx_unique_visitors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hourly HyperLogLog sketches and merge them to estimate unique visitors per period."""
    views = page_views(read_log(spark, input_dir, USER_BEHAVIOR), "user_id", "ts")
    sketches = views.groupBy(hour_start("ts").alias("hour_start")).agg(
        F.hll_sketch_agg("user_id", _VISITOR_SKETCH_BITS).alias("sketch")
    )
    stored_sketches = write_table(
        sketches, output_folder(spark, output_dir) / "visitor_sketches"
    )
    return estimate_visitors_from_sketches(stored_sketches)


def approx_frequent_items(
    spark: SparkSession, input_dir: str, *, share: float = 0.005, slack: float = 0.001
) -> DataFrame:
    """Find items with at least `share` of a day's views using a frequent-items sketch.

    Items below `share - slack` are never returned, and the count error is less than `slack / 2`
    of the day's views.
    """
    if not 0 < slack < share:
        raise ValueError("slack must lie between 0 and share")
    top_k = math.ceil(1 / (share - slack))
    max_items_tracked = max(math.ceil(_FREQUENT_ITEMS_ERROR / (slack / 2)), top_k)
    top_items = F.expr(f"approx_top_k(item_id, {top_k}, {max_items_tracked})")
    return (
        page_views(read_log(spark, input_dir, USER_BEHAVIOR), "item_id", "ts")
        .groupBy(day_start("ts").alias("day_start"))
        .agg(F.count("*").alias("day_views"), top_items.alias("leaders"))
        .select("day_start", F.inline("leaders").alias("item_id", "views"), "day_views")
        .filter(F.col("views") >= F.col("day_views") * (share - slack / 2))
    )
