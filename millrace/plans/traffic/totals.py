"""Exact site-wide page view and unique visitor counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null
from millrace.functions.epochs import HOUR, hour_start
from millrace.operators.measures import sum_so_far
from millrace.operators.routing import tagged_union
from millrace.operators.running import running_count, running_distinct
from millrace.operators.windows import Windows, window_counts, window_distinct_counts
from millrace.plans.traffic.views import page_views
from millrace.sinks.tables import AppendTable, UpsertTable
from millrace.sources.logs import AD_CLICKS, EVENT_TIME_ORDER, USER_BEHAVIOR, read_log
from millrace.streaming.batches import MicroBatch
from millrace.streaming.feeds import REPLAY, Feed
from millrace.streaming.history import (
    flag_first_occurrences,
    deduplicate_across_batches,
)
from millrace.streaming.jobs import StreamJob
from millrace.streaming.scans import scan_batch

_HOURLY_WINDOWS = Windows.tumbling(HOUR)


def running_page_views(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the site-wide running page view count after each view."""
    views = page_views(read_log(spark, input_dir, USER_BEHAVIOR)).select("seq")
    return running_count(views, [], ["seq"], "page_views")


def running_unique_visitors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the exact distinct visitor count after each view with a non-null `user_id`."""
    views = page_views(read_log(spark, input_dir, USER_BEHAVIOR), "user_id")
    return running_distinct(views, [], "seq", "user_id", "visitors").select(
        "seq", "visitors"
    )


def hourly_page_views(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count page views per hour of event time."""
    views = page_views(read_log(spark, input_dir, USER_BEHAVIOR))
    return window_counts(views, [], "ts", _HOURLY_WINDOWS, "page_views")


def hourly_unique_visitors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the exact distinct visitor count per hour of event time."""
    views = page_views(read_log(spark, input_dir, USER_BEHAVIOR), "user_id")
    return window_distinct_counts(
        views, [], "ts", _HOURLY_WINDOWS, "user_id", "visitors"
    )


def hourly_traffic_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
) -> DataFrame:
    """Upsert hourly page view and exact visitor counts, updating them when late views arrive."""
    job = StreamJob(spark, input_dir, output_dir, feed)
    traffic_table = UpsertTable(
        job.output / "hourly_traffic",
        "window_start bigint, page_views bigint, visitors bigint",
        ["window_start"],
    )

    def upsert_hourly_totals(batch: MicroBatch) -> None:
        visit_keys = ["window_start", "user_id"]
        visits = batch.keep(batch.rows.groupBy(*visit_keys).count())
        identified_visits = visits.filter(all_not_null("user_id")).select(*visit_keys)
        new_visits = deduplicate_across_batches(
            batch, identified_visits, visit_keys, period=HOUR
        )

        view_deltas = visits.select("window_start", "count", F.lit(0))
        visitor_deltas = new_visits.select("window_start", F.lit(0), F.lit(1))
        previous = traffic_table.lookup(visits.select("window_start"), before=batch.id)
        sums = [F.sum(name).alias(name) for name in ("page_views", "visitors")]
        updated = (
            previous.union(view_deltas)
            .union(visitor_deltas)
            .groupBy("window_start")
            .agg(*sums)
        )
        traffic_table.write(updated, batch.id)

    stream = job.read(
        USER_BEHAVIOR,
        lambda df: page_views(df, "ts").select(*EVENT_TIME_ORDER, "user_id"),
    )
    job.run(
        stream.select(hour_start("ts").alias("window_start"), "user_id"),
        upsert_hourly_totals,
    )
    return traffic_table.read()


def live_shop_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
) -> DataFrame:
    """Append the running `page_views`, `visitors` and `ad_clicks` to `totals` after each event.

    Visitor counts are exact. Clicks are counted per province, city and ad.
    """
    job = StreamJob(spark, input_dir, output_dir, feed)
    totals_table = AppendTable(
        job.output / "totals",
        "measure string, seq bigint, province string, city string, ad_id bigint, total bigint",
    )
    group_keys = ["measure", "province", "city", "ad_id"]
    is_view = F.col("measure") == "page_views"
    increment = F.when(
        F.col("measure") == "visitors", F.col("first").cast("int")
    ).otherwise(1)

    def append_running_totals(batch: MicroBatch) -> None:
        # Each scan of the batch reads both logs in full, so later steps reuse these projections.
        views = batch.keep(batch.rows.filter(is_view).select("seq", "user_id"))
        clicks = batch.keep(batch.rows.filter(~is_view).drop("measure", "user_id"))
        visitor_batch = batch.with_rows(views.filter(all_not_null("user_id")))
        visits = batch.keep(
            flag_first_occurrences(visitor_batch, ["user_id"], "seq", "first").drop(
                "user_id"
            )
        )
        events_by_measure = {
            "page_views": views.drop("user_id"),
            "ad_clicks": clicks,
            "visitors": visits,
        }
        event_batch = batch.with_rows(tagged_union(events_by_measure, "measure"))
        running_totals = scan_batch(
            event_batch, group_keys, "seq", total=sum_so_far(increment)
        )
        totals_table.write(running_totals, batch.id)

    streams = {
        "page_views": job.read(
            USER_BEHAVIOR, lambda df: page_views(df).select("seq", "user_id")
        ),
        "ad_clicks": job.read(AD_CLICKS, lambda df: df.drop("ts")),
    }
    seq_cols = [
        F.when(F.col("measure") == measure, F.col("seq")) for measure in streams
    ]
    job.run(
        tagged_union(streams, "measure"), append_running_totals, ordered_by=seq_cols
    )
    return totals_table.read()
