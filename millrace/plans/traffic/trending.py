"""Top-N items by views and pages by requests, per sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.epochs import HOUR, MINUTE
from millrace.operators.ranking import sliding_top_n
from millrace.operators.windows import Windows
from millrace.plans.traffic.views import (
    page_requests,
    page_views,
    make_page_view_selector,
)
from millrace.sinks.tables import AppendTable, UpsertTable
from millrace.sources.logs import ACCESS_LOG, EVENT_TIME_ORDER, USER_BEHAVIOR, read_log
from millrace.streaming.batches import MicroBatch
from millrace.streaming.feeds import REPLAY, Feed
from millrace.streaming.jobs import StreamJob
from millrace.streaming.ranking import rank_closed_windows, update_top_n


def hot_items(
    spark: SparkSession,
    input_dir: str,
    *,
    n: int = 3,
    size: int = HOUR,
    slide: int = 5 * MINUTE,
) -> DataFrame:
    """Return the `n` most viewed items per window (default: one hour, every five minutes)."""
    views = page_views(read_log(spark, input_dir, USER_BEHAVIOR), "item_id", "ts")
    return sliding_top_n(views, ["item_id"], "ts", Windows(size, slide), "views", n)


def hot_items_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    n: int = 3,
    size: int = HOUR,
    slide: int = 5 * MINUTE,
) -> DataFrame:
    """Upsert a leaderboard of the most viewed items, accepting arbitrarily late views."""
    job = StreamJob(spark, input_dir, output_dir, feed)
    leaderboard = UpsertTable(
        job.output / "leaderboard",
        "window_end bigint, rank int, item_id bigint, views bigint",
        ["window_end"],
    )

    def update_leaderboard(batch: MicroBatch) -> None:
        update_top_n(
            batch, leaderboard, ["item_id"], "ts", Windows(size, slide), "views", n
        )

    job.run(
        job.read(USER_BEHAVIOR, make_page_view_selector("item_id", "ts")),
        update_leaderboard,
    )
    return leaderboard.read()


def hot_pages(
    spark: SparkSession,
    input_dir: str,
    *,
    n: int = 3,
    size: int = 10 * MINUTE,
    slide: int = 5,
) -> DataFrame:
    """Return the `n` most requested URLs per window (default: ten minutes, every five seconds)."""
    requests = page_requests(read_log(spark, input_dir, ACCESS_LOG))
    return sliding_top_n(requests, ["url"], "ts", Windows(size, slide), "requests", n)


def hot_pages_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    n: int = 3,
    size: int = 10 * MINUTE,
    slide: int = 5,
    delay: int = MINUTE,
) -> DataFrame:
    """Emit each window's most requested URLs once, after waiting `delay` for late events."""
    job = StreamJob(spark, input_dir, output_dir, feed)
    windows = Windows(size, slide)
    rankings = AppendTable(
        job.output / "rankings",
        "window_end bigint, rank int, url string, requests bigint",
    )

    def append_rankings(batch: MicroBatch) -> None:
        batch.keep(batch.rows)
        top_urls = rank_closed_windows(
            batch, ["url"], EVENT_TIME_ORDER, windows, "requests", n, delay=delay
        )
        rankings.write(top_urls, batch.id)

    job.run(
        job.read(ACCESS_LOG, page_requests),
        append_rankings,
        last_batch=True,
        ordered_by=["seq"],
    )
    return rankings.read()
