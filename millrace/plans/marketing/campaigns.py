"""Ad campaign and app channel metrics. Click counts are not filtered for fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null
from millrace.functions.epochs import HOUR, MINUTE
from millrace.operators.ranking import sliding_top_n
from millrace.operators.running import running_count
from millrace.operators.windows import Windows
from millrace.sinks.tables import UpsertTable
from millrace.sources.logs import AD_CLICKS, APP_EVENTS, read_log
from millrace.streaming.feeds import REPLAY, Feed
from millrace.streaming.jobs import StreamJob


def downloads_by_channel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
) -> DataFrame:
    """Maintain a running count of app downloads per channel, upserting the counts that change."""
    job = StreamJob(spark, input_dir, output_dir, feed)
    sink = UpsertTable(
        job.output / "downloads", "channel string, downloads bigint", ["channel"]
    )
    downloads = job.read(
        APP_EVENTS, lambda events: events.filter(F.col("behavior") == "DOWNLOAD")
    )
    counts = downloads.groupBy("channel").agg(F.count("*").alias("downloads"))
    return job.fill(sink, counts, "update")


def ad_clicks_by_region(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each click with the running click count for its province, city and ad."""
    keys = ["province", "city", "ad_id"]
    clicks = read_log(spark, input_dir, AD_CLICKS).select("seq", *keys)
    return running_count(clicks, keys, ["seq"], "click_count")


def hot_ads(
    spark: SparkSession,
    input_dir: str,
    *,
    n: int = 3,
    size: int = HOUR,
    slide: int = 5 * MINUTE,
) -> DataFrame:
    """Return the top `n` (province, ad) pairs by click count in each sliding window."""
    keys = ["province", "ad_id"]
    clicks = read_log(spark, input_dir, AD_CLICKS).filter(all_not_null(*keys))
    return sliding_top_n(clicks, keys, "ts", Windows(size, slide), "click_count", n)


def hot_ads_by_province(
    spark: SparkSession,
    input_dir: str,
    *,
    n: int = 3,
    size: int = HOUR,
    slide: int = 5 * MINUTE,
) -> DataFrame:
    """Return the top `n` ads by click count per province and sliding window.

    Provinces are ranked separately because large ones dominate the overall ranking.
    """
    clicks = read_log(spark, input_dir, AD_CLICKS).filter(
        all_not_null("province", "ad_id")
    )
    windows = Windows(size, slide)
    return sliding_top_n(
        clicks, ["ad_id"], "ts", windows, "click_count", n, per=["province"]
    )
