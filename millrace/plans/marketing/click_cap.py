"""Daily click cap per user and ad.

The first `cap` clicks in arrival order pass. The next click raises the day's only alert and is
filtered out, as are all later ones. Clicks are assigned to a UTC day by event time, regardless of
how late they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null
from millrace.functions.epochs import HOUR, MINUTE, day_start
from millrace.operators.ranking import top_n
from millrace.operators.running import running_count
from millrace.operators.windows import Windows, window_counts
from millrace.scratch import output_folder
from millrace.sinks.files import write_table
from millrace.sinks.tables import AppendTable, CounterTable
from millrace.sources.logs import AD_CLICKS, read_log
from millrace.streaming.batches import MicroBatch
from millrace.streaming.counting import number_first_rows
from millrace.streaming.feeds import REPLAY, Feed
from millrace.streaming.jobs import StreamJob

DAILY_CAP = 100
CAP_KEYS = ("day_start", "user_id", "ad_id")

_RECENT_CLICK_WINDOWS = Windows(HOUR, 5 * MINUTE)


def attributed_clicks(clicks: DataFrame) -> DataFrame:
    """Filter to clicks with a non-null user, ad and timestamp, and add `day_start`."""
    valid = clicks.filter(all_not_null("user_id", "ad_id", "ts"))
    return valid.select(
        "seq", "user_id", "ad_id", "ts", day_start("ts").alias("day_start")
    )


def count_recent_clicks(clicks: DataFrame) -> DataFrame:
    """Count clicks per user and ad in one-hour windows sliding every five minutes."""
    counts = window_counts(
        clicks, ["user_id", "ad_id"], "ts", _RECENT_CLICK_WINDOWS, "click_count"
    )
    return counts.select("window_end", "user_id", "ad_id", "click_count")


def click_blacklist(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cap: int = DAILY_CAP,
    daily: bool = True,
) -> DataFrame:
    """Judge every click, writing `clicks/status=passed`, `status=alert` and `status=dropped`.

    Unless `daily`, the cap never starts afresh.
    """
    clicks = attributed_clicks(read_log(spark, input_dir, AD_CLICKS))
    keys = CAP_KEYS if daily else ("user_id", "ad_id")
    numbered = running_count(clicks, keys, ["seq"], "click_no")
    classified = numbered.drop("day_start").withColumn("status", _cap_status(cap))
    return write_table(
        classified, output_folder(spark, output_dir) / "clicks", split_by="status"
    )


def clean_click_counts(
    spark: SparkSession, input_dir: str, *, cap: int = DAILY_CAP
) -> DataFrame:
    """Count clicks per user and ad in one-hour sliding windows, excluding clicks over the cap."""
    clicks = attributed_clicks(read_log(spark, input_dir, AD_CLICKS))
    return count_recent_clicks(top_n(clicks, CAP_KEYS, ["seq"], cap))


def click_blacklist_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    cap: int = DAILY_CAP,
) -> DataFrame:
    """Apply the cap to a stream of clicks and return the alerts.

    Appends to the `passed` and `alerts` tables, and maintains sliding-window counts of the passed
    clicks in `click_counts`.
    """
    job = StreamJob(spark, input_dir, output_dir, feed)
    passed_sink = AppendTable(
        job.output / "passed", "seq bigint, user_id bigint, ad_id bigint, ts bigint"
    )
    alerts_sink = AppendTable(
        job.output / "alerts",
        "user_id bigint, ad_id bigint, day_start bigint, alert_seq bigint, alert_ts bigint",
    )
    counts_sink = CounterTable(
        job.output / "click_counts",
        "window_end bigint, user_id bigint, ad_id bigint, click_count bigint",
        ["window_end", "user_id", "ad_id"],
    )

    def process_batch(batch: MicroBatch) -> None:
        numbered = batch.keep(
            number_first_rows(batch, CAP_KEYS, "seq", cap + 1, "click_no")
        )
        passed, alerts = (
            numbered.filter(_cap_status(cap) == status)
            for status in ("passed", "alert")
        )
        passed_sink.write(passed, batch.id)
        alerts_sink.write(
            alerts.withColumnsRenamed({"seq": "alert_seq", "ts": "alert_ts"}), batch.id
        )
        counts_sink.write(count_recent_clicks(passed), batch.id)

    job.run(job.read(AD_CLICKS, attributed_clicks), process_batch, ordered_by=["seq"])
    return alerts_sink.read()


def _cap_status(cap: int) -> Column:
    click_no = F.col("click_no")
    return (
        F.when(click_no <= cap, "passed")
        .when(click_no == cap + 1, "alert")
        .otherwise("dropped")
    )
