"""Jobs that load the shop's raw landing files into input logs and build an hourly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.epochs import HOUR, hour_start
from millrace.operators.joins import join_on_keys
from millrace.operators.routing import tagged_union
from millrace.plans.ingest.shop import QUARANTINE, parse_feeds
from millrace.plans.logins.failures import repeated_login_failures
from millrace.plans.traffic.totals import hourly_page_views, hourly_unique_visitors
from millrace.plans.traffic.trending import hot_items
from millrace.scratch import output_folder
from millrace.sinks.files import write_table
from millrace.sources.logs import (
    AD_CLICKS,
    LOGINS,
    ORDERS,
    RECEIPTS,
    USER_BEHAVIOR,
    read_log,
)
from millrace.sources.records import STATUS
from millrace.sources.text import read_numbered_lines

FEED_LOGS = {
    "behavior": USER_BEHAVIOR,
    "ad_click": AD_CLICKS,
    "login": LOGINS,
    "order": ORDERS,
    "receipt": RECEIPTS,
}


def load_landing_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> str:
    """Convert the text files in `<input_dir>/<feed>/` to Parquet logs and return their directory.

    Any job accepts that directory as input. `seq` orders a feed's records by file name and line,
    and `arrival_ms` is the file's modification time. Rejected lines, including all lines from
    unknown feeds, go to `quarantine` with the rejection reason.
    """
    output = output_folder(spark, output_dir)
    lines = read_numbered_lines(spark, input_dir)
    parsed = parse_feeds(
        lines.withColumn("feed", F.element_at(F.split("file", "/"), -2))
    )
    for feed, log in FEED_LOGS.items():
        log.conform(parsed.filter(F.col("table") == feed)).write.parquet(
            log.path(output.path)
        )
    rejected = parsed.filter(F.col("table") == QUARANTINE)
    write_table(
        rejected.select("seq", "feed", "file", STATUS, "line"), output / QUARANTINE
    )
    return output.path


def landing_files_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw comma-separated feed directories as logs and write their `hourly_shop_report`."""
    logs_dir = load_landing_files(spark, input_dir, output_dir)
    return write_table(
        hourly_shop_report(spark, logs_dir), output_folder(spark, logs_dir) / "report"
    )


def hourly_shop_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate traffic, clicks, login alerts and payments for each hour present in any shop log.

    Payments are order rows with a `tx_id`, counted as `receipted` if it matches a receipt from
    any hour.
    """
    logs = {log: read_log(spark, input_dir, log) for log in FEED_LOGS.values()}
    one = F.lit(1)
    start = F.col("window_start").alias("ts")
    receipt_tx_ids = (
        logs[RECEIPTS].select("tx_id").distinct().withColumn("receipted", one)
    )
    payments = join_on_keys(
        logs[ORDERS].filter(F.col("tx_id") != ""), receipt_tx_ids, ["tx_id"], "left"
    )
    top_items = hot_items(spark, input_dir, size=HOUR, slide=HOUR).select(
        (F.col("window_end") - HOUR).alias("ts"),
        F.struct("rank", "item_id").alias("leader"),
    )
    report_inputs = {
        **{
            log.name: df.select("ts")
            for log, df in logs.items()
            if log is not AD_CLICKS
        },
        "views": hourly_page_views(spark, input_dir).select(start, "page_views"),
        "visitors": hourly_unique_visitors(spark, input_dir).select(start, "visitors"),
        "leaders": top_items,
        "clicks": logs[AD_CLICKS].select("ts", one.alias("ad_clicks")),
        "alerts": repeated_login_failures(spark, input_dir).select(
            "ts", one.alias("login_alerts")
        ),
        "payments": payments.select("ts", one.alias("payments"), "receipted"),
    }

    def sum_columns(*names: str) -> list:
        return [F.zeroifnull(F.sum(name)).alias(name) for name in names]

    return (
        tagged_union(report_inputs, "part")
        .filter(F.isnotnull("ts"))
        .groupBy(hour_start("ts").alias("hour_start"))
        .agg(
            *sum_columns("page_views", "visitors"),
            F.sort_array(F.collect_list("leader"))["item_id"].alias("top_items"),
            *sum_columns("ad_clicks", "login_alerts", "payments", "receipted"),
        )
    )
