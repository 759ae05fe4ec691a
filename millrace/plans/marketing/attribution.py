"""Purchase attribution and conversion reporting for ads and marketing channels."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null
from millrace.operators.joins import join_on_keys
from millrace.operators.keyed_rules import TwoInputRule, apply_two_input_rule
from millrace.operators.measures import forward_fill
from millrace.operators.timeline import Timeline
from millrace.plans.traffic.views import BUY
from millrace.sources.logs import (
    AD_CLICKS,
    APP_EVENTS,
    EVENT_TIME_ORDER,
    USER_BEHAVIOR,
    read_log,
)


def _store_last_click(_: tuple | None, click: Any) -> tuple[tuple, list[tuple]]:
    return (click.seq, click.ad_id, click.ts), []


def _attribute_purchase(
    remembered: tuple | None, purchase: Any
) -> tuple[tuple | None, list[tuple]]:
    attribution = (None, None, None)
    if remembered is not None:
        click_seq, ad_id, click_ts = remembered
        attribution = (click_seq, ad_id, purchase.ts - click_ts)
    return remembered, [
        (purchase.seq, purchase.user_id, purchase.item_id, *attribution)
    ]


LAST_CLICK_RULE = TwoInputRule(
    _store_last_click,
    _attribute_purchase,
    state="click_seq bigint, ad_id bigint, ts bigint",
    output="purchase_seq bigint, user_id bigint, item_id bigint, click_seq bigint, ad_id bigint, "
    "seconds_since_click bigint",
)


def ad_purchase_attribution(
    spark: SparkSession, input_dir: str, *, rule: TwoInputRule = LAST_CLICK_RULE
) -> DataFrame:
    """Attribute each purchase to the buyer's last ad click, with no lookback limit.

    `rule` overrides the attribution model. It receives each user's clicks as its left input and
    purchases as its right input, in event-time order, with clicks first within the same second.
    """
    clicks = read_log(spark, input_dir, AD_CLICKS).filter(
        all_not_null("user_id", "ad_id", "ts")
    )
    inputs = (
        clicks.select("user_id", *EVENT_TIME_ORDER, "ad_id"),
        _read_purchases(spark, input_dir).select(
            "user_id", *EVENT_TIME_ORDER, "item_id"
        ),
    )
    if rule is LAST_CLICK_RULE:
        return _attribute_to_last_click(*inputs)
    return apply_two_input_rule(*inputs, ["user_id"], EVENT_TIME_ORDER, rule)


def channel_conversion_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report conversions by acquisition channel, from each user's first app download onward.

    Users are attributed to the channel of that download. Returns, per channel, the number of
    `users`, how many `installed` the app, `uninstalled` it or were `buyers` in the shop, and their
    total `purchases`.
    """
    app_events = read_log(spark, input_dir, APP_EVENTS).filter(
        all_not_null("user_id", "ts_ms")
    )
    behavior = F.col("behavior")
    first_downloads = (
        app_events.filter(behavior == "DOWNLOAD")
        .groupBy("user_id")
        .agg(F.min(F.struct("ts_ms", "seq", "channel")).alias("download"))
    )
    events = (
        app_events.filter(behavior.isin("DOWNLOAD", "INSTALL", "UNINSTALL"))
        .select("user_id", "behavior", "ts_ms")
        .union(
            _read_purchases(spark, input_dir).select(
                "user_id", "behavior", F.col("ts") * 1000
            )
        )
    )
    user_counts = (
        join_on_keys(events, first_downloads, ["user_id"], "inner")
        .filter(F.col("ts_ms") >= F.col("download.ts_ms"))
        .groupBy("download.channel", "user_id")
        .agg(
            *[
                F.count_if(behavior == kind).alias(kind)
                for kind in ("INSTALL", "UNINSTALL", BUY)
            ]
        )
    )
    return user_counts.groupBy("channel").agg(
        F.count("*").alias("users"),
        F.count_if(F.col("INSTALL") > 0).alias("installed"),
        F.count_if(F.col("UNINSTALL") > 0).alias("uninstalled"),
        F.count_if(F.col(BUY) > 0).alias("buyers"),
        F.sum(BUY).alias("purchases"),
    )


def _attribute_to_last_click(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute the `LAST_CLICK_RULE` output by forward-filling clicks across timeline slices."""
    time_col, arrival_col = EVENT_TIME_ORDER
    clicks = clicks.withColumns(
        {"side": F.lit(0), "click": F.struct("seq", "ad_id", "ts")}
    )
    events = clicks.unionByName(
        purchases.withColumn("side", F.lit(1)), allowMissingColumns=True
    )
    timeline = Timeline.of(events, ["user_id"], [time_col, "side", arrival_col])
    attributed = timeline.scan(credit=forward_fill("click")).rows.filter(
        F.col("side") == 1
    )
    return attributed.select(
        F.col("seq").alias("purchase_seq"),
        "user_id",
        "item_id",
        F.col("credit.seq").alias("click_seq"),
        "credit.ad_id",
        (F.col("ts") - F.col("credit.ts")).alias("seconds_since_click"),
    )


def _read_purchases(spark: SparkSession, input_dir: str) -> DataFrame:
    events = read_log(spark, input_dir, USER_BEHAVIOR)
    return events.filter((F.col("behavior") == BUY) & all_not_null("user_id", "ts"))
