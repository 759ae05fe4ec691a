"""Reports for abuse investigations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null
from millrace.functions.epochs import day_start
from millrace.operators.components import connected_components
from millrace.operators.joins import join_on_keys
from millrace.operators.routing import tagged_union
from millrace.plans.logins.failures import (
    adjacent_failures,
    is_failure,
    filter_valid_logins,
)
from millrace.plans.marketing.click_cap import CAP_KEYS, DAILY_CAP, attributed_clicks
from millrace.plans.traffic.views import BUY
from millrace.scratch import materialize
from millrace.sources.logs import AD_CLICKS, LOGINS, USER_BEHAVIOR, read_log


def suspicious_users(
    spark: SparkSession, input_dir: str, *, cap: int = DAILY_CAP
) -> DataFrame:
    """Return users with click or login alerts per day, along with that day's purchase count."""
    clicks = attributed_clicks(read_log(spark, input_dir, AD_CLICKS))
    failures = adjacent_failures(
        filter_valid_logins(read_log(spark, input_dir, LOGINS))
    )
    purchases = read_log(spark, input_dir, USER_BEHAVIOR).filter(
        (F.col("behavior") == BUY) & all_not_null("user_id", "ts")
    )
    signals = {
        "capped_ads": clicks.groupBy(*CAP_KEYS).count().filter(F.col("count") > cap),
        "login_alerts": failures.select(
            "user_id", day_start("second_ts").alias("day_start")
        ),
        "purchases": purchases.select("user_id", day_start("ts").alias("day_start")),
    }
    return (
        tagged_union(signals, "kind")
        .groupBy("user_id", "day_start")
        .agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in signals])
        .filter((F.col("capped_ads") > 0) | (F.col("login_alerts") > 0))
    )


def login_failure_rings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find connected components of users whose failed logins share IP addresses.

    The users of an IP are linked to its lowest user ID (`owner`) rather than pairwise, so even a
    hot IP adds only one edge per user.
    """
    failures = read_log(spark, input_dir, LOGINS).filter(
        is_failure() & all_not_null("user_id") & (F.col("ip") != "")
    )
    user_ips = failures.select("user_id", "ip").distinct()
    ip_owners = user_ips.groupBy("ip").agg(F.min("user_id").alias("owner"))
    edges = materialize(join_on_keys(user_ips, ip_owners, ["ip"], "left").drop("ip"))

    owned_ip_count = F.count_if(F.col("user_id") == F.col("owner")).alias("addresses")
    labels = connected_components(edges, "user_id", "owner").withColumnRenamed(
        "node", "user_id"
    )
    members = materialize(
        edges.groupBy("user_id")
        .agg(owned_ip_count)
        .join(labels, "user_id", "left")
        .withColumn("component", F.coalesce("component", "user_id"))
    )
    rings = members.groupBy("component").agg(
        F.min("user_id").alias("ring_id"),
        F.count("*").alias("ring_users"),
        F.sum("addresses").alias("ring_addresses"),
    )
    return join_on_keys(members, rings, ["component"], "left").drop(
        "addresses", "component"
    )
