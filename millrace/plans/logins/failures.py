"""Alerts on bursts of failed logins."""

from __future__ import annotations

from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null
from millrace.functions.epochs import MINUTE
from millrace.operators.measures import first_after, first_so_far, previous
from millrace.operators.patterns import Step, match_sequence
from millrace.operators.timeline import Timeline
from millrace.sinks.tables import AppendTable
from millrace.sources.logs import EVENT_TIME_ORDER, LOGINS, read_log
from millrace.streaming.batches import MicroBatch
from millrace.streaming.feeds import REPLAY, Feed
from millrace.streaming.jobs import StreamJob
from millrace.streaming.matching import settled_matches

RAPID_FAILURE_SECONDS = 2

_ANCHORS = {"previous": previous, "first": first_so_far}


def is_failure() -> Column:
    """Return a predicate for failed logins that is false when `event_type` is null."""
    return F.col("event_type").eqNullSafe("fail")


def filter_valid_logins(logins: DataFrame) -> DataFrame:
    """Keep logins with a non-null user ID and timestamp."""
    return logins.filter(all_not_null("user_id", "ts"))


def adjacent_failures(
    attempts: DataFrame, within: int = RAPID_FAILURE_SECONDS
) -> DataFrame:
    """Return pairs of a user's consecutive attempts that both failed, less than `within` apart."""
    steps = [Step("first", is_failure()), Step("second", is_failure(), adjacent=True)]
    pairs = match_sequence(
        attempts.drop("ip"), ["user_id"], EVENT_TIME_ORDER, steps, within
    )
    return pairs.select(
        "user_id",
        F.col("first.seq").alias("first_seq"),
        F.col("second.seq").alias("second_seq"),
        F.col("first.ts").alias("first_ts"),
        F.col("second.ts").alias("second_ts"),
    )


def repeated_login_failures(
    spark: SparkSession,
    input_dir: str,
    *,
    within: int = RAPID_FAILURE_SECONDS,
    anchor: Literal["previous", "first"] = "previous",
) -> DataFrame:
    """Alert on a failure whose event time is at most `within` from the user's previous failure.

    Failures are ordered by arrival, and successes in between are ignored. With `anchor="first"`,
    every failure is compared with the user's first failure instead.
    """
    failures = filter_valid_logins(read_log(spark, input_dir, LOGINS)).filter(
        is_failure()
    )
    timeline = Timeline.of(failures, ["user_id"], ["seq"])
    gaps = timeline.scan(earlier=_ANCHORS[anchor](F.struct("seq", "ts"))).rows.select(
        "seq",
        "user_id",
        "ts",
        F.col("earlier.seq").alias("previous_seq"),
        F.abs(F.col("ts") - F.col("earlier.ts")).alias("gap_seconds"),
    )
    return gaps.filter(
        (F.col("gap_seconds") <= within) & (F.col("previous_seq") < F.col("seq"))
    )


def consecutive_login_failures(
    spark: SparkSession, input_dir: str, *, within: int = RAPID_FAILURE_SECONDS
) -> DataFrame:
    """Alert on two consecutive failures, in event-time order, less than `within` apart."""
    return adjacent_failures(
        filter_valid_logins(read_log(spark, input_dir, LOGINS)), within
    )


def login_failure_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    within: int = RAPID_FAILURE_SECONDS,
    delay: int = 10,
) -> DataFrame:
    """Stream alerts on two rapid consecutive failures, reordering logins less than `delay` late."""
    job = StreamJob(spark, input_dir, output_dir, feed)
    alerts = AppendTable(
        job.output / "alerts",
        "user_id bigint, first_seq bigint, second_seq bigint, second_ts bigint",
    )
    match_failures = partial(adjacent_failures, within=within)

    def write_alerts(batch: MicroBatch) -> None:
        pairs = settled_matches(
            batch,
            EVENT_TIME_ORDER,
            match_failures,
            F.col("first_ts"),
            within=within,
            delay=delay,
        )
        alerts.write(pairs, batch.id)

    attempts = job.read(LOGINS, lambda logins: filter_valid_logins(logins).drop("ip"))
    job.run(attempts, write_alerts, last_batch=True, ordered_by=["seq"])
    return alerts.read()


def failures_then_success(
    spark: SparkSession,
    input_dir: str,
    *,
    least_failures: int = 3,
    within: int = MINUTE,
) -> DataFrame:
    """Flag possible account takeovers: a successful login that ends a streak of recent failures."""
    attempts = filter_valid_logins(read_log(spark, input_dir, LOGINS))
    streak_end = F.when(~is_failure(), F.struct("seq", "ts", "ip", "event_type"))
    ends_in_success = F.col("ending.event_type") == "success"
    return (
        Timeline.of(attempts, ["user_id"], EVENT_TIME_ORDER)
        .scan(ending=first_after(streak_end))
        .rows.filter(
            is_failure() & ends_in_success & (F.col("ending.ts") - F.col("ts") < within)
        )
        .groupBy("ending.seq", "user_id", "ending.ts", "ending.ip")
        .agg(F.count("*").alias("failures"), F.min("ts").alias("first_failure_ts"))
        .filter(F.col("failures") >= least_failures)
    )
