"""Order payment timeout detection.

There are two approaches. *Status* classification compares an order's earliest create and pay
events, in either order, and treats the deadline as inclusive. *Pattern* matching pairs each create
event with the next pay event, which must occur strictly before the deadline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null
from millrace.functions.epochs import HOUR, MINUTE, period_number
from millrace.operators.patterns import (
    Step,
    match_attempts,
    match_sequence,
    match_timeouts,
)
from millrace.scratch import output_folder
from millrace.sinks.files import write_table
from millrace.sinks.tables import AppendTable, UpsertTable
from millrace.sources.logs import EVENT_TIME_ORDER, ORDERS, read_log
from millrace.streaming.batches import MicroBatch
from millrace.streaming.feeds import REPLAY, Feed
from millrace.streaming.jobs import StreamJob
from millrace.streaming.matching import settled_matches
from millrace.streaming.timers import fire_timers

PAYMENT_TIMEOUT = 15 * MINUTE
CREATE, PAY = "create", "pay"

_EVENT_COLUMNS = ("order_id", "seq", "event_type", "ts")


def order_steps(orders: DataFrame) -> DataFrame:
    """Filter to create and pay events with a non-null order ID and timestamp."""
    return orders.filter(
        all_not_null("order_id", "ts") & F.col("event_type").isin(CREATE, PAY)
    )


def classify_orders(events: DataFrame, timeout: int, *aggregates: Column) -> DataFrame:
    """Aggregate batch or streaming events into `create_ts`, `pay_ts` and `status` per order."""
    min_timestamps = [
        F.min(F.when(F.col("event_type") == event_type, F.col("ts"))).alias(
            f"{event_type}_ts"
        )
        for event_type in (CREATE, PAY)
    ]
    create_ts = F.col("create_ts")
    pay_ts = F.col("pay_ts")
    status = (
        F.when(pay_ts.isNull(), "unpaid")
        .when(create_ts.isNull(), "pay_without_create")
        .when(pay_ts - create_ts > timeout, "paid_late")
        .otherwise("paid")
    )
    return (
        events.groupBy("order_id")
        .agg(*min_timestamps, *aggregates)
        .withColumn("status", status)
    )


def build_order_notices(classified: DataFrame, timeout: int) -> DataFrame:
    """Return each order's notices and due times. Late payments get `unpaid`, then `paid_late`."""
    status, pay_ts = F.col("status"), F.col("pay_ts")
    due_times = {
        "paid": F.when(status == "paid", pay_ts),
        "unpaid": F.when(
            status.isin("unpaid", "paid_late"), F.col("create_ts") + timeout
        ),
        "paid_late": F.when(status == "paid_late", pay_ts),
        "pay_without_create": F.when(status == "pay_without_create", pay_ts + timeout),
    }
    notices = classified.withColumns(due_times).unpivot(
        "order_id", list(due_times), "notice", "notice_ts"
    )
    return notices.filter(all_not_null("notice_ts"))


def order_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    timeout: int = PAYMENT_TIMEOUT,
) -> DataFrame:
    """Classify every order, writing `orders/outcome=paid` and `orders/outcome=exception`."""
    orders = classify_orders(order_steps(read_log(spark, input_dir, ORDERS)), timeout)
    outcome = F.when(F.col("status") == "paid", "paid").otherwise("exception")
    output_path = output_folder(spark, output_dir) / "orders"
    written = write_table(
        orders.withColumn("outcome", outcome), output_path, split_by="outcome"
    )
    return written.drop("outcome")


def paid_orders(
    spark: SparkSession, input_dir: str, *, timeout: int = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return create events followed by a payment before the deadline, with `seconds_to_pay`."""
    events = _read_events(spark, input_dir)
    matches = match_sequence(
        events, ["order_id"], EVENT_TIME_ORDER, _create_then_pay_pattern(), timeout
    )
    return _flatten_matches(matches).withColumn(
        "seconds_to_pay", F.col("pay_ts") - F.col("create_ts")
    )


def timed_out_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    timeout: int = PAYMENT_TIMEOUT,
) -> DataFrame:
    """Return create events not followed by a payment before the deadline.

    Writes them to `creates/outcome=timed_out` and the rest to `outcome=completed` in a single pass.
    """
    events = _read_events(spark, input_dir)
    attempts = match_attempts(
        events, ["order_id"], EVENT_TIME_ORDER, _create_then_pay_pattern(), timeout
    )
    classified = _flatten_matches(attempts).withColumns(
        {
            "deadline_ts": F.col("create_ts") + timeout,
            "outcome": F.when(all_not_null("pay_seq"), "completed").otherwise(
                "timed_out"
            ),
        }
    )
    written = write_table(
        classified, output_folder(spark, output_dir) / "creates", split_by="outcome"
    )
    timed_out = written.filter(F.col("outcome") == "timed_out")
    return timed_out.select("order_id", "create_seq", "create_ts", "deadline_ts")


def timed_out_orders_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    timeout: int = PAYMENT_TIMEOUT,
    delay: int = 4 * HOUR,
) -> DataFrame:
    """Append each timed-out create event exactly once, so its order can be cancelled.

    Results are never retracted, so each waits `delay` for late events. Set it above the log's
    maximum lateness, which is almost four hours for the shop's order log. Events that arrive even
    later are not applied but appended to `late_events`; check that table before cancelling.

    The clock is the maximum event time, capped at the collector's arrival time. State is retained
    for `timeout + delay`.
    """
    job = StreamJob(spark, input_dir, output_dir, feed)
    late_sink = AppendTable(job.output / "late_events", ORDERS.columns)
    timeouts_sink = AppendTable(
        job.output / "timeouts",
        "order_id bigint, create_seq bigint, create_ts bigint, deadline_ts bigint",
    )

    def find_timeouts(events: DataFrame) -> DataFrame:
        timed_out = match_timeouts(
            events, ["order_id"], EVENT_TIME_ORDER, _create_then_pay_pattern(), timeout
        )
        return _flatten_matches(timed_out, F.col("deadline").alias("deadline_ts"))

    def process_batch(batch: MicroBatch) -> None:
        finalized = settled_matches(
            batch,
            EVENT_TIME_ORDER,
            lambda events: find_timeouts(events.select(*_EVENT_COLUMNS)),
            F.col("create_ts"),
            within=timeout,
            delay=delay,
            latest_possible=period_number("arrival_ms", 1000),
            late=late_sink,
        )
        timeouts_sink.write(finalized, batch.id)

    job.run(
        job.read(ORDERS, order_steps),
        process_batch,
        last_batch=True,
        ordered_by=["seq"],
    )
    return timeouts_sink.read()


def order_timeout_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    timeout: int = PAYMENT_TIMEOUT,
) -> DataFrame:
    """Upsert notices from the order stream, updating or retracting them as late events arrive.

    A deadline expires once the maximum event time across all orders reaches it.
    """
    job = StreamJob(spark, input_dir, output_dir, feed)
    sink = UpsertTable(
        job.output / "notices",
        "order_id bigint, notice string, notice_ts bigint",
        ["order_id"],
    )

    def process_batch(batch: MicroBatch) -> None:
        updated_orders = batch.keep(batch.rows)
        clock = batch.advance_clock("latest_ts")
        due_notices = fire_timers(
            batch,
            build_order_notices(updated_orders, timeout),
            ["order_id"],
            "notice_ts",
            clock,
        )
        sink.write(due_notices, batch.id, removed=updated_orders)

    events = job.read(ORDERS, order_steps)
    orders = classify_orders(events, timeout, F.max("ts").alias("latest_ts"))
    job.run(orders, process_batch, output_mode="update", last_batch=True)
    return sink.read()


def _read_events(spark: SparkSession, input_dir: str) -> DataFrame:
    return order_steps(read_log(spark, input_dir, ORDERS)).select(*_EVENT_COLUMNS)


def _create_then_pay_pattern() -> list[Step]:
    return [
        Step(event_type, F.col("event_type") == event_type)
        for event_type in (CREATE, PAY)
    ]


def _flatten_matches(matches: DataFrame, *extra_cols: Column) -> DataFrame:
    fields = [
        F.col(step)[field].alias(f"{step}_{field}")
        for field in ("seq", "ts")
        for step in (CREATE, PAY)
    ]
    return matches.select("order_id", *fields, *extra_cols)
