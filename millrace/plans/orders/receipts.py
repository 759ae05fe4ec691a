"""Reconciliation of order payments with provider receipts by transaction ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null
from millrace.functions.epochs import HOUR, day_start
from millrace.operators.joins import flag_partners, interval_join, join_on_keys
from millrace.operators.reconciliation import PAIRED, reconcile
from millrace.operators.routing import tagged_union
from millrace.plans.orders.timeouts import (
    PAY,
    PAYMENT_TIMEOUT,
    classify_orders,
    order_steps,
)
from millrace.sinks.tables import AppendTable, UpsertTable
from millrace.sources.logs import ORDERS, RECEIPTS, read_log
from millrace.streaming.batches import MicroBatch
from millrace.streaming.feeds import REPLAY, Feed
from millrace.streaming.jobs import StreamJob
from millrace.streaming.matching import (
    read_nearby_history,
    incremental_interval_join,
    reconcile_batch,
)
from millrace.streaming.watermarks import watermarked_interval_join

RECEIPT_TOLERANCE = 5

# Break ties on arrival time by sorting order events before receipts.
_ARRIVAL_ORDER = ("arrival_ms", "side_rank", "seq")


def build_payment_feed(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union orders and receipts (batch or streaming), tagging each row with its source `side`."""
    common_cols = ("seq", "tx_id", "ts", "arrival_ms")
    sides = {
        "order": orders.select(
            *common_cols, "order_id", F.col("event_type").alias("detail")
        ),
        "receipt": receipts.select(*common_cols, F.col("pay_channel").alias("detail")),
    }
    return tagged_union(sides, "side")


def payment_feed_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the order and receipt logs into one tagged feed, without matching or filtering."""
    return build_payment_feed(
        read_log(spark, input_dir, ORDERS), read_log(spark, input_dir, RECEIPTS)
    )


def reconcile_payments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
) -> DataFrame:
    """Match streaming payments and receipts one-to-one in arrival order, with no time limit."""
    job = StreamJob(spark, input_dir, output_dir, feed)
    sink = AppendTable(
        job.output / "pairs",
        "tx_id string, order_seq bigint, order_id bigint, receipt_seq bigint, pay_channel string",
    )

    def process_batch(batch: MicroBatch) -> None:
        outcomes = reconcile_batch(batch, ["tx_id"], _ARRIVAL_ORDER, "side")
        matched = outcomes.filter(F.col("outcome") == PAIRED).select(
            "tx_id",
            _column_from_side("order", "seq").alias("order_seq"),
            _column_from_side("order", "order_id").alias("order_id"),
            _column_from_side("receipt", "seq").alias("receipt_seq"),
            _column_from_side("receipt", "detail").alias("pay_channel"),
        )
        sink.write(matched, batch.id)

    streams = job.read_together(
        ORDERS, RECEIPTS, order="arrival_ms", prepare=_filter_transactions
    )
    job.run(
        _prepare_for_reconciliation(build_payment_feed(*streams)),
        process_batch,
        ordered_by=["arrival_ms"],
    )
    return sink.read()


def unmatched_payments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return rows unmatched by one-to-one reconciliation, with reason `replaced` or `waiting`."""
    rows = _prepare_for_reconciliation(payment_feed_merge(spark, input_dir)).drop(
        "order_id", "detail"
    )
    outcomes = reconcile(rows, ["tx_id"], _ARRIVAL_ORDER, "side")
    unmatched = outcomes.filter(F.col("outcome") != PAIRED)
    return unmatched.select("side", "seq", "tx_id", F.col("outcome").alias("reason"))


def timely_receipts(
    spark: SparkSession, input_dir: str, *, tolerance: int = RECEIPT_TOLERANCE
) -> DataFrame:
    """Interval-join payments and receipts on `tx_id`, within +/- `tolerance` seconds."""
    sides = _prepare_join_inputs(
        read_log(spark, input_dir, ORDERS), read_log(spark, input_dir, RECEIPTS)
    )
    return interval_join(
        *sides, ["tx_id"], ("order_ts", "receipt_ts"), (-tolerance, tolerance)
    )


def timely_receipts_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    tolerance: int = RECEIPT_TOLERANCE,
    delay: int = HOUR,
    parts: int = 2,
) -> DataFrame:
    """Join payment and receipt streams within `tolerance`, bounding state with a watermark.

    A row that arrives more than `delay` behind its log's latest event time may miss its matches.
    Increasing `parts` spreads a skewed transaction key over more tasks, at the cost of more state.
    """
    job = StreamJob(spark, input_dir, output_dir, feed)
    sides = _prepare_join_inputs(
        *job.read_together(
            ORDERS,
            RECEIPTS,
            order="arrival_ms",
            prepare=_filter_timestamped_transactions,
        )
    )
    time_cols = ("order_ts", "receipt_ts")
    bounds = (-tolerance, tolerance)
    pairs = watermarked_interval_join(
        *sides, ["tx_id"], time_cols, bounds, delay=delay, parts=parts
    )
    return job.fill(AppendTable(job.output / "pairs", pairs.schema), pairs, "append")


def receipt_match_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    tolerance: int = RECEIPT_TOLERANCE,
) -> DataFrame:
    """Join payment and receipt streams within `tolerance`, returning matched and unmatched rows.

    Matched pairs are appended to `matches`. Unmatched rows are upserted into `lone_rows` and
    deleted when a match arrives, however late.
    """
    job = StreamJob(spark, input_dir, output_dir, feed)
    schema = "tx_id string, order_seq bigint, receipt_seq bigint, outcome string"
    matches_sink = AppendTable(job.output / "matches", schema)
    unmatched_sink = UpsertTable(
        job.output / "lone_rows", schema, ["order_seq", "receipt_seq"]
    )
    is_order = F.col("side") == "order"
    seq_by_side = {
        "order_seq": F.when(is_order, F.col("seq")),
        "receipt_seq": F.when(~is_order, F.col("seq")),
    }
    match_cols = {
        "order_seq": F.col("left.seq"),
        "receipt_seq": F.col("right.seq"),
        "outcome": F.lit("matched"),
    }
    bounds = (-tolerance, tolerance)

    def flag_matched(rows: DataFrame, candidates: DataFrame) -> DataFrame:
        opposite_side = F.when(is_order, "receipt").otherwise("order").alias("side")
        lookup = candidates.select(
            "tx_id", opposite_side, F.col("ts").alias("partner_ts")
        )
        time_cols = ("ts", "partner_ts")
        flagged = flag_partners(
            rows, lookup, ["tx_id", "side"], time_cols, bounds, "is_matched"
        )
        return flagged.withColumns(
            {**seq_by_side, "outcome": F.concat("side", F.lit("_only"))}
        )

    def process_batch(batch: MicroBatch) -> None:
        new_rows = batch.rows
        history = read_nearby_history(batch, "ts", tolerance)
        pairs = incremental_interval_join(
            new_rows, history, is_order, ["tx_id"], "ts", bounds
        )
        matches_sink.write(pairs.withColumns(match_cols), batch.id)
        unmatched = flag_matched(new_rows, new_rows.unionByName(history)).filter(
            ~F.col("is_matched")
        )
        unmatched_sink.write(
            unmatched,
            batch.id,
            removed=flag_matched(history, new_rows).filter("is_matched"),
        )

    rows = build_payment_feed(
        *job.read_together(
            ORDERS,
            RECEIPTS,
            order="arrival_ms",
            prepare=_filter_timestamped_transactions,
        )
    )
    job.run(rows.select("side", "seq", "tx_id", "ts"), process_batch)
    return matches_sink.read().union(unmatched_sink.read())


def daily_settlement_report(
    spark: SparkSession,
    input_dir: str,
    *,
    timeout: int = PAYMENT_TIMEOUT,
    tolerance: int = RECEIPT_TOLERANCE,
) -> DataFrame:
    """Count orders per day and status: total, with a receipt, and with one within `tolerance`."""
    events = order_steps(read_log(spark, input_dir, ORDERS))
    payments = events.filter((F.col("event_type") == PAY) & _has_transaction())
    receipts = read_log(spark, input_dir, RECEIPTS).filter(_has_transaction())
    confirmed = join_on_keys(
        payments, receipts.select("tx_id").distinct(), ["tx_id"], "left_semi"
    )
    confirmations = flag_partners(
        confirmed.select("order_id", "tx_id", "ts"),
        receipts.select("tx_id", F.col("ts").alias("receipt_ts")),
        ["tx_id"],
        ("ts", "receipt_ts"),
        (-tolerance, tolerance),
        "is_timely",
    )
    combined_events = events.unionByName(confirmations, allowMissingColumns=True)
    return (
        classify_orders(combined_events, timeout, F.max("is_timely").alias("is_timely"))
        .groupBy(day_start(F.least("create_ts", "pay_ts")).alias("day_start"), "status")
        .agg(
            F.count("*").alias("order_count"),
            F.count("is_timely").alias("receipted"),
            F.count_if("is_timely").alias("timely"),
        )
    )


def _has_transaction() -> Column:
    return F.col("tx_id") != ""


def _filter_transactions(rows: DataFrame) -> DataFrame:
    return rows.filter(_has_transaction())


def _filter_timestamped_transactions(rows: DataFrame) -> DataFrame:
    return _filter_transactions(rows).filter(all_not_null("ts"))


def _prepare_join_inputs(
    orders: DataFrame, receipts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    payments = _filter_timestamped_transactions(orders)
    receipts = _filter_timestamped_transactions(receipts)
    return (
        payments.selectExpr("tx_id", "seq AS order_seq", "order_id", "ts AS order_ts"),
        receipts.selectExpr(
            "tx_id", "seq AS receipt_seq", "pay_channel", "ts AS receipt_ts"
        ),
    )


def _prepare_for_reconciliation(feed: DataFrame) -> DataFrame:
    side_rank = (F.col("side") == "receipt").cast("int")
    return feed.filter(_has_transaction()).withColumn("side_rank", side_rank).drop("ts")


def _column_from_side(side: str, column: str) -> Column:
    """Return `column` from the given `side` of a reconciled pair."""
    return F.when(F.col("side") == side, F.col(column)).otherwise(
        F.col("partner")[column]
    )
