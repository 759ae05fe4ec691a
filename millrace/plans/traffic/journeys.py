"""User journey analysis: sessions and the view-to-purchase conversion funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null
from millrace.functions.epochs import HOUR, MINUTE
from millrace.operators.patterns import Step, match_attempts
from millrace.plans.traffic.views import BUY, CART, VIEW
from millrace.sinks.tables import UpsertTable
from millrace.sources.logs import EVENT_TIME_ORDER, USER_BEHAVIOR, read_log
from millrace.streaming.batches import MicroBatch
from millrace.streaming.feeds import REPLAY, Feed
from millrace.streaming.jobs import StreamJob
from millrace.streaming.sessions import update_sessions


def view_cart_buy_funnel(
    spark: SparkSession, input_dir: str, *, within: int = HOUR
) -> DataFrame:
    """Count views per category and how many reach cart and then purchase within the time limit."""
    events = read_log(spark, input_dir, USER_BEHAVIOR).filter(
        all_not_null("user_id", "item_id", "ts")
    )
    steps = [
        Step(behavior, F.col("behavior") == behavior) for behavior in (VIEW, CART, BUY)
    ]
    attempts = match_attempts(
        events, ["user_id", "item_id"], EVENT_TIME_ORDER, steps, within
    )
    return attempts.groupBy(F.col(VIEW)["category_id"].alias("category_id")).agg(
        F.count("*").alias("views"),
        F.count(CART).alias("carted"),
        F.count(BUY).alias("bought"),
    )


def visit_sessions_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    gap: int = 30 * MINUTE,
) -> DataFrame:
    """Upsert user sessions into `visits`, merging two sessions when a late event bridges them."""
    job = StreamJob(spark, input_dir, output_dir, feed)
    sessions = UpsertTable(
        job.output / "visits",
        "user_id bigint, session_start bigint, session_end bigint, "
        "actions bigint, views bigint, purchases bigint",
        ["session_end", "user_id"],
    )
    sum_columns = {
        "actions": F.lit(1),
        "views": F.col("behavior").eqNullSafe(VIEW).cast("int"),
        "purchases": F.col("behavior").eqNullSafe(BUY).cast("int"),
    }

    def filter_valid_events(events: DataFrame) -> DataFrame:
        return events.filter(all_not_null("user_id", "ts")).select(
            "seq", "user_id", "behavior", "ts"
        )

    def upsert_sessions(batch: MicroBatch) -> None:
        update_sessions(batch, sessions, ["user_id"], "ts", gap, sum_columns)

    events = job.read(USER_BEHAVIOR, filter_valid_events)
    job.run(events, upsert_sessions)
    return sessions.read()
