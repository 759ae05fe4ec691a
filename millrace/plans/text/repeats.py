"""Count identical lines by arrival time. Arrival times are stored, so results are deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null
from millrace.operators.sessions import sessionize
from millrace.operators.windows import Windows, window_counts
from millrace.sinks.tables import CounterTable
from millrace.sources.logs import TEXT_LINES, read_log
from millrace.streaming.batches import MicroBatch
from millrace.streaming.feeds import REPLAY, Feed
from millrace.streaming.jobs import StreamJob


def count_line_occurrences(lines: DataFrame, windows: Windows) -> DataFrame:
    """Count the `occurrences` of each line per arrival-time window."""
    counts = window_counts(
        lines.filter(all_not_null("line")),
        ["line"],
        "arrival_ms",
        windows,
        "occurrences",
    )
    return counts.select(
        "line", F.col("window_start").alias("window_start_ms"), "occurrences"
    )


def arrival_tumbling_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    size_ms: int = 8_000,
) -> DataFrame:
    """Count identical lines in a stream per tumbling arrival-time window.

    Each micro-batch increments the table's counts, so the query is stateless and never drops
    late rows.
    """
    job = StreamJob(spark, input_dir, output_dir, feed)
    counts = CounterTable(
        job.output / "line_counts",
        "line string, window_start_ms bigint, occurrences bigint",
        ["window_start_ms", "line"],
    )

    def increment_counts(batch: MicroBatch) -> None:
        counts.write(
            count_line_occurrences(batch.rows, Windows.tumbling(size_ms)), batch.id
        )

    job.run(job.read(TEXT_LINES), increment_counts)
    return counts.read()


def arrival_sliding_counts(
    spark: SparkSession, input_dir: str, *, size_ms: int = 5_000, slide_ms: int = 1_000
) -> DataFrame:
    """Count identical lines per sliding arrival-time window."""
    return count_line_occurrences(
        read_log(spark, input_dir, TEXT_LINES), Windows(size_ms, slide_ms)
    )


def arrival_sessions(
    spark: SparkSession, input_dir: str, *, gap_ms: int = 3_000
) -> DataFrame:
    """Group identical lines into sessions separated by more than `gap_ms` of inactivity."""
    lines = read_log(spark, input_dir, TEXT_LINES).filter(all_not_null("line"))
    sessions = sessionize(
        lines, ["line"], "arrival_ms", gap_ms, {"occurrences": F.lit(1)}
    )
    return sessions.withColumnsRenamed(
        {"session_start": "session_start_ms", "session_end": "session_end_ms"}
    )
