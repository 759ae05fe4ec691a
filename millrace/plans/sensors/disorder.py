"""Out-of-order sensor readings: watermark delay trade-offs and late data handling.

The jobs count readings per sensor in tumbling windows of `size` seconds. The watermark is shared
by all sensors and trails the maximum event time by `delay`. A window closes when the watermark
reaches its end, but may still accept readings within the allowed `lateness`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.columns import all_not_null
from millrace.functions.epochs import hour_start, period_number
from millrace.operators.lateness import (
    WATERMARK,
    compute_drops_by_delay,
    flag_late_rows,
    window_firings,
    window_is_closed,
    with_periodic_watermark,
    with_watermark,
)
from millrace.operators.windows import Windows, assign_windows
from millrace.plans.sensors.readings import (
    SENSOR_KEYS,
    read_timestamped_readings,
    stamped,
)
from millrace.scratch import output_folder
from millrace.sinks.tables import AppendTable, CounterTable, UpsertTable
from millrace.sources.logs import EVENT_TIME_ORDER, SENSOR_READINGS, read_log
from millrace.streaming.batches import MicroBatch
from millrace.streaming.feeds import REPLAY, Feed
from millrace.streaming.firings import emit_due_firings
from millrace.streaming.jobs import StreamJob
from millrace.streaming.watermarks import watermarked_window_aggregate

SIZE, DELAY, LATENESS = 5, 3, 2

_SENSOR_WINDOW_KEYS = ["sensor_id", "window_start"]
_COUNTS_SCHEMA = "sensor_id string, window_start bigint, readings bigint"
_LATE_READINGS_SCHEMA = "seq bigint, sensor_id string, ts bigint, window_start bigint"
_PUBLISH_BATCH, _BACKFILL_BATCH = 0, 1
_LAG_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def replay_arrivals(
    readings: DataFrame, size: int, delay: int, previous_max_ts: int | None = None
) -> DataFrame:
    """Add each reading's tumbling window and the watermark in effect when it arrived."""
    watermarked = with_watermark(
        readings, "ts", "seq", delay, latest_before=previous_max_ts
    )
    return assign_windows(watermarked, "ts", Windows.tumbling(size))


def watermark_trace(
    spark: SparkSession, input_dir: str, *, size: int = SIZE
) -> DataFrame:
    """Report how far each reading lagged the maximum event time when it arrived."""
    return replay_arrivals(
        read_timestamped_readings(spark, input_dir), size, delay=0
    ).select(
        "seq",
        "sensor_id",
        "ts",
        F.col(WATERMARK).alias("watermark_ts"),
        F.greatest(F.col(WATERMARK) - F.col("ts"), F.lit(0)).alias("behind_seconds"),
        window_is_closed().alias("window_closed"),
    )


def watermark_delay_tradeoff(
    spark: SparkSession,
    input_dir: str,
    *,
    size: int = SIZE,
    delays: Sequence[int] = (0, 1, 3, 10, 60),
) -> DataFrame:
    """Count the readings and windows lost under each candidate delay, for watermark tuning."""
    readings = read_timestamped_readings(spark, input_dir)
    drops = compute_drops_by_delay(
        readings, SENSOR_KEYS, EVENT_TIME_ORDER, Windows.tumbling(size), delays
    )
    return drops.withColumnsRenamed({"delay": "delay_seconds", "rows": "readings"})


def approx_arrival_lag(
    spark: SparkSession, input_dir: str, *, accuracy: int = 1_000
) -> DataFrame:
    """Estimate arrival lag percentiles per arrival hour, with a rank error of 1 / `accuracy`."""
    lag = F.col("arrival_ms") - F.col("ts") * 1000
    quantiles = F.percentile_approx(lag, list(_LAG_QUANTILES.values()), accuracy)
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(_LAG_QUANTILES)
    ]
    return (
        read_log(spark, input_dir, SENSOR_READINGS)
        .filter(all_not_null("ts"))
        .groupBy(hour_start(period_number("arrival_ms", 1000)).alias("hour_start"))
        .agg(F.count("*").alias("readings"), *quantile_cols)
    )


def out_of_order_window_counts(
    spark: SparkSession, input_dir: str, *, size: int = SIZE, delay: int = DELAY
) -> DataFrame:
    """Simulate streaming window counts, dropping readings that arrive after their window closes."""
    readings = read_timestamped_readings(spark, input_dir)
    arrivals = flag_late_rows(
        readings, EVENT_TIME_ORDER, Windows.tumbling(size), too_late=delay
    )
    return _count_per_window(arrivals.filter(~F.col("too_late")))


def periodic_watermark_counts(
    spark: SparkSession, input_dir: str, *, size: int = SIZE, period_ms: int = 3_000
) -> DataFrame:
    """Count accepted and dropped readings when the watermark advances only every `period_ms`."""
    readings = read_timestamped_readings(spark, input_dir, "arrival_ms")
    watermarked = with_periodic_watermark(readings, "ts", "arrival_ms", period_ms)
    is_dropped = window_is_closed()
    return (
        assign_windows(watermarked, "ts", Windows.tumbling(size))
        .groupBy(*_SENSOR_WINDOW_KEYS)
        .agg(
            F.count_if(~is_dropped).alias("readings"),
            F.count_if(is_dropped).alias("dropped"),
        )
    )


def late_window_firings(
    spark: SparkSession,
    input_dir: str,
    *,
    size: int = SIZE,
    delay: int = DELAY,
    lateness: int = LATENESS,
) -> DataFrame:
    """Return each window's firings: one when it closes and one per accepted late reading."""
    readings = read_timestamped_readings(spark, input_dir)
    windows = Windows.tumbling(size)
    firings = window_firings(
        readings,
        SENSOR_KEYS,
        EVENT_TIME_ORDER,
        windows,
        "readings",
        delay=delay,
        lateness=lateness,
    )
    return firings.withColumnRenamed("seq", "trigger_seq")


def late_window_firings_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    size: int = SIZE,
    delay: int = DELAY,
    lateness: int = LATENESS,
) -> DataFrame:
    """Append each window's count to `firings` when it closes and for each accepted late reading."""
    job = StreamJob(spark, input_dir, output_dir, feed)
    windows = Windows.tumbling(size)
    sink = AppendTable(
        job.output / "firings",
        "sensor_id string, window_start bigint, firing_no bigint, trigger_seq bigint, "
        "readings bigint",
    )

    def process_batch(batch: MicroBatch) -> None:
        due_firings = emit_due_firings(
            batch,
            SENSOR_KEYS,
            EVENT_TIME_ORDER,
            windows,
            "readings",
            delay=delay,
            lateness=lateness,
        )
        sink.write(due_firings.withColumnRenamed("seq", "trigger_seq"), batch.id)

    job.run(
        job.read(SENSOR_READINGS, stamped),
        process_batch,
        last_batch=True,
        ordered_by=["seq"],
    )
    return sink.read()


def out_of_order_counts_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    size: int = SIZE,
    delay: int = DELAY,
) -> DataFrame:
    """Append each window's count once, when Spark's built-in watermark closes it.

    That watermark only advances between micro-batches, so some late readings are still counted.
    """
    job = StreamJob(spark, input_dir, output_dir, feed)
    counts = watermarked_window_aggregate(
        job.read(SENSOR_READINGS, stamped),
        SENSOR_KEYS,
        "ts",
        Windows.tumbling(size),
        F.count("*").alias("readings"),
        delay=delay,
        end_of_input=job.end_of_input(),
    )
    return job.fill(
        AppendTable(job.output / "counts", _COUNTS_SCHEMA), counts, "append"
    )


def late_reading_diversion(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    size: int = SIZE,
    delay: int = DELAY,
    lateness: int = LATENESS,
) -> DataFrame:
    """Stream window counts to `counts` and return the readings beyond the allowed lateness."""
    job = StreamJob(spark, input_dir, output_dir, feed)
    counts_sink = CounterTable(
        job.output / "counts", _COUNTS_SCHEMA, _SENSOR_WINDOW_KEYS
    )
    late_sink = AppendTable(
        job.output / "diverted", f"{_LATE_READINGS_SCHEMA}, watermark_ts bigint"
    )

    def process_batch(batch: MicroBatch) -> None:
        clock = batch.advance_clock("ts")
        arrivals = batch.keep(replay_arrivals(batch.rows, size, delay, clock.before))
        is_too_late = window_is_closed(lateness)
        counts_sink.write(_count_per_window(arrivals.filter(~is_too_late)), batch.id)
        late_readings = arrivals.filter(is_too_late).withColumnRenamed(
            WATERMARK, "watermark_ts"
        )
        late_sink.write(late_readings, batch.id)

    job.run(job.read(SENSOR_READINGS, stamped), process_batch, ordered_by=["seq"])
    return late_sink.read()


def late_backfill_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    size: int = SIZE,
    delay: int = DELAY,
    lateness: int = LATENESS,
) -> DataFrame:
    """Publish window counts for accepted readings, then backfill them with the late readings.

    Writes the `counts` and `diverted` tables, and returns each window's count before and after
    the backfill. The job is idempotent.
    """
    output_path = output_folder(spark, output_dir)
    counts_sink = UpsertTable(
        output_path / "counts",
        f"{_COUNTS_SCHEMA}, published bigint",
        _SENSOR_WINDOW_KEYS,
    )
    late_sink = AppendTable(output_path / "diverted", _LATE_READINGS_SCHEMA)
    reading_count = F.col("readings")
    published_count = F.col("published")

    arrivals = flag_late_rows(
        read_timestamped_readings(spark, input_dir),
        EVENT_TIME_ORDER,
        Windows.tumbling(size),
        too_late=delay + lateness,
    )
    accepted_counts = _count_per_window(arrivals.filter(~F.col("too_late")))
    counts_sink.write(
        accepted_counts.withColumn("published", reading_count), _PUBLISH_BATCH
    )
    late_sink.write(arrivals.filter("too_late"), _PUBLISH_BATCH)

    backfill_counts(counts_sink, late_sink.read(), _BACKFILL_BATCH)
    action = F.when(published_count == 0, "inserted").when(
        published_count == reading_count, "unchanged"
    )
    return counts_sink.read().select(
        *_SENSOR_WINDOW_KEYS,
        published_count,
        reading_count,
        action.otherwise("updated").alias("action"),
    )


def backfill_counts(
    counts_sink: UpsertTable, late_readings: DataFrame, batch_id: int
) -> None:
    """Add late readings to the stored counts, upserting only the affected windows."""
    late_counts = late_readings.groupBy(*_SENSOR_WINDOW_KEYS).count()
    stored = counts_sink.lookup(
        late_readings.select(*_SENSOR_WINDOW_KEYS), before=batch_id
    )
    merged = late_counts.join(stored, _SENSOR_WINDOW_KEYS, "left").fillna(
        0, ["readings", "published"]
    )
    counts_sink.write(
        merged.withColumn("readings", F.col("readings") + F.col("count")), batch_id
    )


def _count_per_window(windowed: DataFrame) -> DataFrame:
    return windowed.groupBy(*_SENSOR_WINDOW_KEYS).agg(F.count("*").alias("readings"))
