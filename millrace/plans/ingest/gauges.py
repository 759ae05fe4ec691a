"""Jobs that consume the sensor message topic."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.routing import ROUTE, select_routes, tagged_union
from millrace.operators.user_code import RecordMapper, map_records
from millrace.plans.sensors.levels import BANDS, route_by_level
from millrace.sinks.tables import AppendTable
from millrace.sinks.topics import lines_as_messages, open_topic_table, write_kafka
from millrace.sources.logs import SENSOR_LINES
from millrace.sources.records import SENSOR_SCHEMA, is_ok, parse_sensor_lines
from millrace.sources.topics import read_kafka
from millrace.streaming.batches import MicroBatch
from millrace.streaming.feeds import REPLAY, Feed, Live
from millrace.streaming.history import deduplicate_across_batches
from millrace.streaming.jobs import StreamJob

_LINE_STATUS_SCHEMA = "seq bigint, line string, status string"
_REJECTED = "rejected"
_RELAY_ROUTES = (*BANDS, _REJECTED)


def sensor_topic_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    parser: RecordMapper | None = None,
) -> DataFrame:
    """Write each sensor message exactly once, to `readings` if valid or else to `quarantine`.

    Redelivered messages are deduplicated on `seq`, with no time limit. `parser` overrides the
    built-in parser: it is opened and closed in each task, and maps `seq, line` to
    `seq, line, status, sensor_id, ts, vc`, with status `ok` for valid messages.
    """
    job = StreamJob(spark, input_dir, output_dir, feed)
    readings = AppendTable(job.output / "readings", f"seq bigint, {SENSOR_SCHEMA}")
    quarantine = AppendTable(job.output / "quarantine", _LINE_STATUS_SCHEMA)

    def ingest_batch(batch: MicroBatch) -> None:
        parsed = batch.keep(
            _parse(deduplicate_across_batches(batch, batch.rows, ["seq"]), parser)
        )
        readings.write(parsed.filter(is_ok()), batch.id)
        quarantine.write(parsed.filter(~is_ok()), batch.id)

    job.run(job.read(SENSOR_LINES), ingest_batch)
    invalid = quarantine.read().select("seq", F.lit(False).alias("valid"))
    valid = readings.read().withColumn("valid", F.lit(True))
    return invalid.unionByName(valid, allowMissingColumns=True)


def sensor_topic_relay(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = REPLAY,
    source: str = SENSOR_LINES.name,
    topics: Sequence[str] = _RELAY_ROUTES,
    servers: str | None = None,
) -> DataFrame:
    """Publish each sensor message once, unchanged, to the alarm, warn, normal or rejected topic.

    `topics` names those four topics, stored as output subdirectories, and `source` names an input
    log. If `servers` is set, messages are also published to Kafka and the source is read from
    Kafka, which requires a live feed. Directory output is exactly-once; Kafka output is
    at-least-once, as one batch may be resent after a failure. Returns all published messages.
    """
    log = replace(SENSOR_LINES, name=source)
    if servers is not None:
        if not isinstance(feed, Live):
            raise ValueError("a broker can only be read live")
        if source not in feed.sources:
            feed = replace(feed, sources={source: read_kafka(spark, servers, source)})
    job = StreamJob(spark, input_dir, output_dir, feed)
    tables = {topic: open_topic_table(job.output, topic) for topic in topics}
    routes = dict(zip(tables, _RELAY_ROUTES, strict=True))

    def relay_batch(batch: MicroBatch) -> None:
        parsed = route_by_level(
            parse_sensor_lines(deduplicate_across_batches(batch, batch.rows, ["seq"]))
        )
        route = F.when(is_ok(), F.col(ROUTE)).otherwise(_REJECTED).alias(ROUTE)
        routed = batch.keep(parsed.select("line", route))
        for topic, table in tables.items():
            messages = lines_as_messages(
                select_routes(routed, routes[topic]), keep_null=True
            )
            if servers is not None and table.next_batch_id() <= batch.id:
                write_kafka(messages, servers, topic)
            table.write(messages, batch.id)

    job.run(job.read(log), relay_batch)
    published = tagged_union(
        {topic: table.read() for topic, table in tables.items()}, "topic"
    )
    return published.select("topic", F.col("value").cast("string"))


def _parse(messages: DataFrame, parser: RecordMapper | None) -> DataFrame:
    if parser is None:
        return parse_sensor_lines(messages)
    return map_records(messages, parser, f"{_LINE_STATUS_SCHEMA}, {SENSOR_SCHEMA}")
