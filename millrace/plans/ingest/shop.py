"""Jobs that ingest the shop's landing files and web access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.scratch import materialize, output_folder
from millrace.sinks.files import write_table
from millrace.sources.logs import ACCESS_LOG, FEED_LINES, read_log
from millrace.sources.records import (
    OK,
    STATUS,
    is_ok,
    parse_access_log,
    parse_tagged_records,
    require_ok,
)

QUARANTINE = "quarantine"
# Schema of each feed, with fields in the order they appear in a line.
FEED_SCHEMAS = {
    "behavior": "user_id bigint, item_id bigint, category_id bigint, behavior string, ts bigint",
    "ad_click": "user_id bigint, ad_id bigint, province string, city string, ts bigint",
    "login": "user_id bigint, ip string, event_type string, ts bigint",
    "order": "order_id bigint, event_type string, tx_id string, ts bigint",
    "receipt": "tx_id string, pay_channel string, ts bigint",
}

_REPORTED_FIELDS = (
    *(
        "user_id",
        "item_id",
        "category_id",
        "behavior",
        "ad_id",
        "province",
        "city",
        "ip",
    ),
    *("order_id", "event_type", "tx_id", "pay_channel", "ts"),
)


def parse_feeds(lines: DataFrame) -> DataFrame:
    """Parse each `line` with its `feed` schema and set its target `table`: the feed or quarantine.

    The lines are read and parsed once; each table can then copy only its own rows and columns.
    """
    routing_cols = {
        "table": F.when(is_ok(), F.col("feed")).otherwise(QUARANTINE),
        "line": F.when(~is_ok(), F.col("line")),
    }
    parsed = parse_tagged_records(lines, "feed", FEED_SCHEMAS)
    return materialize(parsed.withColumns(routing_cols), split_by="table")


def shop_feed_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load each of the five comma-separated feeds into a typed table named after the feed.

    Invalid lines go to `quarantine` with the rejection reason. With `strict`, any invalid line
    fails the job before output is written. Returns every line's status and fields.
    """
    output = output_folder(spark, output_dir)
    parsed = parse_feeds(read_log(spark, input_dir, FEED_LINES))
    if strict:
        require_ok(parsed.filter(F.col("table") == QUARANTINE))

    feed_cols = {
        feed: StructType.fromDDL(schema).names for feed, schema in FEED_SCHEMAS.items()
    }
    for table, columns in {**feed_cols, QUARANTINE: ["feed", STATUS, "line"]}.items():
        write_table(
            parsed.filter(F.col("table") == table).select("seq", *columns),
            output / table,
        )
    return parsed.select("seq", "feed", STATUS, *_REPORTED_FIELDS)


def access_log_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the web server's access log into the typed table `requests`.

    Invalid lines go to `quarantine` with the rejection reason. Returns every line's status and
    fields.
    """
    output = output_folder(spark, output_dir)
    parsed = parse_access_log(read_log(spark, input_dir, ACCESS_LOG))
    requests = write_table(
        parsed.filter(is_ok()).drop("line", STATUS), output / "requests"
    )
    rejected = parsed.filter(~is_ok()).select("seq", STATUS, "line")
    quarantine = write_table(rejected, output / QUARANTINE)
    accepted = requests.withColumn(STATUS, F.lit(OK))
    return quarantine.drop("line").unionByName(accepted, allowMissingColumns=True)
