"""Input log definitions, their schemas, and readers that enforce those schemas.

A log named `x` is stored at `<input_dir>/x.parquet`, as a file or a directory. `seq` is a row's
arrival order in its log, `ts` is the event time in epoch seconds and `arrival_ms` is the ingestion
time in epoch milliseconds. Only `seq` and `arrival_ms` are assumed to be non-null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Order by event time, breaking ties within a second by arrival order.
EVENT_TIME_ORDER = ("ts", "seq")

# Source types that can be losslessly upcast to each declared type.
_NARROWER_TYPES = {"bigint": {"tinyint", "smallint", "int"}, "double": {"float"}}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from the input or has an incompatible type."""


@dataclass(frozen=True)
class Log:
    """A named table with its columns as a DDL string (`name type, ...`)."""

    name: str
    columns: str

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def path(self, input_dir: str) -> str:
        return f"{input_dir}/{self.name}.parquet"

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns, or raise an error listing every mismatch."""
        actual_types = dict(df.dtypes)
        schema = self.schema
        errors = []
        for field in schema:
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name, "missing")
            if actual != expected and actual not in _NARROWER_TYPES.get(expected, ()):
                errors.append(f"{field.name} should be {expected} but is {actual}")
        if errors:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(errors)}")
        return df.to(schema)


USER_BEHAVIOR = Log(
    "user_behavior",
    "seq bigint, user_id bigint, item_id bigint, category_id bigint, behavior string, ts bigint",
)
AD_CLICKS = Log(
    "ad_click_log",
    "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts bigint",
)
APP_EVENTS = Log(
    "app_events",
    "seq bigint, user_id bigint, behavior string, channel string, ts_ms bigint",
)
LOGINS = Log(
    "login_log", "seq bigint, user_id bigint, ip string, event_type string, ts bigint"
)
ORDERS = Log(
    "order_log",
    "seq bigint, order_id bigint, event_type string, tx_id string, ts bigint, arrival_ms bigint",
)
RECEIPTS = Log(
    "receipt_log",
    "seq bigint, tx_id string, pay_channel string, ts bigint, arrival_ms bigint",
)
SENSOR_READINGS = Log(
    "sensor_readings",
    "seq bigint, sensor_id string, ts bigint, vc double, arrival_ms bigint",
)
SENSOR_LINES = Log("sensor_lines", "seq bigint, line string")
FEED_LINES = Log("feed_lines", "seq bigint, feed string, line string")
ACCESS_LOG = Log("access_log", "seq bigint, line string")
TEXT_LINES = Log("text_lines", "seq bigint, line string, arrival_ms bigint")
KEY_VALUE_LINES = Log("kv_lines", "seq bigint, line string")


def read_log(spark: SparkSession, input_dir: str, log: Log) -> DataFrame:
    """Read an entire log and validate it against its declared schema."""
    return log.conform(spark.read.parquet(log.path(input_dir)))
