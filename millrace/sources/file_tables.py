"""Temporary views over headerless CSV files, for use in SQL queries."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from millrace.locations import Location
from millrace.sources.records import is_ok, parse_records
from millrace.sources.text import read_lines

# Distinguishes null from the empty string. Spark cannot tell a quoted marker from an unquoted
# one, so the usual \N is suffixed with a Unicode noncharacter to avoid matching real text.
_NULL_MARKER = "\\N\uffff"

# Round-trip strings that are empty, padded, or contain commas, quotes or line breaks.
LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "multiLine": "true",
    "nullValue": _NULL_MARKER,
    # An unquoted U+FEFF at the start of a file would be read as a byte order mark.
    "quoteAll": "true",
}


def register_csv_table(name: str, schema_ddl: str, location: Location) -> None:
    """Register a temporary view over the CSV files at `location`, for SELECT and INSERT."""
    options = {
        **LOSSLESS_CSV_OPTIONS,
        "mode": "FAILFAST",
        "path": location.create_folder().path,
    }
    options_sql = ", ".join(
        f"{key} {_sql_string_literal(value)}" for key, value in options.items()
    )
    location.spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW `{name}` ({schema_ddl}) USING csv OPTIONS ({options_sql})"
    )


def register_raw_table(
    spark: SparkSession,
    name: str,
    schema_ddl: str,
    path: str,
    *,
    required: tuple[str, ...] = (),
) -> None:
    """Register a read-only temporary view over the valid lines of unquoted CSV files."""
    parsed = parse_records(read_lines(spark, path), schema_ddl, required=required)
    parsed.filter(is_ok()).select(
        *StructType.fromDDL(schema_ddl).names
    ).createOrReplaceTempView(name)


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
