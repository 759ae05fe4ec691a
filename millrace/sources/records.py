"""Parsers that convert raw lines to typed records, for batch and streaming DataFrames.

Every parser preserves the input rows and columns, including `line`, and adds a `status` column
and the parsed fields. The fields are null unless the status is `ok`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from millrace.functions.columns import any_of, as_column, evaluate_once, all_not_null
from millrace.functions.parsing import parse_decimal, parse_integer, parse_log_time
from millrace.functions.text import split_leading_fields
from millrace.sources.text import read_lines

STATUS = "status"
OK = "ok"

SENSOR_SCHEMA = "sensor_id string, ts bigint, vc double"

_PARSERS = {
    StringType(): as_column,
    LongType(): parse_integer,
    DoubleType(): parse_decimal,
}
# Zero-based index of each request field in an access log line.
_REQUEST_FIELD_INDEXES = {"ip": 0, "user_id": 1, "time": 3, "method": 5, "url": 6}


class MalformedLineError(ValueError):
    """Raised when a line fails to parse and all lines are required to be valid."""


def is_ok() -> Column:
    """Return a condition that is true for successfully parsed rows."""
    return F.col(STATUS).eqNullSafe(OK)


def parse_records(
    lines: DataFrame,
    schema_ddl: str,
    separator: str = ",",
    *,
    required: tuple[str, ...] = (),
) -> DataFrame:
    """Parse each line as unquoted delimited fields matching `schema_ddl` (`name type, ...`).

    Supports string, bigint and double types. Extra fields are ignored. The status is the first
    match among `too_few_fields`, `empty_field` (a `required` field is empty), `bad_number` and `ok`.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = {
        field.name: _parse_field(field, F.lit(index))
        for index, field in enumerate(schema)
    }
    error_conditions = {
        "too_few_fields": F.get("_pieces", len(schema) - 1).isNull(),
        "empty_field": any_of(F.col(name) == "" for name in required),
        "bad_number": _has_bad_number(schema),
    }
    return _parse(
        lines,
        split_leading_fields("line", separator, len(schema)),
        fields,
        error_conditions,
    )


def parse_tagged_records(
    lines: DataFrame, tag_col: str, ddl_by_tag: Mapping[str, str]
) -> DataFrame:
    """Parse each comma-separated line with the schema selected by `tag_col`, in a single pass.

    Fields with the same name share a column, and fields outside a row's schema are null. The status
    is the first match among `unknown_<tag_col>`, `too_few_fields`, `bad_number` and `ok`.
    """
    schemas = [StructType.fromDDL(ddl) for ddl in ddl_by_tag.values()]
    schema_index = F.col("_kind")

    def get_field_index(field: StructField) -> Column:
        indexes = [
            s.names.index(field.name) if field in s.fields else None for s in schemas
        ]
        return F.get(F.lit(indexes), schema_index)

    distinct_fields = dict.fromkeys(field for schema in schemas for field in schema)
    fields = {
        field.name: _parse_field(field, get_field_index(field))
        for field in distinct_fields
    }
    if len(fields) < len(distinct_fields):
        raise TypeError(
            "fields of the same name must have the same type in all records"
        )

    field_counts = [len(schema) for schema in schemas]
    error_conditions = {
        f"unknown_{tag_col}": schema_index.isNull(),
        "too_few_fields": F.get(
            "_pieces", F.get(F.lit(field_counts), schema_index) - 1
        ).isNull(),
        "bad_number": any_of(
            (schema_index == i) & _has_bad_number(s) for i, s in enumerate(schemas)
        ),
    }
    index_expr = F.coalesce(
        *[F.when(F.col(tag_col) == tag, i) for i, tag in enumerate(ddl_by_tag)]
    )
    indexed = lines.withColumn("_kind", evaluate_once(index_expr))
    return _parse(
        indexed,
        split_leading_fields("line", ",", max(field_counts)),
        fields,
        error_conditions,
    ).drop("_kind")


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """Parse sensor messages of the form `sensor_id,ts,vc`."""
    return parse_records(lines, SENSOR_SCHEMA, required=("sensor_id",))


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Parse requests into `ip`, `user_id`, `ts_ms`, `method` and `url`, ignoring the time zone.

    The status is `too_few_fields` for a missing URL, `bad_time` for an invalid time, else `ok`.
    """
    raw_fields = {
        name: F.get("_pieces", index) for name, index in _REQUEST_FIELD_INDEXES.items()
    }
    fields = {
        "ip": raw_fields["ip"],
        "user_id": raw_fields["user_id"],
        "ts_ms": parse_log_time(raw_fields["time"]) * 1000,
        "method": raw_fields["method"],
        "url": raw_fields["url"],
    }
    error_conditions = {
        "too_few_fields": F.coalesce("url", F.lit("")) == "",
        "bad_time": F.isnull("ts_ms"),
    }
    return _parse(
        lines,
        split_leading_fields("line", " ", _REQUEST_FIELD_INDEXES["url"] + 1),
        fields,
        error_conditions,
    )


def require_ok(parsed: DataFrame) -> None:
    """Raise `MalformedLineError` if any line of a batch DataFrame failed to parse."""
    invalid_row = parsed.filter(~is_ok()).select(STATUS, "line").first()
    if invalid_row is not None:
        raise MalformedLineError(f"{invalid_row[STATUS]}: {invalid_row['line']!r:.200}")


def read_records(
    spark: SparkSession, path: str, schema_ddl: str, *, streaming: bool = False
) -> DataFrame:
    """Read a directory of headerless CSV files and parse each line using `schema_ddl`."""
    return parse_records(read_lines(spark, path, streaming=streaming), schema_ddl)


def _parse_field(field: StructField, index: Column) -> Column:
    if field.dataType not in _PARSERS:
        raise TypeError(f"cannot parse {field.name} as {field.dataType.simpleString()}")
    return _PARSERS[field.dataType](F.get("_pieces", index))


def _has_bad_number(schema: StructType) -> Column:
    return ~all_not_null(
        *[field.name for field in schema if field.dataType != StringType()]
    )


def _parse(
    lines: DataFrame,
    tokens: Column,
    fields: Mapping[str, Column],
    error_conditions: Mapping[str, Column],
) -> DataFrame:
    """Tokenize into `_pieces`, derive `fields`, and set the status to the first error or `ok`."""
    record = F.struct(*[value.alias(name) for name, value in fields.items()])
    status = F.coalesce(
        *[F.when(condition, name) for name, condition in error_conditions.items()],
        F.lit(OK),
    )
    return (
        lines.withColumn("_pieces", evaluate_once(tokens))
        .withColumn("_record", evaluate_once(record))
        .select(*lines.columns, "_pieces", "_record.*")
        .withColumn(STATUS, status)
        .select(
            *lines.columns,
            STATUS,
            *[F.when(is_ok(), F.col(n)).alias(n) for n in fields],
        )
    )
