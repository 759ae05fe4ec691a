"""Strict string parsers that return null for invalid input and never raise.

Spark's casts trim whitespace and accept values such as `NaN` or `1d`, so the input is
validated against a regex before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import is_finite
from millrace.functions.epochs import DAY, HOUR, MINUTE

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"
# dd/MM/yyyy:HH:mm:ss, the timestamp format of the web server log.
_LOG_TIME = (
    r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, allowing an exponent and surrounding spaces."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & is_finite(number), number)


def parse_log_time(text: Column) -> Column:
    """Parse a valid UTC timestamp in the exact format `dd/MM/yyyy:HH:mm:ss` to epoch seconds."""
    day = text.substr(1, 2)
    month = text.substr(4, 2)
    year = text.substr(7, 4)
    hour, minute, second = (
        text.substr(start, 2).try_cast("bigint") for start in (12, 15, 18)
    )
    epoch_days = F.unix_date(F.concat_ws("-", year, month, day).try_cast("date")).cast(
        "bigint"
    )
    return F.when(
        text.rlike(_LOG_TIME), epoch_days * DAY + hour * HOUR + minute * MINUTE + second
    )
