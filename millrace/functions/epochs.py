"""Arithmetic on timestamps stored as integer epoch seconds or milliseconds.

Integer arithmetic keeps results independent of the session time zone: hours and days are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import as_column

MINUTE = 60
HOUR = 3_600
DAY = 86_400


def floor_to(time: Column | str, period: int) -> Column:
    """Round `time` down to a multiple of `period`, including for negative timestamps."""
    time = as_column(time)
    return time - F.pmod(time, period)


def period_number(time: Column | str, period: int) -> Column:
    """Floor-divide `time` by `period` without converting to floating point."""
    return F.call_function("div", floor_to(time, period), F.lit(period))


def hour_start(epoch_seconds: Column | str) -> Column:
    """Truncate epoch seconds to the start of the UTC hour."""
    return floor_to(epoch_seconds, HOUR)


def day_start(epoch_seconds: Column | str) -> Column:
    """Truncate epoch seconds to the start of the UTC day."""
    return floor_to(epoch_seconds, DAY)
