"""Column expressions for formatting numbers as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimals of up to 15 digits round-trip through a double; 17 digits uniquely identify any double.
_DIGIT_COUNTS = (15, 16, 17)


def shortest_decimal(number: Column) -> Column:
    """Format a finite double as the shortest string that round-trips: `12.0`, `7.25`, `1.5E7`.

    A string cast uses this format, but before Java 19 it emits extra digits for some very large
    and very small numbers (2E23 becomes `1.9999999999999998E23`). These are reformatted with fewer
    digits, trying both rounded and truncated candidates to work around Java's double rounding.
    """
    cast_str = number.cast("string")
    full_precision = F.format_string("%.18E", number)
    candidates = []
    for digits in _DIGIT_COUNTS:
        candidates.append(F.format_string(f"%.{digits - 1}E", number))
        candidates.append(
            F.regexp_replace(full_precision, rf"(\.[0-9]{{{digits - 1}}})[0-9]*", "$1")
        )
    shortest = F.coalesce(
        *[F.when(text.try_cast("double") == number, text) for text in candidates]
    )
    normalized = F.regexp_replace(shortest, r"(\.[0-9]+?)0*E\+?(-?)0*", "$1E$2")
    return F.when(cast_str.contains("E"), normalized).otherwise(cast_str)
