"""Column expressions for splitting lines into words and fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(line: Column | str) -> Column:
    """Split on spaces and drop empty tokens. Other whitespace and punctuation are preserved."""
    return F.array_remove(F.split(line, " "), "")


def split_leading_fields(line: Column | str, separator: str, num_fields: int) -> Column:
    """Split a line into an array of its first `num_fields` fields, including empty ones.

    Fields are not unquoted or trimmed. Any remainder is returned as one extra element.
    """
    return F.split(line, re.escape(separator), num_fields + 1)
