"""Parsing of string-valued counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, nothing else.
COUNT_PATTERN = r"^[+-]?[0-9]+\z"


def parse_count(text: Column | str) -> Column:
    """Signed 64-bit value of a strictly numeric string, else null (padded, decimal,
    empty, non-ASCII digits and out-of-range values are all null)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(COUNT_PATTERN), c.try_cast("bigint"))
