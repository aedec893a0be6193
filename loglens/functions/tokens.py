"""Word tokens of a text line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens_of(line: Column | str) -> Column:
    """Split on single spaces.  Leading and inner empty tokens stay, trailing ones are
    dropped: ``''`` gives ``['']`` and a line of only spaces gives ``[]``.  Tabs and
    other white space belong to tokens."""
    line = F.col(line) if isinstance(line, str) else line
    stripped = F.regexp_replace(line, r" +\z", "")
    return (F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))
