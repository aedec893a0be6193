"""Text decoding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(raw: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD.  Null stays null."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.make_valid_utf8(c.cast("string"))


def strip_one_cr(text: Column | str) -> Column:
    """Remove one trailing carriage return (a CRLF file read line by line)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, r"\r\z", "")


def lines_of(text: Column | str) -> Column:
    """Lines of a whole text.  Only LF ends a line, and text after the last LF is a line
    unless empty, so an empty text has none."""
    c = F.col(text) if isinstance(text, str) else text
    pieces = F.split(c, "\n", -1)
    return F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)


def numbered_lines(text: Column | str) -> list[Column]:
    """Columns ``line_no`` (from 1) and ``line`` for a ``select`` that gives one row per line."""
    numbered = F.transform(lines_of(text), lambda line, i: F.struct((i + 1).cast("bigint").alias("line_no"),
                                                                    line.alias("line")))
    return [F.inline(numbered)]
