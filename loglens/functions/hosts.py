"""Host and field extraction from log lines.

A log line is ``field0||field1||...``; field 0 is the host.  Hosts are exact strings:
no trimming, case folding, port or trailing-dot removal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The field delimiter of a log line, and its regex-escaped form.
DELIMITER = "||"
DELIMITER_RE = r"\|\|"

# Archive directory name used for the empty host.
NO_HOST_DIR = "no.host.exist"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def host_of(line: Column | str) -> Column:
    """Text before the first ``||``; the whole line when it has none; ``''`` for an
    empty line or one starting with ``||``."""
    return F.substring_index(_col(line), DELIMITER, 1)


def fields_of(line: Column | str) -> Column:
    """Split on ``||`` left to right, dropping trailing empty fields.

    ``'a|||b'`` gives ``['a', '|b']``, ``'a||||b||'`` gives ``['a', '', 'b']``, an empty
    line gives ``['']`` and a line made only of ``||`` pairs gives ``[]``.  A trailing
    run of an even number of pipes is exactly what produces trailing empty fields, so
    it is stripped before splitting (``\\z`` rather than ``$`` so a final carriage
    return is not taken as a line end).
    """
    line = _col(line)
    stripped = F.regexp_replace(line, r"(?<!\|)(\|\|)+\z", "")
    return (F.when(line == "", F.array(F.lit("")))
            .when(line.rlike(r"^(\|\|)+\z"), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, DELIMITER_RE, -1)))


def normal_host(host: Column | str) -> Column:
    """Normal form used to find variants of one host: trim spaces, drop one final
    ``:digits`` port, then one trailing dot, then lower-case."""
    return simple_lower(_without_port_and_dot(F.trim(_col(host))))


def simple_lower(text: Column) -> Column:
    """Lower case letter by letter: a capital sigma or dotted I would otherwise depend on
    its neighbours or become two letters."""
    return F.lower(F.translate(text, "\u03a3\u0130", "\u03c3i"))


def _without_port_and_dot(host: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(host, r":[0-9]+\z", ""), r"\.\z", "")


def normal_entry(entry: Column | str) -> Column:
    """Normal form of a whitelist entry or host, which may be written as a URL: as
    :func:`normal_host`, but without scheme and path."""
    h = simple_lower(F.trim(_col(entry)))
    return _without_port_and_dot(F.substring_index(F.regexp_replace(h, r"\Ahttps?://", ""), "/", 1))


def utf16_longer_than_one(text: Column | str) -> Column:
    """True when the text is longer than one UTF-16 code unit.  A single code point
    takes two units exactly when it is outside the BMP, i.e. four UTF-8 bytes."""
    t = _col(text)
    return (F.length(t) > 1) | (F.octet_length(t) == 4)
