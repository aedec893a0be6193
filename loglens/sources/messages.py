"""Decoding of message-queue records into log lines.

Messages carry Kafka's columns (key, value, topic, partition, offset, timestamp).
A message is identified by (topic, partition, offset); rows with the same identity
are repeated deliveries of one message and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.hosts import host_of
from loglens.functions.text import decode_utf8

MESSAGE_ID = ["topic", "partition", "offset"]


def decoded(messages: DataFrame) -> DataFrame:
    """Drop tombstones (null values) and decode key and value as UTF-8 text
    (invalid bytes as U+FFFD).  Columns: key, line, topic, partition, offset, timestamp."""
    return (messages.where(F.col("value").isNotNull())
            .select(decode_utf8("key").alias("key"), decode_utf8("value").alias("line"),
                    "topic", "partition", "offset", "timestamp"))


def distinct_messages(messages: DataFrame, *extra: Column | str) -> DataFrame:
    """One row per message id with a non-null value, copies removed.

    ``extra`` lists the columns to keep besides the id (expressions over the raw
    columns plus ``line`` and ``host``).  Computing them before the de-duplication
    keeps the shuffle narrow: a host is a few bytes, a line can be kilobytes.
    Rows with the same id are byte-identical copies, so every derived column agrees
    between them and a plain ``distinct`` (a hash aggregate with map-side
    combining) removes exactly the copies.
    """
    lines = decoded(messages)
    lines = lines.withColumn("host", host_of("line"))
    cols = [F.col(c) if isinstance(c, str) else c for c in extra]
    return lines.select(*MESSAGE_ID, *cols).distinct()


def message_hosts(messages: DataFrame) -> DataFrame:
    """Distinct messages reduced to (topic, partition, offset, timestamp, host)."""
    return distinct_messages(messages, "timestamp", "host")
