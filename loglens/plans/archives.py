"""Archive jobs over stored lines and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.functions.hosts import host_of
from loglens.operators.archive import lookup_hosts, read_host_archive, write_bucketed_archive, write_host_archive
from loglens.operators.registry import WHITELISTED
from loglens.session import new_run_dir
from loglens.sources import tables
from loglens.sources.messages import MESSAGE_ID, decoded


def host_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write stored lines into one directory per host and read the archive back."""
    out = out_dir or new_run_dir(spark, "host_archive")
    write_host_archive(tables.log_lines(spark, data_dir), out)
    return read_host_archive(spark, out)


def host_archive_lookup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive all messages by host, then fetch those of whitelisted hosts that the registry
    has never counted."""
    out = out_dir or new_run_dir(spark, "bucketed_archive")
    messages = decoded(tables.log_messages(spark, data_dir)).select(
        host_of("line").alias("host"), *MESSAGE_ID, "timestamp", "line")
    buckets = write_bucketed_archive(messages, out)
    uncounted = tables.host_registry(spark, data_dir).where(f"status = '{WHITELISTED}' and hit_count = 0")
    return lookup_hosts(spark.read.parquet(out), uncounted, buckets)


# Reference SQL (DuckDB dialect): the archive read back holds every stored line
# with its host.
HOST_ARCHIVE_SQL = "SELECT split_part(line, '||', 1) AS host, line FROM log_lines"

HOST_ARCHIVE_LOOKUP_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS line
           FROM log_messages WHERE value IS NOT NULL)
SELECT r.host, topic, "partition", "offset", "timestamp", line
FROM m JOIN host_registry r ON r.host = split_part(line, '||', 1) WHERE status = '1' AND hit_count = 0"""
