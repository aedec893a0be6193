"""Streaming sources for messages and stored log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loglens.sources.tables import LOG_LINES_SCHEMA, MESSAGES_SCHEMA, SOCKET_LINES_SCHEMA


# Input size of a micro-batch, so that a backlog is never one batch.
BYTES_PER_TRIGGER = 16 << 30


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of a folder as a stream; each file is read once.  A backlog is
    worked through in batches of bounded size."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    return reader.parquet(path)


def message_file_stream(spark: SparkSession, path: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages stored as Parquet files with Kafka's columns."""
    return parquet_stream(spark, path, MESSAGES_SCHEMA, glob, max_files_per_trigger)


def log_file_stream(spark: SparkSession, path: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored log lines (file_name, line_no, line) arriving as Parquet files."""
    return parquet_stream(spark, path, LOG_LINES_SCHEMA, glob, max_files_per_trigger)


def socket_line_stream(spark: SparkSession, path: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, path, SOCKET_LINES_SCHEMA, glob, max_files_per_trigger)


def rate_limit(records_per_second: int, interval_seconds: float, partitions: int) -> int:
    """Offsets per trigger for the Kafka source equal to a per-partition rate limit
    (the Kafka source's ``maxOffsetsPerTrigger`` is a total over partitions)."""
    return int(records_per_second * interval_seconds * partitions)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                         max_offsets_per_trigger: int | None = None,
                         starting_offsets: str = "earliest") -> DataFrame:
    """Messages from Kafka topics.  Starts at the earliest offset when the checkpoint
    holds no position, and skips offsets the brokers no longer retain instead of
    failing.  Needs the Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()
