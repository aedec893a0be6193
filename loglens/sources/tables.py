"""Schemas and batch readers of the stored tables.

Every reader takes the folder that holds the tables; a table ``name`` is stored as
``<folder>/<name>.parquet``.  Readers select only the columns callers need, so the
Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Column names and types of Spark's Kafka source.
MESSAGES_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

WHITELIST_LINES_SCHEMA = LOG_LINES_SCHEMA

REGISTRY_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("hit_count", T.LongType()),
    T.StructField("status", T.StringType()),
])

REGISTRY_DUMP_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("node", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
])

REGISTRY_PUTS_SCHEMA = T.StructType([
    T.StructField("put_id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("hit_count", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("put_at", T.TimestampType()),
])

SOCKET_LINES_SCHEMA = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# Whole text files as senders upload them.
LOG_FILES_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored log lines: file_name, line_no, line."""
    return read_table(spark, data_dir, "log_lines").select("file_name", "line_no", "line")


def log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages with Kafka's columns."""
    return read_table(spark, data_dir, "log_messages").select(*MESSAGES_SCHEMA.names)


def host_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed registry: host, hit_count, status."""
    return read_table(spark, data_dir, "host_registry").select("host", "hit_count", "status")


def whitelist_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "whitelist_lines").select("file_name", "line_no", "line")


def registry_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_dump").select("host", "node", "attrs")


def registry_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_puts").select(*REGISTRY_PUTS_SCHEMA.names)


def socket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "socket_lines").select("received_at", "line")


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded text files: upload_id, file_name, uploaded_at, content."""
    return read_table(spark, data_dir, "log_files").select(*LOG_FILES_SCHEMA.names)
