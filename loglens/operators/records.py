"""Per-line operators on stored log lines (file_name, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.hosts import fields_of, host_of, normal_host


def with_host(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the ``host`` column parsed from the line."""
    return lines.withColumn("host", host_of(line_col))


def extract_host(lines: DataFrame) -> DataFrame:
    """Key every line by its host: file_name, line_no, host (one row per input row)."""
    return lines.select("file_name", "line_no", host_of("line").alias("host"))


def split_fields(lines: DataFrame) -> DataFrame:
    """Every line with its ``||``-separated fields, trailing empty fields dropped."""
    return lines.select("file_name", "line_no", "line", fields_of("line").alias("fields"))


def host_counts(lines: DataFrame, *keys: str) -> DataFrame:
    """Rows per host (and per extra keys, e.g. file_name).  Partial aggregation
    before the shuffle keeps a hot host from overloading one task."""
    return (lines.select(*keys, host_of("line").alias("host"))
            .groupBy(*keys, "host").agg(F.count(F.lit(1)).alias("n")))


# Rejection reasons for lines without a usable host.
EMPTY_LINE = "empty_line"
ONLY_DELIMITERS = "only_delimiters"
EMPTY_HOST = "empty_host"


def malformed_reason(line: str = "line"):
    c = F.col(line)
    return (F.when(c == "", F.lit(EMPTY_LINE))
            .when(c.rlike(r"^(\|\|)+\z"), F.lit(ONLY_DELIMITERS))
            .when(c.startswith("||"), F.lit(EMPTY_HOST)))


def split_malformed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into (quarantined rows with a reason, all other rows unchanged)."""
    tagged = lines.withColumn("reason", malformed_reason())
    rejects = tagged.where(F.col("reason").isNotNull())
    passed = tagged.where(F.col("reason").isNull()).drop("reason")
    return rejects, passed


def host_variant_groups(lines: DataFrame) -> DataFrame:
    """Normal forms (trimmed, port and trailing dot removed, lower case) shared by
    at least two distinct exact hosts, with the number of variants and their lines."""
    per_host = host_counts(lines)
    return (per_host.groupBy(normal_host("host").alias("norm_host"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("lines"))
            .where(F.col("variants") >= 2))
