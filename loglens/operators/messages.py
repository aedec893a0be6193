"""Audits and traffic counts over message-queue records.

Per-partition sequence logic (gaps, late arrivals) is computed inside fixed offset
buckets of each (topic, partition) and stitched across buckets from per-bucket
summaries, so a partition that holds a large share of all messages is still spread
over many tasks instead of one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.hosts import host_of
from loglens.functions.text import decode_utf8
from loglens.operators.ranking import add_rank, by_count_then_host
from loglens.session import work_root
from loglens.sources.messages import MESSAGE_ID, distinct_messages

TP = ["topic", "partition"]

# Offsets per bucket for sequence computations.
OFFSET_BUCKET = 1 << 20


def traffic_host_counts(messages: DataFrame) -> DataFrame:
    """Distinct messages per host over all topics."""
    return (distinct_messages(messages, "host")
            .groupBy("host").agg(F.count(F.lit(1)).alias("n")))


def host_first_seen(messages: DataFrame) -> DataFrame:
    """First and last message timestamp and message count per host."""
    return (distinct_messages(messages, "timestamp", "host")
            .groupBy("host").agg(F.min("timestamp").alias("first_seen"),
                                 F.max("timestamp").alias("last_seen"),
                                 F.count(F.lit(1)).alias("n")))


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def approx_distinct_hosts(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct hosts per UTC day (HyperLogLog++ with relative standard
    deviation ``rsd``).  Repeated deliveries share host and day, so they cannot
    change a distinct count and need no de-duplication shuffle."""
    hosts = (messages.where(F.col("value").isNotNull())
             .select(utc_day(F.col("timestamp")).alias("day"),
                     host_of(decode_utf8("value")).alias("host")))
    return hosts.groupBy("day").agg(F.approx_count_distinct("host", rsd).cast("bigint").alias("hosts"))


def window_start(ts, seconds: int = 30) -> F.Column:
    """Start of the epoch-aligned tumbling window holding ``ts``."""
    return F.window(ts, f"{seconds} seconds").start


def window_host_counts(messages: DataFrame, seconds: int = 30) -> DataFrame:
    """Distinct messages per (window start, host); late messages count in the
    window of their own timestamp."""
    return (distinct_messages(messages, "timestamp", "host")
            .groupBy(window_start(F.col("timestamp"), seconds).alias("window_start"), "host")
            .agg(F.count(F.lit(1)).alias("n")))


def window_index(ts, seconds: int) -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def fill_windows(index_counts: DataFrame, seconds: int = 30, counts: Sequence[str] = ("n",)) -> DataFrame:
    """Expand (window index ``w``, ``counts``) to every window from the first to the last,
    with counts of 0 for empty ones.  The range is generated in parallel by ``spark.range``
    from the two bounds; its size depends on the time span, not on the data volume."""
    spark = index_counts.sparkSession
    work_root(spark)
    index_counts = index_counts.checkpoint()      # used for the bounds and for the result
    bounds = index_counts.agg(F.min("w").alias("lo"), F.max("w").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], ", ".join(["window_start timestamp", *(f"{c} bigint" for c in counts)]))
    windows = spark.range(bounds["lo"], bounds["hi"] + 1).withColumnRenamed("id", "w")
    return (windows.join(index_counts, "w", "left")
            .select(F.timestamp_micros(F.col("w") * F.lit(seconds * 1_000_000)).alias("window_start"),
                    *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts)))


def window_counts(messages: DataFrame, seconds: int = 30) -> DataFrame:
    """Distinct messages per window, empty windows between the first and the last
    included with n = 0."""
    counts = (distinct_messages(messages, "timestamp")
              .groupBy(window_index(F.col("timestamp"), seconds).alias("w"))
              .agg(F.count(F.lit(1)).alias("n")))
    return fill_windows(counts, seconds)


def replayed_messages(messages: DataFrame) -> DataFrame:
    """Message ids delivered more than once, with their number of deliveries."""
    return (messages.groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("deliveries"))
            .where(F.col("deliveries") > 1))


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): first offset, last offset + 1, distinct offsets,
    offsets missing in between and deliveries (rows, copies included)."""
    per_id = messages.groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("_rows"))
    return (per_id.groupBy(*TP).agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.sum("_rows").cast("bigint").alias("deliveries"))
        .withColumn("missing", F.col("until_offset") - F.col("from_offset") - F.col("messages"))
        .select(*TP, "from_offset", "until_offset", "messages", "missing", "deliveries"))


def offset_gaps(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Maximal runs of absent offsets strictly between present ones, per partition:
    gap_start (first absent), gap_end (next present, exclusive), missing."""
    ids = (messages.select(*MESSAGE_ID).distinct()
           .withColumn("_b", F.floor(F.col("offset") / bucket).cast("bigint")))
    in_bucket = Window.partitionBy(*TP, "_b").orderBy("offset")
    inner = (ids.withColumn("_next", F.lead("offset").over(in_bucket))
             .where(F.col("_next") > F.col("offset") + 1)
             .select(*TP, (F.col("offset") + 1).alias("gap_start"), F.col("_next").alias("gap_end")))
    per_bucket = ids.groupBy(*TP, "_b").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    across = (per_bucket.withColumn("_next", F.lead("_lo").over(Window.partitionBy(*TP).orderBy("_b")))
              .where(F.col("_next") > F.col("_hi") + 1)
              .select(*TP, (F.col("_hi") + 1).alias("gap_start"), F.col("_next").alias("gap_end")))
    return (inner.unionByName(across)
            .withColumn("missing", F.col("gap_end") - F.col("gap_start")))


def with_prior_time(messages: DataFrame, reached: DataFrame | None = None,
                    bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Add ``prior_max``, the latest timestamp of an earlier offset in the same partition (null
    for its first message).  ``messages`` has one row per id; ``reached`` gives the latest
    ``timestamp`` per topic and partition before them."""
    ids = messages.withColumn("_b", F.floor(F.col("offset") / bucket).cast("bigint"))
    earlier_in_bucket = (Window.partitionBy(*TP, "_b").orderBy("offset")
                         .rowsBetween(Window.unboundedPreceding, -1))
    earlier_buckets = (Window.partitionBy(*TP).orderBy("_b")
                       .rowsBetween(Window.unboundedPreceding, -1))
    tops = ids.groupBy(*TP, "_b").agg(F.max("timestamp").alias("_bmax"))
    if reached is not None:
        tops = tops.unionByName(reached.select(*TP, F.lit(-1).cast("bigint").alias("_b"), F.col("timestamp").alias("_bmax")))
    carry = tops.withColumn("_carry", F.max("_bmax").over(earlier_buckets)).select(*TP, "_b", "_carry")
    return (ids.withColumn("_local", F.max("timestamp").over(earlier_in_bucket))
            .join(carry, [*TP, "_b"], "left")
            .withColumn("prior_max", F.greatest("_local", "_carry")).drop("_b", "_local", "_carry"))


def late_messages(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Messages whose timestamp is before the latest timestamp of an earlier offset
    in the same partition, with that prior maximum and the lateness in seconds."""
    prior = with_prior_time(messages.select(*MESSAGE_ID, "timestamp").distinct(), bucket=bucket)
    micros = F.unix_micros("prior_max") - F.unix_micros("timestamp")
    return (prior.where(F.col("timestamp") < F.col("prior_max"))
            .select(*TP, "offset", "timestamp", "prior_max",
                    (micros / F.lit(1_000_000.0)).alias("lateness_seconds")))


def daily_host_counts(messages: DataFrame) -> DataFrame:
    """Distinct messages per UTC day and host."""
    return (distinct_messages(messages, "timestamp", "host")
            .groupBy(utc_day(F.col("timestamp")).alias("day"), "host").agg(F.count(F.lit(1)).alias("n")))


def daily_rank_movement(messages: DataFrame) -> DataFrame:
    """Rank of every host by its distinct messages of a UTC day, ties by host, with the
    host's count and rank of the calendar day before (null without messages then).

    All days are ranked in one range-partitioned sort, and a day's ranks start after the
    last row of the day before, so no day has to fit one task.
    """
    placed = add_rank(daily_host_counts(messages), [F.col("day"), *by_count_then_host("n")], "place")
    first = placed.groupBy("day").agg(F.min("place").alias("first"))
    ranked = placed.join(first, "day").select("day", "host", "n", (F.col("place") - F.col("first") + 1).alias("rank"))
    before = ranked.select(F.date_add("day", 1).alias("day"), "host", F.col("n").alias("previous_n"),
                           F.col("rank").alias("previous_rank"))
    return ranked.join(before, ["day", "host"], "left")
