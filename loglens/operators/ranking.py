"""Global ranking and top-k without funnelling rows through one task.

A full ranking sorts with range partitioning, numbers rows inside each partition and
adds the number of rows in all earlier partitions.  The per-partition counts table
has one row per partition, so broadcasting it is bounded by the partition count.
The numbered frame is checkpointed first so the range boundaries, and with them the
partition offsets, cannot change between the two uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import work_root


def add_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in ``order`` (which must be a total order)."""
    work_root(df.sparkSession)
    numbered = (df.orderBy(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_id", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (numbered.groupBy("_part")
               .agg(F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first"))
               .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))))
    rank = (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint")
    return (numbered.join(F.broadcast(offsets.select("_part", "_before", "_first")), "_part")
            .withColumn(name, rank)
            .drop("_part", "_id", "_before", "_first"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with their 1-based rank.  Spark keeps a
    k-row heap per partition (TakeOrderedAndProject); only k rows are numbered."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def by_count_then_host(count: str) -> list[Column]:
    """Count descending, ties by host ascending in binary (UTF-8 byte) order."""
    return [F.col(count).desc(), F.col("host").asc()]
