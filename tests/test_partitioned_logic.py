"""Logic that spreads one group over many tasks gives the same answer as a single
ordered pass: bucketed sequence audits with tiny buckets, and the range-partitioned
ranking with many partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from loglens.operators import messages as msg
from loglens.operators.ranking import add_rank, by_count_then_host
from loglens.plans import traffic
from tests.oracle import assert_same


@pytest.mark.parametrize("bucket", [1, 7, 64])
def test_gaps_and_late_messages_across_buckets(spark, sf001, bucket):
    messages = spark.read.parquet(f"{sf001}/log_messages.parquet")
    assert_same(msg.offset_gaps(messages, bucket), sf001, traffic.OFFSET_GAPS_SQL)
    assert_same(msg.late_messages(messages, bucket), sf001, traffic.LATE_MESSAGES_SQL)


def test_rank_over_many_partitions(spark):
    rng = random.Random(7)
    # Made-up hosts with many tied counts, including the empty host and non-ASCII ones.
    hosts = [f"h{i}" for i in range(3000)] + ["", "é.x", "\U0001F600.x", "Z.x"]
    rows = [(h, rng.randrange(5)) for h in hosts]
    df = spark.createDataFrame(rows, "host string, hit_count bigint").repartition(13)
    with_rank = add_rank(df, by_count_then_host("hit_count"))
    got = {r.host: r.rank for r in with_rank.collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[0].encode("utf-8")))
    assert got == {h: i + 1 for i, (h, _) in enumerate(order)}


def test_rank_with_small_shuffle_partitions_setting(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        df = spark.range(5000).select(F.concat(F.lit("k"), (F.col("id") % 977).cast("string"),
                                               F.lit("-"), F.col("id").cast("string")).alias("host"),
                                      (F.col("id") % 11).alias("hit_count"))
        ranks = sorted(r.rank for r in add_rank(df, by_count_then_host("hit_count")).collect())
        assert ranks == list(range(1, 5001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
