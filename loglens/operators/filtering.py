"""The second filter: keep log lines whose host is not registered.

The exact form is an anti join on host.  Spark picks the strategy by size: the
registry is broadcast while it is below the broadcast threshold (checked by the
planner and again at runtime by adaptive execution) and joined by shuffle beyond it,
with adaptive skew splitting for hot hosts on the log side.

The Bloom form reproduces a fixed-size membership filter, false positives included.
It evaluates the filter once per distinct log host (not per line) and then drops
the lines of the hosts it reports present.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.bits import bit_is_set, packed_words, words_literal
from loglens.functions.bloom import (BLOCK_BITS, FIXED_NUM_BITS, FIXED_NUM_HASHES, block_positions, blocks_for,
                                     bloom_position, bloom_positions)
from loglens.functions.hosts import host_of
from loglens.operators.registry import WHITELISTED

SCOPES = ("all", "whitelist")


# Largest bit set kept as a constant of the plan (2 MB).
LARGEST_CONSTANT = 1 << 24


def _registered(registry: DataFrame, scope: str) -> DataFrame:
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}")
    if scope == "whitelist":
        registry = registry.where(F.col("status") == WHITELISTED)
    return registry.select("host")


def second_filter(lines: DataFrame, registry: DataFrame, scope: str = "all",
                  line_col: str = "line") -> DataFrame:
    """Rows of ``lines`` whose host is not registered (``scope='all'``) or not
    whitelisted (``scope='whitelist'``).  Repeated rows stay repeated."""
    keyed = lines.withColumn("_host", host_of(line_col))
    dropped = _registered(registry, scope).withColumnRenamed("host", "_host")
    return keyed.join(dropped, "_host", "left_anti").drop("_host")


def bloom_bits(registry: DataFrame, num_bits: int = FIXED_NUM_BITS,
               num_hashes: int = FIXED_NUM_HASHES) -> DataFrame:
    """The filter's set bits, one row per position set by some registry host."""
    positions = bloom_positions("host", num_bits, num_hashes)
    return registry.select(F.explode(positions).alias("bit")).distinct()


def bloom_reported_hosts(hosts: DataFrame, bits: DataFrame, num_bits: int,
                         num_hashes: int) -> DataFrame:
    """Those of the distinct ``hosts`` whose positions are all set in ``bits``.

    A set of up to ``LARGEST_CONSTANT`` bits is packed into words and tested in one
    expression; a larger one is joined position by position.
    """
    if num_bits <= LARGEST_CONSTANT:
        words = words_literal(packed_words(bits), num_bits)
        return hosts.select("host").where(reduce(and_, (
            bit_is_set(words, bloom_position(F.col("host"), i, num_bits)) for i in range(num_hashes))))
    exploded = hosts.select("host", F.explode(F.array_distinct(
        bloom_positions("host", num_bits, num_hashes))).alias("bit"))
    marked = exploded.join(bits.withColumn("_set", F.lit(1)), "bit", "left")
    return (marked.groupBy("host")
            .agg(F.min(F.coalesce(F.col("_set"), F.lit(0))).alias("_all"))
            .where(F.col("_all") == 1).select("host"))


def bloom_filter(lines: DataFrame, registry: DataFrame, num_bits: int = FIXED_NUM_BITS,
                 num_hashes: int = FIXED_NUM_HASHES, line_col: str = "line") -> DataFrame:
    """Rows whose host the Bloom filter of registry hosts does not report present.
    A subset of :func:`second_filter`: every registered host is reported."""
    keyed = lines.withColumn("_host", host_of(line_col))
    hosts = keyed.select(F.col("_host").alias("host")).distinct()
    bits = bloom_bits(registry, num_bits, num_hashes)
    reported = bloom_reported_hosts(hosts, bits, num_bits, num_hashes)
    return (keyed.join(reported.withColumnRenamed("host", "_host"), "_host", "left_anti")
            .drop("_host"))


def sized_bloom_filter(lines: DataFrame, registry: DataFrame, fpp: float = 0.0001,
                       line_col: str = "line") -> DataFrame:
    """Bloom second filter sized for the registry's actual host count.

    The filter is split into blocks by hash of the host.  A host is tested in its own block
    only, so the filter is a table that may grow with the registry without limit.
    """
    blocks, hashes = blocks_for(registry.count(), fpp)
    keyed = lines.withColumn("_host", host_of(line_col))
    hosts = keyed.select(F.col("_host").alias("host")).distinct()
    tests = [bit_is_set(F.col("words"), p) for p in block_positions("host", hashes)]
    reported = (hosts.withColumn("block", F.pmod(F.xxhash64("host"), F.lit(blocks)))
                .join(bloom_blocks(registry, blocks, hashes), "block").where(reduce(and_, tests)).select("host"))
    return (keyed.join(reported.withColumnRenamed("host", "_host"), "_host", "left_anti").drop("_host"))


def bloom_blocks(registry: DataFrame, blocks: int, hashes: int) -> DataFrame:
    """The filter of registry hosts in blocks: ``block`` and its bits as array<long> ``words``."""
    bit = F.expr("shiftleft(1L, cast(pos % 64 as int))")
    packed = (registry.select(F.pmod(F.xxhash64("host"), F.lit(blocks)).alias("block"),
                              F.explode(F.array(*block_positions("host", hashes))).alias("pos"))
              .groupBy("block", F.floor(F.col("pos") / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
              .groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("set")))
    words = F.transform(F.sequence(F.lit(0), F.lit(BLOCK_BITS // 64 - 1)),
                        lambda i: F.coalesce(F.try_element_at("set", i), F.lit(0).cast("bigint")))
    return packed.select("block", words.alias("words"))


def bloom_loss(lines: DataFrame, registry: DataFrame, num_bits: int = FIXED_NUM_BITS,
               num_hashes: int = FIXED_NUM_HASHES) -> DataFrame:
    """One row comparing the Bloom filter with the exact filter: registered hosts,
    rows kept by each, hosts kept exactly, and how many of those the filter loses."""
    counts = (lines.select(host_of("line").alias("host"))
              .groupBy("host").agg(F.count(F.lit(1)).alias("n")))
    keys = registry.select("host").distinct()
    bits = bloom_bits(registry, num_bits, num_hashes)
    reported = bloom_reported_hosts(counts.select("host"), bits, num_bits, num_hashes)
    per_host = (counts.join(keys.withColumn("_reg", F.lit(True)), "host", "full")
                .join(reported.withColumn("_rep", F.lit(True)), "host", "left"))
    seen = F.col("n").isNotNull()
    exact = seen & F.col("_reg").isNull()
    kept_bloom = seen & F.col("_rep").isNull()
    return per_host.agg(
        F.count(F.col("_reg")).cast("bigint").alias("registered"),
        F.coalesce(F.sum(F.when(exact, F.col("n"))), F.lit(0)).cast("bigint").alias("exact_rows"),
        F.coalesce(F.sum(F.when(kept_bloom, F.col("n"))), F.lit(0)).cast("bigint").alias("bloom_rows"),
        F.count(F.when(exact, 1)).cast("bigint").alias("exact_hosts"),
        F.count(F.when(exact & F.col("_rep").isNotNull(), 1)).cast("bigint").alias("lost_hosts"),
    ).withColumn("lost_share", F.when(F.col("exact_hosts") > 0,
                                      F.col("lost_hosts") / F.col("exact_hosts")))
