"""Laws of the registry operations on the real tables: idempotent whitelist loads,
batch-splitting independence of count merges and puts, and conservation of counts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from loglens.operators import records
from loglens.operators import registry as reg
from loglens.operators import filtering
from loglens.sources import tables


def _rows(df):
    return Counter(tuple(r) for r in df.select("host", "hit_count", "status").collect())


def test_whitelist_load_idempotent_and_order_free(spark, sf001):
    registry = tables.host_registry(spark, sf001)
    lines = tables.whitelist_lines(spark, sf001)
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    once = reg.load_whitelist(registry, reg.whitelist_hosts(lines))
    twice = reg.load_whitelist(once, reg.whitelist_hosts(lines))
    by_file = registry
    for name in reversed(names):
        by_file = reg.load_whitelist(by_file, reg.whitelist_hosts(lines, name))
    assert _rows(once) == _rows(twice) == _rows(by_file)


def test_merge_counts_independent_of_batches(spark, sf001):
    registry = tables.host_registry(spark, sf001)
    lines = tables.log_lines(spark, sf001)
    whole = reg.merge_counts(registry, records.host_counts(lines))
    parts = [lines.where(F.abs(F.hash("file_name")) % 3 == i) for i in range(3)]
    stepwise = registry
    for part in (parts[2], parts[0], parts[1]):
        stepwise = reg.merge_counts(stepwise, records.host_counts(part))
    assert _rows(whole) == _rows(stepwise)
    before = registry.agg(F.sum("hit_count")).first()[0]
    after = whole.agg(F.sum("hit_count")).first()[0]
    assert after - before == lines.count()


def test_puts_in_two_batches_equal_one(spark, sf001):
    registry = tables.host_registry(spark, sf001)
    puts = tables.registry_puts(spark, sf001)
    cut = puts.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY put_id)")).first()[0]
    once = reg.apply_puts(registry, puts)
    twice = reg.apply_puts(reg.apply_puts(registry, puts.where(F.col("put_id") <= cut)),
                           puts.where(F.col("put_id") > cut))
    assert _rows(once) == _rows(twice)


def test_second_filter_partitions_the_input(spark, sf001):
    lines = tables.log_lines(spark, sf001)
    registry = tables.host_registry(spark, sf001)
    kept = filtering.second_filter(lines, registry)
    dropped = records.with_host(lines).join(registry.select("host"), "host", "left_semi").drop("host")
    assert Counter(map(tuple, kept.unionByName(dropped).collect())) == Counter(map(tuple, lines.collect()))
    bloom = filtering.bloom_filter(lines, registry)
    assert not Counter(map(tuple, bloom.collect())) - Counter(map(tuple, kept.collect()))
