"""Patterns, domains, leaders, moments in time, archives and node copies against brute force."""

from __future__ import annotations

import itertools
import re
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from loglens.functions.glob import glob_to_regex
from loglens.operators import filtering, leaders
from loglens.operators import registry as reg
from loglens.operators.as_of import registry_as_of
from loglens.operators.domains import domain_traffic
from loglens.operators.patterns import match_patterns
from loglens.plans import traffic
from loglens.plans.uploads import registry_change_feed, registry_snapshot_history
from loglens.session import session_conf
from loglens.sources.tables import LOG_FILES_SCHEMA

START = datetime(2024, 3, 1)
HOSTS = ["", "a", "a.test", "m.a.test", "M.a.test", "m.b.test", "mail.example", "x.mail.example", "1.2.3.4", "a.b\n", "é.test",
         "*.a.test", "a..b", ".", "test."]


def test_patterns_match_like_testing_every_pair(spark):
    patterns = ["*", "", "a", "*.test", "*.a.test", "m.*", "m.a.*", "?.a.test", "[am].*", "[^m]*.test", "*ail*", "*l.example",
                "mail.ex*", "\\*.a.test", "m.?.test", "*\n", "a..*", "*.", "[ab", "*\\.test", "?", "*x.mail.example", "m*t"]
    counts = spark.createDataFrame([(h, i + 1) for i, h in enumerate(HOSTS)], "host string, n bigint")
    got = {r.pattern: (r.hosts, r.n) for r in match_patterns(
        counts, spark.createDataFrame([(p,) for p in patterns * 2], "pattern string")).collect()}
    def matches(pattern):
        regex = re.compile(glob_to_regex(pattern).replace(r"\z", r"\Z"))
        found = [i + 1 for i, h in enumerate(HOSTS) if regex.match(h)]
        return len(found), sum(found)
    assert got == {p: matches(p) for p in patterns}
    assert match_patterns(counts, spark.createDataFrame([], "pattern string")).count() == 0
    assert match_patterns(counts.limit(0), spark.createDataFrame([("*",)], "pattern string")).first()[1:] == (0, 0)


def test_domains_of_every_host(spark):
    counts = spark.createDataFrame([(h, 1) for h in HOSTS], "host string, n bigint")
    want = {}
    for host in HOSTS:
        above = [] if re.fullmatch("[0-9.:]+", host) else [host[m.end():] for m in re.finditer(r"\.", host)]
        for domain in {host, *filter(None, above)}:
            want[domain] = want.get(domain, 0) + 1
    assert {r.domain: r.hosts for r in domain_traffic(counts).collect()} == want


def test_leaders_of_every_range_are_within_their_bounds(spark, sf001):
    exact = {(r.day, r.host): r.n for r in traffic.msg.daily_host_counts(traffic.tables.log_messages(spark, sf001)).collect()}
    got = {}
    for r in traffic.host_leaders_by_range(spark, sf001).collect():
        got.setdefault((r.first_day, r.last_day), {})[r.host] = (r.n, r.total)
    days = sorted({day for day, _ in exact})
    assert set(got) == set(itertools.combinations_with_replacement(days, 2))
    for first, last in [(days[0], days[-1]), (days[3], days[3]), (days[5], days[12])]:
        counts = {}
        for (day, host), n in exact.items():
            if first <= day <= last:
                counts[host] = counts.get(host, 0) + n
        total, found = sum(counts.values()), got[first, last]
        assert all(host in found for host, n in counts.items() if n >= 0.01 * total)
        assert all(t == total and counts[host] >= 0.009 * total and abs(n - counts[host]) <= 0.001 * total
                   for host, (n, t) in found.items())


def test_a_summary_does_not_grow_with_traffic(spark):
    counts = spark.range(20000).select(F.lit(date(2024, 3, 1)).alias("day"), F.col("id").cast("string").alias("host"),
                                       F.when(F.col("id") < 9, 900000).otherwise(1).cast("bigint").alias("n"))
    assert leaders.daily_summaries(counts).select(F.size("leaders")).first()[0] == 9


def test_messages_are_judged_by_the_registry_of_their_time(spark):
    at = lambda s: START + timedelta(seconds=s)
    registry = spark.createDataFrame([("old", 5, "0")], "host string, hit_count bigint, status string")
    puts = [(1, "old", 6, None, at(10)), (2, "old", None, "1", at(10)), (3, "new", None, None, at(0)), (4, "new", 1, None, at(500)),
            (5, "new", None, "0", at(500)), (7, "old", 8, None, at(200)), (6, "old", 7, None, at(200)), (8, "old", 9, None, at(190))]
    asked = [("old", 9), ("old", 10), ("old", 199), ("old", 200), ("old", 9999), ("new", 499), ("new", 500), ("new", 7000),
             ("other", 500), ("old", -86400)]
    messages = [("t", 0, i, at(s), host) for i, (host, s) in enumerate(asked)]
    judged = registry_as_of(
        spark.createDataFrame(messages * 2, "topic string, partition int, offset bigint, timestamp timestamp, host string"), registry,
        spark.createDataFrame(puts, "put_id bigint, host string, hit_count bigint, status string, put_at timestamp"))
    got = [(r.host, r.registered, r.hit_count, r.status) for r in judged.orderBy("offset").collect()]
    assert got == [("old", True, 5, "0"), ("old", True, 6, "1"), ("old", True, 9, "1"), ("old", True, 7 + 1, "1"),
                   ("old", True, 8, "1"), ("new", False, None, None), ("new", True, 1, "0"), ("new", True, 1, "0"),
                   ("other", False, None, None), ("old", True, 5, "0")]


def test_node_copies_merge_in_any_order(spark):
    copies = [("a", 7, "0"), ("a", None, "1"), ("b", 1, None), ("b", 1, None), ("c", None, None), ("d", 2, "0"), ("d", 2, None)]
    table = lambda rows: spark.createDataFrame(rows, "host string, hit_count bigint, status string")
    merged = {r.host: tuple(r)[1:] for r in reg.merge_copies(table(copies)).collect()}
    assert merged == {"a": (7, "1", 2, True), "b": (1, None, 2, False), "c": (None, None, 1, False), "d": (2, "0", 2, True)}
    first = reg.merge_copies(table(copies[:2])).select("host", "hit_count", "status")
    later = reg.merge_copies(first.union(table(copies[2:])))
    assert {r.host: (r.hit_count, r.status) for r in later.collect()} == {h: v[:2] for h, v in merged.items()}


def test_a_large_filter_in_blocks_knows_every_registered_host(spark):
    registry = spark.range(1_000_000).select(F.concat(F.lit("in"), "id").alias("host"))       # over 2^24 bits
    lines = spark.range(100_000).select(F.concat(F.lit("out"), "id", F.lit("||")).alias("line")).union(
        spark.range(0, 1_000_000, 50).select(F.concat(F.lit("in"), "id", F.lit("||")).alias("line")))
    kept = filtering.sized_bloom_filter(lines, registry)
    assert kept.where("line like 'in%'").count() == 0
    assert kept.count() >= 100_000 - 40          # 0.0001 expected


def uploads(spark, path, *rows):
    files = [(i, name, START + timedelta(hours=hour), text) for i, name, hour, text in rows]
    spark.createDataFrame(files, LOG_FILES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/log_files.parquet")


def test_history_goes_on_and_keeps_to_utc_days(spark, scratch):
    spark.createDataFrame([("a", 1, "1")], "host string, hit_count bigint, status string").write.parquet(f"{scratch}/host_registry.parquet")
    with session_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        uploads(spark, scratch, (1, "f", 1, "a||\nb||\n"), (2, "g", 12, ""), (3, "h", 30, "a||\n"))
        days = lambda: [tuple(r) for r in registry_snapshot_history(spark, scratch, f"{scratch}/job").orderBy("batch_id").collect()]
        first = days()
        assert [r[1:] for r in first] == [(2, 3, 1), (2, 4, 0)] and first == days()
        uploads(spark, scratch, (4, "i", 31, "a||\nc||\n"), (5, "k", 60, "b||"))          # more for the last day, and a new one
        assert days() == [(0, 2, 3, 1), (1, 3, 6, 1), (2, 3, 7, 0)]


def test_the_feed_follows_replaced_files(spark, scratch):
    spark.createDataFrame([("a", 1, "1")], "host string, hit_count bigint, status string").write.parquet(f"{scratch}/host_registry.parquet")
    feed = lambda: sorted(tuple(r) for r in registry_change_feed(spark, scratch, f"{scratch}/job").collect())
    uploads(spark, scratch, (1, "f", 1, "a||\nb||\n"), (2, "f", 26, "a||\nb||\n"))
    day = START.date()
    want = [(day, "a", 1, 2, "1"), (day, "b", None, 1, "0")]
    assert feed() == want == feed()         # the unchanged copy of the second day changes nothing
    uploads(spark, scratch, (3, "f", 50, "a||\na||"))
    later = day + timedelta(days=2)
    assert feed() == want + [(later, "a", 2, 3, "1"), (later, "b", 1, 0, "0")]
