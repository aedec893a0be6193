"""Host registry maintenance.

The registry is a table (host, hit_count, status) unique on host.  Status ``'1'``
marks a whitelisted host and ``'0'`` a host first seen in traffic.  Every operation
takes the current registry and returns the next one; writing it as a snapshot is the
caller's job (see :mod:`loglens.operators.snapshots`).  All updates are joins and
aggregations keyed on host, so they scale with the registry, not with a driver loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.counts import parse_count
from loglens.functions.glob import glob_matches
from loglens.functions.hosts import normal_entry, utf16_longer_than_one
from loglens.functions.text import strip_one_cr

WHITELISTED = "1"
SEEN_IN_TRAFFIC = "0"

# How a host new to the registry enters it: with its full count, with 1 (as a
# streaming update that only checks existence does) or with 0 (as a file-driven
# update does).
FIRST_COUNT_MODES = ("actual", "one", "zero")

REGISTRY_COLUMNS = ["host", "hit_count", "status"]


def whitelist_hosts(lines: DataFrame, file_name: str | None = None) -> DataFrame:
    """Distinct hosts of whitelist files: each line as written, minus one trailing
    carriage return.  Blank lines give the empty host; nothing else is trimmed."""
    if file_name is not None:
        lines = lines.where(F.col("file_name") == file_name)
    return lines.select(strip_one_cr("line").alias("host")).distinct()


def load_whitelist(registry: DataFrame, hosts: DataFrame) -> DataFrame:
    """Listed hosts get count 0 and status '1' (a reset); other rows stay unchanged."""
    listed = hosts.select("host").distinct().withColumn("_listed", F.lit(True))
    joined = registry.join(listed, "host", "full")
    is_listed = F.col("_listed").isNotNull()
    return joined.select(
        "host",
        F.when(is_listed, F.lit(0).cast("bigint")).otherwise(F.col("hit_count")).alias("hit_count"),
        F.when(is_listed, F.lit(WHITELISTED)).otherwise(F.col("status")).alias("status"))


def merge_counts(registry: DataFrame, counts: DataFrame, first_count: str = "actual") -> DataFrame:
    """Add per-host counts (host, n) into the registry.

    Known hosts get ``hit_count + n`` and keep their status; new hosts get status
    '0' and a count chosen by ``first_count`` (see ``FIRST_COUNT_MODES``).
    """
    if first_count not in FIRST_COUNT_MODES:
        raise ValueError(f"first_count must be one of {FIRST_COUNT_MODES}")
    known_side = registry.select(*REGISTRY_COLUMNS).withColumn("_known", F.lit(True))
    joined = known_side.join(counts.select("host", "n"), "host", "full")
    known = F.col("_known").isNotNull()
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    first = {"actual": n, "one": F.lit(1).cast("bigint"), "zero": F.lit(0).cast("bigint")}[first_count]
    return joined.select(
        "host",
        F.when(known, F.col("hit_count") + n).otherwise(first).alias("hit_count"),
        F.when(known, F.col("status")).otherwise(F.lit(SEEN_IN_TRAFFIC)).alias("status"))


def first_files(file_counts: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Per host its first file by name, the lines ``first_n`` there and the ``total`` lines.

    ``before`` is the result for earlier counts (file_name, host, n).  The rows of a file may
    be spread over any number of calls.
    """
    parts = file_counts.select("host", F.col("file_name").alias("first_file"), F.col("n").alias("first_n"),
                               F.col("n").alias("total"))
    if before is not None:
        parts = parts.unionByName(before)
    return (parts.groupBy("host", "first_file").agg(F.sum("first_n").alias("first_n"), F.sum("total").alias("total"))
            .groupBy("host").agg(F.min("first_file").alias("first_file"),
                                 F.min_by("first_n", "first_file").alias("first_n"), F.sum("total").alias("total")))


def merge_file_counts_first_one(registry: DataFrame, per_host: DataFrame) -> DataFrame:
    """Apply the counts of files one after another in file_name order, where a host's first
    file counts 1 if the host is new.  ``per_host`` comes from :func:`first_files`.

    Equivalent closed form: a registry host gains the sum of n; a new host enters
    with 1 for its first file plus the full n of every later file.
    """
    known_side = registry.select(*REGISTRY_COLUMNS).withColumn("_known", F.lit(True))
    joined = known_side.join(per_host, "host", "full")
    known = F.col("_known").isNotNull()
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    return joined.select(
        "host",
        F.when(known, F.col("hit_count") + total)
         .otherwise(total - F.col("first_n") + 1).cast("bigint").alias("hit_count"),
        F.when(known, F.col("status")).otherwise(F.lit(SEEN_IN_TRAFFIC)).alias("status"))


def apply_puts(registry: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply attribute puts (put_id, host, hit_count, status) in put_id order.

    Each attribute takes the value of the highest put_id that set it (non-null), else
    keeps the registry's.  ``max`` over (put_id, value) structs is a partial
    aggregate, so hosts with very many puts are combined before the shuffle.
    """
    setting = puts.where(F.col("hit_count").isNotNull() | F.col("status").isNotNull())
    last = (setting.groupBy("host").agg(
        F.max(F.when(F.col("hit_count").isNotNull(),
                     F.struct("put_id", "hit_count"))).alias("_hc"),
        F.max(F.when(F.col("status").isNotNull(),
                     F.struct("put_id", "status"))).alias("_st")))
    joined = registry.select(*REGISTRY_COLUMNS).join(last, "host", "full")
    return joined.select(
        "host",
        F.coalesce(F.col("_hc.hit_count"), F.col("hit_count")).cast("bigint").alias("hit_count"),
        F.coalesce(F.col("_st.status"), F.col("status")).alias("status"))


def glob_scan(registry: DataFrame, pattern: str = "*") -> DataFrame:
    """Registry rows whose whole host matches the glob (case-sensitive)."""
    return registry.select(*REGISTRY_COLUMNS).where(glob_matches("host", pattern))


def purge(registry: DataFrame, pattern: str = "*") -> DataFrame:
    """The registry without the hosts matching the glob."""
    return registry.select(*REGISTRY_COLUMNS).where(~glob_matches("host", pattern))


def listable(registry: DataFrame) -> DataFrame:
    """Hosts longer than one UTF-16 code unit (the empty and one-letter hosts go)."""
    return registry.select(*REGISTRY_COLUMNS).where(utf16_longer_than_one("host"))


def registry_keys(dump: DataFrame) -> DataFrame:
    """Distinct hosts over all store nodes with the number of nodes holding each."""
    return dump.groupBy("host").agg(F.count_distinct("node").alias("nodes"))


# Reasons for rejecting a raw registry entry.
BAD_COUNT = "bad_count"
MISSING_STATUS = "missing_status"


def import_dump(dump: DataFrame) -> DataFrame:
    """Typed rows of a string-valued registry dump with a rejection reason.

    COUNT must be an optional sign and ASCII digits within 64 bits; STATUS must be
    present.  Other attributes are ignored.
    """
    raw_count = F.try_element_at("attrs", F.lit("COUNT"))
    status = F.try_element_at("attrs", F.lit("STATUS"))
    typed = dump.select("host", "node", parse_count(raw_count).alias("hit_count"),
                        status.alias("status"))
    reason = (F.when(F.col("hit_count").isNull(), F.lit(BAD_COUNT))
              .when(F.col("status").isNull(), F.lit(MISSING_STATUS)))
    return typed.withColumn("reason", reason)


def merge_copies(typed: DataFrame) -> DataFrame:
    """One row per host from the copies (host, hit_count, status) that store nodes hold.

    Counts only grow and a whitelisted host stays one, so the largest count and the largest
    status are the latest.  ``conflict`` tells that copies differ; the order of nodes, or merging
    some of them first, changes neither value.
    """
    def differ(c: str) -> F.Column:
        some = F.count(c)
        return ((some > 0) & (some < F.count(F.lit(1)))) | F.coalesce(F.min(c) != F.max(c), F.lit(False))

    return typed.groupBy("host").agg(F.max("hit_count").alias("hit_count"), F.max("status").alias("status"),
                                     F.count(F.lit(1)).alias("copies"),
                                     (differ("hit_count") | differ("status")).alias("conflict"))


def registry_total(registry: DataFrame) -> DataFrame:
    """One row: the 64-bit sum of hit counts, 0 for an empty registry."""
    return registry.agg(F.coalesce(F.sum("hit_count"), F.lit(0)).cast("bigint").alias("total"))


def status_summary(registry: DataFrame) -> DataFrame:
    """Hosts and hits per status value."""
    return (registry.groupBy("status")
            .agg(F.count(F.lit(1)).alias("hosts"),
                 F.coalesce(F.sum("hit_count"), F.lit(0)).cast("bigint").alias("hits")))


def classify(counts: DataFrame, registry: DataFrame) -> DataFrame:
    """Per-host counts (host, n) marked known when the exact host is registered."""
    keys = registry.select("host").withColumn("_known", F.lit(True))
    return (counts.join(keys, "host", "left")
            .select("host", "n", F.col("_known").isNotNull().alias("known")))


def lookup(hosts: DataFrame, registry: DataFrame, attrs=("hit_count", "status")) -> DataFrame:
    """Registry attributes for each host, null where the host is not registered."""
    return hosts.select("host").join(registry.select("host", *attrs), "host", "left")


def near_misses(entries: DataFrame, counts: DataFrame) -> DataFrame:
    """Lines that each whitelist entry (host) matches exactly, and the hosts and lines that
    share only its normal form.  ``counts`` holds (host, n) with distinct hosts."""
    alike = (counts.groupBy(normal_entry("host").alias("_form"))
             .agg(F.count(F.lit(1)).alias("_hosts"), F.sum("n").alias("_lines")))
    exact = F.coalesce(F.col("n"), F.lit(0))
    return (entries.select("host", normal_entry("host").alias("_form"))
            .join(counts, "host", "left").join(alike, "_form", "left")
            .select(F.col("host").alias("entry"), exact.alias("exact_lines"),
                    (F.coalesce("_hosts", F.lit(0)) - F.col("n").isNotNull().cast("int")).alias("near_hosts"),
                    (F.coalesce("_lines", F.lit(0)) - exact).alias("near_lines")))
