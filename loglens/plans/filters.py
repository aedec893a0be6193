"""Second-filter jobs: stored lines of unregistered hosts, exactly or through a
Bloom filter, and the filter's loss against the exact answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.functions.bloom import FIXED_NUM_BITS, FIXED_NUM_HASHES
from loglens.operators import filtering
from loglens.session import new_run_dir
from loglens.sources import tables
from loglens.sources.files import write_text

LINE_COLUMNS = ["file_name", "line_no", "line"]


def second_filter(spark: SparkSession, data_dir: str, scope: str = "all") -> DataFrame:
    lines = tables.log_lines(spark, data_dir)
    return filtering.second_filter(lines, tables.host_registry(spark, data_dir), scope) \
        .select(*LINE_COLUMNS)


def second_filter_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep lines of unregistered hosts and write them as text (fails if the output
    exists)."""
    kept = second_filter(spark, data_dir, "all")
    write_text(kept, out_dir or new_run_dir(spark, "second_filter"))
    return kept


def second_filter_whitelist_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop only lines of whitelisted hosts."""
    return second_filter(spark, data_dir, "whitelist")


def bloom_build(spark: SparkSession, data_dir: str, num_bits: int = FIXED_NUM_BITS,
                num_hashes: int = FIXED_NUM_HASHES) -> DataFrame:
    return filtering.bloom_bits(tables.host_registry(spark, data_dir), num_bits, num_hashes)


def second_filter_bloom(spark: SparkSession, data_dir: str, num_bits: int = FIXED_NUM_BITS,
                        num_hashes: int = FIXED_NUM_HASHES) -> DataFrame:
    """The fixed-size Bloom filter, false positives included."""
    lines = tables.log_lines(spark, data_dir)
    return filtering.bloom_filter(lines, tables.host_registry(spark, data_dir),
                                  num_bits, num_hashes).select(*LINE_COLUMNS)


def second_filter_bloom_export(spark: SparkSession, data_dir: str, fpp: float = 0.0001,
                               out_dir: str | None = None) -> DataFrame:
    """Bloom filter sized for the registry's host count; kept lines exported as text."""
    lines = tables.log_lines(spark, data_dir)
    kept = filtering.sized_bloom_filter(lines, tables.host_registry(spark, data_dir), fpp) \
        .select(*LINE_COLUMNS)
    path = f"{new_run_dir(spark, 'second_filter_bloom_rows')}/kept"
    kept.write.parquet(path)      # the filter is built and applied once
    kept = spark.read.parquet(path)
    write_text(kept, out_dir or new_run_dir(spark, "second_filter_bloom"))
    return kept


def bloom_filter_loss(spark: SparkSession, data_dir: str, num_bits: int = FIXED_NUM_BITS,
                      num_hashes: int = FIXED_NUM_HASHES) -> DataFrame:
    return filtering.bloom_loss(tables.log_lines(spark, data_dir),
                                tables.host_registry(spark, data_dir), num_bits, num_hashes)


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the jobs above return; the test suite compares each job with it.

_HOST = "split_part(line, '||', 1)"


def _bloom_position_sql(key: str) -> str:
    return (f"(('0x' || substr(md5(i::VARCHAR || ':' || {key}), 1, 15))::BIGINT "
            f"% {FIXED_NUM_BITS})")


BLOOM_BUILD_SQL = f"""
SELECT DISTINCT {_bloom_position_sql('host')} AS bit
FROM host_registry, range(0, {FIXED_NUM_HASHES}) t(i)"""

_BLOOM_REPORTED = f"""
WITH bits AS ({BLOOM_BUILD_SQL}),
lh AS (SELECT DISTINCT {_HOST} AS host FROM log_lines),
pos AS (SELECT host, {_bloom_position_sql('host')} AS bit FROM lh, range(0, {FIXED_NUM_HASHES}) t(i)),
reported AS (SELECT pos.host FROM pos LEFT JOIN bits ON pos.bit = bits.bit
             GROUP BY pos.host HAVING count(*) = count(bits.bit))
"""

SECOND_FILTER_EXPORT_SQL = f"""
SELECT file_name, line_no, line FROM log_lines
WHERE {_HOST} NOT IN (SELECT host FROM host_registry)"""

SECOND_FILTER_WHITELIST_SCOPE_SQL = f"""
SELECT file_name, line_no, line FROM log_lines
WHERE {_HOST} NOT IN (SELECT host FROM host_registry WHERE status = '1')"""

SECOND_FILTER_BLOOM_SQL = _BLOOM_REPORTED + f"""
SELECT file_name, line_no, line FROM log_lines
WHERE {_HOST} NOT IN (SELECT host FROM reported)"""

BLOOM_FILTER_LOSS_SQL = _BLOOM_REPORTED + f"""
, c AS (SELECT {_HOST} AS host, count(*) AS n FROM log_lines GROUP BY 1),
h AS (SELECT c.host, c.n, r.host IS NOT NULL AS reg, p.host IS NOT NULL AS rep
      FROM c LEFT JOIN host_registry r ON c.host = r.host LEFT JOIN reported p ON c.host = p.host),
s AS (SELECT coalesce(sum(n) FILTER (WHERE NOT reg), 0)::BIGINT AS exact_rows,
             coalesce(sum(n) FILTER (WHERE NOT rep), 0)::BIGINT AS bloom_rows,
             count(*) FILTER (WHERE NOT reg) AS exact_hosts,
             count(*) FILTER (WHERE NOT reg AND rep) AS lost_hosts FROM h)
SELECT (SELECT count(*) FROM host_registry) AS registered, exact_rows, bloom_rows, exact_hosts,
       lost_hosts, CASE WHEN exact_hosts > 0 THEN lost_hosts / exact_hosts END AS lost_share
FROM s"""
