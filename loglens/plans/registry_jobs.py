"""Registry jobs: seeding from whitelists, merging traffic counts, puts, purges,
scans, imports, rankings and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.hosts import host_of
from loglens.operators import records
from loglens.operators import registry as reg
from loglens.operators.as_of import registry_as_of
from loglens.operators.filtering import second_filter
from loglens.operators.patterns import match_patterns
from loglens.operators.ranking import add_rank, by_count_then_host, top_k
from loglens.plans.common import current_registry, save_registry
from loglens.plans.streams import count_messages
from loglens.session import new_run_dir
from loglens.sources import tables
from loglens.sources.files import read_rotated_files, write_text
from loglens.sources.messages import MESSAGE_ID, decoded

# The whitelist file reloaded by default.
DEFAULT_WHITELIST_FILE = "whitelist-2024-03-12.txt"


def whitelist_seed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all whitelist files into the registry (listed hosts reset to 0, '1')."""
    hosts = reg.whitelist_hosts(tables.whitelist_lines(spark, data_dir))
    nxt = reg.load_whitelist(current_registry(spark, data_dir, out_dir), hosts)
    return save_registry(spark, nxt, out_dir)


def seed_from_whitelist_files(spark: SparkSession, registry: DataFrame, path: str,
                              glob: str | None = None) -> DataFrame:
    """Load whitelist text files (one host per line, no header) onto ``registry``.
    Files are read whole, so a CRLF file's carriage returns are seen and removed."""
    return reg.load_whitelist(registry, reg.whitelist_hosts(read_rotated_files(spark, path, glob)))


def whitelist_load_file(spark: SparkSession, data_dir: str,
                        file_name: str = DEFAULT_WHITELIST_FILE,
                        out_dir: str | None = None) -> DataFrame:
    """Reload one whitelist file onto the current registry."""
    hosts = reg.whitelist_hosts(tables.whitelist_lines(spark, data_dir), file_name)
    nxt = reg.load_whitelist(current_registry(spark, data_dir, out_dir), hosts)
    return save_registry(spark, nxt, out_dir)


def registry_rebuild(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whitelist into an empty registry, then the counts of all stored lines."""
    empty = spark.createDataFrame([], "host string, hit_count bigint, status string")
    seeded = reg.load_whitelist(empty, reg.whitelist_hosts(tables.whitelist_lines(spark, data_dir)))
    counts = records.host_counts(tables.log_lines(spark, data_dir))
    return save_registry(spark, reg.merge_counts(seeded, counts, "actual"), out_dir)


def registry_merge_counts(spark: SparkSession, data_dir: str, first_count: str = "actual",
                          out_dir: str | None = None) -> DataFrame:
    """Add the counts of all stored lines (one batch) into the registry."""
    counts = records.host_counts(tables.log_lines(spark, data_dir))
    nxt = reg.merge_counts(current_registry(spark, data_dir, out_dir), counts, first_count)
    return save_registry(spark, nxt, out_dir)


def registry_merge_counts_zero(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Merge as the file-driven update does: new hosts enter with count 0."""
    return registry_merge_counts(spark, data_dir, "zero", out_dir)


def log_file_host_registry(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           preview_rows: int = 10) -> DataFrame:
    """File-driven update: count hosts in stored lines, store all counts and print the
    largest ``preview_rows``, merge with new hosts at 0, write the registry and list hosts longer than one
    character."""
    path = f"{new_run_dir(spark, 'file_counts')}/counts"
    records.host_counts(tables.log_lines(spark, data_dir)).write.parquet(path)
    counts = spark.read.parquet(path)
    print(f"counts of all hosts: {path}")
    counts.orderBy(*by_count_then_host("n")).show(preview_rows, truncate=False)
    nxt = reg.merge_counts(current_registry(spark, data_dir, out_dir), counts, "zero")
    return reg.listable(save_registry(spark, nxt, out_dir))


def registry_put(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the attribute puts in put_id order."""
    nxt = reg.apply_puts(current_registry(spark, data_dir, out_dir), tables.registry_puts(spark, data_dir))
    return save_registry(spark, nxt, out_dir)


def registry_purge(spark: SparkSession, data_dir: str, pattern: str = "*",
                   out_dir: str | None = None) -> DataFrame:
    """Delete hosts matching the glob (all hosts by default)."""
    return save_registry(spark, reg.purge(current_registry(spark, data_dir, out_dir), pattern), out_dir)


def registry_glob_scan(spark: SparkSession, data_dir: str, pattern: str = "*") -> DataFrame:
    return reg.glob_scan(tables.host_registry(spark, data_dir), pattern)


def registry_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts longer than one character in binary host order, numbered."""
    kept = reg.listable(tables.host_registry(spark, data_dir))
    return add_rank(kept, [F.col("host").asc()], "pos").select("pos", *reg.REGISTRY_COLUMNS)


def registry_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.registry_keys(tables.registry_dump(spark, data_dir))


def registry_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type the raw dump; accepted rows go to the typed table, the rest to rejects."""
    out = out_dir or new_run_dir(spark, "registry_import")
    typed = reg.import_dump(tables.registry_dump(spark, data_dir))
    typed.where(F.col("reason").isNull()).drop("reason") \
        .write.mode("errorifexists").parquet(f"{out}/typed")
    typed.where(F.col("reason").isNotNull()) \
        .write.mode("errorifexists").parquet(f"{out}/rejects")
    accepted = spark.read.parquet(f"{out}/typed").withColumn("reason", F.lit(None).cast("string"))
    return accepted.unionByName(spark.read.parquet(f"{out}/rejects"))


def registry_node_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One registry from the copies of all store nodes, written under ``merged``; every copy of
    a host whose copies differ goes to ``conflicts`` with its node."""
    out = out_dir or new_run_dir(spark, "registry_merge")
    typed = reg.import_dump(tables.registry_dump(spark, data_dir)).select("host", "node", "hit_count", "status")
    reg.merge_copies(typed).write.mode("errorifexists").parquet(f"{out}/merged")
    merged = spark.read.parquet(f"{out}/merged")
    (typed.join(merged.where("conflict").select("host"), "host", "left_semi")
     .write.mode("errorifexists").parquet(f"{out}/conflicts"))
    return merged


def whitelist_patterns(entries: DataFrame) -> DataFrame:
    """What each whitelist entry (host) may be meant to cover: itself, its siblings below the
    same domain, and the same name under other endings."""
    entry, dotted = F.col("host"), F.col("host").contains(".")
    siblings = F.when(dotted, F.regexp_replace(entry, r"\A[^.]*", "*"))
    endings = F.when(dotted, F.regexp_replace(entry, r"(?<=\.)[^.]*\z", "*"))
    return entries.select(F.explode(F.array_compact(F.array(entry, siblings, endings))).alias("pattern")).distinct()


def pattern_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts and stored lines that each pattern derived from the whitelist would cover."""
    patterns = whitelist_patterns(reg.whitelist_hosts(tables.whitelist_lines(spark, data_dir)))
    return match_patterns(records.host_counts(tables.log_lines(spark, data_dir)), patterns)


def message_registry_as_of(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Judge every message by the registry at its time; the lines of messages whose host was
    not registered then are written as text under ``kept``."""
    out = out_dir or new_run_dir(spark, "registry_as_of")
    lines = decoded(tables.log_messages(spark, data_dir)).select(*MESSAGE_ID, "timestamp", host_of("line").alias("host"), "line")
    judged = registry_as_of(lines, tables.host_registry(spark, data_dir), tables.registry_puts(spark, data_dir))
    judged = judged.withColumn("line", F.when(~F.col("registered"), F.col("line")))
    judged.write.mode("errorifexists").parquet(f"{out}/judged")
    judged = spark.read.parquet(f"{out}/judged")
    write_text(judged.where("not registered"), f"{out}/kept")
    return judged.select(*MESSAGE_ID, "host", "registered", "hit_count", "status")


def registry_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.registry_total(tables.host_registry(spark, data_dir))


def registry_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.status_summary(tables.host_registry(spark, data_dir))


def host_ranking(spark: SparkSession, data_dir: str, registry_dir: str | None = None) -> DataFrame:
    """All registry hosts by hit count descending, then host."""
    ranked = add_rank(current_registry(spark, data_dir, registry_dir), by_count_then_host("hit_count"))
    return ranked.select("rank", *reg.REGISTRY_COLUMNS)


def host_top_k(spark: SparkSession, data_dir: str, k: int = 10, registry_dir: str | None = None) -> DataFrame:
    head = top_k(current_registry(spark, data_dir, registry_dir), by_count_then_host("hit_count"), k)
    return head.select("rank", *reg.REGISTRY_COLUMNS)


# Text form of one ranked host in the exported report.
REPORT_FORMAT = "DataInfo{HOST='%s', COUNT=%d, STATUS='%s'}"


def host_ranking_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ranking with the registry total on every row and one report line per host,
    exported as text in rank order."""
    registry = tables.host_registry(spark, data_dir)
    total = reg.registry_total(registry).first()["total"]
    print(f"registry total: {total}")
    ranked = (add_rank(registry, by_count_then_host("hit_count"))
              .withColumn("total", F.lit(total).cast("bigint"))
              .withColumn("report", F.format_string(REPORT_FORMAT, "host", "hit_count", "status")))
    write_text(ranked.orderBy("rank"), out_dir or new_run_dir(spark, "ranking_report"), "report")
    return ranked.select("rank", *reg.REGISTRY_COLUMNS, "total", "report")


def classify_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = records.host_counts(tables.log_lines(spark, data_dir))
    return reg.classify(counts, tables.host_registry(spark, data_dir))


def registry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    hosts = records.extract_host(tables.log_lines(spark, data_dir)).select("host").distinct()
    return reg.lookup(hosts, tables.host_registry(spark, data_dir))


def new_host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregistered hosts ranked by their stored lines."""
    counts = records.host_counts(tables.log_lines(spark, data_dir))
    unknown = counts.join(tables.host_registry(spark, data_dir).select("host"), "host", "left_anti")
    return add_rank(unknown, by_count_then_host("n")).select("rank", "host", "n")


def traffic_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hosts get the most traffic, and are they whitelisted?  Stored line
    counts are merged into the registry, which is then ranked by hit count."""
    counts = records.host_counts(tables.log_lines(spark, data_dir))
    merged = reg.merge_counts(tables.host_registry(spark, data_dir), counts, "actual")
    return add_rank(merged, by_count_then_host("hit_count")).select("rank", *reg.REGISTRY_COLUMNS)


def whitelist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lines of every whitelisted host, 0 for hosts without traffic.  Lines are
    counted per host first, so the join moves one row per host."""
    listed = (tables.host_registry(spark, data_dir)
              .where(F.col("status") == reg.WHITELISTED).select("host"))
    counts = records.host_counts(tables.log_lines(spark, data_dir))
    return (listed.join(counts, "host", "left")
            .select("host", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def whitelist_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored traffic that every whitelist entry matches, and what it misses only because
    the host is written in another way."""
    entries = reg.whitelist_hosts(tables.whitelist_lines(spark, data_dir))
    return reg.near_misses(entries, records.host_counts(tables.log_lines(spark, data_dir)))


def registry_lifecycle(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One registry through all jobs: seed it from the whitelist, count the message stream
    into it, apply the puts, then rank it and filter the stored lines by it.

    Every job stores the registry under ``<root>/registry`` and the next one starts there.
    Lines of unregistered hosts go to ``<root>/unregistered`` as text.
    """
    root = root or new_run_dir(spark, "registry_lifecycle")
    registry_dir = f"{root}/registry"
    seeded = whitelist_seed(spark, data_dir, registry_dir)
    save_registry(spark, count_messages(spark, data_dir, seeded, f"{root}/stream"), registry_dir)
    final = registry_put(spark, data_dir, registry_dir)
    write_text(second_filter(tables.log_lines(spark, data_dir), final), f"{root}/unregistered")
    return host_ranking(spark, data_dir, registry_dir)


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the jobs above return; the test suite compares each job with it.

_HOST = "split_part(line, '||', 1)"
_WL_HOST = r"regexp_replace(line, '\r$', '')"
_COUNTS = f"(SELECT {_HOST} AS host, count(*) AS n FROM log_lines GROUP BY 1)"

WHITELIST_SEED_SQL = f"""
WITH w AS (SELECT DISTINCT {_WL_HOST} AS host FROM whitelist_lines)
SELECT coalesce(w.host, r.host) AS host,
       CASE WHEN w.host IS NOT NULL THEN 0 ELSE r.hit_count END AS hit_count,
       CASE WHEN w.host IS NOT NULL THEN '1' ELSE r.status END AS status
FROM host_registry r FULL JOIN w ON r.host = w.host"""

WHITELIST_LOAD_FILE_SQL = WHITELIST_SEED_SQL.replace(
    "FROM whitelist_lines)", f"FROM whitelist_lines WHERE file_name = '{DEFAULT_WHITELIST_FILE}')")

REGISTRY_REBUILD_SQL = f"""
WITH w AS (SELECT DISTINCT {_WL_HOST} AS host FROM whitelist_lines), c AS {_COUNTS}
SELECT coalesce(w.host, c.host) AS host, coalesce(c.n, 0) AS hit_count,
       CASE WHEN w.host IS NOT NULL THEN '1' ELSE '0' END AS status
FROM w FULL JOIN c ON w.host = c.host"""

REGISTRY_MERGE_COUNTS_SQL = f"""
WITH c AS {_COUNTS}
SELECT coalesce(r.host, c.host) AS host,
       CASE WHEN r.host IS NOT NULL THEN r.hit_count + coalesce(c.n, 0) ELSE c.n END AS hit_count,
       CASE WHEN r.host IS NOT NULL THEN r.status ELSE '0' END AS status
FROM host_registry r FULL JOIN c ON r.host = c.host"""

REGISTRY_MERGE_COUNTS_ZERO_SQL = REGISTRY_MERGE_COUNTS_SQL.replace("ELSE c.n END", "ELSE 0 END")

_UTF16_LONGER_THAN_ONE = "(length(host) > 1 OR strlen(host) = 4)"

LOG_FILE_HOST_REGISTRY_SQL = (f"SELECT * FROM ({REGISTRY_MERGE_COUNTS_ZERO_SQL}) "
                              f"WHERE {_UTF16_LONGER_THAN_ONE}")

REGISTRY_PUT_SQL = """
WITH hc AS (SELECT host, arg_max(hit_count, put_id) AS hit_count FROM registry_puts
            WHERE hit_count IS NOT NULL GROUP BY 1),
st AS (SELECT host, arg_max(status, put_id) AS status FROM registry_puts
       WHERE status IS NOT NULL GROUP BY 1),
p AS (SELECT coalesce(hc.host, st.host) AS host, hc.hit_count, st.status
      FROM hc FULL JOIN st ON hc.host = st.host)
SELECT coalesce(r.host, p.host) AS host, coalesce(p.hit_count, r.hit_count) AS hit_count,
       coalesce(p.status, r.status) AS status
FROM host_registry r FULL JOIN p ON r.host = p.host"""

REGISTRY_PURGE_SQL = "SELECT host, hit_count, status FROM host_registry WHERE false"

REGISTRY_GLOB_SCAN_SQL = "SELECT host, hit_count, status FROM host_registry"

REGISTRY_LISTING_SQL = f"""
SELECT row_number() OVER (ORDER BY host) AS pos, host, hit_count, status
FROM host_registry WHERE {_UTF16_LONGER_THAN_ONE}"""

REGISTRY_KEYS_SQL = "SELECT host, count(DISTINCT node) AS nodes FROM registry_dump GROUP BY 1"

REGISTRY_IMPORT_SQL = """
WITH a AS (SELECT host, node, attrs['COUNT'] AS c, attrs['STATUS'] AS status FROM registry_dump),
t AS (SELECT host, node, CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN TRY_CAST(c AS BIGINT) END
             AS hit_count, status FROM a)
SELECT host, node, hit_count, status,
       CASE WHEN hit_count IS NULL THEN 'bad_count' WHEN status IS NULL THEN 'missing_status' END
       AS reason
FROM t"""

REGISTRY_TOTAL_SQL = "SELECT coalesce(sum(hit_count), 0)::BIGINT AS total FROM host_registry"

REGISTRY_STATUS_SUMMARY_SQL = """
SELECT status, count(*) AS hosts, coalesce(sum(hit_count), 0)::BIGINT AS hits
FROM host_registry GROUP BY 1"""

HOST_RANKING_SQL = """
SELECT row_number() OVER (ORDER BY hit_count DESC, host) AS rank, host, hit_count, status
FROM host_registry"""

HOST_TOP_K_SQL = HOST_RANKING_SQL + " ORDER BY rank LIMIT 10"

HOST_RANKING_REPORT_SQL = """
SELECT row_number() OVER (ORDER BY hit_count DESC, host) AS rank, host, hit_count, status,
       (SELECT coalesce(sum(hit_count), 0) FROM host_registry)::BIGINT AS total,
       printf('DataInfo{HOST=''%s'', COUNT=%d, STATUS=''%s''}', host, hit_count, status) AS report
FROM host_registry"""

CLASSIFY_HOSTS_SQL = f"""
SELECT c.host, c.n, r.host IS NOT NULL AS known
FROM {_COUNTS} c LEFT JOIN host_registry r ON c.host = r.host"""

REGISTRY_LOOKUP_SQL = f"""
SELECT c.host, r.hit_count, r.status
FROM {_COUNTS} c LEFT JOIN host_registry r ON c.host = r.host"""

NEW_HOST_TRAFFIC_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, host) AS rank, host, n
FROM {_COUNTS} c WHERE host NOT IN (SELECT host FROM host_registry)"""

WHITELIST_COVERAGE_SQL = f"""
SELECT r.host, coalesce(c.n, 0) AS n
FROM host_registry r LEFT JOIN {_COUNTS} c ON r.host = c.host WHERE r.status = '1'"""

TRAFFIC_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY hit_count DESC, host) AS rank, host, hit_count, status
FROM ({REGISTRY_MERGE_COUNTS_SQL})"""

_NORMAL_FORM = r"""regexp_replace(regexp_replace(split_part(regexp_replace(
    lower(trim({0}, ' ')), '^https?://', ''), '/', 1), ':[0-9]+$', ''), '\.$', '')"""

WHITELIST_NEAR_MISSES_SQL = f"""
WITH e AS (SELECT DISTINCT {_WL_HOST} AS entry FROM whitelist_lines), c AS {_COUNTS}
SELECT entry, coalesce(sum(n) FILTER (WHERE host = entry), 0)::BIGINT AS exact_lines,
       count(host) FILTER (WHERE host <> entry) AS near_hosts,
       coalesce(sum(n) FILTER (WHERE host <> entry), 0)::BIGINT AS near_lines
FROM e LEFT JOIN c ON {_NORMAL_FORM.format('entry')} = {_NORMAL_FORM.format('host')} GROUP BY 1"""

REGISTRY_LIFECYCLE_SQL = f"""
WITH s AS ({WHITELIST_SEED_SQL}),
m AS (SELECT DISTINCT topic, "partition", "offset", split_part(decode(value), '||', 1) AS host
      FROM log_messages WHERE value IS NOT NULL),
c AS (SELECT host, count(*) AS n FROM m GROUP BY 1),
k AS (SELECT coalesce(s.host, c.host) AS host, coalesce(s.hit_count, 0) + coalesce(c.n, 0) AS hit_count,
             coalesce(s.status, '0') AS status FROM s FULL JOIN c ON s.host = c.host),
f AS ({REGISTRY_PUT_SQL.replace('host_registry', 'k')})
SELECT row_number() OVER (ORDER BY hit_count DESC NULLS LAST, host) AS rank, host, hit_count, status FROM f"""

REGISTRY_NODE_MERGE_SQL = r"""
WITH t AS (SELECT host, CASE WHEN regexp_full_match(attrs['COUNT'], '[+-]?[0-9]+') THEN try_cast(attrs['COUNT'] AS BIGINT) END AS n,
                  attrs['STATUS'] AS s FROM registry_dump)
SELECT host, max(n) AS hit_count, max(s) AS status, count(*) AS copies,
       count(DISTINCT coalesce(n::VARCHAR, 'none') || '/' || coalesce('=' || s, '')) > 1 AS conflict
FROM t GROUP BY host"""

MESSAGE_REGISTRY_AS_OF_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, split_part(decode(value), '||', 1) AS host
           FROM log_messages WHERE value IS NOT NULL),
p AS (SELECT * FROM registry_puts WHERE hit_count IS NOT NULL OR status IS NOT NULL),
j AS (SELECT m.topic, m."partition", m."offset", m.host, count(p.put_id) AS puts,
             arg_max(p.hit_count, (p.put_at, p.put_id)) FILTER (p.hit_count IS NOT NULL) AS n,
             arg_max(p.status, (p.put_at, p.put_id)) FILTER (p.status IS NOT NULL) AS s
      FROM m LEFT JOIN p ON p.host = m.host AND p.put_at <= m.ts GROUP BY ALL)
SELECT topic, "partition", "offset", j.host, puts > 0 OR r.host IS NOT NULL AS registered,
       coalesce(n, r.hit_count) AS hit_count, coalesce(s, r.status) AS status
FROM j LEFT JOIN host_registry r ON r.host = j.host"""

# Globs of these patterns have one star at an end or are exact, but entries may hold wildcards.
PATTERN_TRAFFIC_SQL = r"""
WITH e AS (SELECT DISTINCT regexp_replace(line, '\r\z', '') AS e FROM whitelist_lines),
p AS (SELECT e AS pattern FROM e UNION SELECT '*' || e[instr(e, '.'):] FROM e WHERE contains(e, '.')
      UNION SELECT e[:length(e) - instr(reverse(e), '.') + 1] || '*' FROM e WHERE contains(e, '.')),
h AS (SELECT split_part(line, '||', 1) AS host, count(*) AS n FROM log_lines GROUP BY 1)
SELECT pattern, count(host) AS hosts, coalesce(sum(n), 0)::BIGINT AS n
FROM p LEFT JOIN h ON host GLOB pattern GROUP BY pattern"""
