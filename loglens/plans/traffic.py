"""Jobs over stored log lines and ingested messages: host keys, fields, counts,
rankings, time windows and delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators import leaders, records
from loglens.operators import messages as msg
from loglens.operators.domains import domain_traffic
from loglens.operators.ranking import by_count_then_host, top_k
from loglens.session import new_run_dir
from loglens.sources import tables


def extract_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored line keyed by its host."""
    return records.extract_host(tables.log_lines(spark, data_dir))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored line with its fields."""
    return records.split_fields(tables.log_lines(spark, data_dir))


def host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lines per host."""
    return records.host_counts(tables.log_lines(spark, data_dir))


def malformed_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine lines without a usable host and return them.  One pass writes all lines,
    parted into ``usable=false`` and, unchanged, ``usable=true``."""
    out = out_dir or new_run_dir(spark, "quarantine")
    tagged = tables.log_lines(spark, data_dir).withColumn("reason", records.malformed_reason())
    (tagged.withColumn("usable", F.col("reason").isNull())
     .write.mode("errorifexists").partitionBy("usable").parquet(f"{out}/lines"))
    return spark.read.schema(tagged.schema).parquet(f"{out}/lines/usable=false")


def host_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts that differ only in case, spaces, port or trailing dot."""
    return records.host_variant_groups(tables.log_lines(spark, data_dir))


def batch_preview(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k largest host counts of each stored file (one file = one batch)."""
    counts = records.host_counts(tables.log_lines(spark, data_dir), "file_name")
    order = Window.partitionBy("file_name").orderBy(*by_count_then_host("n"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("file_name", F.col("rank").cast("int"), "host", "n"))


def traffic_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages per host over both topics."""
    return msg.traffic_host_counts(tables.log_messages(spark, data_dir))


def traffic_top_hosts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k hosts with the most distinct messages."""
    counts = msg.traffic_host_counts(tables.log_messages(spark, data_dir))
    return top_k(counts, by_count_then_host("n"), k).select("rank", "host", "n")


def host_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last message time and message count per host."""
    return msg.host_first_seen(tables.log_messages(spark, data_dir))


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hosts per UTC day of message traffic."""
    return msg.approx_distinct_hosts(tables.log_messages(spark, data_dir))


def window_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages per host in 30-second tumbling windows."""
    return msg.window_host_counts(tables.log_messages(spark, data_dir))


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages in every 30-second window, 0 for empty windows."""
    return msg.window_counts(tables.log_messages(spark, data_dir))


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.offset_ranges(tables.log_messages(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.offset_gaps(tables.log_messages(spark, data_dir))


def replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.replayed_messages(tables.log_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.late_messages(tables.log_messages(spark, data_dir))


def daily_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily host ranking by traffic, with each host's place of the day before."""
    return msg.daily_rank_movement(tables.log_messages(spark, data_dir))


def domain_tree_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hosts and messages at or below every domain."""
    return domain_traffic(msg.traffic_host_counts(tables.log_messages(spark, data_dir)))


def host_leaders_by_range(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Busiest hosts of every range of days, answered from stored daily summaries alone."""
    path = out_dir or new_run_dir(spark, "daily_summaries")
    leaders.daily_summaries(msg.daily_host_counts(tables.log_messages(spark, data_dir))).write.parquet(path)
    summaries = spark.read.parquet(path)
    return leaders.range_leaders(summaries, leaders.all_ranges(summaries))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the jobs above return; the test suite compares each job with it.

_HOST = "split_part(line, '||', 1)"
_DISTINCT_MESSAGES = """WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS line
  FROM log_messages WHERE value IS NOT NULL)
"""

EXTRACT_HOST_SQL = f"SELECT file_name, line_no, {_HOST} AS host FROM log_lines"

SPLIT_FIELDS_SQL = """
WITH p AS (SELECT file_name, line_no, line, string_split(line, '||') AS parts FROM log_lines),
k AS (SELECT *, list_position(list_transform(list_reverse(parts), lambda x: x <> ''), true) AS first_kept
      FROM p)
SELECT file_name, line_no, line,
       CASE WHEN line = '' THEN ['']
            WHEN first_kept IS NULL THEN []::VARCHAR[]
            ELSE list_slice(parts, 1, len(parts) - first_kept + 1) END AS fields
FROM k"""

HOST_COUNTS_SQL = f"SELECT {_HOST} AS host, count(*) AS n FROM log_lines GROUP BY 1"

MALFORMED_LINES_SQL = r"""
SELECT file_name, line_no, line,
       CASE WHEN line = '' THEN 'empty_line'
            WHEN regexp_full_match(line, '(\|\|)+') THEN 'only_delimiters'
            ELSE 'empty_host' END AS reason
FROM log_lines WHERE line = '' OR starts_with(line, '||')"""

HOST_VARIANT_GROUPS_SQL = rf"""
WITH h AS (SELECT {_HOST} AS host, count(*) AS n FROM log_lines GROUP BY 1)
SELECT lower(regexp_replace(regexp_replace(trim(host, ' '), ':[0-9]+$', ''), '\.$', '')) AS norm_host,
       count(*) AS variants, sum(n)::BIGINT AS lines
FROM h GROUP BY 1 HAVING count(*) >= 2"""

BATCH_PREVIEW_SQL = f"""
WITH c AS (SELECT file_name, {_HOST} AS host, count(*) AS n FROM log_lines GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY n DESC, host) AS rank FROM c)
SELECT file_name, rank::INTEGER AS rank, host, n FROM r WHERE rank <= 10"""

TRAFFIC_HOST_COUNTS_SQL = _DISTINCT_MESSAGES + f"SELECT {_HOST} AS host, count(*) AS n FROM m GROUP BY 1"

TRAFFIC_TOP_HOSTS_SQL = _DISTINCT_MESSAGES + f"""
, c AS (SELECT {_HOST} AS host, count(*) AS n FROM m GROUP BY 1)
SELECT row_number() OVER (ORDER BY n DESC, host) AS rank, host, n
FROM c ORDER BY n DESC, host LIMIT 10"""

HOST_FIRST_SEEN_SQL = _DISTINCT_MESSAGES + f"""
SELECT {_HOST} AS host, min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS n
FROM m GROUP BY 1"""

WINDOW_HOST_COUNTS_SQL = _DISTINCT_MESSAGES + f"""
SELECT make_timestamp((epoch_us("timestamp") // 30000000) * 30000000) AS window_start,
       {_HOST} AS host, count(*) AS n
FROM m GROUP BY 1, 2"""

WINDOW_COUNTS_SQL = _DISTINCT_MESSAGES + """
, c AS (SELECT epoch_us("timestamp") // 30000000 AS w, count(*) AS n FROM m GROUP BY 1),
g AS (SELECT unnest(range(min(w), max(w) + 1)) AS w FROM c)
SELECT make_timestamp(g.w * 30000000) AS window_start, coalesce(c.n, 0) AS n
FROM g LEFT JOIN c USING (w)"""

OFFSET_RANGES_SQL = """
WITH i AS (SELECT topic, "partition", "offset", count(*) AS d FROM log_messages GROUP BY 1, 2, 3)
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(*) AS messages, max("offset") + 1 - min("offset") - count(*) AS missing,
       sum(d)::BIGINT AS deliveries
FROM i GROUP BY 1, 2"""

OFFSET_GAPS_SQL = """
WITH i AS (SELECT DISTINCT topic, "partition", "offset" FROM log_messages),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM i)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1"""

REPLAYED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*) AS deliveries
FROM log_messages GROUP BY 1, 2, 3 HAVING count(*) > 1"""

LATE_MESSAGES_SQL = """
WITH i AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM log_messages),
p AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM i)
SELECT topic, "partition", "offset", "timestamp", prior_max,
       (epoch_us(prior_max) - epoch_us("timestamp")) / 1000000.0 AS lateness_seconds
FROM p WHERE "timestamp" < prior_max"""

DAILY_RANK_MOVEMENT_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS line
           FROM log_messages WHERE value IS NOT NULL),
c AS (SELECT CAST("timestamp" AS DATE) AS day, {_HOST} AS host, count(*) AS n FROM m GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, encode(host)) AS rank FROM c)
SELECT r.day, r.host, r.n, r.rank, p.n AS previous_n, p.rank AS previous_rank
FROM r LEFT JOIN r p ON p.host = r.host AND p.day = r.day - 1"""

DOMAIN_TREE_TRAFFIC_SQL = r"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset", split_part(decode(value), '||', 1) AS host
           FROM log_messages WHERE value IS NOT NULL),
h AS (SELECT host, count(*) AS n, string_split(host, '.') AS parts FROM m GROUP BY host),
d AS (SELECT host, n, host AS domain FROM h UNION ALL
      SELECT host, n, array_to_string(parts[i:], '.') FROM h, LATERAL (SELECT unnest(range(2, len(parts) + 1)) AS i)
      WHERE NOT regexp_full_match(host, '[0-9.:]+'))
SELECT domain, count(*) AS hosts, sum(n)::BIGINT AS n FROM d WHERE domain <> '' OR host = '' GROUP BY domain"""
