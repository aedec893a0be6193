"""Jobs over whole log files as senders upload them (``log_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.text import lines_of, numbered_lines
from loglens.operators import filtering, records
from loglens.operators.lookalikes import lookalikes
from loglens.operators.ranking import add_rank
from loglens.plans.streams import stream_path
from loglens.session import new_run_dir
from loglens.sources import tables
from loglens.sources.files import read_uploads, write_uploads
from loglens.streaming import intake, jobs
from loglens.streaming.sources import parquet_stream


def uploads_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_stream(spark, stream_path(data_dir, "log_files"), tables.LOG_FILES_SCHEMA)


def log_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every upload as a text file and read the files back line by line."""
    path = out_dir or new_run_dir(spark, "log_scan")
    uploads = tables.log_files(spark, data_dir)
    write_uploads(uploads, path)
    return (read_uploads(spark, path).join(uploads.select("upload_id", "file_name"), "upload_id")
            .select("file_name", "line_no", "line"))


def second_filter_text_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each upload's lines of unregistered hosts to text files and show every line
    beside what the files hold.  Fails if ``out_dir`` exists."""
    path = out_dir or new_run_dir(spark, "second_filter_text")
    lines = tables.log_files(spark, data_dir).select("upload_id", *numbered_lines("content"))
    kept = filtering.second_filter(lines, tables.host_registry(spark, data_dir))
    # A global sort splits a large upload over several part files, in its order.
    (kept.orderBy("upload_id", "line_no").select("upload_id", F.col("line").alias("value"))
     .write.mode("errorifexists").option("lineSep", "\n").partitionBy("upload_id").text(path))
    exported = read_uploads(spark, path).select("upload_id", F.col("line_no").alias("export_line_no"),
                                                F.col("line").alias("exported_line"))
    # The place of a kept line in its upload: its place among all, less those of earlier uploads.
    ranked = add_rank(kept.select("upload_id", "line_no"), [F.col("upload_id"), F.col("line_no")])
    before = ranked.groupBy("upload_id").agg((F.min("rank") - 1).alias("before"))
    placed = ranked.join(before, "upload_id").select(
        "upload_id", "line_no", (F.col("rank") - F.col("before")).alias("export_line_no"))
    return (lines.join(placed.join(exported, ["upload_id", "export_line_no"]), ["upload_id", "line_no"], "left")
            .select("upload_id", "line_no", "line", "export_line_no", "exported_line"))


def lookalike_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregistered hosts of uploaded logs that are one character away from a whitelisted
    host: typing errors or imitations."""
    lines = tables.log_files(spark, data_dir).select(F.explode(lines_of("content")).alias("line"))
    return lookalikes(records.host_counts(lines), tables.host_registry(spark, data_dir))


def log_intake(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Take uploads into one log store as they arrive; the latest copy of a file is valid."""
    root = root or new_run_dir(spark, "log_intake")
    jobs.run(intake.store_uploads(spark, uploads_stream(spark, data_dir), root))
    return intake.stored_lines(spark, root)


def registry_snapshot_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """How the registry grew with each day of uploads: hosts, total hits and added hosts.  Given
    the ``root`` of an earlier run, only days from the first new upload on are written again."""
    root = root or new_run_dir(spark, "registry_history")
    jobs.run(intake.count_uploads(spark, uploads_stream(spark, data_dir), root))
    intake.record_history(spark, tables.host_registry(spark, data_dir), root)
    history = spark.read.parquet(f"{root}/history").where("hosts is not null")
    batch_id = (F.row_number().over(Window.orderBy("day")) - 1).cast("bigint")         # one row per day
    return history.select(batch_id.alias("batch_id"), "hosts", "total_hits", "hosts_added")


def registry_change_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Registry entries that each day of uploads changed, where a file that is sent again
    replaces its earlier copy.  Given the ``root`` of an earlier run, the feed goes on."""
    root = root or new_run_dir(spark, "registry_feed")
    jobs.run(intake.count_uploads(spark, uploads_stream(spark, data_dir), root))
    intake.publish_changes(spark, tables.host_registry(spark, data_dir), root)
    return (spark.read.parquet(f"{root}/feed").where("host is not null")
            .select("day", "host", "previous_hits", "hit_count", "status"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the jobs
# above return.

_LINES = r"""
WITH p AS (SELECT *, string_split(content, chr(10)) AS parts FROM log_files),
q AS (SELECT *, CASE WHEN parts[-1] = '' THEN parts[:-2] ELSE parts END AS kept FROM p),
l AS (SELECT upload_id, file_name, uploaded_at, unnest(range(1, len(kept) + 1)) AS line_no, unnest(kept) AS line FROM q)
"""

LOG_SCAN_SQL = _LINES + "SELECT file_name, line_no, line FROM l"

LOG_INTAKE_SQL = _LINES + """
, v AS (SELECT upload_id FROM log_files
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, upload_id DESC) = 1)
SELECT file_name, line_no, line FROM l WHERE upload_id IN (SELECT upload_id FROM v)"""

SECOND_FILTER_TEXT_ROUNDTRIP_SQL = _LINES + """
, k AS (SELECT upload_id, line_no, line, row_number() OVER (PARTITION BY upload_id ORDER BY line_no) AS place
        FROM l WHERE split_part(line, '||', 1) NOT IN (SELECT host FROM host_registry))
SELECT l.upload_id, l.line_no, l.line, k.place AS export_line_no, k.line AS exported_line
FROM l LEFT JOIN k ON l.upload_id = k.upload_id AND l.line_no = k.line_no"""

REGISTRY_SNAPSHOT_HISTORY_SQL = _LINES + """
, d AS (SELECT DISTINCT date_trunc('day', uploaded_at) AS day FROM log_files),
b AS (SELECT day, row_number() OVER (ORDER BY day) - 1 AS batch_id FROM d),
h AS (SELECT split_part(line, '||', 1) AS host, date_trunc('day', uploaded_at) AS day FROM l),
n AS (SELECT day, count(*) AS n FROM h GROUP BY 1),
f AS (SELECT first AS day, count(*) AS added FROM (SELECT host, min(day) AS first FROM h
      WHERE host NOT IN (SELECT host FROM host_registry) GROUP BY 1) GROUP BY 1)
SELECT batch_id, ((SELECT count(*) FROM host_registry) + sum(coalesce(added, 0)) OVER w)::BIGINT AS hosts,
       ((SELECT coalesce(sum(hit_count), 0) FROM host_registry) + sum(coalesce(n, 0)) OVER w)::BIGINT AS total_hits,
       coalesce(added, 0) AS hosts_added
FROM b LEFT JOIN n USING (day) LEFT JOIN f USING (day) WINDOW w AS (ORDER BY day)"""

# The day's last copy of a file replaces the one before it; hits are then summed day by day.
REGISTRY_CHANGE_FEED_SQL = _LINES + """
, c AS (SELECT file_name, uploaded_at::DATE AS day, max(struct_pack(a := uploaded_at, u := upload_id)).u AS upload_id
        FROM log_files GROUP BY 1, 2),
v AS (SELECT *, lead(day) OVER (PARTITION BY file_name ORDER BY day) AS until FROM c),
h AS (SELECT upload_id, split_part(line, '||', 1) AS host, count(*) AS n FROM l GROUP BY 1, 2),
d AS (SELECT DISTINCT day FROM c),
s AS (SELECT d.day, h.host, sum(h.n) AS n FROM d JOIN v ON v.day <= d.day AND (v.until IS NULL OR d.day < v.until)
      JOIN h USING (upload_id) GROUP BY 1, 2),
k AS (SELECT day, host, coalesce(n, 0) AS n FROM d CROSS JOIN (SELECT DISTINCT host FROM h) LEFT JOIN s USING (day, host)),
g AS (SELECT k.*, lag(n, 1, 0) OVER w AS before, sum(n) OVER w AS ever FROM k WINDOW w AS (PARTITION BY host ORDER BY day))
SELECT day, g.host, CASE WHEN r.host IS NULL AND ever = n AND before = 0 AND n > 0 THEN NULL
                         ELSE coalesce(r.hit_count, 0) + before END::BIGINT AS previous_hits,
       (coalesce(r.hit_count, 0) + n)::BIGINT AS hit_count, coalesce(r.status, '0') AS status
FROM g LEFT JOIN host_registry r USING (host) WHERE n <> before"""
