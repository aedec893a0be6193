"""Streaming jobs run over a folder of tables until they have caught up, with their
results read back from what they wrote.

Message streams read ``log_messages`` with Kafka's columns and stored-line streams
read ``log_lines`` through Spark's file source; in production the same jobs take the
Kafka source or a folder of rotated files (:mod:`loglens.streaming.sources`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.hosts import host_of
from loglens.operators.archive import positioned_fields, read_positioned
from loglens.operators.messages import fill_windows, window_index
from loglens.operators.text_folders import read_text_folders, text_files
from loglens.session import new_run_dir
from loglens.sources import tables
from loglens.sources.messages import distinct_messages
from loglens.streaming import handlers as h
from loglens.streaming import jobs
from loglens.streaming.backlog import backlog_stream, store_backlog
from loglens.streaming.sources import log_file_stream, message_file_stream, socket_line_stream


def stream_path(data_dir: str, name: str) -> str:
    """Path of a table for Spark's file source, which takes a single file only as a
    pattern; the same pattern covers a table stored as a folder of part files."""
    return f"{tables.table_path(data_dir, name)}*"


def messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_file_stream(spark, stream_path(data_dir, "log_messages"))


def log_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_file_stream(spark, stream_path(data_dir, "log_lines"))


def latest_registry(spark: SparkSession, root: str) -> DataFrame:
    store = jobs.state(spark, root)
    last = store.latest_before()
    if last is None or "registry" not in store.tables_of(last):
        raise RuntimeError("no registry snapshot has been recorded")
    return store.read("registry", last)


def read_batches(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Committed per-batch output of a job."""
    return jobs.state(spark, root).only_committed(spark.read.parquet(f"{root}/{folder}"))


def stream_count_and_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Count hosts of streamed messages into the registry, archive lines per batch;
    returns the registry after the stream."""
    root = root or new_run_dir(spark, "count_and_archive")
    jobs.run(jobs.count_and_archive(spark, messages_stream(spark, data_dir),
                                    tables.host_registry(spark, data_dir), root, layout="raw"))
    return latest_registry(spark, root)


def count_messages(spark: SparkSession, data_dir: str, registry: DataFrame, root: str) -> DataFrame:
    """``registry`` with the hosts of all streamed messages counted into it."""
    jobs.run(jobs.count_hosts(spark, messages_stream(spark, data_dir), registry, root))
    return latest_registry(spark, root)


def stream_count_and_host_archive(spark: SparkSession, data_dir: str,
                                  root: str | None = None) -> DataFrame:
    """Update the registry and archive lines by 30-second window and host; returns
    the archive read back."""
    root = root or new_run_dir(spark, "count_and_host_archive")
    jobs.run(jobs.count_and_host_archive(spark, messages_stream(spark, data_dir),
                                         tables.host_registry(spark, data_dir), root))
    window_report(spark, root).write.mode("overwrite").parquet(f"{root}/window_report")
    files = jobs.state(spark, root).only_committed(text_files(spark, f"{root}/archive"))
    placed = files.select(F.concat(F.lit("batch_id="), "batch_id", F.lit("/"), "file").alias("file"))
    window = F.regexp_extract("file", r"window=(-?\d+)/", 1).cast("bigint")
    archive = (read_text_folders(placed, f"{root}/archive")
               .select(F.timestamp_seconds(window).alias("window_start"), *positioned_fields()))
    return archive.select("topic", "partition", "offset", "window_start", host_of("line").alias("host"), "line")


def window_report(spark: SparkSession, root: str, seconds: int = 30) -> DataFrame:
    """Line count of every window between the first and the last, 0 when empty."""
    counts = (read_batches(spark, root, "window_counts")
              .groupBy("w").agg(F.sum("n").cast("bigint").alias("n")))
    return fill_windows(counts, seconds)


def stream_window_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Lines per 30-second window of the message stream, empty windows as 0."""
    root = root or new_run_dir(spark, "window_counts")
    jobs.run(jobs.window_counts(spark, messages_stream(spark, data_dir), root))
    return window_report(spark, root)


def host_archive_window_report(spark: SparkSession, data_dir: str, root: str | None = None,
                               seconds: int = 30) -> DataFrame:
    """Check an archive by window and host against its stream: lines found in the archive
    and messages streamed, for every window."""
    root = root or new_run_dir(spark, "window_archive")
    jobs.run(jobs.archive_windows(spark, messages_stream(spark, data_dir), root, seconds))
    archived = (read_batches(spark, root, "archive")
                .select(window_index(F.col("window_start"), seconds).alias("w"), F.lit(1).alias("archived"),
                        F.lit(0).alias("streamed")))
    streamed = (distinct_messages(tables.log_messages(spark, data_dir), "timestamp")
                .select(window_index(F.col("timestamp"), seconds).alias("w"), F.lit(0).alias("archived"),
                        F.lit(1).alias("streamed")))
    both = archived.unionByName(streamed).groupBy("w").agg(F.sum("archived").alias("archived"),
                                                           F.sum("streamed").alias("streamed"))
    return fill_windows(both, seconds, ["archived", "streamed"])


def batch_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Archive each batch of the message stream; returns the archive read back."""
    root = root or new_run_dir(spark, "batch_archive")
    jobs.run(jobs.archive_batches(spark, messages_stream(spark, data_dir), root))
    return jobs.state(spark, root).only_committed(
        read_positioned(spark, f"{root}/archive", h.BATCH_ARCHIVE_PARTITIONS))


def message_stream_decode(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "decode")
    jobs.run(jobs.decode_messages(spark, messages_stream(spark, data_dir), root))
    return read_batches(spark, root, "lines").drop("batch_id")


def second_filter_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "second_filter_stream")
    jobs.run(jobs.filter_unregistered(spark, messages_stream(spark, data_dir),
                                      tables.host_registry(spark, data_dir), root))
    return read_batches(spark, root, "kept").drop("batch_id")


# Streams that work through rotated files side by side.
FILE_STREAMS = 16


def stream_host_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Host counts of every rotated file, each file taken as one micro-batch.  The files are dealt
    over several streams, as a micro-batch of one small file is mostly waiting."""
    root = root or new_run_dir(spark, "stream_host_counts")
    (tables.log_lines(spark, data_dir)
     .withColumn("stream", F.pmod(F.xxhash64("file_name"), F.lit(FILE_STREAMS))).withColumn("file", F.md5("file_name"))
     .repartition("stream", "file").write.mode("ignore").partitionBy("stream", "file").parquet(f"{root}/files"))
    dealt = spark.read.schema("stream bigint").parquet(f"{root}/files").distinct().collect()      # one row per stream
    roots = {row.stream: f"{root}/streams/{row.stream}" for row in dealt}
    jobs.run_all([jobs.host_counts_per_file(spark, log_file_stream(spark, f"{root}/files/stream={k}/*", max_files_per_trigger=1), own)
                  for k, own in roots.items()])
    counts = spark.createDataFrame([], "file_name string, host string, n bigint")
    for own in roots.values():
        counts = counts.unionByName(read_batches(spark, own, "counts").select("file_name", "host", "n"))
    return counts


def stream_registry_one(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "stream_registry_one")
    jobs.run(jobs.registry_first_one(spark, log_lines_stream(spark, data_dir),
                                     tables.host_registry(spark, data_dir), root))
    return latest_registry(spark, root)


def log_stream_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "ingest")
    jobs.run(jobs.ingest_files(log_lines_stream(spark, data_dir), root))
    return spark.read.parquet(f"{root}/lines").select("file_name", "line_no", "line")


def log_forward_to_topic(spark: SparkSession, data_dir: str, root: str | None = None,
                         topic: str = "hs_logs") -> DataFrame:
    root = root or new_run_dir(spark, "forward")
    jobs.run(jobs.publish_lines(log_lines_stream(spark, data_dir), root, topic))
    return spark.read.parquet(f"{root}/topic").select("key", "value", "topic")


def socket_word_count(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "socket_word_count")
    stream = socket_line_stream(spark, stream_path(data_dir, "socket_lines"))
    jobs.run(jobs.word_counts_per_second(spark, stream, root))
    return (read_batches(spark, root, "counts")
            .groupBy("second_start", "word").agg(F.sum("n").cast("bigint").alias("n")))


def window_count_corrections(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Line count of every window as published at its close, with the corrections for lines
    that arrived later; windows still open count too."""
    root = root or new_run_dir(spark, "window_corrections")
    jobs.run(jobs.close_windows(spark, messages_stream(spark, data_dir), root))
    store = jobs.state(spark, root)
    last = store.latest_before()
    counts = read_batches(spark, root, "published").select("w", "on_time", "late")
    if last is not None:
        still_open = store.read("open_windows", last).select("w", "on_time", F.lit(0).cast("bigint").alias("late"))
        counts = counts.unionByName(still_open)
    return (counts.groupBy("w").agg(F.sum("on_time").cast("bigint").alias("on_time"), F.sum("late").cast("bigint").alias("late"))
            .withColumn("n", F.col("on_time") + F.col("late")).where("n > 0")
            .select(F.timestamp_seconds(F.col("w") * 30).alias("window_start"), "on_time", "late", "n"))


def stream_rate_limit(spark: SparkSession, data_dir: str, root: str | None = None,
                      records_per_second: float = 10, interval_seconds: float = 3) -> DataFrame:
    """Work through the message backlog in bounded steps, without the pause that a live job
    makes between them.  Returns what each micro-batch took of every topic partition."""
    root = root or new_run_dir(spark, "backlog")
    bounds = store_backlog(tables.log_messages(spark, data_dir), f"{root}/log")
    stream = backlog_stream(spark, f"{root}/log", bounds, records_per_second, interval_seconds, numbered=True)
    jobs.catch_up(jobs.take_backlog(stream, root))
    taken = spark.read.schema(stream.schema).parquet(f"{root}/messages")
    return taken.groupBy(F.col("step").alias("batch_id"), "topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("messages"))


def stream_resume(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stop a message stream half-way through every topic partition and start it again; returns
    the messages of the second run."""
    root = root or new_run_dir(spark, "stream_resume")
    bounds = store_backlog(tables.log_messages(spark, data_dir), f"{root}/log")

    def run(bounds: dict) -> int | None:
        stream = backlog_stream(spark, f"{root}/log", bounds, records_per_second=1 << 20, interval_seconds=1)
        jobs.catch_up(jobs.decode_messages(spark, stream, root, trigger="0 seconds", in_order=True))
        return jobs.state(spark, root).latest_before()

    stopped = run({lane: (first, max(first, end // 2)) for lane, (first, end) in bounds.items()})
    run(bounds)
    lines = read_batches(spark, root, "lines").where(F.col("batch_id") > (-1 if stopped is None else stopped))
    return lines.select("topic", "partition", "offset", "line")


def stream_registry_updates(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The registry after the message stream, from batches that wrote only changed entries."""
    root = root or new_run_dir(spark, "registry_updates")
    registry = tables.host_registry(spark, data_dir)
    jobs.run(jobs.registry_updates(spark, messages_stream(spark, data_dir), registry, root))
    changes = spark.read.schema(tables.REGISTRY_SCHEMA).parquet(f"{root}/changes")
    latest = changes.groupBy("host").agg(F.max("hit_count").alias("hit_count"), F.max("status").alias("status"))
    return registry.join(latest, "host", "left_anti").unionByName(latest)


def stream_fan_in(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "fan_in")
    jobs.run(jobs.fan_in(spark, messages_stream(spark, data_dir), log_lines_stream(spark, data_dir),
                         root))
    return read_batches(spark, root, "merged").drop("batch_id")


# Reference SQL (DuckDB dialect, tables as views under their names): what each
# stream job holds once it has caught up with its input, whatever the batching.

_HOST = "split_part(line, '||', 1)"
_DISTINCT_MESSAGES = """WITH m AS (
  SELECT DISTINCT decode(key) AS key, decode(value) AS line, topic, "partition", "offset", "timestamp"
  FROM log_messages WHERE value IS NOT NULL)
"""

STREAM_COUNT_AND_ARCHIVE_SQL = _DISTINCT_MESSAGES + f"""
, c AS (SELECT {_HOST} AS host, count(*) AS n FROM m GROUP BY 1)
SELECT coalesce(r.host, c.host) AS host, coalesce(r.hit_count, 0) + coalesce(c.n, 0) AS hit_count,
       coalesce(r.status, '0') AS status
FROM host_registry r FULL JOIN c ON r.host = c.host"""

STREAM_COUNT_AND_HOST_ARCHIVE_SQL = _DISTINCT_MESSAGES + f"""
SELECT topic, "partition", "offset",
       make_timestamp((epoch_us("timestamp") // 30000000) * 30000000) AS window_start,
       {_HOST} AS host, line
FROM m"""

MESSAGE_STREAM_DECODE_SQL = _DISTINCT_MESSAGES + """
SELECT key, line, topic, "partition", "offset", "timestamp" FROM m"""

SECOND_FILTER_STREAM_SQL = _DISTINCT_MESSAGES + f"""
SELECT topic, "partition", "offset", line FROM m
WHERE {_HOST} NOT IN (SELECT host FROM host_registry)"""

STREAM_HOST_COUNTS_SQL = f"""
SELECT file_name, {_HOST} AS host, count(*) AS n FROM log_lines GROUP BY 1, 2"""

STREAM_REGISTRY_ONE_SQL = f"""
WITH f AS (SELECT file_name, {_HOST} AS host, count(*) AS n FROM log_lines GROUP BY 1, 2),
h AS (SELECT host, sum(n) AS total, arg_min(n, file_name) AS first_n FROM f GROUP BY 1)
SELECT coalesce(r.host, h.host) AS host,
       CASE WHEN r.host IS NOT NULL THEN r.hit_count + coalesce(h.total, 0)
            ELSE h.total - h.first_n + 1 END::BIGINT AS hit_count,
       coalesce(r.status, '0') AS status
FROM host_registry r FULL JOIN h ON r.host = h.host"""

LOG_STREAM_INGEST_SQL = "SELECT file_name, line_no, line FROM log_lines"

LOG_FORWARD_TO_TOPIC_SQL = """
SELECT NULL::BLOB AS key, encode(line) AS value, 'hs_logs' AS topic FROM log_lines"""

SOCKET_WORD_COUNT_SQL = """
WITH t AS (SELECT date_trunc('second', received_at) AS second_start,
                  unnest(CASE WHEN line = '' THEN ['']
                              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                              ELSE string_split(rtrim(line, ' '), ' ') END) AS word
           FROM socket_lines)
SELECT second_start, word, count(*) AS n FROM t GROUP BY 1, 2"""

STREAM_FAN_IN_SQL = _DISTINCT_MESSAGES + """
SELECT topic AS source, line FROM m
UNION ALL SELECT 'file' AS source, line FROM log_lines"""

STREAM_WINDOW_COUNTS_SQL = _DISTINCT_MESSAGES + """
, c AS (SELECT epoch_us("timestamp") // 30000000 AS w, count(*) AS n FROM m GROUP BY 1),
g AS (SELECT unnest(range(min(w), max(w) + 1)) AS w FROM c)
SELECT make_timestamp(g.w * 30000000) AS window_start, coalesce(c.n, 0) AS n
FROM g LEFT JOIN c USING (w)"""

HOST_ARCHIVE_WINDOW_REPORT_SQL = f"""
SELECT window_start, n AS archived, n AS streamed FROM ({STREAM_WINDOW_COUNTS_SQL})"""

WINDOW_COUNT_CORRECTIONS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", epoch_us("timestamp") // 30000000 AS w, value IS NOT NULL AS is_line
           FROM log_messages),
p AS (SELECT *, coalesce(max(w) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > w, false) AS late FROM d)
SELECT make_timestamp(w * 30000000) AS window_start, count(*) FILTER (NOT late) AS on_time,
       count(*) FILTER (late) AS late, count(*) AS n
FROM p WHERE is_line GROUP BY w"""

# Every message is taken once, in the step that its offset falls into.
STREAM_RATE_LIMIT_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM log_messages),
f AS (SELECT *, ("offset" - min("offset") OVER (PARTITION BY topic, "partition")) // 30 AS batch_id FROM m)
SELECT batch_id, topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages
FROM f GROUP BY 1, 2, 3"""

STREAM_RESUME_SQL = """
WITH t AS (SELECT topic, "partition", max("offset") AS top FROM log_messages GROUP BY 1, 2),
m AS (SELECT DISTINCT topic, "partition", "offset", decode(value) AS line
      FROM log_messages WHERE value IS NOT NULL)
SELECT m.topic, m."partition", m."offset", m.line
FROM m JOIN t ON m.topic = t.topic AND m."partition" = t."partition"
WHERE m."offset" >= (t.top + 1) // 2"""
