"""Stream jobs, once caught up, hold what their reference SQL states, whatever the
batching: they are checked on the whole table (one batch) and on inputs split into
several files read one per batch."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loglens.plans import streams
from loglens.streaming import jobs
from loglens.streaming.sources import log_file_stream, message_file_stream
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = {
    "message_stream_decode": (streams.message_stream_decode, streams.MESSAGE_STREAM_DECODE_SQL),
    "log_stream_ingest": (streams.log_stream_ingest, streams.LOG_STREAM_INGEST_SQL),
    "stream_fan_in": (streams.stream_fan_in, streams.STREAM_FAN_IN_SQL),
    "log_forward_to_topic": (streams.log_forward_to_topic, streams.LOG_FORWARD_TO_TOPIC_SQL),
    "stream_host_counts": (streams.stream_host_counts, streams.STREAM_HOST_COUNTS_SQL),
    "stream_registry_one": (streams.stream_registry_one, streams.STREAM_REGISTRY_ONE_SQL),
    "stream_count_and_archive": (streams.stream_count_and_archive,
                                 streams.STREAM_COUNT_AND_ARCHIVE_SQL),
    "second_filter_stream": (streams.second_filter_stream, streams.SECOND_FILTER_STREAM_SQL),
    "stream_window_counts": (streams.stream_window_counts, streams.STREAM_WINDOW_COUNTS_SQL),
    "window_count_corrections": (streams.window_count_corrections, streams.WINDOW_COUNT_CORRECTIONS_SQL),
    "stream_registry_updates": (streams.stream_registry_updates, streams.STREAM_COUNT_AND_ARCHIVE_SQL),
    "stream_resume": (streams.stream_resume, streams.STREAM_RESUME_SQL),
    "socket_word_count": (streams.socket_word_count, streams.SOCKET_WORD_COUNT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_reference_sql(spark, name):
    job, sql = CASES[name]
    folder = f"{data_root()}/odd" if os.path.isdir(f"{data_root()}/odd") else f"{data_root()}/sf0.01"
    assert_same(job(spark, folder), folder, sql)


def test_host_archive_stream_small(spark, sf0001):
    assert_same(streams.stream_count_and_host_archive(spark, sf0001), sf0001,
                streams.STREAM_COUNT_AND_HOST_ARCHIVE_SQL)


ALL_MESSAGES_SQL = streams.MESSAGE_STREAM_DECODE_SQL.replace(
    'SELECT key, line, topic, "partition", "offset", "timestamp" FROM m',
    'SELECT topic, "partition", "offset", line FROM m')


def test_batch_archive_holds_every_message_once(spark, sf0001):
    got = streams.batch_archive(spark, sf0001).drop("batch_id")
    assert_same(got, sf0001, ALL_MESSAGES_SQL)


def test_registry_stream_independent_of_batches(spark, sf001, scratch):
    """Messages arrive as several files, in offset order per partition; copies of a
    message may sit in different files.  The registry ends the same."""
    msgs = spark.read.parquet(f"{sf001}/log_messages.parquet")
    src = f"{scratch}/src"
    bounds = [0, 900, 1800, 10 ** 12]
    for i in range(3):
        msgs.where((F.col("offset") >= bounds[i]) & (F.col("offset") < bounds[i + 1])) \
            .coalesce(1).write.parquet(f"{src}/f{i}")
    # Copies of a few messages delivered again in the last file.
    msgs.where(F.col("offset") < 50).coalesce(1).write.parquet(f"{src}/f3")
    root = f"{scratch}/job"
    registry = spark.read.parquet(f"{sf001}/host_registry.parquet").select("host", "hit_count", "status")
    stream = message_file_stream(spark, f"{src}/*", max_files_per_trigger=1)
    jobs.run(jobs.count_and_archive(spark, stream, registry, root, preview=0))
    assert len(jobs.state(spark, root).committed_ids()) == 4
    assert_same(streams.latest_registry(spark, root), sf001, streams.STREAM_COUNT_AND_ARCHIVE_SQL)


def test_replayed_batch_is_not_applied_twice(spark, sf0001, scratch):
    """A batch that runs again after it was recorded changes nothing; one that failed
    before being recorded replaces its partial output."""
    root = f"{scratch}/job"
    registry = spark.read.parquet(f"{sf0001}/host_registry.parquet").select("host", "hit_count", "status")
    from loglens.streaming import handlers as h
    store = jobs.state(spark, root)
    handler = h.MessageBatchHandler(store, [h.registry_step(store, registry),
                                            h.batch_archive_step(f"{root}/archive")])
    batch = spark.read.parquet(f"{sf0001}/log_messages.parquet")
    handler(batch, 0)
    handler(batch, 0)
    handler(batch, 1)
    assert_same(streams.latest_registry(spark, root), sf0001, streams.STREAM_COUNT_AND_ARCHIVE_SQL)


def test_file_stream_restart_reads_only_new_files(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    src, root = f"{scratch}/src", f"{scratch}/job"
    lines.where(F.col("file_name") <= names[len(names) // 2]).coalesce(1).write.parquet(f"{src}/a")
    jobs.run(jobs.host_counts_per_file(spark, log_file_stream(spark, f"{src}/*"), root))
    lines.where(F.col("file_name") > names[len(names) // 2]).coalesce(1).write.parquet(f"{src}/b")
    jobs.run(jobs.host_counts_per_file(spark, log_file_stream(spark, f"{src}/*"), root))
    assert jobs.state(spark, root).committed_ids() == [0, 1]
    assert_same(streams.read_batches(spark, root, "counts").drop("batch_id"), sf0001,
                streams.STREAM_HOST_COUNTS_SQL)


def test_raw_archive_layout_keeps_lines_unchanged(spark, sf0001, scratch):
    root = f"{scratch}/job"
    jobs.run(jobs.archive_batches(spark, message_file_stream(spark, sf0001, glob="log_messages.parquet"),
                                  root, layout="raw"))
    text = spark.read.option("lineSep", "\n").text(f"{root}/archive").select("value")
    assert_same(text.withColumnRenamed("value", "line"), sf0001,
                ALL_MESSAGES_SQL.replace('SELECT topic, "partition", "offset", line FROM m',
                                         "SELECT line FROM m"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_tables_stored_as_folders_give_the_same(spark, sf0001, scratch, name):
    job, sql = CASES[name]
    for table in ("log_messages", "log_lines", "socket_lines"):
        (spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(4)
         .write.parquet(f"{scratch}/{table}.parquet"))
    spark.read.parquet(f"{sf0001}/host_registry.parquet").write.parquet(f"{scratch}/host_registry.parquet")
    assert_same(job(spark, scratch), sf0001, sql)


def test_messages_in_any_order_are_counted_once(spark, sf0001, scratch):
    """Messages fall into files at random, copies included; one file per batch, with a
    restart in between, ends like a single batch."""
    messages = spark.read.parquet(f"{sf0001}/log_messages.parquet").withColumn("part", F.floor(F.rand(3) * 4))
    registry = spark.read.parquet(f"{sf0001}/host_registry.parquet").select("host", "hit_count", "status")
    src, root = f"{scratch}/src", f"{scratch}/job"
    for parts in ([0, 1], [2, 3]):
        for part in parts:
            copies = messages.where(F.col("part") == (part + 1) % 4).limit(20)
            (messages.where(F.col("part") == part).union(copies).drop("part").coalesce(1)
             .write.parquet(f"{src}/f{part}"))
        stream = message_file_stream(spark, f"{src}/*", max_files_per_trigger=1)
        jobs.run(jobs.count_and_archive(spark, stream, registry, root, preview=0))
    assert len(jobs.state(spark, root).committed_ids()) == 4
    assert_same(streams.latest_registry(spark, root), sf0001, streams.STREAM_COUNT_AND_ARCHIVE_SQL)


def test_files_are_counted_one_per_batch_in_streams_side_by_side(spark, scratch):
    rows = [(f"f{i}", n, f"h{n % 2}||x") for i in range(12) for n in range(3)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(f"{scratch}/log_lines.parquet")
    for _ in range(2):      # a second run finds every file finished
        counts = streams.stream_host_counts(spark, scratch, f"{scratch}/job")
        assert sorted(map(tuple, counts.collect())) == sorted((f"f{i}", h, n) for i in range(12) for h, n in (("h0", 2), ("h1", 1)))
    batches = [len(jobs.state(spark, f"{scratch}/job/streams/{own}").committed_ids()) for own in os.listdir(f"{scratch}/job/streams")]
    assert sum(batches) == 12 and max(batches) < 12
