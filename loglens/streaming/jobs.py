"""Streaming jobs: each wires a stream to a replay-safe ``foreachBatch`` handler
with a checkpoint under the job's root folder.

Layout of a job root: ``checkpoint/`` (stream position), ``state/`` (snapshot
manifest, registry and positions per batch) and one folder per output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators import filtering
from loglens.operators.messages import window_start
from loglens.operators.registry import SEEN_IN_TRAFFIC
from loglens.operators.snapshots import SnapshotStore
from loglens.operators.words import per_second_word_counts
from loglens.session import session_conf
from loglens.sources.messages import MESSAGE_ID
from loglens.streaming import handlers as h
from loglens.streaming.ledger import ledger_for

AVAILABLE_NOW = "available-now"


def start(stream: DataFrame, handler, root: str, trigger: str = AVAILABLE_NOW,
          name: str | None = None) -> StreamingQuery:
    """Start ``stream`` into ``handler`` with its checkpoint under ``root``.
    ``trigger`` is ``available-now`` (process what exists, then stop) or a
    processing-time interval such as ``'3 seconds'``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation",
                                                             f"{root}/checkpoint")
    if name:
        writer = writer.queryName(name)
    writer = (writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW
              else writer.trigger(processingTime=trigger))
    return writer.start()


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream failed: {err}")


def run_all(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries that run side by side.  The first error seen stops the rest."""
    try:
        for query in queries:
            run(query)
    finally:
        for query in queries:
            query.stop()


def state(spark: SparkSession, root: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{root}/state")


def count_and_archive(spark: SparkSession, messages: DataFrame, registry: DataFrame, root: str,
                      first_count: str = "actual", trigger: str = AVAILABLE_NOW,
                      preview: int = 10, layout: str = "positioned",
                      in_order: bool = False) -> StreamingQuery:
    """Count lines per host, add the counts into the registry, archive raw lines per
    batch and print each batch's largest counts."""
    store = state(spark, root)
    steps = [h.registry_step(store, registry, first_count),
             h.batch_archive_step(f"{root}/archive", layout)]
    if preview:
        steps.insert(0, h.preview_step(preview))
    return start(messages, h.MessageBatchHandler(store, steps, in_order), root, trigger)


def count_hosts(spark: SparkSession, messages: DataFrame, registry: DataFrame, root: str,
                first_count: str = "actual", trigger: str = AVAILABLE_NOW,
                in_order: bool = False) -> StreamingQuery:
    """Add the host counts of distinct messages into the registry, one snapshot per batch."""
    store = state(spark, root)
    step = h.registry_step(store, registry, first_count)
    return start(messages, h.MessageBatchHandler(store, [step], in_order), root, trigger)


def count_and_host_archive(spark: SparkSession, messages: DataFrame, registry: DataFrame, root: str,
                           seconds: int = 30, trigger: str = AVAILABLE_NOW,
                           in_order: bool = False) -> StreamingQuery:
    """Add host counts into the registry, archive raw lines by window and host, and
    record per-window line counts for the window report."""
    store = state(spark, root)
    steps = [h.registry_step(store, registry, "actual"),
             h.window_host_archive_step(f"{root}/archive", seconds),
             h.window_counts_step(f"{root}/window_counts", seconds)]
    return start(messages, h.MessageBatchHandler(store, steps, in_order), root, trigger)


def archive_windows(spark: SparkSession, messages: DataFrame, root: str, seconds: int = 30,
                    trigger: str = AVAILABLE_NOW, in_order: bool = False) -> StreamingQuery:
    """Archive lines under their window and host in few large files: sorted by both, so that
    a reader of one window or host skips the rest.  Lines with line breaks stay whole."""
    store = state(spark, root)

    def routed(lines: DataFrame) -> DataFrame:
        return (lines.withColumn("window_start", window_start(F.col("timestamp"), seconds))
                .orderBy("window_start", "host"))

    step = h.rows_step(f"{root}/archive", ["window_start", "host", *MESSAGE_ID, "line"], routed)
    return start(messages, h.MessageBatchHandler(store, [step], in_order), root, trigger)


def archive_batches(spark: SparkSession, messages: DataFrame, root: str,
                    trigger: str = AVAILABLE_NOW, layout: str = "positioned",
                    in_order: bool = False) -> StreamingQuery:
    """Archive each batch's distinct messages under its batch id."""
    store = state(spark, root)
    step = h.batch_archive_step(f"{root}/archive", layout)
    return start(messages, h.MessageBatchHandler(store, [step], in_order), root, trigger)


def decode_messages(spark: SparkSession, messages: DataFrame, root: str,
                    trigger: str = AVAILABLE_NOW,
                    in_order: bool = False) -> StreamingQuery:
    """Decoded distinct messages, written per batch to ``<root>/lines``."""
    store = state(spark, root)
    step = h.rows_step(f"{root}/lines", ["key", "line", "topic", "partition", "offset", "timestamp"])
    return start(messages, h.MessageBatchHandler(store, [step], in_order), root, trigger)


def filter_unregistered(spark: SparkSession, messages: DataFrame, registry: DataFrame, root: str,
                        trigger: str = AVAILABLE_NOW,
                        in_order: bool = False) -> StreamingQuery:
    """Distinct messages whose host is not registered, written per batch."""
    store = state(spark, root)

    def keep(lines: DataFrame) -> DataFrame:
        return filtering.second_filter(lines.drop("host"), registry, "all")

    step = h.rows_step(f"{root}/kept", ["topic", "partition", "offset", "line"], keep)
    return start(messages, h.MessageBatchHandler(store, [step], in_order), root, trigger)


def window_counts(spark: SparkSession, messages: DataFrame, root: str, seconds: int = 30,
                  trigger: str = AVAILABLE_NOW,
                  in_order: bool = False) -> StreamingQuery:
    """Per-window line counts of distinct messages, recorded per batch."""
    store = state(spark, root)
    step = h.window_counts_step(f"{root}/window_counts", seconds)
    return start(messages, h.MessageBatchHandler(store, [step], in_order), root, trigger)


def close_windows(spark: SparkSession, messages: DataFrame, root: str, seconds: int = 30,
                  trigger: str = AVAILABLE_NOW, in_order: bool = False) -> StreamingQuery:
    """Line counts of windows, published as they close and corrected for late lines."""
    handler = h.WindowCloseHandler(state(spark, root), f"{root}/published", seconds, in_order)
    return start(messages, handler, root, trigger)


def catch_up(query: StreamingQuery) -> None:
    """Let a query with a processing-time trigger work off all its input, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


# Writes a stream's positions through Hadoop's FileSystem.  The default, FileContext, may start
# several processes for every position on a local disk, a good part of a small micro-batch's time.
PLAIN_POSITIONS = {"spark.sql.streaming.checkpointFileManagerClass":
                   "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"}


def take_backlog(messages: DataFrame, root: str, trigger: str = "0 seconds") -> StreamingQuery:
    """Land the micro-batches of a backlog in ``<root>/messages`` with Spark's exactly-once file
    sink, which costs a small micro-batch less than a write job of its own."""
    with session_conf(messages.sparkSession, PLAIN_POSITIONS):
        return (messages.writeStream.format("parquet").option("path", f"{root}/messages")
                .option("checkpointLocation", f"{root}/checkpoint").trigger(processingTime=trigger).start())


# Keeps streaming state on disk, where it may outgrow an executor's memory.
STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass":
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def registry_updates(spark: SparkSession, messages: DataFrame, registry: DataFrame, root: str,
                     trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Count hosts of distinct messages in Spark's state store.  A batch writes only the
    registry entries that it changed, so it costs what it touches, not the registry's size."""
    counts = (h.message_lines(messages.where("value is not null").dropDuplicates(MESSAGE_ID))
              .groupBy("host").agg(F.count(F.lit(1)).alias("n")))

    def write(batch: DataFrame, batch_id: int) -> None:
        known = batch.join(registry, "host", "left")
        entries = known.select("host", (F.coalesce("hit_count", F.lit(0)) + F.col("n")).alias("hit_count"),
                               F.coalesce("status", F.lit(SEEN_IN_TRAFFIC)).alias("status"))
        entries.write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")

    with session_conf(spark, STATE_ON_DISK):
        writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint")
        return (writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW
                else writer.trigger(processingTime=trigger)).start()


def host_counts_per_file(spark: SparkSession, lines: DataFrame, root: str,
                         trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Host counts of each file, never added across batches."""
    store = state(spark, root)

    def per_file(batch: DataFrame) -> DataFrame:
        return batch.groupBy("file_name", "host").agg(F.count(F.lit(1)).alias("n"))

    step = h.rows_step(f"{root}/counts", ["file_name", "host", "n"], per_file)
    return start(lines, h.LineBatchHandler(store, [step], cached=False), root, trigger)


def registry_first_one(spark: SparkSession, lines: DataFrame, registry: DataFrame, root: str,
                       trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Keep the registry from a stream of files where a new host's first file
    counts 1; one snapshot per batch."""
    store = state(spark, root)
    return start(lines, h.LineBatchHandler(store, [h.file_registry_one_step(store, registry)]),
                 root, trigger)


def ingest_files(lines: DataFrame, root: str, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Land new files' lines in a Parquet table with Spark's exactly-once file sink."""
    writer = (lines.writeStream.format("parquet").option("path", f"{root}/lines")
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = (writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW
              else writer.trigger(processingTime=trigger))
    return writer.start()


def word_counts_per_second(spark: SparkSession, lines: DataFrame, root: str, preview: int = 10,
                           trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Per-second word counts of each batch, printed and recorded per batch; a
    second split over two batches is added together when reported."""
    store = state(spark, root)

    def step(batch: DataFrame, batch_id: int, prev):
        counts = per_second_word_counts(batch)
        if preview:
            print(f"batch {batch_id}: word counts")
            counts.orderBy(F.col("n").desc(), "second_start", "word").show(preview, truncate=False)
        h.write_batch_partition(counts, f"{root}/counts", batch_id)
        return []

    return start(lines, h.LineBatchHandler(store, [step], prepare=lambda b: b), root, trigger)


def publish_lines(lines: DataFrame, root: str, topic: str = "hs_logs",
                  kafka_servers: str | None = None, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Publish every line as one message (key null, value the UTF-8 bytes).  With
    ``kafka_servers`` the Kafka sink is used; otherwise messages land in a Parquet
    table with Kafka's column names (``<root>/topic``) through the file sink."""
    out = lines.select(F.lit(None).cast("binary").alias("key"),
                       F.encode(F.col("line"), "UTF-8").alias("value"),
                       F.lit(topic).alias("topic"))
    writer = out.writeStream.option("checkpointLocation", f"{root}/checkpoint")
    if kafka_servers:
        writer = writer.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
    else:
        writer = writer.format("parquet").option("path", f"{root}/topic")
    writer = (writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW
              else writer.trigger(processingTime=trigger))
    return writer.start()


class FanInHandler:
    """Merged stream of messages and stored lines: messages pass the exactly-once
    ledger, stored lines pass as they are; every line is kept with its source."""

    def __init__(self, store: SnapshotStore, path: str, in_order: bool = False):
        self.store = store
        self.path = path
        self.ledger = ledger_for(store, in_order)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        raw = batch.where(F.col("value").isNotNull() | F.col("line").isNotNull()).persist()
        try:
            msgs = raw.where(F.col("source_kind") == "message").drop("line")
            fresh = h.message_lines(self.ledger.unseen(msgs, batch_id))
            from_files = raw.where(F.col("source_kind") == "file").select(
                F.lit("file").alias("source"), "line")
            merged = fresh.select(F.col("topic").alias("source"), "line").unionByName(from_files)
            h.write_batch_partition(merged, self.path, batch_id)
            self.store.commit(batch_id, self.ledger.record(msgs, fresh, batch_id))
        finally:
            raw.unpersist()


def fan_in(spark: SparkSession, messages: DataFrame, lines: DataFrame, root: str,
           trigger: str = AVAILABLE_NOW, in_order: bool = False) -> StreamingQuery:
    """Merge message and file streams into one stream of (source, line)."""
    m = messages.select(F.lit("message").alias("source_kind"), "key", "value", "topic",
                        "partition", "offset", "timestamp",
                        F.lit(None).cast("string").alias("line"))
    f = lines.select(F.lit("file").alias("source_kind"), F.lit(None).cast("binary").alias("key"),
                     F.lit(None).cast("binary").alias("value"), F.lit(None).cast("string").alias("topic"),
                     F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
                     F.lit(None).cast("timestamp").alias("timestamp"), "line")
    return start(m.unionByName(f), FanInHandler(state(spark, root), f"{root}/merged", in_order),
                 root, trigger)
