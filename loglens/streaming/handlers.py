"""``foreachBatch`` handlers built from small steps.

A handler receives each micro-batch, skips batches already recorded in its
:class:`~loglens.operators.snapshots.SnapshotStore`, runs its steps on the batch and
then records the batch.  Steps write only outputs keyed by the batch id (snapshot
folders or ``batch_id`` partitions replaced with dynamic overwrite), so re-running an
unrecorded batch after a failure replaces its partial output.  Any write error fails
the batch, and the stream re-runs it on restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.hosts import host_of
from loglens.functions.text import decode_utf8
from loglens.operators import registry as reg
from loglens.operators.archive import host_dir, positioned_line, write_positioned
from loglens.operators.messages import TP, window_index, with_prior_time
from loglens.operators.ranking import by_count_then_host
from loglens.operators.snapshots import SnapshotStore
from loglens.operators.text_folders import folder, write_text_folders
from loglens.sources.messages import MESSAGE_ID
from loglens.streaming.ledger import ledger_for

# A step gets (batch rows, batch id, previous recorded batch id) and returns the
# names of the snapshot tables it wrote.
Step = Callable[[DataFrame, int, "int | None"], list]

MESSAGE_LINE_COLUMNS = ["key", "line", "topic", "partition", "offset", "timestamp", "host"]


def message_lines(raw: DataFrame) -> DataFrame:
    """Decoded lines of raw messages with a non-null value, with their host."""
    return (raw.where(F.col("value").isNotNull())
            .select(decode_utf8("key").alias("key"), decode_utf8("value").alias("line"),
                    "topic", "partition", "offset", "timestamp")
            .withColumn("host", host_of("line")))


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the ``batch_id=<id>`` partition of ``path``, replacing only it."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


class MessageBatchHandler:
    """Exactly-once processing of message micro-batches.

    Each batch is reduced to messages not processed before (copies removed), decoded to
    lines, passed to every step, and recorded in the ledger.  ``in_order`` says that the
    source delivers each topic partition in offset order, as Kafka does.
    """

    def __init__(self, store: SnapshotStore, steps: list[Step], in_order: bool = False):
        self.store = store
        self.steps = steps
        self.ledger = ledger_for(store, in_order)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        prev = self.store.latest_before(batch_id)
        lines = message_lines(self.ledger.unseen(batch, batch_id)).persist()
        try:
            written = []
            for step in self.steps:
                written += step(lines, batch_id, prev)
            written += self.ledger.record(batch, lines, batch_id)
            self.store.commit(batch_id, written)
        finally:
            lines.unpersist()


class WindowCloseHandler:
    """Line counts of time windows, published when a window closes and corrected for lines
    that come later.

    A topic partition closes a window with its first message from the window's end on.  What is
    kept between batches is one row per topic partition: its latest time and the lines of the
    window that it has open.  ``published`` gets the count of every closed window (``on_time``)
    and, as a correction, the lines that arrived after it closed (``late``).
    """

    def __init__(self, store: SnapshotStore, path: str, seconds: int = 30, in_order: bool = False):
        self.store = store
        self.path = path
        self.seconds = seconds
        self.ledger = ledger_for(store, in_order)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        prev = self.store.latest_before(batch_id)
        before = None if prev is None else self.store.read("open_windows", prev)
        narrow = batch.select(*MESSAGE_ID, "timestamp", F.col("value").isNotNull().alias("is_line"))
        fresh = self.ledger.unseen(narrow, batch_id).persist()
        try:
            window = window_index(F.col("timestamp"), self.seconds)
            late = F.coalesce(window_index(F.col("prior_max"), self.seconds) > window, F.lit(False))
            counts = (with_prior_time(fresh, before).where("is_line")
                      .groupBy(*TP, window.alias("w")).agg(F.count_if(~late).alias("on_time"), F.count_if(late).alias("late")))
            times = fresh.select(*TP, "timestamp")
            if before is not None:
                times = times.unionByName(before.select(*TP, "timestamp"))
                counts = (counts.unionByName(before.select(*TP, "w", "on_time", F.lit(0).cast("bigint").alias("late")))
                          .groupBy(*TP, "w").agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late")))
            reached = (times.groupBy(*TP).agg(F.max("timestamp").alias("timestamp"))
                       .withColumn("open", window_index(F.col("timestamp"), self.seconds)))
            placed = counts.join(F.broadcast(reached), TP).persist()       # one row per topic partition
            # Late lines of a window are published at once, the others when it has closed.
            closed = placed.select(*TP, "w", F.when(F.col("w") < F.col("open"), F.col("on_time")).otherwise(0).alias("on_time"), "late")
            write_batch_partition(closed.where("on_time > 0 or late > 0"), self.path, batch_id)
            still_open = placed.where("w = open").select(*TP, "w", "on_time")
            self.store.write("open_windows", batch_id, reached.join(still_open, TP, "left").select(
                *TP, "timestamp", F.col("open").alias("w"), F.coalesce("on_time", F.lit(0)).cast("bigint").alias("on_time")))
            self.store.commit(batch_id, ["open_windows", *self.ledger.record(narrow, fresh, batch_id)])
            placed.unpersist()
        finally:
            fresh.unpersist()


def with_line_host(batch: DataFrame) -> DataFrame:
    return batch.withColumn("host", host_of("line"))


class LineBatchHandler:
    """Processing of batches of stored lines.
    ``prepare`` derives the step input from the batch (by default, adds the host).  ``cached``
    keeps it for steps that read it more than once."""

    def __init__(self, store: SnapshotStore, steps: list[Step],
                 prepare: Callable[[DataFrame], DataFrame] = with_line_host, cached: bool = True):
        self.store = store
        self.steps = steps
        self.prepare = prepare
        self.cached = cached

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(batch_id):
            return
        prev = self.store.latest_before(batch_id)
        lines = self.prepare(batch)
        if self.cached:
            lines.persist()
        try:
            written = []
            for step in self.steps:
                written += step(lines, batch_id, prev)
            self.store.commit(batch_id, written)
        finally:
            if self.cached:
                lines.unpersist()


def preview_step(k: int = 10) -> Step:
    """Print the k largest host counts of the batch."""
    def step(lines: DataFrame, batch_id: int, prev):
        counts = lines.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
        print(f"batch {batch_id}: top hosts")
        counts.orderBy(*by_count_then_host("n")).show(k, truncate=False)
        return []
    return step


def registry_step(store: SnapshotStore, initial: DataFrame, first_count: str = "actual") -> Step:
    """Add the batch's host counts into the registry and write its next snapshot."""
    def step(lines: DataFrame, batch_id: int, prev):
        current = store.read("registry", prev) if prev is not None else initial
        counts = lines.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
        store.write("registry", batch_id, reg.merge_counts(current, counts, first_count))
        return ["registry"]
    return step


def file_registry_one_step(store: SnapshotStore, initial: DataFrame) -> Step:
    """Registry update where a new host's first file counts 1 (files in name order).  The
    first file of every host is kept between batches and the registry derived from it, so
    files may arrive in any order and over several batches."""
    def step(lines: DataFrame, batch_id: int, prev):
        per_file = lines.groupBy("file_name", "host").agg(F.count(F.lit(1)).alias("n"))
        before = store.read("first_files", prev) if prev is not None else None
        store.write("first_files", batch_id, reg.first_files(per_file, before))
        store.write("registry", batch_id,
                    reg.merge_file_counts_first_one(initial, store.read("first_files", batch_id)))
        return ["registry", "first_files"]
    return step


ARCHIVE_LAYOUTS = ("positioned", "raw")


def batch_archive_step(path: str, layout: str = "positioned") -> Step:
    """Archive the batch's lines as text under ``batch_id=<id>``, either with their
    topic position (``positioned``) or as the unchanged lines alone (``raw``)."""
    if layout not in ARCHIVE_LAYOUTS:
        raise ValueError(f"layout must be one of {ARCHIVE_LAYOUTS}")

    def step(lines: DataFrame, batch_id: int, prev):
        tagged = lines.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if layout == "positioned":
            write_positioned(tagged, path, ["batch_id"])
        else:
            write_raw_lines(tagged, path)
        return []
    return step


def write_raw_lines(tagged: DataFrame, path: str) -> None:
    (tagged.select("batch_id", F.col("line").alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("lineSep", "\n").partitionBy("batch_id").text(path))


def window_host_archive_step(path: str, seconds: int = 30) -> Step:
    """Archive lines as text in one folder per window and host inside the batch's
    own folder, so later windows and batches never replace earlier lines and a
    replayed batch replaces only its own folder."""
    def step(lines: DataFrame, batch_id: int, prev):
        part = f"batch_id={batch_id}"
        window = window_index(F.col("timestamp"), seconds) * seconds
        write_text_folders(lines.select(folder(window=window, host=host_dir("host")).alias("folder"), positioned_line().alias("value")),
                           path, part, mode="overwrite")
        return []
    return step


def window_counts_step(path: str, seconds: int = 30) -> Step:
    """Record the batch's line count per window; reports add batches together."""
    def step(lines: DataFrame, batch_id: int, prev):
        counts = (lines.groupBy(window_index(F.col("timestamp"), seconds).alias("w"))
                  .agg(F.count(F.lit(1)).alias("n")))
        write_batch_partition(counts, path, batch_id)
        return []
    return step


def rows_step(path: str, columns: list[str], transform: Callable[[DataFrame], DataFrame] | None = None
              ) -> Step:
    """Write selected columns of the (optionally transformed) batch under its id."""
    def step(lines: DataFrame, batch_id: int, prev):
        out = transform(lines) if transform else lines
        write_batch_partition(out.select(*columns), path, batch_id)
        return []
    return step


BATCH_ARCHIVE_PARTITIONS = T.StructType([T.StructField("batch_id", T.LongType())])
