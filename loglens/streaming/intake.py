"""Streams of uploaded log files: a store that holds each file once, and registry growth
per day of uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.hosts import host_of
from loglens.functions.text import lines_of, numbered_lines
from loglens.operators import registry as reg
from loglens.operators.messages import utc_day
from loglens.operators.snapshots import SnapshotStore
from loglens.streaming import handlers as h
from loglens.streaming.jobs import AVAILABLE_NOW, start, state

VERSION = ["file_name", "uploaded_at", "upload_id"]


def newest_copies(uploads: DataFrame) -> DataFrame:
    """The valid copy of every file: the latest one, among equal times the highest id."""
    return (uploads.groupBy("file_name").agg(F.max(F.struct("uploaded_at", "upload_id")).alias("_copy"))
            .select("file_name", "_copy.*"))


def store_uploads(spark: SparkSession, uploads: DataFrame, root: str,
                  trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Keep the lines of every file's valid copy under ``<root>/lines``.

    A table of valid copies is stored with every batch.  A new valid copy replaces the
    folder of its file; where it is empty, the lines left there belong to no valid copy and
    are not read.
    """
    store = state(spark, root)

    def step(batch: DataFrame, batch_id: int, prev: int | None) -> list[str]:
        copies = batch.select(*VERSION)
        if prev is not None:
            copies = copies.unionByName(store.read("copies", prev))
        store.write("copies", batch_id, newest_copies(copies))
        valid = batch.join(store.read("copies", batch_id), VERSION, "left_semi")
        (valid.select("upload_id", "file_name", F.md5("file_name").alias("file"), *numbered_lines("content"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file").parquet(f"{root}/lines"))
        return ["copies"]

    return start(uploads, h.LineBatchHandler(store, [step], prepare=lambda b: b), root, trigger)


def stored_lines(spark: SparkSession, root: str) -> DataFrame:
    """The log store: file_name, line_no and line of every valid copy."""
    store = state(spark, root)
    copies = store.read("copies", store.latest_before()).select("file_name", "upload_id")
    return (spark.read.schema("upload_id bigint, file_name string, line_no bigint, line string")
            .parquet(f"{root}/lines").join(copies, ["file_name", "upload_id"], "left_semi")
            .select("file_name", "line_no", "line"))


def count_uploads(spark: SparkSession, uploads: DataFrame, root: str,
                  trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Lines per host of every upload with its UTC day, recorded per batch.  An upload without
    lines has one row with a null host."""
    def counts(batch: DataFrame) -> DataFrame:
        return (batch.select(*VERSION, utc_day("uploaded_at").alias("day"), F.explode_outer(lines_of("content")).alias("line"))
                .groupBy(*VERSION, "day", host_of("line").alias("host")).agg(F.count("line").alias("n")))

    step = h.rows_step(f"{root}/counts", [*VERSION, "day", "host", "n"], counts)
    return start(uploads, h.LineBatchHandler(state(spark, root), [step], prepare=lambda b: b), root, trigger)


def replace_days(spark: SparkSession, days: DataFrame, rows: DataFrame, path: str) -> None:
    """Write ``rows`` (with ``day``) as one folder per day, replacing those of all ``days``.  A
    day without rows gets one of nulls, so that what it held before goes."""
    (rows.join(F.broadcast(days), "day", "left_semi").unionByName(days, allowMissingColumns=True)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def open_days(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, int] | None:
    """Counts of all uploads, the days to publish and the last batch that they include; None if
    nothing came since the last publication.  As uploads are taken in as they arrive, these
    are the days from the first one with a new upload on."""
    intake, published = state(spark, root), SnapshotStore(spark, f"{root}/published")
    last, done = intake.latest_before(), published.latest_before()
    if last is None or last == done:
        return None
    counts = intake.only_committed(spark.read.parquet(f"{root}/counts"))
    days = counts.where(F.col("batch_id") > (-1 if done is None else done)).agg(F.min("day").alias("first"))
    days = counts.select("day").distinct().join(F.broadcast(days), F.col("day") >= F.col("first")).select("day")
    return counts, days, last


def replaced_counts(counts: DataFrame) -> DataFrame:
    """Change of every host's lines per day (day, host, delta), where only the latest copy of a
    file counts: a new copy adds its lines and takes away those of the copy before."""
    copies = (counts.groupBy("file_name", "day").agg(F.max(F.struct("uploaded_at", "upload_id")).alias("_copy"))
              .select("file_name", "day", "_copy.upload_id")
              .withColumn("replaced", F.lead("day").over(Window.partitionBy("file_name").orderBy("day"))))
    valid = counts.where("host is not null").join(copies, ["file_name", "day", "upload_id"])
    gone = valid.where("replaced is not null").select(F.col("replaced").alias("day"), "host", (-F.col("n")).alias("n"))
    return (valid.select("day", "host", "n").unionByName(gone)
            .groupBy("day", "host").agg(F.sum("n").alias("delta")).where("delta <> 0"))


def running_entries(deltas: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry entries after each day that changed them: day, host, previous_hits (null for a
    host that the day added), hit_count, status.  A host has at most one row per day here."""
    by_day = Window.partitionBy("host").orderBy("day")
    gained = F.sum("delta").over(by_day)
    start = F.coalesce("hit_count", F.lit(0))
    added = F.col("known").isNull() & (F.row_number().over(by_day) == 1)
    known = registry.select("host", "hit_count", "status", F.lit(True).alias("known"))
    return deltas.join(known, "host", "left").select(
        "day", "host", F.when(~added, start + gained - F.col("delta")).alias("previous_hits"),
        (start + gained).alias("hit_count"), F.coalesce("status", F.lit(reg.SEEN_IN_TRAFFIC)).alias("status"))


def publish_changes(spark: SparkSession, registry: DataFrame, root: str) -> None:
    """Bring the feed of changed registry entries under ``<root>/feed`` up to date."""
    news = open_days(spark, root)
    if news:
        counts, days, last = news
        replace_days(spark, days, running_entries(replaced_counts(counts), registry), f"{root}/feed")
        SnapshotStore(spark, f"{root}/published").commit(last, ["feed"])


def record_history(spark: SparkSession, registry: DataFrame, root: str) -> None:
    """Registry snapshot and figures after each day of uploads, where every line of every upload
    counts.  All days are worked out together; each host is written once for every day from
    its last change on."""
    news = open_days(spark, root)
    if not news:
        return
    counts, days, last = news
    lines = counts.where("host is not null").groupBy("day", "host").agg(F.sum("n").alias("delta"))
    entries = running_entries(lines, registry).withColumn("added", F.col("previous_hits").isNull())
    start = registry.select("host", "hit_count", "status", F.lit(False).alias("added"))
    calendar = F.array(*[F.lit(r.day) for r in counts.select("day").distinct().collect()])
    until = F.lead("day").over(Window.partitionBy("host").orderBy(F.col("day").asc_nulls_first()))
    snapshots = (entries.unionByName(start, allowMissingColumns=True).withColumn("until", until)
                 .withColumn("at", F.explode(F.filter(calendar, lambda d: (F.col("day").isNull() | (d >= F.col("day")))
                                                      & (F.col("until").isNull() | (d < F.col("until"))))))
                 .select(F.col("at").alias("day"), "host", "hit_count", "status",
                         (F.col("added") & (F.col("at") == F.col("day"))).alias("added")))
    replace_days(spark, days, snapshots, f"{root}/snapshots")
    kept = spark.read.parquet(f"{root}/snapshots").join(F.broadcast(days), "day", "left_semi")
    figures = kept.groupBy("day").agg(F.count("host").alias("hosts"),
                                      F.coalesce(F.sum("hit_count"), F.lit(0)).alias("total_hits"),
                                      F.count_if("added").alias("hosts_added"))
    replace_days(spark, days, figures, f"{root}/history")
    SnapshotStore(spark, f"{root}/published").commit(last, ["snapshots", "history"])
