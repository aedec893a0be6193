"""Rotated log files as text: reads numbered by line, and text writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.text import numbered_lines
from loglens.session import work_root


BYTE_ORDER_MARK = "\ufeff"


def read_rotated_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read text files as (file_name, line_no, line), lines numbered from 1 in each file.

    Only LF ends a line, so a carriage return before it stays.  A large file is read by
    several tasks: each block numbers its own lines and starts where the block before it
    ended.  Spark's line reader takes off a leading byte-order mark; the three bytes then
    missing from a file's size tell where to put it back.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    work_root(spark)
    rows = (reader.text(path)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_size").alias("_size"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
            .checkpoint())      # line numbers must not change between the two uses
    in_file = Window.partitionBy("file_name")       # one row per block
    earlier = in_file.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    lost = F.col("_size") - F.sum("_bytes").over(in_file)       # 1 less without a final LF
    blocks = (rows.groupBy("file_name", "_block", "_size")
              .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"),
                   F.sum(F.octet_length("line") + 1).alias("_bytes"))
              .select("file_name", "_block", "_first", lost.isin(2, 3).alias("_marked"),
                      F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before")))
    line_no = (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("bigint")
    return (rows.drop("_size").join(blocks, ["file_name", "_block"])
            .withColumn("line_no", line_no)
            .select("file_name", "line_no",
                    F.when(F.col("_marked") & (F.col("line_no") == 1), F.concat(F.lit(BYTE_ORDER_MARK), "line"))
                    .otherwise(F.col("line")).alias("line")))


def stream_rotated_files(spark: SparkSession, path: str, glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming form of :func:`read_rotated_files`: new files only, each once.  A stream
    cannot number the lines of a split file, so each file is read whole."""
    reader = spark.readStream
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_name"), *numbered_lines("value")))


def write_text(lines: DataFrame, path: str, column: str = "line",
               mode: str = "errorifexists") -> None:
    """Write one column as plain text, one row per line, failing if ``path`` exists."""
    lines.select(column).write.mode(mode).text(path)


def write_uploads(uploads: DataFrame, path: str) -> None:
    """Store the ``content`` of every upload as a text file in its own folder
    ``upload_id=<id>``.  A missing last line end is added; an empty text makes no file."""
    text = F.col("content")
    ended = F.when(text.endswith("\n"), F.left(text, F.length(text) - 1)).otherwise(text)
    (uploads.where(text != "").select("upload_id", ended.alias("value"))
     .write.option("lineSep", "\n").partitionBy("upload_id").text(path))


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Lines of stored uploads: upload_id, line_no, line.  An upload may lie in several
    part files, whose names follow its order."""
    lines = read_rotated_files(spark, path).withColumn(
        "upload_id", F.regexp_extract("file_name", "upload_id=(-?[0-9]+)", 1).cast("bigint"))
    files = lines.groupBy("upload_id", "file_name").agg(F.max("line_no").alias("_lines"))
    earlier = Window.partitionBy("upload_id").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file_name", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    return (lines.join(starts, "file_name")
            .select("upload_id", (F.col("line_no") + F.col("_before")).alias("line_no"), "line"))
