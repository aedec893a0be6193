"""Pipeline stages: operators whose decisions change a table of documents.

Each stage takes documents (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) and
returns the documents it keeps, with the same columns; the last returns the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontamination, language, mixing, secret_scan, simhash
from loglens.llm.jobs import quality_weights
from loglens.session import new_run_dir
from loglens.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays unclear; documents that
    have no language yet get the one found."""
    model = language.learn(docs)
    found = language.predict(F.col("text"), model)
    return (docs.withColumn("_found", found)
            .where((F.col("_found.lang") != language.UNKNOWN) & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE))
            .withColumn("lang", F.coalesce("lang", "_found.lang")).drop("_found"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    dropped = (simhash.near_duplicates(docs).where("doc_id <> component_id")
               .select(F.col("doc_id").alias("_dropped")).distinct())
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leaked = leaks.select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["_leaked"], "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay."""
    columns = docs.columns
    found = (secret_scan.scan(docs.select("doc_id", "text"), new_run_dir(spark, "secret-ledger"))
             .where(F.size("_spans") > 0).select("_blob", "_spans").dropDuplicates(["_blob"]))
    text = secret_scan.redact(F.col("text"), F.col("_spans"))
    return (docs.withColumn("_own", F.sha2("text", 256))
            .join(found, F.col("_own") == F.col("_blob"), "left")
            .withColumn("text", F.when(F.col("_spans").isNotNull(), text).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(F.col("_spans").isNotNull(), F.length("text").cast("long"))
                        .otherwise(F.col("n_chars")))
            .select(*columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: every document taken, with its size and words taken in all epochs."""
    mixed = (mixing.mix(docs, quality=quality_weights(spark, data_dir)).where("taken > 0")
             .select("doc_id", "size", "taken").dropDuplicates(["doc_id"]))
    return docs.join(mixed, "doc_id")
