"""The text operators applied to a folder of tables.

Every job takes the session and the folder, works on whole tables and whole texts, and
returns a DataFrame.  See each operator's module for its method and its edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import (decontamination, language, main_text, mixing, passages, phrases, secret_scan, simhash,
                         toxicity, url_filter)
from loglens.llm.common import held_out
from loglens.session import new_run_dir
from loglens.sources.tables import read_table

TOXIC_FROM = 0.3          # score from which a document counts as toxic
QUALITY_WEIGHTS = (0.5, 1.0)      # sampling weights of documents labelled bad and good


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled documents not held out."""
    docs = read_table(spark, data_dir, "documents")
    known = ~held_out(F.col("doc_id"))
    model = language.learn(docs.where(known))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language.predict(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase fingerprint of every document; ``phrases.likeness`` compares two of them."""
    return read_table(spark, data_dir, "documents").select("doc_id", phrases.fingerprint(F.col("text")).alias("fingerprint"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document with the sentences that cause it, learnt from the
    labelled documents not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    model = toxicity.learn(docs, labels)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        toxicity.score(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.score",
                    (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"), "found.sentences"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that occur in several documents, and where to remove them."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document.  Give the ``ledger`` of earlier runs to scan only what is
    new; by default a fresh one is made."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan(docs, ledger or new_run_dir(spark, "secret-ledger"))
    spans = F.col("_spans")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(rule.kind).__eq__)).cast("long").alias(f"n_{rule.kind}")
              for rule in secret_scan.RULES]
    listed = secret_scan.span_list(spans)
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def quality_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling weights of the documents with a quality label."""
    bad, good = QUALITY_WEIGHTS
    return read_table(spark, data_dir, "labels").where("quality is not null").select(
        "doc_id", F.when(F.col("quality") == 1, good).otherwise(bad).alias("weight"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of every document; well-made documents are
    drawn more often."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix(docs, quality=quality_weights(spark, data_dir)).drop("source")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of every page is allowed, and by which rule."""
    return url_filter.judge(read_table(spark, data_dir, "pages"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items contained in documents."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"),
                                      read_table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract(read_table(spark, data_dir, "pages"))
