"""Word tokens and counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.tokens import tokens_of


def tokenize(lines: DataFrame, keep: tuple[str, ...] = ("received_at",)) -> DataFrame:
    """One row per token with its 1-based position in the line."""
    return (lines.select(*keep, F.posexplode(tokens_of("line")).alias("_pos", "word"))
            .select(*keep, (F.col("_pos") + 1).cast("int").alias("pos"), "word"))


def word_counts(lines: DataFrame, *keys: str) -> DataFrame:
    """Occurrences per word (and per extra grouping keys).  Partial aggregation
    combines very frequent words before the shuffle."""
    words = lines.select(*keys, F.explode(tokens_of("line")).alias("word"))
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def per_second_word_counts(lines: DataFrame) -> DataFrame:
    """Word counts per whole UTC second of arrival."""
    seconds = lines.select(F.date_trunc("second", "received_at").alias("second_start"), "line")
    return word_counts(seconds, "second_start")
