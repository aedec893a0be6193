"""Word jobs over received text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import words
from loglens.sources import tables


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.tokenize(tables.socket_lines(spark, data_dir))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.word_counts(tables.socket_lines(spark, data_dir))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the jobs above return; the test suite compares each job with it.

_TOKENS = """CASE WHEN line = '' THEN ['']
            WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(line, ' '), ' ') END"""

TOKENIZE_SQL = f"""
WITH t AS (SELECT received_at, {_TOKENS} AS toks FROM socket_lines)
SELECT received_at, i::INTEGER AS pos, toks[i] AS word
FROM t, LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS i)"""

WORD_COUNTS_SQL = f"""
WITH t AS (SELECT unnest({_TOKENS}) AS word FROM socket_lines)
SELECT word, count(*) AS n FROM t GROUP BY 1"""

PER_SECOND_WORD_COUNTS_SQL = f"""
WITH t AS (SELECT date_trunc('second', received_at) AS second_start, unnest({_TOKENS}) AS word
           FROM socket_lines)
SELECT second_start, word, count(*) AS n FROM t GROUP BY 1, 2"""
