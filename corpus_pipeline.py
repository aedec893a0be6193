"""From raw documents to a training mix, one stored stage after the other.

``run(spark, data_dir)`` reads ``documents`` and returns the mix.  Every stage is written
to the session's shared work folder and read back, so a lost executor never repeats more
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.llm import stages
from loglens.llm.common import stored
from loglens.sources.tables import read_table

STAGES = [
    ("language identification", stages.keep_known_languages),
    ("near-duplicate removal", stages.keep_one_of_near_duplicates),
    ("benchmark decontamination", stages.drop_benchmark_leaks),
    ("secret redaction", stages.redact_secrets),
    ("source mixing", stages.mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
