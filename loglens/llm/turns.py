"""Turns of conversations in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.ranking import add_rank


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their ``place`` in the conversation, from 1.

    Turns are ordered by ``turn``, null first, and equal ones by role and text; null roles and
    texts become empty.  One sort spread over all tasks numbers every conversation, so a very
    long one does not have to fit a task.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    ranked = add_rank(filled, order, "_rank")
    first = ranked.groupBy("conv_id").agg(F.min("_rank").alias("_first")).withColumnRenamed("conv_id", "_conv")
    return (ranked.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")))
            .select("conv_id", (F.col("_rank") - F.col("_first") + 1).alias("place"), "role", "text"))
