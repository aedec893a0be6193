"""The registry as it stood at any moment: messages judged by the entry of their time.

Messages and registry updates of a host are ordered by time inside short time slots.  What a
slot starts with comes from one summary per host and slot, so the messages of a busy host are
spread over as many tasks as there are slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.sources.messages import MESSAGE_ID

# Length of a time slot.
SLOT_SECONDS = 60

ATTRIBUTES = ["hit_count", "status"]


def _slot(ts: str) -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(SLOT_SECONDS * 1_000_000)).cast("bigint")


def registry_as_of(messages: DataFrame, registry: DataFrame, puts: DataFrame) -> DataFrame:
    """Every message with the registry entry of its host at its timestamp.

    ``messages`` holds topic, partition, offset, timestamp, host and any further columns;
    repeated deliveries are removed.  ``registry`` (host, hit_count, status) is the state before
    the first put.  ``puts`` (put_id, host, hit_count, status, put_at) take effect in order of
    time, then id; one at the very time of a message counts for it.  Adds ``registered``,
    ``hit_count`` and ``status``, the last two null if the host was not registered.
    """
    setting = puts.where("hit_count is not null or status is not null")
    changes = setting.select("host", _slot("put_at").alias("_slot"), F.col("put_at").alias("timestamp"), "put_id", *ATTRIBUTES)
    before = _at_slot_start(messages, registry, changes)
    events = (messages.withColumn("_slot", _slot("timestamp"))
              .unionByName(changes, allowMissingColumns=True)
              .unionByName(before, allowMissingColumns=True))
    # The entry at the slot's start has no time and comes first; a put comes before a message
    # of the same time; copies of a message are neighbours.
    order = [F.col("timestamp").asc_nulls_first(), F.col("offset").isNotNull(), "put_id", *MESSAGE_ID]
    in_slot = Window.partitionBy("host", "_slot").orderBy(*order)
    so_far = in_slot.rowsBetween(Window.unboundedPreceding, 0)
    entry = [F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ATTRIBUTES]
    held = F.max(F.col("offset").isNull()).over(so_far)
    copy = F.lag(F.struct(*MESSAGE_ID)).over(in_slot).eqNullSafe(F.struct(*MESSAGE_ID))
    kept = [c for c in messages.columns]
    return (events.select(*kept, held.alias("registered"), *entry, copy.alias("_copy"))
            .where(F.col("offset").isNotNull() & ~F.col("_copy")).drop("_copy"))


def _at_slot_start(messages: DataFrame, registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Entry of every registered host at the start of each slot in which it has messages."""
    def latest(column: str) -> F.Column:
        return F.max(F.when(F.col(column).isNotNull(), F.struct("timestamp", "put_id", column)))[column].alias(column)

    reached = changes.groupBy("host", "_slot").agg(*[latest(c) for c in ATTRIBUTES]).withColumn("_put", F.lit(True))
    start = registry.select("host", F.lit(None).cast("bigint").alias("_slot"), *ATTRIBUTES, F.lit(True).alias("_put"))
    asked = (messages.select("host", _slot("timestamp").alias("_slot")).distinct()
             .join(registry.select("host").union(changes.select("host")).distinct(), "host", "left_semi"))
    steps = asked.withColumn("_asked", F.lit(True)).unionByName(reached.unionByName(start), allowMissingColumns=True)
    earlier = (Window.partitionBy("host").orderBy(F.col("_slot").asc_nulls_first())
               .rangeBetween(Window.unboundedPreceding, -1))
    return (steps.select("host", "_slot", "_asked", F.max("_put").over(earlier).alias("_held"),
                         *[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in ATTRIBUTES])
            .where("_asked and _held").drop("_asked", "_held"))
