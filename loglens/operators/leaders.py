"""Busiest hosts of any range of days from one small summary per day.

A summary keeps the hosts above a fixed share of the day's lines, and the day's total.  The
share bounds its size (at most ``1 / share`` hosts) and the error: over a range, all the lines
that summaries left out for a host add up to less than that share of the range's total.
Summaries of parts of a period add up to the summary of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hosts with a smaller share of a day's lines are left out of its summary.
LEAST_SHARE = 0.0005


def daily_summaries(counts: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Summaries of ``counts`` (day, host, n): one row per day with its ``total`` and
    ``leaders``, an array of (host, n)."""
    totals = counts.groupBy("day").agg(F.sum("n").alias("total"))
    leading = (counts.join(F.broadcast(totals), "day").where(F.col("n") >= F.col("total") * least_share)
               .groupBy("day").agg(F.collect_list(F.struct("host", "n")).alias("leaders")))
    return totals.join(leading, "day").select("day", "total", "leaders")


def all_ranges(summaries: DataFrame) -> DataFrame:
    """Every range from a summarised day to the same or a later one."""
    days = summaries.agg(F.collect_set("day").alias("days"))        # one date per summary
    return (days.select(F.explode("days").alias("first_day"), "days")
            .select("first_day", F.explode("days").alias("last_day")).where("first_day <= last_day"))


def range_leaders(summaries: DataFrame, ranges: DataFrame, share: float = 0.01,
                  least_share: float = LEAST_SHARE) -> DataFrame:
    """Hosts with at least ``share`` of the lines of each range (first_day, last_day).

    ``n`` is at most ``least_share`` of the total below the exact count.  No host with ``share``
    of the lines is missing, none below ``share - least_share`` is listed.
    """
    days = ranges.select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    held = days.join(summaries, "day")
    totals = held.groupBy("first_day", "last_day").agg(F.sum("total").alias("total"))
    counts = (held.select("first_day", "last_day", F.inline("leaders"))
              .groupBy("first_day", "last_day", "host").agg(F.sum("n").alias("n")))
    return (counts.join(totals, ["first_day", "last_day"])
            .where(F.col("n") >= F.col("total") * (share - least_share))
            .select("first_day", "last_day", "host", "n", "total"))
