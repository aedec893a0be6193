"""Hosts that differ from a whitelisted host by one character.

Two names one edit apart agree once the edited character is taken out: deleting one
character from each, or from the longer one only, gives the same text.  Names are joined
on hashes of these shortened forms, which finds every such pair without comparing all
names, and each candidate is then checked by its edit distance.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.registry import WHITELISTED


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def shortened_forms(name: Column) -> Column:
    """Hashes of the name and of the name without each of its characters."""
    places = F.sequence(F.lit(0), F.length(name))       # place 0 takes nothing out
    return F.array_distinct(F.transform(places, lambda i: F.xxhash64(
        F.concat(F.left(name, i - 1), F.substr(name, i + 1)))))


def lookalikes(counts: DataFrame, registry: DataFrame) -> DataFrame:
    """Pairs of an unregistered host and a whitelisted host one character apart.

    ``counts`` holds (host, n) with distinct hosts.  A to Z are lower-cased before names
    are compared; names that are then equal are no pair.  Returns host, looks_like, n.
    """
    listed = (registry.where(F.col("status") == WHITELISTED)
              .select(F.col("host").alias("looks_like"), ascii_lower(F.col("host")).alias("_listed")))
    longest = listed.agg(F.max(F.length("_listed"))).first()[0]
    if longest is None:
        return counts.select("host", F.lit(None).cast("string").alias("looks_like"), "n").where(F.lit(False))
    unknown = (counts.where(F.length("host") <= longest + 1)        # longer ones are two edits away or more
               .join(registry.select("host"), "host", "left_anti")
               .withColumn("_name", ascii_lower(F.col("host"))))
    pairs = (unknown.withColumn("_form", F.explode(shortened_forms(F.col("_name"))))
             .join(listed.withColumn("_form", F.explode(shortened_forms(F.col("_listed")))), "_form")
             .where(F.levenshtein("_name", "_listed", 1) == 1))
    return pairs.select("host", "looks_like", "n").distinct()
