"""Many glob patterns matched against many hosts at once.

A pattern is looked up by a literal part: its whole text if it has no wildcard, else its longer
literal end.  Hosts offer the same parts of themselves, so the two sides meet in an equi-join
and only these candidates are tested.  Ends at a dot are offered for every dot of a host; other
ends for each length that some pattern has.  Patterns without a literal end share one key and
are tested on every host.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.glob import glob_to_regex

WILDCARDS = "*?[\\"
INDEXED = "pattern string, kind string, part string, length int, regex string"


def lookup_part(pattern: str) -> tuple[str, str]:
    """How a pattern is looked up: ``whole``, ``head``, ``tail`` or ``any``, and the text."""
    places = [i for i, ch in enumerate(pattern) if ch in WILDCARDS]
    if not places:
        return "whole", pattern
    head = pattern[:places[0]]
    # After a set or a backslash, where the literal text begins is not told by its last sign.
    tail = pattern[places[-1] + 1:] if all(pattern[i] in "*?" for i in places) else ""
    if not head and not tail:
        return "any", ""
    return ("head", head) if len(head) > len(tail) else ("tail", tail)


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for pattern in batch["pattern"]:
            kind, part = lookup_part(pattern)
            at_dot = kind == "tail" and part[0] == "." or kind == "head" and part[-1] == "."
            certain = kind == "whole" or pattern in (f"*{part}", f"{part}*")      # the part says it all
            rows.append((pattern, kind, part, 0 if at_dot or kind in ("whole", "any") else len(part),
                         None if certain else glob_to_regex(pattern)))
        yield pd.DataFrame(rows, columns=["pattern", "kind", "part", "length", "regex"])


def _parts(host: Column, used: list[tuple[str, int]]) -> Column:
    """Structs (kind, part, length) that patterns may look the host up by."""
    def part(kind: str, text: Column, length: int = 0) -> Column:
        return F.struct(F.lit(kind).alias("kind"), text.alias("part"), F.lit(length).alias("length"))

    labels = F.split(host, r"\.", -1)
    dots = F.when(F.size(labels) > 1, F.sequence(F.lit(1), F.size(labels) - 1)).otherwise(F.array().cast("array<int>"))
    offered = {
        ("whole", 0): F.array(part("whole", host)),
        ("any", 0): F.array(part("any", F.lit(""))),
        ("head", 0): F.transform(dots, lambda i: part("head", F.concat(F.array_join(F.slice(labels, 1, i), "."), F.lit(".")))),
        ("tail", 0): F.transform(dots, lambda i: part("tail", F.concat(
            F.lit("."), F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")))),
    }
    ends = []
    for kind, length in used:
        if length:
            text = F.left(host, F.lit(length)) if kind == "head" else F.right(host, F.lit(length))
            ends.append(F.array(part(kind, text, length)))
        else:
            ends.append(offered[kind, 0])
    return F.concat(*ends)


def match_patterns(counts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Hosts and lines that each distinct pattern matches, 0 if none.

    ``counts`` has one row (host, n) per host; ``patterns`` one column ``pattern`` with the
    globs of :mod:`loglens.functions.glob`.  A host counts for every pattern it matches.
    """
    indexed = patterns.select("pattern").distinct().mapInPandas(_index, INDEXED)
    # Kinds and lengths in use: no more than a host name may have letters.
    used = sorted((r.kind, r.length) for r in indexed.select("kind", "length").distinct().collect())
    if not used:
        return patterns.select("pattern", F.lit(0).cast("bigint").alias("hosts"), F.lit(0).cast("bigint").alias("n"))
    offered = counts.select("host", "n", F.explode(_parts(F.col("host"), used)).alias("_at")).select("host", "n", "_at.*")
    matched = (offered.join(indexed, ["kind", "part", "length"])
               .where(F.col("regex").isNull() | F.regexp_like("host", F.col("regex")))
               .groupBy("pattern").agg(F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("n")))
    return (indexed.select("pattern").join(matched, "pattern", "left")
            .select("pattern", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("hosts", "n")]))
