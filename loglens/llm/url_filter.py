"""URL filtering with a cascade of Bloom filters.

The first filter holds the listed keys.  It also reports some keys of the corpus that are
not listed; those false positives go into a second filter, the listed keys that the second
reports into a third, and so on until nobody is reported wrongly.  Because the levels are
built over every key that occurs in the corpus, membership is exact for all of them, and a
URL is judged by testing a few bits, without a join.

Everything runs as built-in expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.bits import bit_is_set, packed_words, words_literal
from loglens.llm.common import stored

MOST_HASHES = 4     # more would save bits, but make the tested expression longer
MOST_LISTED = 1 << 20     # hosts whose filter fits into the tested expression
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the URLs of a host and its subdomains whose path begins so."""

    verdict: str
    host: str
    path: str

    @property
    def key(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

def host_of(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty without one and for null."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path after the host, up to ``?`` or ``#``; empty without a ``://`` and for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass
class Level:
    bits: Column
    size: int
    hashes: int
    seed: int

    def positions(self, key: Column) -> list[Column]:
        first, second = (F.pmod(F.xxhash64(key, F.lit(2 * self.seed + i)), F.lit(self.size)) for i in (0, 1))
        return [F.pmod(first + second * i, F.lit(self.size)) for i in range(self.hashes)]

    def reports(self, key: Column) -> Column:
        return reduce(lambda a, b: a & b, [bit_is_set(self.bits, p) for p in self.positions(key)])


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels that tell exactly which keys of ``universe`` are ``listed``.

    Both have one string column ``key``; nulls and repeats are ignored.  The first level is
    sized by the ratio of listed to other keys, the others for one false positive in two.
    """
    inside = stored(listed.dropna().distinct(), "cascade-listed")
    outside = stored(universe.dropna().distinct().join(inside, "key", "left_anti"), "cascade-others")
    levels: list[Level] = []
    others = outside.count()
    while (count := inside.count()) > 0:
        rate = min(0.5, max(1e-9, count / max(1, others))) if not levels else 0.5
        hashes = min(MOST_HASHES, max(1, round(math.log2(1 / rate))))
        size = max(64, math.ceil(-hashes * count / math.log(1 - rate ** (1 / hashes))))
        level = Level(F.lit(None), size, hashes, len(levels))
        positions = inside.select(F.explode(F.array(*level.positions(F.col("key")))).alias("pos"))
        level.bits = words_literal(packed_words(positions), size)
        levels.append(level)
        inside, outside = stored(outside.where(level.reports(F.col("key"))), f"cascade-{len(levels)}"), inside
    return levels


def is_listed(key: Column, levels: list[Level]) -> Column:
    """Exact membership of a key that was in the universe: it is listed if the first level
    to deny it is an even one, counted from 1, or if an odd number of levels all report it."""
    answer = F.lit(len(levels) % 2 == 1)
    for number in reversed(range(len(levels))):
        answer = F.when(levels[number].reports(key), answer).otherwise(F.lit(number % 2 == 1))
    return F.coalesce(answer, F.lit(False))


def judge(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", rules: tuple[Rule, ...] = RULES,
          unwanted_hosts: DataFrame | None = None, most_listed: int = MOST_LISTED) -> DataFrame:
    """Verdict on every URL.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (key of the longest rule that fits,
    else null) and ``verdict``, ``allow`` or ``block``.  Where no rule fits, the hosts listed in
    ``unwanted_hosts`` (one column ``host``, in lower case) are blocked and all others allowed.  A
    null URL and one without ``://`` have an empty host and path and are allowed.  If more than
    ``most_listed`` unwanted hosts occur in the URLs, they are looked up by a join instead of a filter.
    """
    urls = pages.select(F.col(id_column).alias("page_id"), host_of(F.col(url_column)).alias("host"),
                        path_of(F.col(url_column)).alias("path"))
    # A rule can only fit the part of the URL that is as long as the rule itself.
    shapes = sorted({(len(r.key), r.host.count(".") + 1, len(r.path)) for r in rules}, reverse=True)
    parts = [F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length))
             for _, labels, length in shapes]
    keys = urls.select(F.explode(F.array(*parts)).alias("key")).distinct()
    hosts = urls.select(F.col("host").alias("key")).distinct()
    spark = pages.sparkSession
    cascade = {verdict: build_cascade(spark.createDataFrame([(r.key,) for r in rules if r.verdict == verdict],
                                                            "key string"), keys) for verdict in ("allow", "block")}
    unwanted = F.lit(False)
    if unwanted_hosts is not None:
        # Only hosts of the corpus can be asked for.
        named = stored(hosts.join(unwanted_hosts.select(F.col("host").alias("key")), "key", "left_semi"), "unwanted-hosts")
        if named.count() <= most_listed:
            unwanted = is_listed(F.col("host"), build_cascade(named, hosts))
        else:
            urls = urls.join(named.select(F.col("key").alias("_named")), F.col("host") == F.col("_named"), "left")
            unwanted = F.col("_named").isNotNull()

    def fit(key: Column) -> Column:
        ruled = (F.when(is_listed(key, cascade["allow"]), F.lit("allow"))
                 .when(is_listed(key, cascade["block"]), F.lit("block")))
        return F.struct(key.alias("rule"), ruled.alias("verdict"))

    longest = F.get(F.filter(F.transform(F.array(*parts), fit), lambda x: x["verdict"].isNotNull()), F.lit(0))
    default = F.when(unwanted, F.lit("block")).otherwise(F.lit("allow"))
    return (urls.withColumn("fit", longest)
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", default).alias("verdict")))
