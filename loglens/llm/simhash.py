"""SimHash near-duplicates over word shingles.

Two 64-bit fingerprints that differ in at most ``d`` bits share at least ``8 - d`` of
their eight positional bytes.  The index posts every distinct fingerprint under joint
values of byte positions, chosen so that any two fingerprints with that many shared bytes
meet in at least one list.  Inside a list, the shared bytes of each pair are tallied, the
pairs with too few are dropped and the rest are verified by their differing bits.

Equal fingerprints are merged before the index is built.  Long lists are cut into tiles,
each pair of blocks being compared in a task of its own, and a tile returns links that
span its groups rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import stored
from loglens.llm.components import LINKS, connected_components

TILE_ROWS = 2048      # longest stretch of a posting list handled together with another
SHINGLES_AT_ONCE = 1 << 18


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text: A-Z lower-cased, shingles of words joined by one space,
    repeats included.  A bit is set if more than half of the shingle hashes have it.
    Fewer words than a shingle make one shingle; no word at all gives 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        end = min(n, start + SHINGLES_AT_ONCE)
        part = words[start:end + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) \
            if len(part) >= shingle_words else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Column of ``fingerprint_of`` values as signed longs."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def posting_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Byte positions to post under, jointly.  Of ``8 - max_bits`` shared positions at
    least half, rounded up, lie in one half of the fingerprint."""
    if not 0 <= max_bits <= 7:
        raise ValueError("the byte index covers distances of 0 to 7 bits")
    width = (8 - max_bits + 1) // 2
    return [c for half in (range(4), range(4, 8)) for c in combinations(half, width)]


def _close(one: np.uint64, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of ``others`` are within ``max_bits`` of ``one``: tally, retain, verify."""
    differing = others ^ one
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
    kept = np.flatnonzero(shared >= 8 - max_bits)
    return kept[np.bitwise_count(differing[kept]) <= max_bits]


def _spanning_links(nodes: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected in one list, found breadth first."""
    links, rest_nodes, rest = [], nodes, prints
    while len(rest) > 1:
        frontier = [(rest_nodes[0], rest[0])]
        rest_nodes, rest = rest_nodes[1:], rest[1:]
        while frontier and len(rest):
            node, value = frontier.pop()
            near = _close(value, rest, max_bits)
            if len(near):
                links += [(int(node), int(n)) for n in rest_nodes[near]]
                frontier += list(zip(rest_nodes[near], rest[near]))
                rest_nodes, rest = np.delete(rest_nodes, near), np.delete(rest, near)
    return links


def close_links(prints: DataFrame, max_bits: int = 3, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has long columns ``node`` and ``fingerprint``, both without repeats.
    """
    value = F.col("fingerprint")
    byte = [F.shiftrightunsigned(value, 8 * i).bitwiseAND(255) for i in range(8)]
    keys = []
    for number, positions in enumerate(posting_positions(max_bits)):
        key = F.lit(number).cast("long")
        for position in positions:
            key = key * 256 + byte[position]
        keys.append(key)
    posted = prints.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    long_lists = (posted.groupBy("key").count().where(F.col("count") > tile_rows)
                  .select("key", F.ceil(F.col("count") / tile_rows).alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tiles = (posted.join(long_lists, "key", "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
             .select("key", "node", "fingerprint", block.alias("own"), other.alias("other"))
             .groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
             .agg(F.collect_list("node").alias("nodes"), F.collect_list("fingerprint").alias("prints"))
             .where(F.size("nodes") > 1).select("nodes", "prints"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pair for nodes, values in zip(batch["nodes"], batch["prints"])
                     for pair in _spanning_links(np.asarray(nodes, dtype=np.int64),
                                                 np.asarray(values, dtype=np.int64).view(np.uint64),
                                                 max_bits)]
            yield pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    return tiles.mapInPandas(link, LINKS)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and ``component_id``,
    the smallest id reachable over links of at most ``max_bits`` differing bits.  Null
    and empty texts have fingerprint 0 and link like any other.  Repeated rows each
    return a row.  Rows with a null id are returned, but do not name a group.
    """
    prints = stored(docs.select(F.col(id_column).cast("long").alias("doc_id"),
                                simhash(F.col(text_column), shingle_words).alias("fingerprint")),
                    "simhash")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    links = close_links(classes.where("node is not null"), max_bits)
    groups = connected_components(links)
    named = (classes.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))
