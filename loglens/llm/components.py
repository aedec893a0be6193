"""Connected components of a graph given as a table of links.

Links are first merged inside each partition with a union-find, which turns chains and
dense groups into stars.  Alternating "large star" and "small star" steps then link every
node to the smallest node it can reach.  Each step is an aggregate and an equi-join whose
link side Spark can split, so a node with very many links does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import work_root

LINKS = "src long, dst long"


def _find(parent: dict[int, int], node: int) -> int:
    root = node
    while parent.get(root, root) != root:
        root = parent[root]
    while parent.get(node, node) != root:
        parent[node], node = root, parent[node]
    return root


def _merge_locally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links of each batch by one link from every node to its smallest."""
    for batch in batches:
        parent: dict[int, int] = {}
        for a, b in zip(batch["src"].tolist(), batch["dst"].tolist()):
            ra, rb = _find(parent, a), _find(parent, b)
            parent[max(ra, rb)] = parent.setdefault(min(ra, rb), min(ra, rb))
        stars = [(node, _find(parent, node)) for node in list(parent)]
        yield pd.DataFrame([(a, b) for a, b in stars if a != b], columns=["src", "dst"],
                           dtype="int64")


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step.  Links point from the larger to the smaller node.

    Large: the neighbours above a node move to its smallest neighbour.  Small: a node
    and its neighbours below move to the smallest of them.
    """
    if large:
        links = links.union(links.select(F.col("dst"), F.col("src"))).toDF("src", "dst")
    least = (links.groupBy("src").agg(F.min("dst").alias("least"))
             .select(F.col("src").alias("node"), F.least("src", "least").alias("least")))
    joined = links.join(least, links.src == least.node)
    if large:
        moved = joined.where("dst > src").select("dst", "least")
    else:
        moved = joined.select("dst", "least").union(least.select("node", "least"))
    return moved.toDF("src", "dst").where("src <> dst").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` has two long columns (any names), in any direction, repeats and self-links
    allowed; links with a null end are ignored.  Returns ``node`` and ``component``, the
    smallest node reachable.  Nodes that are the smallest of their own component, alone or
    not, are not returned.
    """
    work_root(links.sparkSession)
    links = links.toDF("src", "dst").where("src <> dst").mapInPandas(_merge_locally, LINKS)
    links = links.distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.toDF("node", "component")
        before = state
        links = _star(_star(links, large=True), large=False).checkpoint()
