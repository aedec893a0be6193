"""Prefix trie of conversations: which beginnings they share, and what sharing saves.

Turns become numbers, and conversations rows of a matrix, padded to the same width.  In sorted
order the rows of a node are neighbours: a node of depth d begins where any of the first d
columns changes, and one sum over the rows between such places gives its figures.

A long conversation is several rows of ``WIDTH`` turns, each with a key for all turns before it.
Rows are spread over tasks by ranges of that key, so a beginning that very many conversations
share is cut anywhere; parts of the same node are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import stored
from loglens.llm.turns import numbered_turns

WIDTH = 16
NODE = ["depth", "key1", "key2"]
PARTS = ("depth bigint, key1 bigint, key2 bigint, parent1 bigint, parent2 bigint, conv_id bigint, n_convs bigint, "
         "chars bigint, before bigint, shared bigint, leaves bigint")


def _matrix(column: pa.ListArray, filled: np.ndarray) -> np.ndarray:
    """Lists as rows, padded with zeros."""
    out = np.zeros(filled.shape, np.int64)
    out[filled] = column.flatten().to_numpy()
    return out


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Figures of every node for the rows of each batch."""
    for batch in batches:
        if not len(batch):
            continue
        width = np.diff(batch["ids1"].offsets.to_numpy())
        filled = np.arange(WIDTH) < width[:, None]
        ids1, ids2, chars = (_matrix(batch[c], filled) for c in ("ids1", "ids2", "chars"))
        start = np.stack([batch[c].to_numpy() for c in ("block", "key1", "key2")], axis=1)
        keys = [*start.T, *(ids[:, i] for i in range(WIDTH) for ids in (ids1, ids2))]
        order = np.lexsort(keys[::-1])
        filled, ids1, ids2, chars, start = (a[order] for a in (filled, ids1, ids2, chars, start))
        conv, before, shared, leaves = (batch[c].to_numpy()[order] for c in ("conv_id", "before", "shared", "leaves"))

        changed = np.ones((len(batch), WIDTH), bool)
        changed[1:] = (ids1[1:] != ids1[:-1]) | (ids2[1:] != ids2[:-1])
        changed[1:, 0] |= (start[1:] != start[:-1]).any(axis=1)
        changed = np.logical_or.accumulate(changed, axis=1)
        reached1 = np.bitwise_xor.accumulate(np.column_stack([start[:, 1], ids1]), axis=1)
        reached2 = np.bitwise_xor.accumulate(np.column_stack([start[:, 2], ids2]), axis=1)
        passed = before[:, None] + np.cumsum(chars, axis=1) - chars
        found = []
        for i in range(int(width.max())):
            rows = np.flatnonzero(changed[:, i])
            figures = [start[rows, 0] * WIDTH + i + 1, reached1[rows, i + 1], reached2[rows, i + 1], reached1[rows, i],
                       reached2[rows, i], np.minimum.reduceat(conv, rows), np.diff(np.append(rows, len(batch))),
                       chars[rows, i], passed[rows, i], np.add.reduceat(shared, rows), np.add.reduceat(leaves, rows)]
            found.append(np.stack(figures)[:, filled[rows, i]])
        columns = np.concatenate(found, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in PARTS.split(", ")])


def _spread(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange("block", "key1", "key2", F.get("ids1", F.lit(0)), "conv_id").mapInArrow(_nodes, PARTS)


def _rows(turns: DataFrame) -> DataFrame:
    """Matrix rows of numbered turns: lists of ``WIDTH`` turns with the key of all before."""
    # Numbers depend on the place too, so that turns in another order give another key.
    one = F.xxhash64("place", "role", "text")
    two = F.xxhash64(F.lit("second"), "place", "role", "text").bitwiseOR(F.lit(1))
    numbers = turns.select("conv_id", F.floor((F.col("place") - 1) / WIDTH).alias("block"),
                           F.struct("place", one.alias("id1"), two.alias("id2"), F.length("text").cast("bigint").alias("chars")).alias("t"))
    blocks = numbers.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list("t")).alias("t"), F.bit_xor("t.id1").alias("x1"), F.bit_xor("t.id2").alias("x2"),
        F.sum("t.chars").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def so_far(value: Column) -> Column:
        return F.coalesce(value.over(earlier), F.lit(0)).cast("bigint")

    return blocks.select("conv_id", "block", so_far(F.bit_xor("x1")).alias("key1"), so_far(F.bit_xor("x2")).alias("key2"),
                         so_far(F.sum("n")).alias("before"), F.col("t.id1").alias("ids1"), F.col("t.id2").alias("ids2"),
                         F.col("t.chars").alias("chars"), "x1", "x2", "n")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trie of ``turns`` (conv_id, turn, role, text) with all ids of ``conversations`` (conv_id),
    which may have no turns.

    Returns the nodes and the ends.  A node is a distinct sequence of first turns: ``depth``,
    ``key1``, ``key2`` identify it, ``conv_id`` is its smallest member, ``parent_conv_id`` that of
    its parent, ``n_convs`` counts members and ``n_children`` children; ``n_leaves`` and
    ``saved_tokens`` cover its subtree: nodes without children, and the characters that members
    other than the smallest need not store.  The root has depth 0.  The ends tell for each conversation
    the node of all its turns.  Null roles and texts count as empty, null ids are left out, and
    without conversations there are no nodes.
    """
    known = conversations.select("conv_id").where("conv_id is not null").distinct()
    rows = stored(_rows(numbered_turns(turns.where("conv_id is not null"))), "trie-rows")
    zero = F.lit(0).cast("bigint")
    nodes = stored(_spread(rows.withColumns({"shared": zero, "leaves": zero})).groupBy(*NODE).agg(
        *[F.min(c).alias(c) for c in ("parent1", "parent2", "conv_id", "chars", "before")],
        F.sum("n_convs").alias("n_convs")), "trie-nodes")
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent1").alias("key1"),
                             F.col("parent2").alias("key2")).agg(F.count(F.lit(1)).alias("n_children"))

    # A conversation is the smallest member of the nodes from some depth on, and of no other; what
    # lies above is stored with a smaller one.  A leaf belongs to its smallest member.
    total = rows.groupBy("conv_id").agg(F.sum("n").alias("all"), F.bit_xor("x1").alias("key1"), F.bit_xor("x2").alias("key2"),
                                        F.sum(F.size("ids1")).alias("depth"))
    owned = (nodes.join(children, NODE, "left").groupBy("conv_id")
             .agg(F.min("before").alias("above"), F.count_if(F.col("n_children").isNull()).alias("leaves")))
    convs = stored(known.join(total, "conv_id", "left").join(owned, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, zero).alias(c) for c in (*NODE, "leaves")],
        F.coalesce("above", "all", zero).alias("shared")), "trie-conversations")

    weights = convs.select("conv_id", "shared", "leaves")
    sums = (_spread(rows.join(weights, "conv_id")).groupBy(*NODE)
            .agg(F.sum("shared").alias("shared"), F.sum("leaves").alias("n_leaves")))
    root = (convs.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum("shared").alias("shared"),
                      F.greatest(F.sum("leaves"), F.lit(1)).alias("n_leaves"))
            .where("n_convs > 0").withColumns({**{c: zero for c in (*NODE, "before")}, "parent1": F.lit(None).cast("bigint"),
                                               "parent2": F.lit(None).cast("bigint")}))
    full = nodes.drop("chars").join(sums, NODE).unionByName(root).join(children, NODE, "left")
    parents = nodes.select(*NODE, "conv_id").unionByName(root.select(*NODE, "conv_id")).select(
        (F.col("depth") + 1).alias("depth"), F.col("key1").alias("parent1"), F.col("key2").alias("parent2"),
        F.col("conv_id").alias("parent_conv_id"))
    own = weights.select("conv_id", F.col("shared").alias("own"))
    saved = F.col("shared") - F.col("own") - (F.col("n_convs") - 1) * F.col("before")
    result = full.join(own, "conv_id").join(parents, ["depth", "parent1", "parent2"], "left").select(
        *NODE, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves",
        saved.alias("saved_tokens"))
    return result, convs.select("conv_id", *NODE)
