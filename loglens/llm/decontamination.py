"""Benchmark decontamination by size-partitioned MinHash containment search.

A test item is far shorter than most documents that leak it, so their Jaccard similarity
is tiny however complete the leak is.  What counts is containment: the share of the item's
shingles that the document holds.  The shingles with an item's smallest hashes are a
random sample of it, so the number of them found in a document estimates containment
whatever the document's length.

Items are partitioned by size.  Each partition gets its own sketch length and number of
hits to reach, chosen so that a true leak is missed with a probability below ``MISS``.
Documents that reach it are verified by exact containment.

Items are searched for in blocks of bounded size against all documents, which are never
shuffled.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W_]+")
SHINGLE_WORDS = 5
MISS = 1e-6
FACTOR = np.uint64(0x9E3779B97F4A7C15)
FOUND = "doc_id long, item_id long, containment double, shared_shingles long"


def shingles_of(words: np.ndarray) -> np.ndarray:
    """Distinct 64-bit codes of the word shingles; fewer words than five make one.

    ``words`` are numbers of known words from 1; shingles with an unknown word (0) are left
    out, as no item has them.
    """
    if not len(words):
        return np.zeros(0, dtype=np.uint64)
    width = min(SHINGLE_WORDS, len(words))
    rows = np.lib.stride_tricks.sliding_window_view(words, width)
    codes = np.full(len(rows), width, dtype=np.uint64)
    for column in rows.T:
        codes = (codes ^ column.astype(np.uint64)) * FACTOR
        codes ^= codes >> np.uint64(29)
    return np.unique(codes[rows.all(axis=1)])


def sketch_plan(size: int, containment: float) -> tuple[int, int]:
    """Sketch length and hits to reach for items of up to ``size`` shingles: the shortest
    sketch with two hits or more that misses a leak with a probability below ``MISS``."""
    for length in range(2, size):
        missed = [math.comb(length, hits) * containment ** hits * (1 - containment) ** (length - hits)
                  for hits in range(length + 1)]
        if missed[0] + missed[1] < MISS:
            least = max(h for h in range(2, length + 1) if sum(missed[:h]) < MISS)
            return length, least
    return size, 1


class ItemIndex:
    """Word numbers, shingles and sketches of one block of test items."""

    def __init__(self, items: list[tuple[int, str]], containment: float):
        self.containment, self.word_ids = containment, {}
        self.shingles, self.least = [], []
        sketched: dict[int, list[int]] = defaultdict(list)
        self.ids = []
        for item_id, text in items:
            words = [self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in WORDS.findall(text.lower())]
            shingles = shingles_of(np.array(words, dtype=np.int64))
            if not len(shingles):
                continue
            partition = 1 << (len(shingles) - 1).bit_length()
            length, least = sketch_plan(partition, containment)
            mixed = (shingles ^ (shingles >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            for code in shingles[np.argsort(mixed)[:length]].tolist():
                sketched[code].append(len(self.ids))
            self.ids.append(item_id)
            self.shingles.append(set(shingles.tolist()))
            self.least.append(min(least, max(1, math.floor(containment * len(shingles)))))
        self.sketched = dict(sketched)
        self.codes = np.array(sorted(sketched), dtype=np.uint64)

    def contained_in(self, text: str) -> list[tuple[int, float, int]]:
        """Items whose shingles the text holds to the wanted share."""
        get = self.word_ids.get
        shingles = shingles_of(np.array([get(w, 0) for w in WORDS.findall(text.lower())], dtype=np.int64))
        if not len(shingles) or not len(self.codes):
            return []
        at = np.minimum(np.searchsorted(self.codes, shingles), len(self.codes) - 1)
        hits = Counter(i for code in shingles[self.codes[at] == shingles].tolist() for i in self.sketched[code])
        found, held = [], None
        for item, count in hits.items():
            if count >= self.least[item]:
                held = held or set(shingles.tolist())
                shared = len(self.shingles[item] & held)
                if shared >= self.containment * len(self.shingles[item]):
                    found.append((self.ids[item], shared / len(self.shingles[item]), shared))
        return found


def find_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_id_column: str = "item_id", item_text_column: str = "text", containment: float = 0.8,
               items_per_block: int = 50_000) -> DataFrame:
    """Test items found in documents: ``doc_id``, ``item_id``, ``containment`` and the
    number of ``shared_shingles``.

    Words are runs of letters and digits in lower case.  Items and documents of fewer than
    five words are one shingle, so such an item is only found in a document with the same
    words.  Null and wordless texts match nothing.  Items with equal ids are each searched
    for; repeated documents are each reported.
    """
    items = items.select(F.col(item_id_column).cast("long").alias("item_id"),
                         F.col(item_text_column).alias("text")).where("text is not null")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    blocks = max(1, math.ceil(items.count() / items_per_block))
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("containment", pa.float64()),
                        ("shared_shingles", pa.int64())])

    def search(block: int) -> DataFrame:
        held = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = ItemIndex([(row.item_id, row.text) for row in held.collect()], containment)

        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id, *found) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns))
                        for found in index.contained_in(text or "")]
                columns = list(zip(*rows)) if rows else [[]] * len(schema)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        return texts.mapInArrow(leaks, FOUND)

    return reduce(DataFrame.union, [search(block) for block in range(blocks)])
