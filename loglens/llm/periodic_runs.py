"""Stretches of a text where the same words return again and again.

A run is a stretch of words with a smallest period q (words q apart are equal) that is at least
four periods and six words long and cannot be extended.  Every such run holds two equal words q
apart at a multiple of 3q, so only this grid of positions is looked at, for each period; how far
a run reaches to both sides is the longest common extension (LCE) of two positions.

LCE queries use a difference cover: of any two positions, both become sampled ones after the
same few steps.  Only sampled suffixes are sorted, and the common part of two of them is a
range minimum over the common parts of neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import WORD_PATTERN

# Any two positions have a distance that two members of the cover have too, modulo PERIOD.
PERIOD, COVER = 13, (0, 1, 3, 9)

LEAST_WORDS, LEAST_PERIODS = 6, 4

# Words handled together, and grid positions looked at in one step.
GROUP_WORDS = 1 << 18
STEP_POSITIONS = 1 << 21

SCHEMA = "doc_id string, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _meeting_steps() -> np.ndarray:
    """Steps after which two positions with given remainders are both sampled."""
    return np.array([[min(d for d in range(PERIOD) if (a + d) % PERIOD in COVER and (b + d) % PERIOD in COVER)
                      for b in range(PERIOD)] for a in range(PERIOD)])


class CommonExtensions:
    """Longest common extensions in ``ids``, positive numbers whose last occurs only once."""

    def __init__(self, ids: np.ndarray):
        n = len(ids)
        self.ids = ids
        self.steps = _meeting_steps()
        at = np.flatnonzero(np.isin(np.arange(n) % PERIOD, COVER))
        self.sample = np.full(n, -1)            # place of a position among the samples
        self.sample[at] = np.arange(len(at))
        # Order of the samples by their next PERIOD words, then by twice as many, and so on.
        words = np.concatenate([ids, np.zeros(PERIOD, ids.dtype)])[at[:, None] + np.arange(PERIOD)]
        levels = [_ranks(list(words.T))]
        reach = PERIOD
        while levels[-1].max() < len(at):
            levels.append(_ranks([levels[-1], self._rank_at(at + reach, levels[-1])]))
            reach *= 2
        self.rank = levels[-1] - 1
        order = np.argsort(self.rank)
        self.table = [self._neighbours(at[order[:-1]], at[order[1:]], levels)]
        while 1 << len(self.table) < len(order):
            last, half = self.table[-1], 1 << (len(self.table) - 1)
            self.table.append(np.minimum(last[:-half], last[half:]))

    def _rank_at(self, position: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        inside = position < len(self.ids)
        return np.where(inside, ranks[self.sample[np.where(inside, position, 0)]], 0)

    def _neighbours(self, a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common words of sampled suffixes, from the ranks of ever shorter stretches."""
        common = np.zeros(len(a), np.int64)
        for k in reversed(range(len(levels))):
            left = self._rank_at(a + common, levels[k])
            common += np.where((left > 0) & (left == self._rank_at(b + common, levels[k])), PERIOD << k, 0)
        return common + self._compare(a + common, b + common, np.full(len(a), PERIOD))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common words, compared one by one up to ``most``."""
        common = np.zeros(len(a), np.int64)
        going = np.arange(len(a))
        for step in range(PERIOD):
            going = going[most[going] > step]
            i, j = a[going] + step, b[going] + step
            going = going[(np.maximum(i, j) < len(self.ids)) & (self.ids.take(i, mode="clip") == self.ids.take(j, mode="clip"))]
            if not len(going):
                break
            common[going] += 1
        return common

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from the different positions ``a`` and ``b`` on."""
        steps = self.steps[a % PERIOD, b % PERIOD]
        common = self._compare(a, b, steps)
        far = np.flatnonzero(common == steps)
        x = self.rank[self.sample[a[far] + steps[far]]]
        y = self.rank[self.sample[b[far] + steps[far]]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            mine = level == k
            row = self.table[k]
            common[far[mine]] += np.minimum(row[low[mine]], row[high[mine] - (1 << int(k))])
        return common


def _ranks(columns: list[np.ndarray]) -> np.ndarray:
    """Ranks from 1 of rows given by columns, the first one first; equal rows share a rank."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    for column in columns:
        ordered = column[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new) + 1
    return ranks


def _grid(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods to look at, for texts at ``starts`` with ``sizes`` words."""
    most = sizes // LEAST_PERIODS
    period = np.arange(most.sum()) - np.repeat(np.cumsum(most) - most, most) + 1
    start, size = np.repeat(starts, most), np.repeat(sizes, most)
    stride = period * (LEAST_PERIODS - 1)
    count = -(-(size - period) // stride)
    total = np.cumsum(count)
    row = 0
    while row < len(period):
        until = max(row + 1, int(np.searchsorted(total, total[row] - count[row] + STEP_POSITIONS, "right")))
        n = count[row:until]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(start[row:until], n) + nth * np.repeat(stride[row:until], n), np.repeat(period[row:until], n)
        row = until


def runs_in(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) in texts that lie in ``ids`` with a number of its own before,
    between and after them; sorted by start and period."""
    found = []
    for at, period in _grid(starts, sizes):
        alike = np.flatnonzero(ids[at] == ids[at + period])
        at, period = at[alike], period[alike]
        beside = (ids[at - 1] == ids[at - 1 + period]) | (ids[at + 1] == ids[at + 1 + period])
        found.append(np.stack([at[beside], period[beside]]))
    at, period = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
    if not len(at):
        return np.empty((0, 3), np.int64)
    end = at + period + CommonExtensions(ids)(at, at + period)
    last = len(ids) - 1
    begin = at - CommonExtensions(ids[::-1].copy())(last - (at - 1), last - (at + period - 1))
    long = end - begin >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    runs = np.stack([begin[long], end[long], period[long]], axis=1)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run is also found with multiples of its period.
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _find(ids: list[int], texts: list[list[str]]) -> pd.DataFrame:
    sizes = np.array([len(words) for words in texts])
    starts = np.cumsum(sizes + 1) - sizes
    words = np.concatenate([np.empty(0, object), *[np.array(w, dtype=object) for w in texts]])
    codes, known = pd.factorize(words)
    line = np.zeros(int(sizes.sum()) + len(texts) + 1, np.int64)
    own = np.concatenate([[0], starts + sizes])
    line[own] = len(known) + 1 + np.arange(len(own))
    is_word = np.ones(len(line), bool)
    is_word[own] = False
    line[is_word] = codes + 1
    runs = runs_in(line, starts, sizes)
    # Words inside a run, from its second period on.
    inside = np.zeros(len(line) + 1, np.int64)
    np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
    np.add.at(inside, runs[:, 1], -1)
    kept = np.cumsum(inside[:-1]) == 0
    of_text = np.searchsorted(runs[:, 0], np.append(starts, len(line)))
    rows = []
    for i, (doc_id, text) in enumerate(zip(ids, texts)):
        mine = runs[of_text[i]:of_text[i + 1]]
        listed = [{"start": int(a - starts[i]), "length": int(b - a), "period": int(q)} for a, b, q in mine]
        if listed:
            text = np.array(text, dtype=object)[kept[starts[i]:starts[i] + sizes[i]]]
        rows.append((doc_id, listed, " ".join(text)))
    return pd.DataFrame(rows, columns=["doc_id", "runs", "collapsed"])


def _find_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    split = re.compile(WORD_PATTERN).findall
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            words = split(text)
            if size and size + len(words) > GROUP_WORDS:
                yield _find(ids, texts)
                ids, texts, size = [], [], 0
            ids.append(doc_id)
            texts.append(words)
            size += len(words)
        if ids:
            yield _find(ids, texts)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every document (doc_id, text).

    Returns doc_id, ``runs`` (start word from 0, length and period in words, sorted by start and
    period) and ``collapsed``: the words of the text joined by a space, with only the first period
    left of every run.  A null text counts as empty; a document without runs has an empty list.
    Repeated ids give a row each, a null id stays null.
    """
    # Ids travel as text, as pandas has no whole numbers with nulls.
    texts = docs.selectExpr("cast(doc_id as string) as doc_id", "coalesce(text, '') as text")
    return texts.mapInPandas(_find_all, SCHEMA).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
