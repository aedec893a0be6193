"""Periodic runs against a direct search, on made-up texts of few different words."""

from __future__ import annotations

import random

import numpy as np

from loglens.llm import periodic_runs
from loglens.llm.periodic_runs import CommonExtensions


def runs_by_hand(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_common_extensions_of_all_pairs():
    rng = np.random.default_rng(1)
    ids = np.append(rng.integers(1, 3, 150), 9)
    ids[60:140] = np.resize(ids[60:67], 80)
    a, b = (x.ravel() for x in np.meshgrid(np.arange(151), np.arange(151)))
    a, b = a[a != b], b[a != b]
    want = []
    for i, j in zip(a, b):
        n = 0
        while max(i, j) + n < 151 and ids[i + n] == ids[j + n]:
            n += 1
        want.append(n)
    assert CommonExtensions(ids)(a, b).tolist() == want


def test_runs_of_texts(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "STEP_POSITIONS", 50)
    rng = random.Random(4)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "x a b a b a b a b y", "a a a a a\x1ca"]
    for _ in range(60):
        n, kinds = rng.choice([20, 90, 400]), rng.choice([1, 2, 40])
        words = [rng.choice("pqrs") * rng.randint(1, kinds) for _ in range(n)]
        start = rng.randrange(n)
        period = 1 + (n - start) // rng.randint(3, 9)
        texts.append(rng.choice(" \t").join(words[:start] + [words[start + i % period] for i in range(n - start)]))
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(3, "b", "clash"), (None, "c " * 6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = periodic_runs.periodic_runs(docs.coalesce(1)).collect()
    assert [r.doc_id for r in got] == [r[0] for r in rows]
    for row, (_, text, _) in zip(got, rows):
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = runs_by_hand(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
