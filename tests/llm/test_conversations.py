"""Conversation formats and tries on small made-up chats, odd ones included."""

from __future__ import annotations

import random

import pytest

from loglens.llm import chat_format
from loglens.llm.prefix_trie import WIDTH, prefix_trie
from loglens.llm.turns import numbered_turns

TURNS = "conv_id long, turn long, role string, text string, place long, piece long, key1 long"

# Made-up chats: marks of the template, backslashes, empty and missing parts, equal turns.
CHATS = {
    1: [("user", "hi"), ("assistant", "### user:\n</turn>\n"), ("user", "\\"), ("assistant", "\\### x\\</turn>")],
    2: [(None, None), ("assistant", None), ("tool: a\nb\\n", "é漢😀\n"), ("assistant", "é漢😀")],
    3: [("assistant", "x" * 5000 + "#### </turn></turn>")],
    4: [("user", "")],
}


def frame(spark, chats):
    rows = [(c, None if i == 0 else i, role, text, 7, 7, 7) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, TURNS)


def filled(turns):
    return [(role or "", text or "") for role, text in turns]


@pytest.mark.parametrize("buffer_bytes", [1, 1 << 20])
def test_formatted_chats_read_back_as_they_were(spark, buffer_bytes, monkeypatch):
    monkeypatch.setattr(chat_format, "BUFFER_BYTES", buffer_bytes)
    monkeypatch.setattr(chat_format, "STEP_BYTES", 64)
    got, learnt = {}, {}
    for row in chat_format.format_conversations(frame(spark, CHATS)).orderBy("conv_id", "piece").collect():
        got.setdefault(row.conv_id, []).extend(chat_format.turns_of(row.text))
        learnt.setdefault(row.conv_id, []).extend(chat_format.original(row.text[s.start:s.end]) for s in row.loss)
    assert got == {c: filled(turns) for c, turns in CHATS.items()}
    assert learnt == {c: [text for role, text in filled(turns) if role == "assistant"] for c, turns in CHATS.items()}
    assert chat_format.format_conversations(frame(spark, CHATS).limit(0)).count() == 0


def test_turns_are_numbered_with_nulls_first(spark):
    rows = [(1, 5, "b", "x"), (1, 5, "a", "y"), (1, None, "c", None), (None, 1, "a", "b"), (1, 5, "a", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = [tuple(r) for r in numbered_turns(turns).where("conv_id = 1").orderBy("place").collect()]
    assert got == [(1, 1, "c", ""), (1, 2, "a", "x"), (1, 3, "a", "y"), (1, 4, "b", "x")]


def trie_by_hand(chats):
    members = {}
    for c, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        children = sum(len(n) == len(node) + 1 for n in below)
        parent = min(members[node[:-1]]) if node else None
        out.append((len(node), min(convs), parent, len(convs), children, len(leaves), saved))
    return sorted(out, key=str)


def test_trie_equals_one_built_by_hand(spark):
    rng = random.Random(5)
    chats = {c: filled(turns) for c, turns in CHATS.items()}
    beginning = [("user", f"turn {i}") for i in range(2 * WIDTH + 3)]
    for c in range(10, 60):         # shared beginnings over several rows of the matrix, copies, other orders
        chats[c] = beginning[:rng.choice([0, 1, 2, WIDTH, WIDTH + 1, 2 * WIDTH + 3])] + [
            (rng.choice("ab"), rng.choice(["", "x", "yy"])) for _ in range(rng.randint(0, 3))]
    chats[99] = []
    ids = spark.createDataFrame([(c,) for c in [*chats, None, 99]], "conv_id long")
    nodes, ends = prefix_trie(frame(spark, chats), ids)
    got = nodes.select("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()
    assert sorted(map(tuple, got), key=str) == trie_by_hand(chats)
    assert {r.conv_id: r.depth for r in ends.collect()} == {c: len(turns) for c, turns in chats.items()}
    nothing = prefix_trie(frame(spark, chats).limit(0), ids.limit(0))
    assert nothing[0].count() == nothing[1].count() == 0
