"""The trie of conversation starts against one built with plain dictionaries."""

from __future__ import annotations

import hashlib
import random

import pytest

from cobbler.llm import prefixes


def plain(turns, more=()):
    convs = {c: [] for c in more}
    for conv, turn, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[1] is not None, t[1] or 0)):
        convs.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, said in convs.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(conv)
    out = []
    for node, convs_in in members.items():
        under = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in under if not any(len(m) > len(n) and m[:len(n)] == n for m in members)]
        ends = ",".join(str(c) for c in sorted(convs_in) if len(convs[c]) == len(node))
        out.append((min(convs_in), len(node), min(members[node[:-1]]) if node else None, len(convs_in),
                    sum(1 for n in under if len(n) == len(node) + 1), len(leaves),
                    sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in under if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_turns() -> list[tuple]:
    """Made-up chats: few distinct openings, many equal conversations, and odd rows."""
    rng = random.Random(3)
    turns = []
    for conv in range(120):
        length = 2 if conv % 3 == 0 else rng.randrange(1, 6)
        for turn in range(length):
            said = "hello there" if conv % 3 == 0 else f"line {rng.randrange(2)}"
            turns.append((conv, turn, "user" if turn % 2 == 0 else "assistant", said))
    return turns + [(200, None, "user", "first"), (200, 0, None, None), (200, 1, "", ""), (None, 0, "user", "lost"),
                    (201, 0, "user", "word " * 20_000), (-7, 0, "user", "below zero")]


@pytest.mark.parametrize("shard", [50_000, 10])
def test_same_trie_as_a_plain_one(spark, monkeypatch, shard):
    monkeypatch.setattr(prefixes, "SHARD_ROWS", shard)
    monkeypatch.setattr(prefixes, "ENDS_AT_ONCE", 7)
    turns = made_up_turns()
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(5)
    silent = spark.createDataFrame([(300,), (5,), (301,)], "conv_id long")
    found = prefixes.prefix_trie(rows, silent)
    assert sorted(map(tuple, found.collect()), key=str) == plain(turns, (300, 301))


def test_empty_table_and_clashing_columns(spark):
    turns = spark.createDataFrame(made_up_turns(), "conv_id long, turn int, role string, text string").selectExpr(
        "*", "1 as path", "2 as words", "3 as shard")
    assert prefixes.prefix_trie(turns.limit(0)).count() == 0
    assert prefixes.prefix_trie(turns).columns == prefixes.COLUMNS
