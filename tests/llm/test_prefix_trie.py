"""The trie of conversations against plain dictionaries of all prefixes."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from rollfeat.llm import prefix_trie


def _plain(conversations):
    """Nodes of {conv_id: [(role, text)]}, each prefix looked at by itself."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    below = {}
    for prefix in members:
        for depth in range(len(prefix) + 1):
            below.setdefault(prefix[:depth], []).append(prefix)
    children = {prefix: [p for p in below[prefix] if len(p) == len(prefix) + 1] for prefix in members}
    saved = {prefix: (len(convs) - 1) * len(prefix[-1][1].encode()) if prefix else 0 for prefix, convs in members.items()}
    return sorted((
        min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), len(children[prefix]),
        sum(not children[p] for p in below[prefix]), sum(saved[p] for p in below[prefix]),
        sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix)).encode()).hexdigest())
        for prefix, convs in members.items())


def _table(spark, conversations):
    rows = [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def _found(turns, ids=None):
    return sorted(tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect())


def test_nodes_equal_plain_prefixes(spark):
    """Made-up chats: shared openings, exact copies, chats within others, and ones of many column blocks."""
    rng = random.Random(5)
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "hi", "né", "ok then", "a" * 50]))
    chats, pool = {}, []
    for conv in rng.sample(range(1000), 120):
        start = rng.choice(pool)[:rng.randrange(40)] if pool and rng.random() < 0.8 else []
        chats[conv] = start + [say() for _ in range(rng.choice([0, 0, 1, 2, 9]))]
        pool.append(chats[conv])
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    turns = _table(spark, chats).withColumns({"conv": F.lit(1), "block": F.lit(2), "path": F.lit("x")})
    assert _found(turns.repartition(5), ids) == _plain(chats)


def test_many_ends_at_one_node(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE", 7)
    chats = {c: [("user", "hello")] * (c % 2) for c in range(1, 100)}
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert _found(_table(spark, chats), ids) == _plain(chats)


def test_nulls_and_repeated_turns(spark):
    rows = [(1, 2, "user", "b"), (1, None, "user", None), (1, 2, "user", "b"), (2, 0, "user", ""), (None, 1, "user", "lost"), (3, 1, None, "x")]
    found = _found(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert found == _plain({1: [("user", ""), ("user", "b"), ("user", "b")], 2: [("user", "")], 3: [("", "x")]})


def test_no_turns(spark):
    assert _found(spark.createDataFrame([], "conv_id long, turn long, role string, text string")) == []
