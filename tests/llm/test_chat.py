"""Formatted conversations read back as they were, whatever their texts hold."""

from __future__ import annotations

import hashlib
import random
import time

from pyspark.sql import functions as F

from rollfeat.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"


def _expected(rows):
    """(turns, text under the mask) of each conversation."""
    chats = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1], r[2] or "", r[3] or "")):
        chats.setdefault(conv, []).append((role or "", text or ""))
    return {c: (t, "".join(x for r, x in t if r == "assistant")) for c, t in chats.items()}


def test_round_trip(spark):
    """Made-up turns full of the template's own marks and escapes."""
    rng = random.Random(1)
    bits = ["<|", "|>", "<|>", "<", ">", "|", "\\", "\\p", "\\b", "<|assistant|>", "é", "😀", "\n", "ok ", ""]
    text = lambda: rng.choice([None, "".join(rng.choices(bits, k=rng.randrange(9)))])
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", "a|>\\b", ">a<", "<", None]), text())
            for c in range(60) for t in range(rng.randrange(1, 9))]
    rows += [(1, 0, "user", "again"), (1, 0, "user", "again"), (1, None, "assistant", "first"), (None, 0, "assistant", "no id")]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("turns", F.lit("a name used inside"))
    out = chat.format_conversations(frame)
    read = out.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                      chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    expected = _expected(rows)
    assert {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in read} == expected
    digests = {r.conv_id: r for r in chat.conversation_digests(frame).collect()}
    for conv, (turns, loss) in expected.items():
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert (digests[conv].n_turns, digests[conv].turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (digests[conv].loss_chars, digests[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_adjacent_turns_of_a_role_are_merged(spark):
    turns = spark.createDataFrame([(1, 2, "user", "c"), (1, 0, "user", "a"), (1, 1, "user", "b"), (1, 3, "assistant", "d")], SCHEMA)
    row = chat.format_conversations(turns).first()
    assert row.formatted == "<|user|>a<|>b<|>c<|assistant|>d"
    assert [tuple(s) for s in row.loss_spans] == [(len(row.formatted) - 1, 1)]


def test_a_conversation_of_many_turns(spark):
    """Made-up turns; the time must not grow with their square."""
    turns = spark.range(100_000).select(
        F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when((F.col("id") < 50_000) & (F.col("id") % 3 == 0), "user").otherwise("assistant").alias("role"), F.concat(F.lit("é|"), "id").alias("text"))
    started = time.monotonic()
    row = chat.conversation_digests(turns).first()
    assert time.monotonic() - started < 60
    loss = "".join(f"é|{i}" for i in range(100_000) if i >= 50_000 or i % 3)
    assert (row.n_turns, row.loss_sha256) == (100_000, hashlib.sha256(loss.encode()).hexdigest())


def test_empty_table(spark):
    assert chat.conversation_digests(spark.createDataFrame([], SCHEMA)).collect() == []
