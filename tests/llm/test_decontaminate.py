"""Benchmark items found in documents, against a brute-force search over word tuples."""

from __future__ import annotations

import random
import re

from rollfeat.llm import decontaminate
from rollfeat.sources.tables import read_table


def _shingles(words, width):
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def _words(text):
    """Chinese, Japanese and Thai characters stand for words of their own."""
    return re.findall(r"[\u0e00-\u0e7f\u3040-\u30ff\u4e00-\u9fff]|[0-9a-z\x80-\u0dff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(docs, items, threshold=0.8):
    found = set()
    for item_id, item in items:
        width = min(5, len(_words(item)))
        need = _shingles(_words(item), width) if width else set()
        for doc_id, text in docs:
            if need and len(need & _shingles(_words(text), width)) >= threshold * len(need):
                found.add((doc_id, item_id))
    return found


def test_matches_brute_force_around_the_threshold(spark):
    """Made-up texts: items copied whole, with a few words changed, or cut short."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    items = [(i, " ".join(word() for _ in range(rng.choice([5, 9, 30, 90])))) for i in range(40)]
    docs = [(0, None), (1, ""), (2, "too short")]
    for i in range(150):
        words = rng.choice(items)[1].split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(len(words))] = word()
        around = [word() for _ in range(rng.choice([0, 5, 800]))]
        docs.append((10 + i, " ".join(around + words[rng.choice([0, 0, 2]):] + around).upper()))
    docs.append((10, docs[3][1]))
    items += [(99, None), (98, "four words are few"), items[0]]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    got = [(r.doc_id, r.item_id) for r in found.collect()]
    assert set(got) == _brute(docs, items)
    assert 40 < len(got) < 200


def test_short_items_and_scripts_without_spaces(spark):
    """Made-up items of one to four words must stand in a text as they are; characters count as words where spaces are missing."""
    items = [(1, "Paris"), (2, "to be"), (3, "to be, or not"), (4, "你好"), (5, "今天天气很好我们去公园"),
             (6, "สวัสดี ok"), (7, "?!"), (8, "ひらがな")]
    docs = [(1, "in PARIS."), (2, "be to, be"), (3, "x to be or not x"), (4, "我你好吗"), (5, "你不好"),
            (6, "我说今天天气很好我们去公园吧"), (7, "สวัสดีok"),
            (8, "parisian"), (9, None), (10, "?!"), (11, "ひら がな")]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == _brute(docs, items) >= {(1, 1), (4, 4), (6, 5), (11, 8)}


def test_an_item_inside_a_very_long_text(spark):
    item, filler = " ".join(f"q{i}" for i in range(40)), " ".join(f"w{i % 9973}" for i in range(300_000))
    docs = spark.createDataFrame([(1, f"{filler} {item} {filler}"), (2, filler)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.find_leaks(docs, items).collect()] == [(1, 7, 1.0)]


def test_several_blocks_give_the_same(spark, small_dir, monkeypatch):
    docs, items = read_table(spark, small_dir, "documents"), read_table(spark, small_dir, "benchmark")
    whole = {tuple(r) for r in decontaminate.find_leaks(docs, items).collect()}
    monkeypatch.setattr(decontaminate, "BLOCK_SHINGLES", 500)
    assert {tuple(r) for r in decontaminate.find_leaks(docs, items).collect()} == whole
    assert {(d, i) for d, i, _ in whole} == _brute([(r.doc_id, r.text) for r in docs.collect()],
                                                   [(r.item_id, r.text) for r in items.collect()])
    kept = decontaminate.drop_leaking(docs.withColumn("item_id", docs.doc_id), items)
    assert kept.columns == [*docs.columns, "item_id"]
    assert kept.count() == docs.count() - len({d for d, _, _ in whole})


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_leaks(docs, items).collect() == []
    assert decontaminate.find_leaks(docs, items).columns == ["doc_id", "item_id", "containment"]
