"""Near-duplicate groups against all pairs compared by brute force; signatures against true similarity."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log

import numpy as np
from pyspark.sql import functions as F

from rollfeat.llm import neardup


def _weights(text):
    words = re.findall(r"[a-z0-9]+", (text or "").lower())
    width = min(5, len(words))
    counts = Counter(tuple(words[i:i + width]) for i in range(len(words) - width + 1)) if words else {}
    return {k: 1 + log(n) for k, n in counts.items()}


def _similarity(a, b):
    shared = sum(min(w, b.get(k, 0)) for k, w in a.items())
    total = sum(a.values()) + sum(b.values()) - shared
    return shared / total if total else 0.0


def _brute_groups(docs):
    weights = [_weights(t) for _, t in docs]
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(docs)):
        for j in range(i):
            if (docs[i][1] or "") == (docs[j][1] or "") or _similarity(weights[i], weights[j]) >= 0.8:
                root[max(find(i), find(j))] = min(find(i), find(j))
    groups = {}
    for i, (doc_id, _) in enumerate(docs):
        groups.setdefault(find(i), []).append(doc_id)
    return sorted(sorted(g) for g in groups.values())


def _made_up(rng, families, copies):
    """Made-up texts: originals with copies that differ in a growing number of words."""
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    docs = []
    for _ in range(families):
        base = [word() for _ in range(rng.choice([3, 40, 200]))] * rng.choice([1, 1, 2])
        for k in range(copies):
            words = list(base)
            for _ in range(rng.choice([0, 1, k])):
                words[rng.randrange(len(words))] = word()
            docs.append((len(docs), " ".join(words)))
    rng.shuffle(docs)
    return docs


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    elements = rng.integers(0, 2 ** 63, 400).astype(np.uint64)
    for size, shift in ((2, 1), (40, 8), (300, 100)):
        a, b = np.sort(elements[:size]), np.sort(elements[shift:shift + size])
        weights = dict(zip(elements.tolist(), 1 + 2 * rng.random(400)))
        x, y = (a, np.array([weights[e] for e in a.tolist()])), (b, np.array([weights[e] / 1.2 + .2 for e in b.tolist()]))
        agree = (neardup.dart_minhash(*x, 4000) == neardup.dart_minhash(*y, 4000)).mean()
        assert abs(agree - neardup.weighted_jaccard(x, y)) < 0.035


def test_groups_equal_brute_force(spark):
    docs = _made_up(random.Random(11), families=12, copies=8)
    docs += [(900, None), (901, ""), (902, "..."), (903, "one"), (904, "One."), (905, docs[0][1]), (905, docs[0][1])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumns({
        "node": F.lit("a name the operator uses itself"), "a.b": F.lit(1)})
    found = {}
    for row in neardup.near_duplicate_groups(frame).collect():
        found.setdefault(row.group_id, []).append(row.doc_id)
    assert sorted(sorted(g) for g in found.values()) == _brute_groups(docs)
    assert all(min(g) == group_id for group_id, g in found.items())
    kept = neardup.drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(found)



def test_one_large_group(spark):
    """A bucket with more texts than are compared pairwise still becomes one group."""
    rng = random.Random(2)
    base = [str(rng.random()) for _ in range(300)]
    docs = [(i, " ".join(base[:i] + [str(i)] + base[i + 1:])) for i in range(120)]
    groups = neardup.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.group_id, r.group_size) for r in groups} == {(0, 120)}


def test_near_texts_that_are_far_from_the_large_group_s_centre(spark):
    """Made-up copies of one text, and texts that are near to one of the copies only."""
    rng = random.Random(5)
    base = [str(rng.random())[2:] for _ in range(400)]
    docs = []
    for i in range(60):
        copy = base[:5 * i] + [f"a{i}", f"b{i}"] + base[5 * i + 2:]
        far = list(copy)
        for k in range(8):
            far[(5 * i + 30 + 37 * k) % 400] = f"c{i}x{k}"
        docs += [(2 * i, " ".join(copy)), (2 * i + 1, " ".join(far))]
    found = {}
    for row in neardup.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect():
        found.setdefault(row.group_id, []).append(row.doc_id)
    assert sorted(sorted(g) for g in found.values()) == _brute_groups(docs)


def test_null_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = neardup.near_duplicate_groups(spark.createDataFrame([(None, "a b"), (3, "a b"), (None, "c")], schema)).collect()
    assert {tuple(r) for r in rows} == {(None, 3, 2), (3, 3, 2), (None, None, 1)}
    assert neardup.near_duplicate_groups(spark.createDataFrame([], schema)).collect() == []
    assert neardup.drop_near_duplicates(spark.createDataFrame([], schema)).collect() == []
