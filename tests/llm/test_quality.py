"""Quality statistics against plain Python counts; robust outliers on made-up and stored documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from rollfeat.llm import quality
from rollfeat.sources.tables import read_table


def _plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_python():
    """Made-up texts of few symbols, so that lines and windows repeat often."""
    rng = random.Random(4)
    texts = ["", None, " \n\t", "a\rb\x0bc\n\n a", "é&é\n é&é\né&é", "x " * 9, "\n".join(["a b c d e f"] * 3)]
    texts += ["".join(rng.choices(["a ", "b ", "é", "\n", "# ", " ", "a b a b c d ", "\r\n"], k=rng.choice([5, 60, 900])))
              for _ in range(200)]
    got = quality.count_statistics(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(list(r.values())[:5]) for r in got] == [_plain_counts(t) for t in texts]


def test_outliers_are_rejected_and_ordinary_documents_kept(spark):
    """Made-up documents in two languages, a few of them full of symbols; one source is null."""
    rng = random.Random(7)
    rows = []
    for i in range(900):
        long = i % 2
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 5) + 5 * long)) 
                 for _ in range(100 if i % 50 == 7 else rng.choice([12, 60, 400]))]
        if i % 50 == 7:
            words = [w + "***" for w in words]
        rows.append((i, " ".join(words), "long" if long else "short", None if i % 3 else "web"))
    docs = spark.createDataFrame([*rows, (5000, None, None, None), (5001, "few words", "short", "web")],
                                 "doc_id long, text string, lang string, source string")
    verdicts = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert len(verdicts) == len(rows) + 2
    assert {i for i, r in verdicts.items() if not r.kept} == {i for i in range(900) if i % 50 == 7} | {5000, 5001}
    assert verdicts[5000].base_failed and verdicts[5001].base_failed and not verdicts[7].base_failed
    kept = quality.keep_good(docs.withColumn("n_words", docs.doc_id))
    assert kept.columns == [*docs.columns, "n_words"] and kept.count() == 882


def test_small_sources_are_judged_with_all_documents_of_their_language(spark):
    """Made-up documents: small sources beside a large one, and a rare language; one text of each is full of symbols."""
    rng = random.Random(9)
    text = lambda end: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) + end for _ in range(200))
    rows = [(i, text(""), "en", "large") for i in range(400)]
    rows += [(1000, text("***"), "en", "one"), (1001, text("***"), "en", "three"), (1002, text(""), "en", "three"),
             (1003, text(""), "en", "three"), (1004, text("***"), "rare", "large"), (1005, text(""), "rare", "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality.judge_quality(docs).collect() if not r.kept} == {1000, 1001, 1004}


def test_a_null_source_has_a_model_of_its_own(spark):
    """Made-up documents of one language: short words from the web, long ones from a source without a name."""
    rng = random.Random(3)
    rows = [(" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 5) + 6 * (i % 2))) for _ in range(60)), "en", i % 2) for i in range(600)]

    def medians(name):
        docs = spark.createDataFrame([(t, lang, name if long else "web") for t, lang, long in rows], "text string, lang string, source string")
        return sorted(r.model.median for r in quality.fit_groups(docs).collect())
    assert medians(None) == medians("books")


def test_stored_labels(spark, mid_dir):
    """Documents labelled good stay unless they fail the fixed limits; most of the others go."""
    verdicts = quality.quality_verdicts_job(spark, mid_dir).join(read_table(spark, mid_dir, "labels"), "doc_id").toPandas()
    good, bad = (verdicts[(verdicts.quality == q) & ~verdicts.base_failed] for q in (1, 0))
    assert good.kept.mean() >= 0.995
    assert bad.kept.mean() <= 0.2


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality.judge_quality(docs).collect() == []
    assert quality.keep_good(docs).collect() == []


def test_mixture_is_that_of_the_joined_documents():
    """Made-up vectors: 300 of a group and as many of a wider one as its weight stands for."""
    rng = np.random.default_rng(5)
    own, wider = rng.normal(0, 1, (300, 6)), rng.normal(2, 3, (quality.PRIOR_DOCS, 6))
    model = lambda x: {"median": np.median(x, axis=0), "centre": x.mean(axis=0), "covariance": np.cov(x.T, bias=True).ravel()}
    mixed, joined = quality._mixture(model(own), model(wider), 300), model(np.concatenate([own, wider]))
    assert np.allclose(mixed["centre"], joined["centre"]) and np.allclose(mixed["covariance"], joined["covariance"])
