"""License scans: phrases that name a license, and blocks of text that quote a license.

Quotes are found by an exact set-similarity join. Its left side are the blocks of all texts, parted at
empty lines; its right side are the paragraphs of the license texts in ``license_texts`` and a few short
notices, the templates. Both are sets of adjacent word pairs, so that words count only where they stand
together in their order. A block matches a template when it holds at least ``CONTAINMENT`` of its pairs.

The pairs are ordered by how often they occur in all documents, rarest first. A block that contains
enough of a template must hold one of the template's first few pairs (the prefix), and blocks are
joined to templates on these alone. It must also be long enough, and have enough pairs left behind the
first one that both share. Only what passes these filters is compared in full.

The templates are a fixed part of the library, so their side of the join is small at any number of
documents. Only Spark's own expressions are used.
"""

from __future__ import annotations

import json
import math
import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfeat.session import new_run_dir
from rollfeat.sources.tables import read_table, write_parquet

CONTAINMENT = 0.8
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A block ends at an empty line; other line breaks wrap it, as notices also break lines behind a closing mark.
BLOCK_END = r"\n[ \t\r]*\n"

PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
#: Short wordings that are no part of a license text.
NOTICES = {
    "all-rights-reserved": "All rights reserved.",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
}
#: Shorter paragraphs of a license text, such as headings, are no templates.
PARAGRAPH_WORDS = 20
#: Licenses with many paragraphs in common: a block counts for the one that it quotes most of, or for all that tie.
KIN = ("GPL-2.0", "GPL-3.0", "LGPL-2.1")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(WORD), F.lit(0))


def _pairs(words: Column) -> Column:
    """Adjacent words, joined by a space."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), lambda a, b: F.concat(a, F.lit(" "), b))


def _strings(values: list[str]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table from rows held by the plan itself."""
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def templates() -> list[tuple[str, set[str]]]:
    """(license, word pairs) of every notice and every paragraph of a license text."""
    found = list(NOTICES.items())
    for file in sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        blocks = re.split(BLOCK_END, file.read_text("utf-8"))
        found += [(file.name.removesuffix(".txt"), b) for b in blocks if len(re.findall(WORD, b.lower())) >= PARAGRAPH_WORDS]
    worded = [(label, re.findall(WORD, text.lower())) for label, text in found]
    return [(label, {f"{a} {b}" for a, b in zip(words, words[1:])}) for label, words in worded]


def pair_order(docs: DataFrame, text: str = "text") -> list[str]:
    """All word pairs of the templates, those that occur least often in the documents first."""
    known = sorted(set().union(*(pairs for _, pairs in templates())))
    held = docs.select(_words(F.col(text)).alias("words")).select(F.explode(_pairs(F.col("words"))).alias("pair"))
    held = held.join(_table(docs.sparkSession, [{"pair": p} for p in known], "pair: string"), "pair")
    counts = {r.pair: r["count"] for r in held.groupBy("pair").count().collect()}
    return sorted(known, key=lambda p: (counts.get(p, 0), p))


def _phrase_places(words: Column, phrase: str) -> Column:
    """Where the words of a phrase stand one after another."""
    parts = phrase.split()
    here = lambda i: sum((F.get(words, i + k) == part).cast("int") for k, part in enumerate(parts)) == len(parts)
    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)
    return F.when(F.array_contains(words, parts[0]) & F.array_contains(words, parts[-1]), starts).otherwise(F.array().cast("array<int>"))


def _quotes(blocks: DataFrame, order: list[str], ordered: list[dict], prefixes: list[str]) -> DataFrame:
    """(digest, notices) from rows of (digest, block, pairs)."""
    spark = blocks.sparkSession
    index = [{"pair": p, "template": t["template"], "need": t["need"], "left": len(t["known"]) - i}
             for t in ordered for i, p in enumerate(t["known"][:len(t["known"]) - t["need"] + 1])]
    index = _table(spark, index, "pair: string, template: int, need: int, left: int")
    wordings = _table(spark, ordered, "template: int, label: string, need: int, known: array<string>").drop("need")
    blocks = blocks.select("digest", "block", F.array_intersect(_strings(order), "pairs").alias("held"))
    near = blocks.select("*", F.explode(F.array_intersect("held", _strings(prefixes))).alias("pair")).join(index, "pair")
    behind = F.size("held") - F.array_position("held", F.col("pair")) + 1
    near = near.where((F.size("held") >= F.col("need")) & (F.least(behind, "left") >= F.col("need"))).join(wordings, "template")
    near = near.select("digest", "block", "template", "label", "pair", "need", F.size("known").alias("size"),
                       F.array_intersect("held", "known").alias("shared"))
    # Of the prefix pairs that a block shares with a template, the first one stands for both.
    same = near.where((F.get("shared", F.lit(0)) == F.col("pair")) & (F.size("shared") >= F.col("need"))).select(
        "digest", "block", "template", "label", F.size("shared").alias("n"), (F.size("shared") / F.col("size")).alias("containment")).distinct()
    quoted = same.groupBy("digest", "block", "label").agg(F.sum("n").alias("n"), F.max("containment").alias("containment"))
    kin = F.when(F.col("label").isin(*KIN), F.lit(KIN[0])).otherwise(F.col("label"))
    rivals = quoted.groupBy("digest", "block", kin.alias("kin")).agg(
        F.max("n").alias("most"), F.collect_list(F.struct("n", "label", "containment")).alias("all"))
    best = rivals.select("digest", F.inline(F.filter("all", lambda q: q.n == F.col("most"))))
    best = best.groupBy("digest", "label").agg(F.max("containment").alias("containment"))
    return best.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("label", "containment"))).alias("notices"))


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, phrases found and licenses quoted.

    ``phrases`` has (label, word) for each place, ``notices`` (label, containment) for each license that
    a block quotes, at its best. A null or empty text has no words. Repeated rows are judged each on
    its own. Other columns are ignored.
    """
    order = pair_order(docs, text)
    place = {p: i for i, p in enumerate(order)}
    ordered = [{"template": i, "label": label, "need": math.ceil(CONTAINMENT * len(pairs)), "known": sorted(pairs, key=place.get)}
               for i, (label, pairs) in enumerate(templates())]
    prefixes = sorted({p for t in ordered for p in t["known"][:len(t["known"]) - t["need"] + 1]})

    def places(label: str) -> Column:
        return F.transform(_phrase_places(F.col("words"), PHRASES[label]),
                           lambda i: F.struct(F.lit(label).alias("label"), i.cast("long").alias("word")))
    read = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    read = read.select("id", "text", _words(F.col("text")).alias("words"))
    # Only texts with a prefix pair are taken apart and joined; the digest tells them from each other.
    likely = F.arrays_overlap(_pairs(F.col("words")), _strings(prefixes))
    read = read.select("id", "text", F.size("words").cast("long").alias("n_words"), F.flatten(F.array(*map(places, PHRASES))).alias("phrases"),
                       likely.alias("likely"))
    read = write_parquet(read.select("id", "n_words", "phrases", F.when(F.col("likely"), F.sha2("text", 256)).alias("digest"),
                                     F.when(F.col("likely"), F.col("text")).alias("text")),
                         f"{new_run_dir(docs.sparkSession, 'licenses')}/texts")
    likely = read.where(F.col("digest").isNotNull())
    blocks = likely.select("digest", F.posexplode(F.split("text", BLOCK_END)).alias("block", "text"))
    blocks = blocks.select("digest", "block", _words(F.col("text")).alias("words")).select("digest", "block", _pairs(F.col("words")).alias("pairs"))
    quoted = likely.drop("text").join(_quotes(blocks, order, ordered, prefixes), "digest", "left")
    plain = read.where(F.col("digest").isNull()).drop("text")
    return quoted.unionByName(plain, allowMissingColumns=True).select(
        F.col("id").alias(doc_id), "n_words", "phrases", F.coalesce("notices", F.array().cast(quoted.schema["notices"].dataType)).alias("notices"))


def license_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named or quoted in the documents table, with a score: the best containment, 1 for a phrase."""
    found = find_licenses(read_table(spark, data_dir, "documents"))
    labels = lambda column: F.transform(column, lambda x: x.label)
    words = F.transform("phrases", lambda p: p.word)
    joined = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    score = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("notices", lambda m: m.containment)), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"), joined(labels("phrases")).alias("base_labels"),
        joined(F.concat(labels("phrases"), labels("notices"))).alias("labels"), score.alias("score"))
