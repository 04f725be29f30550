"""Benchmark decontamination: find short test items inside documents of any length.

A test item leaks when a document holds at least ``CONTAINMENT`` of the item's distinct five-word
shingles. An item of fewer words is one shingle of all its words, so a document must hold it as it is.
Characters of scripts that are written without spaces count as words. Jaccard similarity is useless
for such a search (a long document shares almost nothing with a short item), so it estimates
containment from the item's side only:

1. Each item keeps a MinHash sketch: for each of ``PERMUTATIONS`` hash orders, its first shingle.
   Documents are looked up in an index of these alone, and the share of an item's sketch that a
   document holds is an unbiased estimate of the containment.
2. Items are partitioned by size, in powers of two of their shingle count. A document too short to
   hold the required share of a partition's smallest item is not compared with that partition.
3. Pairs whose estimate reaches half the threshold are candidates, verified by exact shingle
   containment. An item held at the threshold misses that mark with a probability below 1e-5.

Items travel to the tasks in blocks of at most ``BLOCK_SHINGLES`` shingles, so what is broadcast is
bounded however large the benchmark is; the documents are scanned once per block and never
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfeat.llm import hashing
from rollfeat.sources.tables import read_table

CONTAINMENT = 0.8
PERMUTATIONS = 32
BLOCK_SHINGLES = 1_000_000
_FILTER_BITS = 24
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def _spaced(texts: pa.Array) -> pa.Array:
    """The texts with spaces around each character of a script that has none."""
    return pc.replace_substring_regex(texts, _UNSPACED, r" \1 ")


def _sketch(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that come first in some hash order, and in how many orders each does."""
    seeds = hashing.mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64))
    first, orders = np.unique([int(np.argmin(hashing.mix(shingles ^ seed))) for seed in seeds], return_counts=True)
    return shingles[first], orders


class SketchIndex:
    """Sketches of test items, by shingle."""

    def __init__(self, items: list[int], shingles: list[np.ndarray]):
        sketches = [_sketch(s) for s in shingles]
        keys = np.concatenate([first for first, _ in sketches])
        order = np.argsort(keys, kind="stable")
        self.items = np.repeat(items, [len(first) for first, _ in sketches])[order]
        self.least_size = 1 << (np.frexp(np.repeat([len(s) for s in shingles], [len(first) for first, _ in sketches]))[1] - 1)[order]
        self.orders = np.concatenate([orders for _, orders in sketches])[order]
        self.keys, self.start = np.unique(keys[order], return_index=True)
        self.start = np.append(self.start, len(keys))
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def candidates(self, hashes: np.ndarray, rows: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, item) wherever a text, given by its shingles, seems to hold half the threshold; ordered by row."""
        lengths = np.bincount(rows)
        near = self.seen[hashes >> np.uint64(64 - _FILTER_BITS)]
        hashes, rows = hashes[near], rows[near]
        place = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        found = self.keys[place] == hashes
        held = np.unique(rows[found] * len(self.keys) + place[found])
        rows, place = held // len(self.keys), held % len(self.keys)
        # One line per (text, item, shared shingle of the sketch).
        count = self.start[place + 1] - self.start[place]
        entry = np.repeat(self.start[place] - np.cumsum(count) + count, count) + np.arange(count.sum())
        rows = np.repeat(rows, count)
        roomy = lengths[rows] >= threshold * self.least_size[entry]
        rows, entry = rows[roomy], entry[roomy]
        width = int(self.items.max()) + 1
        pairs, pair = np.unique(rows * width + self.items[entry], return_inverse=True)
        likely = pairs[np.bincount(pair, self.orders[entry], len(pairs)) >= PERMUTATIONS * threshold / 2]
        return likely // width, likely % width


class ItemBlock:
    """A bounded set of test items, given as (id, words of a shingle, distinct shingles), for containment search."""

    def __init__(self, items: list[tuple[object, int, np.ndarray]]):
        self.ids = [item_id for item_id, _, _ in items]
        self.shingles = [shingles for _, _, shingles in items]
        self.indexes = {}
        for width in sorted({w for _, w, _ in items}):
            members = [i for i, (_, w, _) in enumerate(items) if w == width]
            self.indexes[width] = SketchIndex(members, [self.shingles[i] for i in members])

    def matches(self, texts: pa.Array, threshold: float) -> Iterator[tuple[int, list[int], np.ndarray]]:
        """(row, items, containments) for texts that hold ``threshold`` of an item's shingles."""
        texts = _spaced(texts)
        for width, index in self.indexes.items():
            for hashes, rows in hashing.block_shingles(texts, width):
                likely, items = index.candidates(hashes, rows, threshold)
                for row in np.unique(likely):
                    own = items[slice(*np.searchsorted(likely, [row, row + 1]))]
                    text = np.unique(hashes[slice(*np.searchsorted(rows, [row, row + 1]))])
                    containment = np.array([np.isin(self.shingles[i], text, assume_unique=True).mean() for i in own])
                    leaks = containment >= threshold
                    if leaks.any():
                        yield int(row), own[leaks].tolist(), containment[leaks]


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(item, words of a shingle, distinct shingles as bytes) for each item with a word."""
    for batch in batches:
        words = list(hashing.text_words(_spaced(batch.column(1))))
        worded = [i for i, w in enumerate(words) if len(w)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(worded, pa.int64())),
             pa.array([min(len(words[i]), hashing.SHINGLE_WORDS) for i in worded], pa.int32()),
             pa.array([np.unique(hashing.shingle_hashes(words[i])).tobytes() for i in worded], pa.binary())], ["item", "width", "shingles"])


def item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[ItemBlock]:
    """Hash the items in Spark and pack them, as they arrive, into bounded blocks."""
    schema = T.StructType([T.StructField("item", items.schema[item_id].dataType), T.StructField("width", T.IntegerType()),
                           T.StructField("shingles", T.BinaryType())])
    block, filled = [], 0
    for row in items.select(F.col(f"`{item_id}`"), F.col(f"`{text}`")).distinct().mapInArrow(_item_shingles, schema).toLocalIterator():
        shingles = np.frombuffer(row.shingles, np.uint64)
        if block and filled + len(shingles) > BLOCK_SHINGLES:
            yield ItemBlock(block)
            block, filled = [], 0
        block.append((row.item, row.width, shingles))
        filled += len(shingles)
    if block:
        yield ItemBlock(block)


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
               text: str = "text", threshold: float = CONTAINMENT) -> DataFrame:
    """Every (document, item) with at least ``threshold`` of the item's shingles in the document.

    Returns the two ids, named as given, and ``containment``. Null texts and texts without a word match
    nothing. Repeated documents are reported once per row, repeated items once. Other columns are ignored.
    """
    spark = docs.sparkSession
    schema = T.StructType([T.StructField("doc", docs.schema[doc_id].dataType),
                           T.StructField("item", items.schema[item_id].dataType),
                           T.StructField("containment", T.DoubleType())])
    item_type = items.select(f"`{item_id}`").limit(0).toArrow().schema.field(0).type

    def search(broadcast) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = broadcast.value
            for batch in batches:
                found = [(row, block.ids[i], c) for row, items, containment in block.matches(batch.column(1), threshold)
                         for i, c in zip(items, containment)]
                rows, ids, containments = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(ids, item_type), pa.array(containments, pa.float64())],
                    ["doc", "item", "containment"])
        return run

    texts = docs.select(f"`{doc_id}`", f"`{text}`")
    found = spark.createDataFrame([], schema)
    for block in item_blocks(items, item_id, text):
        found = found.union(texts.mapInArrow(search(spark.sparkContext.broadcast(block)), schema))
    return found.toDF(doc_id, item_id, "containment")


def drop_leaking(docs: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text",
                 threshold: float = CONTAINMENT) -> DataFrame:
    """The documents, with all their columns, that hold no item at the threshold. A null text holds none and stays."""
    def clean(broadcast) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for row, _, _ in broadcast.value.matches(batch.column(text), threshold):
                    keep[row] = False
                yield batch.filter(pa.array(keep))
        return run

    for block in item_blocks(items, item_id, text):
        docs = docs.mapInArrow(clean(docs.sparkSession.sparkContext.broadcast(block)), docs.schema)
    return docs


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
