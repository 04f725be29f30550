"""Near-duplicate documents by DartMinHash signatures.

Two texts are near duplicates when the weighted Jaccard similarity of their five-word shingles is at
least ``SIMILARITY``; a shingle weighs 1 + ln(its count in the text). Near duplicates of near
duplicates belong to one group.

1. Equal texts are one node of the search, so copies cost nothing beyond their own row.
2. Each node gets a signature of ``COORDINATES`` darts, cut into bands of ``ROWS``. Nodes that
   agree in a band share its bucket; at the threshold, two texts share none with a probability of
   3e-6.
3. In a bucket of up to ``ALL_PAIRS`` nodes every pair is compared. In a larger one, every node is
   compared with the bucket's centre: the node that shares most buckets with others, which is the
   text that the others vary. Pairs thus grow with the nodes, not with the square of a bucket.
4. Signatures rule out pairs that are clearly apart; the rest are verified on their whole texts.
5. Verified links are joined into groups by repeated large-star and small-star steps.
6. Large buckets with the same centre are a family. Its nodes outside its largest group are compared
   with all its nodes of other groups, so no two near nodes of a bucket stay apart. Both sides are cut
   into blocks; a task compares two blocks and returns only links that join groups, at most one per
   node, never a row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfeat.llm import hashing
from rollfeat.session import new_run_dir
from rollfeat.sources.tables import read_table, write_parquet

SIMILARITY = 0.8
ROWS = 5
ALL_PAIRS = 16
#: Nodes of a family, and bytes of their texts, that are compared at a time with as many others.
BLOCK = 512
BLOCK_BYTES = 1 << 24
COORDINATES = 160
_DART, _PLACE, _DEPTH, _TIME = hashing.mix(np.arange(11, 15, dtype=np.uint64)) | np.uint64(1)
#: Dart time is cut into spans that double in length up to 1 and then stay there.
_FIRST_SPANS = [2.0 ** -6, *(2.0 ** -k for k in range(6, 0, -1)), 1.0]


def _uniform(x: np.ndarray) -> np.ndarray:
    """Map 64-bit hashes to [0, 1)."""
    return (x >> np.uint64(11)) * 2.0 ** -53


def _poisson(mean: float) -> np.ndarray:
    """A Poisson count for each value of a hash's upper 16 bits."""
    below = np.cumsum([math.exp(-mean) * mean ** k / math.factorial(k) for k in range(16)])
    return np.searchsorted(below, np.arange(1 << 16) / (1 << 16))


_COUNTS = np.stack([_poisson(length) for length in _FIRST_SPANS]).astype(np.int8)


def weighted_shingles(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct five-word shingles of a text and their weights, 1 + ln(count)."""
    shingles, counts = np.unique(hashing.shingle_hashes(words), return_counts=True)
    return shingles, 1.0 + np.log(counts)


def dart_minhash(elements: np.ndarray, weights: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """The signature of a weighted set: per coordinate, the id of the dart that lands there first.

    Every element owns a strip as deep as its weight, cut into cells of unit depth. On each cell and
    span of time falls a Poisson number of darts, seeded by their hash, each at a hashed time, depth
    and coordinate; so two sets see the same darts wherever their strips overlap. Only the time in
    which about ``coordinates * (ln coordinates + 3)`` darts land is looked at; should a coordinate
    still be empty then, that time is doubled. Two signatures agree in a coordinate with a
    probability equal to the weighted Jaccard similarity of the sets.
    """
    levels = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(elements)), levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    cells = hashing.mix(elements[owner] + level.astype(np.uint64) * _DEPTH)
    room = weights[owner] - level
    until = coordinates * (math.log(coordinates) + 3) / weights.sum()
    while True:
        lengths = np.array(_FIRST_SPANS + [1.0] * math.ceil(until))
        starts = np.cumsum(lengths) - lengths
        span = np.repeat(np.arange(np.searchsorted(starts, until)), len(cells))
        cell = np.tile(np.arange(len(cells)), len(span) // len(cells))
        seeds = hashing.mix(cells[cell] + span.astype(np.uint64) * _DART)
        count = _COUNTS[np.minimum(span, len(_COUNTS) - 1), seeds >> np.uint64(48)]
        hit = np.repeat(np.arange(len(count)), count)
        nth = np.arange(len(hit)) - np.searchsorted(hit, hit)
        ids = hashing.mix(seeds[hit] + nth.astype(np.uint64) * _DART)
        time = starts[span[hit]] + lengths[span[hit]] * _uniform(ids * _TIME)
        depth = room[cell[hit]]
        landed = (time < until) & (_uniform(hashing.mix(ids ^ _DEPTH)) < depth)
        ids, time = ids[landed], time[landed]
        last_first = np.argsort(-time)
        signature = np.zeros(coordinates, np.uint64)
        signature[(hashing.mix(ids ^ _PLACE) % np.uint64(coordinates))[last_first]] = ids[last_first]
        if signature.all():
            return signature
        until *= 2


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two weighted sets of sorted distinct elements."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return shared / (a[1].sum() + b[1].sum() - shared)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures of the texts that have words, 16 bits of each dart's id, and the texts' lengths."""
    for batch in batches:
        rows, signatures = [], []
        for i, words in enumerate(hashing.text_words(batch.column(1))):
            if len(words):
                rows.append(i)
                signatures.append(dart_minhash(*weighted_shingles(words)).astype("<u2").tobytes())
        nodes, sizes = (column.take(pa.array(rows, pa.int64())) for column in (batch.column(0), pc.binary_length(batch.column(1))))
        yield pa.RecordBatch.from_arrays([nodes, pa.array(signatures, pa.binary()), sizes.cast(pa.int64())], ["node", "signature", "bytes"])


#: The least agreement of signatures that chance allows at the threshold (four standard errors).
_LEAST_AGREEMENT = SIMILARITY - 4 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / COORDINATES)


def _matrix(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), "<u2").reshape(-1, COORDINATES)


def _may_be_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree as far as chance allows at the threshold."""
    for batch in batches:
        a, b = _matrix(batch.column(2)), _matrix(batch.column(3))
        yield batch.select([0, 1]).filter(pa.array((a == b).mean(axis=1) >= _LEAST_AGREEMENT))


def _agreement(signature: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    return (signatures == signature).mean(axis=1)


_MEMBER = "family long, block long, other long, outside boolean, node long, root long, signature binary"


def _doubtful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of two blocks that may be near a node of the other block and of another group."""
    for batch in batches:
        for row in range(batch.num_rows):
            pair = batch.slice(row, 1)
            outside, others = (pair.column(name)[0].values for name in ("some", "others"))
            roots, signatures = others.field("root").to_numpy(), _matrix(others.field("signature"))
            near = np.stack([(roots != root) & (_agreement(signature, signatures) >= _LEAST_AGREEMENT)
                             for root, signature in zip(outside.field("root").to_numpy(), _matrix(outside.field("signature")))])
            for nodes, kept, side in ((outside, near.any(axis=1), True), (others, near.any(axis=0), False)):
                nodes = nodes.filter(pa.array(kept))
                key = [pa.repeat(pair.column(name)[0], len(nodes)) for name in ("family", "block", "other")]
                yield pa.RecordBatch.from_arrays([*key, pa.repeat(side, len(nodes)), *nodes.flatten()], [c.split()[0] for c in _MEMBER.split(", ")])


def _joining_links(members: pa.Table) -> pa.Table:
    """Links between nodes of two blocks that join their groups, the likeliest pairs tried first."""
    sides = [members.filter(pc.equal(members["outside"], side)) for side in (True, False)]
    (nodes, other_nodes), (roots, other_roots) = ([side[c].to_numpy() for side in sides] for c in ("node", "root"))
    signatures, other_signatures = (_matrix(side["signature"]) for side in sides)
    texts, other_texts = ([weighted_shingles(words) for words in hashing.text_words(side["text"])] for side in sides)
    agreement = np.array([_agreement(s, other_signatures) for s in signatures]).reshape(len(nodes), len(other_nodes))
    i, j = np.nonzero((agreement >= _LEAST_AGREEMENT) & (roots[:, None] != other_roots))
    likeliest = np.argsort(-agreement[i, j], kind="stable")
    joined, links = {}, []

    def group(root: int) -> int:
        while root in joined:
            root = joined[root]
        return root
    for x, y in zip(i[likeliest].tolist(), j[likeliest].tolist()):
        a, b = group(roots[x]), group(other_roots[y])
        if a != b and weighted_jaccard(texts[x], other_texts[y]) >= SIMILARITY:
            joined[a] = b
            links.append(sorted((nodes[x], other_nodes[y])))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose texts reach the threshold."""
    for batch in batches:
        a, b = (map(weighted_shingles, hashing.text_words(batch.column(i))) for i in (2, 3))
        keep = [weighted_jaccard(x, y) >= SIMILARITY for x, y in zip(a, b)]
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _buckets(signed: DataFrame) -> DataFrame:
    """(bucket, node, size) for the buckets that nodes share."""
    width = 2 * ROWS
    bands = signed.select("node", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(COORDINATES // ROWS - 1)),
        lambda k: F.xxhash64(k, F.substring("signature", k * width + 1, F.lit(width))))).alias("bucket"))
    sizes = bands.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return bands.join(sizes, "bucket")


def _centres(shared: DataFrame) -> DataFrame:
    """(bucket, centre) of the large buckets."""
    ties = shared.groupBy("node").agg(F.sum("size").alias("ties"))
    return (shared.where(F.col("size") > ALL_PAIRS).join(ties, "node")
            .groupBy("bucket").agg(F.max_by("node", F.struct("ties", "node")).alias("centre")))


def _candidates(shared: DataFrame, centres: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes to compare: all of a small bucket, those with the centre of a large one."""
    few = shared.where(F.col("size") <= ALL_PAIRS)
    pairs = (shared.join(centres.withColumnRenamed("centre", "other"), "bucket")
             .union(few.join(few.select("bucket", F.col("node").alias("other")), "bucket")))
    return (pairs.where("node != other")
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())


def _links_across(shared: DataFrame, centres: DataFrame, signed: DataFrame, roots: DataFrame, texts: DataFrame, work: str) -> DataFrame:
    """Links that join groups within the families of large buckets."""
    families = shared.join(centres, "bucket").select(F.col("centre").alias("family"), "node").distinct()
    members = write_parquet(families.join(roots, "node", "left").join(signed, "node").select(
        "family", "node", F.coalesce("root", "node").alias("root"), "signature", "bytes"), f"{work}/members")
    sizes = members.groupBy("family", "root").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    blocks = lambda n, b: F.greatest(F.ceil(n / BLOCK), F.ceil(b / BLOCK_BYTES))
    split = sizes.groupBy("family").agg(
        F.max(F.struct("n", "root", "bytes")).alias("main"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes")).where("main.n < n").select(
        "family", F.col("main.root").alias("main"), blocks(F.col("n") - F.col("main.n"), F.col("bytes") - F.col("main.bytes")).alias("blocks"),
        blocks(F.col("n"), F.col("bytes")).alias("other_blocks"))
    members = members.join(split, "family")
    block = lambda blocks: F.pmod(F.xxhash64("node"), blocks)
    nodes = F.collect_list(F.struct("node", "root", "signature"))
    some = (members.where("root != main").groupBy("family", "other_blocks", block(F.col("blocks")).alias("block")).agg(nodes.alias("some"))
            .select("family", "block", "some", F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_blocks") - 1)).alias("other")))
    others = members.groupBy("family", block(F.col("other_blocks")).alias("other")).agg(nodes.alias("others"))
    doubtful = write_parquet(some.join(others, ["family", "other"]).mapInArrow(_doubtful, _MEMBER), f"{work}/doubtful")
    wanted = doubtful.join(_texts_of(doubtful.select("node").distinct(), texts), "node")
    return wanted.groupBy("family", "block", "other").applyInArrow(_joining_links, "a long, b long").distinct()


def _with_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs.select("a", "b", f"{column}_a", f"{column}_b")


def _components(links: DataFrame, work: str) -> DataFrame:
    """(node, root) of every linked node that is not itself the smallest of its component."""
    spark, edges, mark, step = links.sparkSession, links.select(F.col("b").alias("u"), F.col("a").alias("v")), None, 0
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low"))
        large = (both.join(low, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(low).distinct())
        edges = write_parquet(small, f"{work}/edges-{step}")
        last, mark = mark, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == last:
            return edges.toDF("node", "root")
        step += 1


def _texts_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, text) of the given nodes."""
    # Most texts are in no pair; a table of at most 2^21 hash prefixes keeps them out of the shuffle.
    prefix = F.shiftrightunsigned("node", 43).alias("prefix")
    likely = texts.join(F.broadcast(nodes.select(prefix).distinct()), prefix == F.col("prefix"), "left_semi")
    return likely.join(nodes, "node", "left_semi").distinct()


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts reach the threshold."""
    wanted = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), texts)
    return _with_both(pairs, wanted, "text").mapInArrow(_near, "a long, b long")


def text_groups(docs: DataFrame, text: str = "text") -> DataFrame:
    """(node, root) of every text that is not the root of its group; a node is a text's 64-bit hash."""
    work = new_run_dir(docs.sparkSession, "near_duplicates")
    texts = docs.select(_node(text).alias("node"), F.col(text).alias("text"))
    signed = write_parquet(texts.mapInArrow(_sign, "node long, signature binary, bytes long").distinct(), f"{work}/signed")
    shared = write_parquet(_buckets(signed), f"{work}/shared")
    centres = write_parquet(_centres(shared), f"{work}/centres")
    pairs = _with_both(_candidates(shared, centres), signed, "signature").mapInArrow(_may_be_near, "a long, b long")
    links = _verified(write_parquet(pairs, f"{work}/pairs"), texts)
    roots = _components(write_parquet(links, f"{work}/links"), f"{work}/first")
    across = write_parquet(_links_across(shared, centres, signed, roots, texts, work), f"{work}/links-across")
    if across.isEmpty():
        return roots
    return _components(across.union(roots.select("root", "node")), f"{work}/all")


def _node(text: str) -> F.Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's group: its id, ``group_id`` (the smallest id in the group) and ``group_size``.

    One row per input row, repeated rows included. A null text counts as empty, and equal texts are
    always one group, empty ones too; texts without words have no other near duplicates. A null id
    stays null and is a group's id only where all its ids are null. Other columns are ignored.
    """
    members = docs.select(F.col(doc_id).alias("id"), _node(text).alias("node"))
    members = members.join(text_groups(docs, text), "node", "left").select("id", F.coalesce("root", "node").alias("root"))
    groups = members.groupBy("root").agg(F.min("id").alias("group_id"), F.count("*").alias("group_size"))
    return (members.join(groups.where("group_size > 1"), "root", "left")
            .select(F.col("id").alias(doc_id), F.coalesce("group_id", "id").alias("group_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, less all but one of each group: the one with the smallest id."""
    roots = text_groups(docs, text)
    node = _node(text)
    best = (docs.select(F.col(doc_id).alias("id"), node.alias("node")).join(roots, "node", "left")
            .groupBy(F.coalesce("root", "node")).agg(F.min_by("node", F.struct(F.col("id").isNull(), "id")).alias("node")))
    one_each = docs.groupBy(node.alias("node")).agg(
        F.min_by(F.struct("*"), F.struct(F.col(doc_id).isNull(), F.col(doc_id))).alias("row"))
    return one_each.join(best, "node", "left_semi").select("row.*")


def near_duplicate_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
