"""Prefix trie of conversations: every beginning that conversations share, and what sharing it saves.

A node stands for the first ``depth`` turns of all conversations that begin so; the smallest id among
these members and the depth together name it. Nodes come out of one ``ROLLUP`` over turn columns, so
that all prefixes are grouped together and ``grouping_id`` tells their depth.

1. Every turn gets a hash of role and text, which also holds the text's length in bytes, and its place.
2. A row holds ``WIDTH`` turns of one conversation. Longer conversations go on in further rows, keyed
   by the node at the end of the row before: the sum of the hashes of all rows up to there.
3. A first rollup finds each node's smallest member. A conversation owns the nodes whose smallest
   member it is; those are the end of its path. So all sums over subtrees follow from one number per
   conversation, the bytes before its own nodes, which a second rollup adds up per node:
   saved(node) = sum of these over its members, less that of the smallest, less (members - 1) times the
   bytes before the node's last turn.
4. Ids of the conversations that end at a node are joined in pieces before a task hashes them in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollfeat.operators.running import places, running_sums
from rollfeat.session import new_run_dir
from rollfeat.sources.tables import write_parquet

WIDTH = 8
PIECE = 10_000
_TURNS = [f"t{k}" for k in range(1, WIDTH + 1)]
_LENGTH_BITS = 31


def _row_hash(seed: int, turns: list[Column]) -> Column:
    """A hash of a row's turns as a number that can be added up; missing turns do not change it."""
    return F.xxhash64(F.lit(seed), "block", *turns).cast("decimal(20,0)")


def _path(x: Column, y: Column) -> Column:
    return F.concat_ws(",", x, y)


def _rows(turns: DataFrame, conversations: DataFrame | None, work: str) -> DataFrame:
    """Conversations cut into rows of ``WIDTH`` turns, with the sums of the rows before (x, y, head) and up to here."""
    shift = F.shiftleft(F.xxhash64(F.lit(2), "role", "text"), _LENGTH_BITS)
    hashed = turns.where("conv IS NOT NULL").select(
        "conv", "turn", "role", F.xxhash64(F.lit(1), "role", "text").alias("hash"),
        shift.bitwiseOR(F.octet_length("text")).alias("more"), F.octet_length("text").alias("bytes"))
    placed = places(hashed, ["conv"], ["turn", "role", "hash", "more"], f"{work}/turns").withColumn("place", F.col("place") - 1)
    slot, block = F.col("place") % WIDTH, F.floor(F.col("place") / WIDTH).alias("block")
    rows = placed.groupBy("conv", block).agg(
        F.count("*").alias("n"), F.sum("bytes").alias("bytes"),
        *[F.max(F.when(slot == k, F.col(c))).alias(f"{c}{k}") for k in range(WIDTH) for c in ("hash", "more")])
    if conversations is not None:
        rows = conversations.where("conv IS NOT NULL").distinct().join(rows, "conv", "full").fillna(0, ["block", "n", "bytes"])
    rows = rows.select("conv", "block", "n", "bytes", *[
        F.when(F.col(f"hash{k}").isNotNull(), F.struct(f"hash{k}", f"more{k}")).alias(t) for k, t in enumerate(_TURNS)])
    own = {f"h{seed}": F.when(F.col("n") > 0, _row_hash(seed, _TURNS)).otherwise(F.lit(0).cast("decimal(20,0)")) for seed in (1, 2)}
    summed = running_sums(rows.withColumns(own), ["conv"], ["block"], {"end_x": "h1", "end_y": "h2", "end": "bytes", "seen": "n"}, f"{work}/rows")
    return summed.select("conv", "block", "n", "seen", "end", _path(F.col("end_x"), F.col("end_y")).alias("end_path"),
                         (F.col("end_x") - F.col("h1")).alias("x"), (F.col("end_y") - F.col("h2")).alias("y"),
                         (F.col("end") - F.col("bytes")).alias("head"), *_TURNS)


def _nodes(rows: DataFrame, **sums: str) -> DataFrame:
    """All nodes: conv_id, depth, path, parent_path, ``before`` (bytes of the turns before the last one) and ``sums``."""
    grouped = rows.sparkSession.sql(
        f"SELECT block, x, y, {', '.join(_TURNS)}, {WIDTH} - bit_count(grouping_id()) AS d, min(conv) AS conv_id, min(head) AS head, "
        f"{', '.join(f'{sql} AS {name}' for name, sql in sums.items())} "
        f"FROM {{rows}} GROUP BY block, x, y, ROLLUP({', '.join(_TURNS)})", rows=rows)
    # Groups over the missing turns of shorter conversations are no prefixes, and rows after the first have no root.
    turns = sum((F.col(t).isNotNull().cast("int") for t in _TURNS), F.lit(0))
    grouped = grouped.where((F.col("d") == turns) & ((F.col("d") > 0) | (F.col("block") == 0)))
    earlier = [F.when(F.col("d") > k, F.col(t)) for k, t in enumerate(_TURNS, 1)]
    before = sum((F.coalesce(t.getField(f"more{k}").bitwiseAND((1 << _LENGTH_BITS) - 1), F.lit(0)) for k, t in enumerate(earlier)), F.col("head"))

    def up_to(turns: list, least: int) -> Column:
        return _path(*[F.col(c) + F.when(F.col("d") > least, _row_hash(seed, turns)).otherwise(0) for seed, c in ((1, "x"), (2, "y"))])
    return grouped.select("conv_id", (F.col("block") * WIDTH + F.col("d")).alias("depth"), up_to(_TURNS, 0).alias("path"),
                          F.when(F.col("block") + F.col("d") > 0, up_to(earlier, 1)).alias("parent_path"), before.alias("before"), *sums)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each path's pieces, joined by commas; the pieces of a path follow one another."""
    path, digest = None, None
    for batch in batches:
        done = []
        for now, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if now == path:
                digest.update(b",")
            else:
                done += [(path, digest.hexdigest())] if digest else []
                path, digest = now, sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["path", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (path, digest.hexdigest())], ["path", "ends_sha256"])


def _end_digests(ends: DataFrame, work: str) -> DataFrame:
    """(path, ends_sha256): a digest of the sorted ids of the conversations that end at a node."""
    pieces = places(ends, ["path"], ["conv"], f"{work}/ends").groupBy("path", F.floor((F.col("place") - 1) / PIECE).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv")), ",").alias("ids"))
    return (pieces.repartition("path").sortWithinPartitions("path", "piece").select("path", "ids")
            .mapInArrow(_digests, "path string, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row per node, the textless root at depth 0 included.

    ``conv_id`` is the smallest id among the conversations that begin so, ``n_convs`` their number;
    ``parent_conv_id`` is the parent's ``conv_id``. ``n_children`` counts the next turns, ``n_leaves`` the
    childless nodes at or below the node, and ``saved_bytes`` what is saved at or below it by storing each
    node's last text once. ``ends_sha256`` hashes the sorted ids, joined by commas, of the conversations
    that end here.

    Turns are ordered by their number, a null one first, then by role and by the text's hash. A null role
    or text counts as empty. ``conversations`` may name more conversations, which have no turns and end at
    the root. Rows without a conversation id are left out. Other columns are ignored.
    """
    work = new_run_dir(turns.sparkSession, "prefix_trie")
    named = turns.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
                         F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = write_parquet(_rows(named, conversations and conversations.select(F.col(conversation).alias("conv")), work), f"{work}/blocks")
    ends = rows.groupBy("conv").agg(F.max_by(F.struct("end_path", "end", "seen"), "block").alias("last")).select("conv", "last.*")

    nodes = write_parquet(_nodes(rows.join(ends.select("conv", F.col("seen").alias("length")), "conv"), longest="max(length)"), f"{work}/nodes")
    owners = nodes.groupBy("conv_id").agg(
        F.min_by(F.struct("parent_path", "before", "depth"), "depth").alias("first"), F.max("depth").alias("length"),
        F.max((F.col("longest") == F.col("depth")).cast("int")).alias("leaf")).select("conv_id", "first.*", "length", "leaf")
    parents = nodes.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    owners = write_parquet(owners.join(parents, "parent_path", "left"), f"{work}/owners")

    shared = ends.join(owners.withColumnRenamed("conv_id", "conv"), "conv", "left").select(
        "conv", F.coalesce("before", "end").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    summed = _nodes(rows.join(shared, "conv"), n_convs="count(*)", n_leaves="sum(leaf)", shared="sum(shared)")
    branches = owners.where("parent_conv_id IS NOT NULL").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("branches"))
    own = owners.select("conv_id", "length", "parent_conv_id", F.col("depth").alias("first_depth"), F.col("before").alias("own_shared"))
    found = (summed.join(own, "conv_id").join(branches, ["conv_id", "depth"], "left")
             .join(_end_digests(ends.select(F.col("end_path").alias("path"), "conv"), work), "path", "left"))
    return found.select(
        "conv_id", "depth",
        F.when(F.col("depth") > F.col("first_depth"), F.col("conv_id")).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs", (F.coalesce("branches", F.lit(0)) + (F.col("length") > F.col("depth")).cast("long")).alias("n_children"), "n_leaves",
        (F.col("shared") - F.col("own_shared") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_bytes"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
