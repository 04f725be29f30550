"""Merkle manifest of a dataset: one hash stands for all rows, and each row can prove that it is in it.

Every row is a leaf. The leaves of a group (a language, say) form a tree in the order of their ids,
and the groups' roots form one more tree in the order of the groups. Two neighbours give the SHA-256
of both their hashes; a last one without a neighbour gives that of its own.

1. Ids are gathered into bitmaps of 32,768 bits, one for each group and range of ids; Spark compresses
   them in shuffles and files. A directory holds how many ids the bitmaps before each one count.
2. A leaf's place in its tree is that count plus the bits before its own, so no ids are sorted.
3. Places are cut into blocks of 1,024. A block's hashes stand in an array by their slots, which is
   reduced ten levels at once; the results are the nodes of the next round.
4. Each leaf's path to the root joins its steps within its block to those of the blocks above.

No block or bitmap holds more rows than it has slots, whatever the size of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollfeat.session import new_run_dir
from rollfeat.sources.tables import read_table, write_parquet

BITMAP_BITS = 15
BLOCK_LEVELS = 10
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<left:string,right:string>>"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and the value, or as ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all hashes of a path."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step.left, step.right)), ""), 256)


def _places(leaves: DataFrame, path: str) -> DataFrame:
    """Add ``place``, from 0 by id within the tree, and ``size``, the number of different ids in it."""
    place_bit = F.col("id").bitwiseAND((1 << BITMAP_BITS) - 1)
    leaves = leaves.withColumns({"range": F.shiftright("id", BITMAP_BITS), "bit": place_bit})
    bitmaps = write_parquet(leaves.groupBy("tree", "range").agg(F.bitmap_construct_agg("bit").alias("bitmap")), path)
    tree = Window.partitionBy("tree")
    directory = bitmaps.select("tree", "range", F.bitmap_count("bitmap").alias("n")).select(
        F.col("tree").alias("t"), F.col("range").alias("r"), F.sum("n").over(tree).alias("size"),
        (F.sum("n").over(tree.orderBy("range")) - F.col("n")).alias("before"))
    ranges = bitmaps.join(directory, F.col("tree").eqNullSafe(F.col("t")) & (F.col("range") == F.col("r"))).select("t", "r", "size", "before", "bitmap")
    whole_bytes = F.shiftright("bit", 3).cast("int")
    byte = F.conv(F.hex(F.substring("bitmap", whole_bytes + 1, F.lit(1))), 16, 10).cast("int")
    lower_bits = F.call_function("shiftleft", F.lit(1), F.col("bit").bitwiseAND(7).cast("int")) - 1
    rank = F.col("before") + F.bitmap_count(F.substring("bitmap", F.lit(1), whole_bytes)) + F.bit_count(byte.bitwiseAND(lower_bits))
    return (leaves.join(ranges, F.col("tree").eqNullSafe(F.col("t")) & (F.col("range") == F.col("r")))
            .select("tree", rank.alias("place"), "size", "hash", "row"))


def _level_above(hashes: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.floor((F.size(hashes) + 1) / 2).cast("int") - 1)
    return F.transform(pairs, lambda i: F.sha2(F.concat(F.get(hashes, 2 * i), F.coalesce(F.get(hashes, 2 * i + 1), F.lit(""))), 256))


def _reduce(nodes: DataFrame, path: str) -> list[DataFrame]:
    """Per round, the blocks of all trees: members, hashes by level, and ``hash``, the node that a block becomes."""
    rounds = []
    while True:
        blocks = nodes.groupBy("tree", F.shiftright("place", BLOCK_LEVELS).alias("block")).agg(
            F.max("size").alias("size"), F.array_sort(F.collect_list(F.struct(
                F.col("place").bitwiseAND((1 << BLOCK_LEVELS) - 1).cast("int").alias("slot"), "hash", "row"))).alias("members"))
        # An id that stands for different rows has one slot, which the smallest hash takes.
        slots = F.filter("members", lambda m, i: (i == 0) | (F.get("members", i - 1).slot != m.slot))
        height = F.when(F.col("size") == 1, 0).otherwise(F.least(F.length(F.bin(F.col("size") - 1)), F.lit(BLOCK_LEVELS)))
        levels = F.aggregate(F.array_repeat(F.lit(0), height), F.array(F.transform(slots, lambda m: m.hash)),
                             lambda done, _: F.concat(done, F.array(_level_above(F.element_at(done, -1)))))
        blocks = write_parquet(blocks.withColumn("levels", levels).withColumn("hash", F.element_at("levels", -1)[0]), f"{path}-{len(rounds)}")
        rounds.append(blocks)
        if (blocks.agg(F.max("size")).first()[0] or 1) <= 1 << BLOCK_LEVELS:
            return rounds
        nodes = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / (1 << BLOCK_LEVELS)).alias("size"),
                              "hash", F.lit(None).cast("int").alias("row"))


def _steps(slot: Column, levels: Column) -> Column:
    """The neighbours that a slot's node meets on its way up."""
    def step(hashes: Column, level: Column) -> Column:
        i = F.call_function("shiftright", slot, level)
        odd = i.bitwiseAND(1) == 1
        return F.struct(F.when(odd, F.get(hashes, i - 1)).otherwise("").alias("left"),
                        F.when(odd, "").otherwise(F.coalesce(F.get(hashes, i + 1), F.lit(""))).alias("right"))
    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def _paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Members of the first round with their steps; ``above`` holds (t, b, steps, subroot, root) of the last round's blocks."""
    for number, blocks in reversed(list(enumerate(rounds))):
        joined = blocks.join(above, F.col("tree").eqNullSafe(F.col("t")) & (F.col("block") == F.col("b")))
        found = joined.select("tree", "block", "subroot", "root", F.explode(F.transform("members", lambda m: F.struct(
            m.slot.alias("slot"), m.row.alias("row"), F.concat(_steps(m.slot, F.col("levels")), F.col("steps")).alias("steps")))).alias("m"))
        if not number:
            return found.select("tree", "m.row", "m.steps", "subroot", "root")
        above = found.select(F.col("tree").alias("t"), (F.col("block") * (1 << BLOCK_LEVELS) + F.col("m.slot")).alias("b"), "m.steps", "subroot", "root")


def merkle_paths(leaves: DataFrame, group: str = "lang", row_id: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """All columns of ``leaves``, with ``subroot`` (of the row's group), ``root`` and ``steps``, the path to it.

    ``steps`` lists the hashes to the left and right of each node on the way up, empty ones where there
    is no neighbour. Ids are integers; a null group comes first. Repeated rows share a leaf. Of different
    rows with one id and group, the smallest leaf is in the tree, and the others' paths lead to another
    root. Rows without an id are in no tree and have nulls. Columns must be of types that can be ordered.
    """
    work = new_run_dir(leaves.sparkSession, "merkle")
    rows = leaves.select(F.col(group).alias("tree"), F.col(row_id).cast("long").alias("id"), F.col(leaf).alias("hash"),
                         F.struct(*leaves.columns).alias("row"))
    groups = _reduce(_places(rows.where("id IS NOT NULL"), f"{work}/bitmaps"), f"{work}/rows")
    # One row per group meets in one task here, not one per leaf.
    order = Window.orderBy("tree")
    subroots = groups[-1].select(F.lit(0).alias("tree"), (F.row_number().over(order) - 1).cast("long").alias("place"),
                                 F.count("*").over(Window.partitionBy()).alias("size"), "hash", F.struct("tree", "hash").alias("row"))
    top = _reduce(subroots, f"{work}/groups")
    start = top[-1].select(F.col("tree").alias("t"), F.col("block").alias("b"), F.array().cast(_STEPS).alias("steps"),
                           F.lit("").alias("subroot"), F.col("hash").alias("root"))
    above = _paths(top, start).select(F.col("row.tree").alias("t"), F.lit(0).alias("b"), "steps", F.col("row.hash").alias("subroot"), "root")
    result = ["row.*", "subroot", "root", "steps"]
    homeless = rows.where("id IS NULL").select("row", *[F.lit(None).cast(t).alias(c) for c, t in (("subroot", "string"), ("root", "string"), ("steps", _STEPS))])
    return _paths(groups, above).select(*result).union(homeless.select(*result))


def dataset_manifest(docs: DataFrame, group: str = "lang", row_id: str = "doc_id", columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """The manifest of a table: id, group, leaf, subroot, root and steps of every row."""
    return merkle_paths(docs.select(row_id, group, leaf_hash(*map(F.col, columns)).alias("leaf")), group, row_id)


def dataset_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of the documents table."""
    return dataset_manifest(read_table(spark, data_dir, "documents"))
