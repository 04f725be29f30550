"""Exact duplicates: which documents have equal texts, and which of them stays.

1. Digests of all texts are counted. Fewer than ``HOT`` digests can each stand for more than one
   ``HOT``-th of all documents, so those hot ones are broadcast.
2. Every task merges its own equal texts to one row before the shuffle. Hot texts are then merged in
   ``SALTS`` groups by where they come from, all others in one group each.
3. The winners of the salted groups are merged into one per text.
4. Every document gets its group by its digest; hot groups are broadcast, so no task gets a whole one.

Each merge compares the texts themselves, not just their digests. Should different texts share a
digest, all steps are repeated with another digest.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfeat.session import new_run_dir
from rollfeat.sources.tables import read_table, write_parquet

HOT = 1000
SALTS = 32


def text_digest(text: Column, attempt: int) -> Column:
    """SHA-256 of the text behind ``attempt`` spaces."""
    return F.unhex(F.sha2(F.concat(F.lit(" " * attempt), text) if attempt else text, 256))


def _merge_texts(texts: DataFrame, hot: DataFrame, path: str) -> DataFrame:
    """(digest, keep_id, group_size, hot) of every different text."""
    salted = texts.join(F.broadcast(hot.withColumn("hot", F.lit(True))), "digest", "left").select(
        "id", "text", "digest", F.when(F.col("hot"), F.spark_partition_id() % SALTS).alias("salt"))
    merged = salted.groupBy("digest", "salt", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    # Only salted texts are compared again, so only they are written.
    merged = write_parquet(merged.withColumn("text", F.when(F.col("salt").isNotNull(), F.col("text"))), path)
    winners = merged.where("salt IS NOT NULL").groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    group = ["digest", "keep_id", "group_size"]
    return (merged.where("salt IS NULL").select(*group, F.lit(False).alias("hot"))
            .union(winners.select(*group, F.lit(True))))


def equal_text_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      digest: Callable[[Column, int], Column] = text_digest) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts, the one with the largest id stays. A null text counts as empty; nothing else is
    changed before texts are compared. A null id stays only where all ids of its group are null. Rows
    that repeat both id and text count each, and all of them are marked alike. Other columns are ignored.
    """
    work = new_run_dir(docs.sparkSession, "equal_texts")
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    for attempt in count():
        texts = rows.withColumn("digest", digest(F.col("text"), attempt))
        members = write_parquet(texts.select("id", "digest", text_digest(F.col("text"), 0).alias("sha256")), f"{work}/members-{attempt}")
        sizes = members.groupBy("digest").agg(F.count("*").alias("n"))
        hot = write_parquet(sizes.where(F.col("n") * HOT > members.count()).select("digest"), f"{work}/hot-{attempt}")
        groups = write_parquet(_merge_texts(texts, hot, f"{work}/merged-{attempt}"), f"{work}/groups-{attempt}")
        if groups.groupBy("digest").count().where("count > 1").isEmpty():
            break
    copies = groups.where("group_size > 1").drop("hot")
    found = (members.join(F.broadcast(groups.where("hot").drop("hot")), "digest")
             .unionByName(members.join(F.broadcast(hot), "digest", "left_anti").join(copies, "digest", "left")))
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(doc_id), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256"))


def equal_text_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in the documents table."""
    return equal_text_groups(read_table(spark, data_dir, "documents"))


#: The same groups, for a plain comparison.
EQUAL_TEXT_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
