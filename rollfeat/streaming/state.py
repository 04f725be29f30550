"""Exactly-once result tables for streaming and incremental jobs.

A result table is a changelog: every micro-batch (or incremental batch) writes the rows it
changed into its own partition ``batch_id=<n>``, overwriting that partition if the batch is
retried after a failure, so a replayed batch never counts twice. The current value of a key is
its row in the highest batch that touched it. Readers take it with one ``max_by`` aggregation
per key, which combines map-side; no key's history is ever gathered into one task.

Every few batches the current rows are written as a snapshot (``<table>_snapshots/upto=<n>``);
readers then union the latest snapshot with only the batches after it, which partition pruning
on ``batch_id`` keeps from being read at all. Nothing is deleted.

A batch or snapshot counts once it is noted in the table's commit log (``<table>_commits``), which
happens after all its files are written. What a failure leaves half-written is therefore ignored by
readers and written anew on the next attempt. A commit log that cannot be read is an error, never an
empty table; only one that does not exist yet stands for no batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
_COMMIT_SCHEMA = "kind string, batch_id long"


def _commit(spark: SparkSession, table_dir: str, kind: str, batch_id: int) -> None:
    row = spark.createDataFrame([(kind, batch_id)], _COMMIT_SCHEMA)
    row.coalesce(1).write.mode("append").json(f"{table_dir.rstrip('/')}_commits")


def _committed(spark: SparkSession, table_dir: str, kind: str) -> set[int]:
    """Ids of the finished batches or snapshots: one short line per batch, whatever the batches hold."""
    try:
        log = spark.read.schema(_COMMIT_SCHEMA).json(f"{table_dir.rstrip('/')}_commits")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return set()
        raise
    return {r.batch_id for r in log.where(F.col("kind") == kind).distinct().collect()}


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one batch's changed rows, replacing any earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{table_dir}/{BATCH}={batch_id}")
    _commit(df.sparkSession, table_dir, "batch", batch_id)


def batch_writer(table_dir: str, prepare=None, keys: Sequence[str] | None = None,
                 columns: Sequence[str] | None = None, snapshot_every: int = 0):
    """A ``foreachBatch`` function that writes each micro-batch into its own partition.

    With ``keys``, ``columns`` and ``snapshot_every``, every ``snapshot_every``-th batch also
    snapshots the current rows.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(prepare(df) if prepare else df, table_dir, batch_id)
        if snapshot_every and keys and (batch_id + 1) % snapshot_every == 0:
            snapshot(df.sparkSession, table_dir, keys, columns, batch_id)
    return write


def _snapshot_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}_snapshots"


def latest_snapshot(spark: SparkSession, table_dir: str) -> int | None:
    """The batch id that the newest finished snapshot covers."""
    return max(_committed(spark, table_dir, "snapshot"), default=None)


def snapshot(spark: SparkSession, table_dir: str, keys: Sequence[str], columns: Sequence[str],
             upto: int | None = None) -> int | None:
    """Write the current rows as of batch ``upto`` (default: the last one) as a snapshot."""
    batches = written_batches(spark, table_dir)
    if not batches:
        return None
    upto = max(batches) if upto is None else upto
    current = _latest(spark, table_dir, keys, columns, upto)
    current.write.mode("overwrite").parquet(f"{_snapshot_dir(table_dir)}/upto={upto}")
    _commit(spark, table_dir, "snapshot", upto)
    return upto


def _latest(spark: SparkSession, table_dir: str, keys: Sequence[str], columns: Sequence[str],
            upto: int | None = None) -> DataFrame:
    finished = {b for b in written_batches(spark, table_dir) if upto is None or b <= upto}
    base = max((b for b in _committed(spark, table_dir, "snapshot") if upto is None or b <= upto), default=None)
    log = spark.read.parquet(table_dir).where(F.col(BATCH).isin([b for b in finished if base is None or b > base]))
    if base is not None:
        snap = spark.read.parquet(f"{_snapshot_dir(table_dir)}/upto={base}").select(*keys, *columns)
        log = snap.withColumn(BATCH, F.lit(base)).unionByName(
            log.select(*keys, *columns, BATCH))
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(BATCH)).alias("__row")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"__row.{c}").alias(c) for c in columns])


def written_batches(spark: SparkSession, table_dir: str) -> set[int]:
    """Ids of the batches that are completely written."""
    return _committed(spark, table_dir, "batch")


def latest_rows(spark: SparkSession, table_dir: str, keys: Sequence[str], columns: Sequence[str],
                schema: T.StructType | None = None) -> DataFrame:
    """Current row of every key: the one from the highest batch that wrote it.

    A changelog with no batch yet reads as an empty table of ``schema`` when one is given.
    """
    if schema is not None and not written_batches(spark, table_dir):
        return spark.createDataFrame([], T.StructType([schema[c] for c in [*keys, *columns]]))
    return _latest(spark, table_dir, keys, columns)
