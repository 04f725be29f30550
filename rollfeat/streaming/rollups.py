"""Structured Streaming versions of the rollups, the missing-value profile and ingestion.

The streaming jobs reuse the batch operators unchanged: a streaming DataFrame goes through the
same ``groupBy(...).agg(...)`` as a table does, and Spark keeps the partial aggregates per key
in its state store, checkpointed with the source offsets. No watermark is set, so no row is ever
dropped for arriving late; the state holds one entry per key (the size of the result itself).

Each micro-batch's updated keys go to an exactly-once changelog (``streaming.state``), so a
restart from the checkpoint neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rollfeat.functions.columns import column_role, is_missing
from rollfeat.plans import rollups
from rollfeat.streaming.state import batch_writer, latest_rows


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Stream the files that land in ``source_dir`` (each file is read once, in arrival order)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source_dir)


def start_update_stream(aggregated: DataFrame, checkpoint: str, table_dir: str,
                        available_now: bool = True, name: str | None = None,
                        keys: list[str] | None = None, snapshot_every: int = 8) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a changelog table (snapshotted every few batches)."""
    columns = [c for c in aggregated.columns if c not in set(keys or [])]
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(table_dir, keys=keys, columns=columns,
                                         snapshot_every=snapshot_every if keys else 0)))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Streaming rollups: the operator applied to the stream and the key of its result.
ROLLUP_OPERATORS: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "installments_payments": (rollups.installments_rollup, "SK_ID_CURR"),
    "pos_cash_balance": (rollups.pos_cash_rollup, "SK_ID_CURR"),
    "bureau_balance": (rollups.bureau_account_stats, "SK_ID_BUREAU"),
}


def run_rollup_stream(spark: SparkSession, table: str, source_dir: str, schema: T.StructType,
                      work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep a table's rollup current from the files in ``source_dir``; process what has arrived.

    Returns the current rollup. Calling it again with the same ``work_dir`` resumes from the
    checkpoint and picks up only files that arrived since.
    """
    operator, key = ROLLUP_OPERATORS[table]
    aggregated = operator(file_stream(spark, source_dir, schema, files_per_batch))
    query = start_update_stream(aggregated, f"{work_dir}/checkpoint", f"{work_dir}/changelog", keys=[key])
    query.awaitTermination()
    columns = [c for c in aggregated.columns if c != key]
    return latest_rows(spark, f"{work_dir}/changelog", [key], columns, aggregated.schema).select(*aggregated.columns)


def missing_counts(df: DataFrame, table: str) -> DataFrame:
    """One row: the table name, its row count and the missing count of every column (``m<i>``)."""
    return df.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                  *[F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(df.schema.fields)])


def run_missing_profile_streams(spark: SparkSession, sources: dict[str, tuple[str, T.StructType]],
                                work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep per-column missing counts of several streamed tables current; return the profile.

    One streaming query per table keeps a single-row state (row count and one counter per
    column). The profile lists columns with at least one missing value, with their role.
    """
    queries = []
    for table, (source_dir, schema) in sources.items():
        counts = missing_counts(file_stream(spark, source_dir, schema, files_per_batch), table)
        queries.append(start_update_stream(counts, f"{work_dir}/{table}/checkpoint", f"{work_dir}/{table}/changelog"))
    for query in queries:
        query.awaitTermination()
    frames = []
    for table, (_, schema) in sources.items():
        columns = ["row_count"] + [f"m{i}" for i in range(len(schema.fields))]
        state = latest_rows(spark, f"{work_dir}/{table}/changelog", ["table_name"], columns)
        structs = [F.struct(F.col("table_name"), F.lit(f.name).alias("column_name"),
                            F.lit(column_role(f.name, f.dataType, labels=("TARGET",))).alias("role"),
                            F.col("row_count"), F.col(f"m{i}").alias("missing_count"))
                   for i, f in enumerate(schema.fields)]
        frames.append(state.select(F.inline(F.array(*structs))).where(F.col("missing_count") > 0))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def run_ingest_stream(spark: SparkSession, source_dir: str, schema: T.StructType, target_dir: str,
                      checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Append streamed rows to a Parquet table exactly once (the file sink commits each batch once)."""
    query = (file_stream(spark, source_dir, schema, files_per_batch).writeStream
             .format("parquet").option("path", target_dir).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(schema).parquet(target_dir)


def bureau_rollup_from_state(spark: SparkSession, accounts_dir: str, account_stats: DataFrame) -> DataFrame:
    """Second level of the bureau rollup over the maintained per-account state."""
    accounts = spark.read.parquet(accounts_dir)
    paired = rollups.rename_columns(accounts, rollups.BUREAU_RENAMES).join(account_stats, "SK_ID_BUREAU")
    return rollups.aggregate_by_spec(paired.drop("SK_ID_BUREAU"), ["SK_ID_CURR"], rollups.BUREAU_SPEC)


def run_bureau_two_level_streams(spark: SparkSession, bureau_dir: str, bureau_schema: T.StructType,
                                 balance_dir: str, balance_schema: T.StructType, work_dir: str,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Keep the two-level bureau rollup current while accounts and balance rows stream in any order.

    Balance rows feed a streaming per-account aggregation; accounts are appended to a table.
    The per-applicant level is computed from those two states, so an account and its balance
    rows pair up whichever arrives first.
    """
    stats = run_rollup_stream(spark, "bureau_balance", balance_dir, balance_schema, f"{work_dir}/account_stats",
                              files_per_batch)
    run_ingest_stream(spark, bureau_dir, bureau_schema, f"{work_dir}/accounts", f"{work_dir}/accounts_checkpoint",
                      files_per_batch)
    return bureau_rollup_from_state(spark, f"{work_dir}/accounts", stats)

