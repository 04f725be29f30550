"""Loading delivered tables with declared schemas, quarantining rows without keys.

Each table is checked against its declared schema (a missing or differently typed column fails
the load before any data is read), then written once, partitioned by ``load_status``:
``loaded`` rows carry every declared key, ``quarantined`` rows lack one and say which in
``quarantine_reason``. One pass over the input produces both outputs; the counts come from
the written files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATUS = "load_status"
REASON = "quarantine_reason"
TABLE = "quarantine_table"


class SchemaMismatch(ValueError):
    """A delivered table lacks a declared column or stores it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"{f.name} is {found[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def quarantine_reason(keys: Sequence[str]) -> F.Column:
    """Comma-separated names of the NULL keys, or NULL when every key is present."""
    missing = [F.when(F.col(k).isNull(), F.lit(f"missing {k}")) for k in keys]
    reason = F.concat_ws(", ", *missing)
    return F.when(reason == "", F.lit(None).cast("string")).otherwise(reason)


def load_table(spark: SparkSession, source: str, declared: T.StructType, keys: Sequence[str],
               target: str, table: str, fmt: str = "parquet") -> None:
    """Validate, tag and write one table to ``target`` (partitioned by load status)."""
    check_schema(spark.read.format(fmt).load(source).schema, declared, table)
    df = spark.read.format(fmt).schema(declared).load(source)
    reason = quarantine_reason(keys)
    tagged = df.withColumn(TABLE, F.lit(table)).withColumn(REASON, reason).withColumn(
        STATUS, F.when(F.col(REASON).isNull(), F.lit("loaded")).otherwise(F.lit("quarantined")))
    tagged.write.mode("errorifexists").partitionBy(STATUS).parquet(target)


def written_schema(declared: T.StructType) -> T.StructType:
    return T.StructType(declared.fields + [T.StructField(TABLE, T.StringType()), T.StructField(REASON, T.StringType()), T.StructField(STATUS, T.StringType())])


def read_written(spark: SparkSession, target: str, declared: T.StructType) -> DataFrame:
    return spark.read.schema(written_schema(declared)).parquet(target)


def read_loaded(spark: SparkSession, target: str, declared: T.StructType) -> DataFrame:
    """The loaded rows of a target, with exactly the declared columns."""
    return read_written(spark, target, declared).where(F.col(STATUS) == "loaded").select(*declared.fieldNames())


def read_quarantined(spark: SparkSession, target: str, declared: T.StructType) -> DataFrame:
    return read_written(spark, target, declared).where(F.col(STATUS) == "quarantined")


def load_counts(spark: SparkSession, target: str, table: str, declared: T.StructType) -> DataFrame:
    """(table_name, rows_read, rows_loaded, rows_quarantined) from the written partitions."""
    written = read_written(spark, target, declared).select(STATUS)
    return written.agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col(STATUS) == "loaded").alias("rows_loaded"),
        F.count_if(F.col(STATUS) == "quarantined").alias("rows_quarantined"),
    )
