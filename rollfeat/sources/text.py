"""Headered comma-separated text: export, read-back with a declared schema, and type guessing.

Files are written in parallel, one part per task; nothing funnels through a single writer.
Quotes inside values are doubled (RFC 4180 style) so that text with commas and quotes survives,
NULL is an empty field and NaN is written as ``NaN``. An export never overwrites: the target
folder must not exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "nanValue": "NaN",
    # Leading and trailing blanks are part of a value, in both directions.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, sort_key: str | None = None) -> None:
    """Write a headered CSV folder; fails if ``path`` exists.

    ``single_file`` gathers the rows into one part (sorted by ``sort_key`` within it) for consumers
    that need one file; it is opt-in because it sends every row through one task.
    """
    if single_file:
        df = df.repartition(1)
        if sort_key:
            df = df.sortWithinPartitions(sort_key)
    elif sort_key:
        df = df.orderBy(sort_key)
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             infer: bool = False, multi_line: bool = False) -> DataFrame:
    """Read a headered CSV folder with a declared schema, or guessing types when ``infer``.

    Several tasks share a large file. Values that hold line breaks need ``multi_line``, which leaves
    each file to one task.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def guessed_type(data_type: T.DataType) -> str:
    """The type name a guessed column reports: int, bigint, double or string."""
    if isinstance(data_type, T.IntegerType):
        return "int"
    if isinstance(data_type, T.LongType):
        return "bigint"
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        return "double"
    return "string"
