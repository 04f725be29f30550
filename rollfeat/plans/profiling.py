"""Profiles of the eight credit tables: roles, shapes, gaps, value counts, modes and summaries.

Every job reads each table once per profile and unions the per-table results, so Spark runs the
eight scans as one job. Sketch-based jobs (``approx_*``) keep a bounded state per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfeat.functions.sqltext import ddl_columns, is_missing as sql_missing, nan_as_null
from rollfeat.operators import profile as P
from rollfeat.sources.tables import CREDIT_TABLES, SCHEMA_DDL, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _each(spark: SparkSession, data_dir: str, profile) -> DataFrame:
    return _union([profile(name, read_table(spark, data_dir, name)) for name in CREDIT_TABLES])


def column_roles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every column of the eight tables, from its stored type and name."""
    return _union([P.column_roles(spark, name, read_table(spark, data_dir, name)) for name in CREDIT_TABLES])


def missing_value_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with at least one missing value, their role, row count and missing count."""
    return _each(spark, data_dir, P.missing_profile)


def table_shapes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each(spark, data_dir, P.table_shape)


def categorical_value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each(spark, data_dir, P.value_counts)


def column_modes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each(spark, data_dir, P.column_modes)


def numeric_column_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each(spark, data_dir, P.numeric_summary)


def approx_category_cardinality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each(spark, data_dir, P.approx_cardinality)


def approx_numeric_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each(spark, data_dir, P.approx_quantiles)


def _approx_modes(table_name: str, df: DataFrame) -> DataFrame:
    texts = P.text_columns_of(df)
    spark = df.sparkSession
    if not texts:
        return spark.createDataFrame([], "table_name string, column_name string, mode_value string, approx_count bigint")
    names = spark.createDataFrame([(c,) for c in texts], "column_name string")
    return names.join(P.approx_modes(df, texts), "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", "mode_value",
        F.coalesce("approx_count", F.lit(0).cast("bigint")).alias("approx_count"))


def approx_column_modes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode of every text column from a bounded-memory frequent-value sketch."""
    return _each(spark, data_dir, _approx_modes)


# ---------------------------------------------------------------------------------------------
# Check SQL (DuckDB dialect), generated from the declared schemas.


def _role(name: str, type_name: str) -> str:
    if name.startswith("SK_ID_"):
        return "key"
    if name == "TARGET":
        return "label"
    return "categorical" if type_name == "string" else "numerical"


def _columns(table: str) -> list[tuple[str, str]]:
    return ddl_columns(SCHEMA_DDL[table])


COLUMN_ROLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({i} AS INTEGER) AS column_position, "
    f"'{ty}' AS data_type, '{_role(c, ty)}' AS role"
    for t in CREDIT_TABLES for i, (c, ty) in enumerate(_columns(t), start=1)
)

MISSING_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, '{c}' AS column_name, '{_role(c, ty)}' AS role, "
    f"(SELECT COUNT(*) FROM {t}) AS row_count, "
    f"(SELECT COUNT(*) FROM {t} WHERE {sql_missing(c, ty)}) AS missing_count) WHERE missing_count > 0"
    for t in CREDIT_TABLES for c, ty in _columns(t)
)

TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, CAST({len(_columns(t))} AS INTEGER) AS column_count FROM {t}"
    for t in CREDIT_TABLES
)

CATEGORICAL_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, COUNT(*) AS row_count FROM {t} GROUP BY {c}"
    for t in CREDIT_TABLES for c, ty in _columns(t) if ty == "string"
)

COLUMN_MODES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"(SELECT v FROM (SELECT {c} AS v, COUNT(*) AS n FROM {t} WHERE {c} <> '' GROUP BY {c}) ORDER BY n DESC, v LIMIT 1) "
    f"AS mode_value, "
    f"COALESCE((SELECT MAX(n) FROM (SELECT COUNT(*) AS n FROM {t} WHERE {c} <> '' GROUP BY {c})), 0) AS mode_count"
    for t in CREDIT_TABLES for c, ty in _columns(t) if ty == "string"
)


def _summary_sql(t: str, c: str, ty: str) -> str:
    v = f"CAST({nan_as_null(c) if ty == 'double' else c} AS DOUBLE)"
    return (f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT({v}) AS value_count, "
            f"COUNT(*) FILTER (WHERE {sql_missing(c, ty)}) AS missing_count, MIN({v}) AS min_value, "
            f"MAX({v}) AS max_value, AVG({v}) AS mean_value, STDDEV_SAMP({v}) AS stddev_value FROM {t}")


NUMERIC_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    _summary_sql(t, c, ty) for t in CREDIT_TABLES for c, ty in _columns(t) if ty != "string"
)
