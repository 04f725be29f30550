"""Jobs that move the credit tables in and out: CSV export and type guessing, declared-schema loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rollfeat.functions.sqltext import ddl_columns
from rollfeat.session import new_run_dir
from rollfeat.sources import ingest
from rollfeat.sources.tables import CREDIT_TABLES, SCHEMA_DDL, TABLE_KEYS, declared_schema, read_table, table_path
from rollfeat.sources.text import guessed_type, read_csv, write_csv


def infer_raw_schemas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each table as headered CSV, read it back guessing types, report the type per column."""
    out_dir = new_run_dir(spark, "infer_raw_schemas")
    rows = []
    for name in CREDIT_TABLES:
        path = f"{out_dir}/{name}"
        write_csv(read_table(spark, data_dir, name), path)
        guessed = read_csv(spark, path, infer=True)
        rows += [(name, i, f.name, guessed_type(f.dataType)) for i, f in enumerate(guessed.schema.fields, start=1)]
    schema = "table_name string, column_position int, column_name string, inferred_type string"
    return spark.createDataFrame(rows, schema)


def export_table_csv(spark: SparkSession, source: DataFrame, path: str) -> DataFrame:
    """Write ``source`` as headered CSV to a new folder and read it back with the source's schema."""
    write_csv(source, path)
    return read_csv(spark, path, schema=source.schema)


def export_table_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applications exported as CSV in parallel parts and read back losslessly."""
    source = read_table(spark, data_dir, "application_train")
    return export_table_csv(spark, source, f"{new_run_dir(spark, 'export_csv')}/application_train")


def ingest_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Load the eight tables with declared schemas into ``out_dir``; one count row per table."""
    counts = []
    for name in CREDIT_TABLES:
        target = f"{out_dir}/{name}"
        declared = declared_schema(name)
        ingest.load_table(spark, table_path(data_dir, name), declared, TABLE_KEYS[name], target, name)
        counts.append(ingest.load_counts(spark, target, name, declared))
    return reduce(DataFrame.unionByName, counts)


def ingest_raw_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_run_dir(spark, "ingest")
    counts = ingest_tables(spark, data_dir, out_dir)
    counts.coalesce(1).write.parquet(f"{out_dir}/_counts")
    return spark.read.parquet(f"{out_dir}/_counts")


# ---------------------------------------------------------------------------------------------
# Check SQL (DuckDB dialect).


def _guess_sql(table: str, position: int, column: str, type_name: str) -> str:
    head = f"SELECT '{table}' AS table_name, CAST({position} AS INTEGER) AS column_position, '{column}' AS column_name, "
    if type_name == "string":
        v = column
        guess = (
            f"CASE WHEN COUNT(*) FILTER (WHERE {v} <> '') = 0 THEN 'string' "
            f"WHEN COUNT(*) FILTER (WHERE {v} <> '' AND TRY_CAST({v} AS INTEGER) IS NULL) = 0 THEN 'int' "
            f"WHEN COUNT(*) FILTER (WHERE {v} <> '' AND TRY_CAST({v} AS BIGINT) IS NULL) = 0 THEN 'bigint' "
            f"WHEN COUNT(*) FILTER (WHERE {v} <> '' AND TRY_CAST({v} AS DOUBLE) IS NULL) = 0 THEN 'double' "
            f"ELSE 'string' END")
    elif type_name in ("int", "bigint"):
        guess = (f"CASE WHEN COUNT({column}) = 0 THEN 'string' "
                 f"WHEN MIN({column}) >= -2147483648 AND MAX({column}) <= 2147483647 THEN 'int' ELSE 'bigint' END")
    else:
        guess = f"CASE WHEN COUNT({column}) = 0 THEN 'string' ELSE 'double' END"
    return f"{head}{guess} AS inferred_type FROM {table}"


INFER_RAW_SCHEMAS_SQL = " UNION ALL ".join(
    _guess_sql(t, i, c, ty) for t in CREDIT_TABLES for i, (c, ty) in enumerate(ddl_columns(SCHEMA_DDL[t]), start=1)
)

EXPORT_TABLE_CSV_SQL = "SELECT * FROM application_train"

INGEST_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows_read, "
    f"COUNT(*) FILTER (WHERE {' AND '.join(k + ' IS NOT NULL' for k in TABLE_KEYS[t])}) AS rows_loaded, "
    f"COUNT(*) FILTER (WHERE {' OR '.join(k + ' IS NULL' for k in TABLE_KEYS[t])}) AS rows_quarantined FROM {t}"
    for t in CREDIT_TABLES
)
