"""Cleaning the eight credit tables by their roles.

- Labelled applications: drop building-summary columns (names containing AVG, MODE or MEDI),
  rename TARGET to ``label`` and put it last.
- Unlabelled applications: drop the same columns and append ``label = -23``.
- History tables: keep every column.

Then every table gets its missing values filled from its own statistics: means for numerical
columns (truncated toward zero for integers), modes for text columns (ties to the smallest
value). Keys (``SK_ID_*``) and the label are never filled. The cleaned table and its fill values
are written under the session's work folder; the job returns the written table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from rollfeat.operators.columns import drop_by_pattern, move_last, rename_columns, tag_unlabelled
from rollfeat.operators.impute import REPORT_SCHEMA, FillValues, apply_fill_values, fit_fill_values
from rollfeat.functions.sqltext import is_missing as sql_missing
from rollfeat.session import new_run_dir
from rollfeat.sources.tables import CREDIT_TABLES, SCHEMA_DDL, read_table

TRAIN, TEST, SUPPLEMENTARY = "train", "test", "supplementary"

TABLE_ROLES = {
    "application_train": TRAIN,
    "application_test": TEST,
    **{name: SUPPLEMENTARY for name in CREDIT_TABLES[2:]},
}


def reshape_for_role(df: DataFrame, role: str, target: str = "TARGET", label: str = "label") -> DataFrame:
    """The role-specific column changes that precede imputation."""
    if role == TRAIN:
        df = drop_by_pattern(move_last(rename_columns(df, {target: label}), label))
    elif role == TEST:
        df = drop_by_pattern(tag_unlabelled(df, label))
    return df


def clean_table(df: DataFrame, role: str) -> tuple[DataFrame, FillValues]:
    """Reshape by role, fit fill values on this table alone and apply them."""
    shaped = reshape_for_role(df, role)
    fills = fit_fill_values(shaped)
    return apply_fill_values(shaped, fills), fills


def write_cleaned(spark: SparkSession, name: str, cleaned: DataFrame, fills: FillValues,
                  out_dir: str) -> DataFrame:
    """Write the cleaned table and its fill values; return the table as written."""
    path = f"{out_dir}/{name}"
    cleaned.write.mode("errorifexists").parquet(path)
    fill_rows = [r for r in fills.to_rows(name, only_incomplete=False)]
    spark.createDataFrame(fill_rows, REPORT_SCHEMA).coalesce(1).write.mode("errorifexists").json(
        f"{out_dir}/{name}__fills")
    return spark.read.parquet(path)


def read_fill_values(spark: SparkSession, out_dir: str, name: str) -> FillValues:
    """Load fill values written by ``write_cleaned``."""
    fills = FillValues()
    for r in spark.read.schema(REPORT_SCHEMA).json(f"{out_dir}/{name}__fills").collect():
        fills.roles[r.column_name] = r.role
        fills.missing[r.column_name] = r.missing_count
        if r.fill_text is not None:
            fills.text[r.column_name] = r.fill_text
        elif r.fill_number is not None:
            fills.numeric[r.column_name] = r.fill_number
    return fills


def clean_one(spark: SparkSession, data_dir: str, name: str, out_dir: str | None = None) -> DataFrame:
    """Clean one table with its role's rules, write it, and return the written table."""
    cleaned, fills = clean_table(read_table(spark, data_dir, name), TABLE_ROLES[name])
    out_dir = out_dir or new_run_dir(spark, "clean")
    return write_cleaned(spark, name, cleaned, fills, out_dir)


def clean_all(spark: SparkSession, data_dir: str, out_dir: str,
              concurrency: int = len(CREDIT_TABLES)) -> tuple[dict[str, DataFrame], DataFrame]:
    """Clean the eight tables into ``out_dir``; return the written tables and the fill report.

    Each table is cleaned with its own statistics only, so the tables are independent and their
    Spark jobs are submitted concurrently from a small thread pool.
    """
    def one(name: str) -> tuple[DataFrame, list[tuple]]:
        cleaned, fills = clean_table(read_table(spark, data_dir, name), TABLE_ROLES[name])
        return write_cleaned(spark, name, cleaned, fills, out_dir), fills.to_rows(name)

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        results = dict(zip(CREDIT_TABLES, pool.map(one, CREDIT_TABLES)))
    tables = {name: results[name][0] for name in CREDIT_TABLES}
    report = [row for name in CREDIT_TABLES for row in results[name][1]]
    return tables, spark.createDataFrame(report, REPORT_SCHEMA)


def _job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return clean_one(spark, data_dir, name)
    job.__name__ = f"clean_{name}_job"
    job.__doc__ = f"Clean {name} with its role's rules and return the written table."
    return job


clean_application_train_job = _job("application_train")
clean_application_test_job = _job("application_test")
clean_bureau_job = _job("bureau")
clean_bureau_balance_job = _job("bureau_balance")
clean_previous_application_job = _job("previous_application")
clean_pos_cash_balance_job = _job("pos_cash_balance")
clean_installments_payments_job = _job("installments_payments")
clean_credit_card_balance_job = _job("credit_card_balance")


def clean_all_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all eight tables and report, per incomplete column, the missing count and the fill."""
    out_dir = new_run_dir(spark, "clean_all")
    _, report = clean_all(spark, data_dir, out_dir)
    path = f"{out_dir}/_report"
    report.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------------------------
# Check SQL (DuckDB dialect), generated from the declared schemas.


def _shaped_columns(name: str) -> list[tuple[str, str, str]]:
    """(output name, source expression, type) of a table after its role's reshaping."""
    cols = [(c, c, t) for c, t in (p.split() for p in SCHEMA_DDL[name].split(","))]
    role = TABLE_ROLES[name]
    if role in (TRAIN, TEST):
        cols = [x for x in cols if not any(s in x[0] for s in ("AVG", "MODE", "MEDI"))]
    if role == TRAIN:
        cols = [x for x in cols if x[0] != "TARGET"] + [("label", "TARGET", "int")]
    elif role == TEST:
        cols = cols + [("label", "CAST(-23 AS INTEGER)", "int")]
    return cols


_missing_sql = sql_missing


def _fill_sql(name: str) -> tuple[str, list[tuple[str, str, str, str, str]]]:
    """The stats CTE of a table and, per column, (name, expression, type, role, fill expression)."""
    cols = _shaped_columns(name)
    stats, out = [], []
    for i, (c, src, t) in enumerate(cols):
        role = "key" if c.startswith("SK_ID_") else "label" if c == "label" else (
            "categorical" if t == "string" else "numerical")
        fill = "NULL"
        if role == "numerical":
            mean = f"AVG(CASE WHEN {_missing_sql(src, t)} THEN NULL ELSE {src} END)"
            stats.append(f"{mean} AS f{i}")
            fill = f"CAST(trunc(s.f{i}) AS {'INTEGER' if t == 'int' else 'BIGINT'})" if t in ("int", "bigint") \
                else f"s.f{i}"
        elif role == "categorical":
            stats.append(
                f"(SELECT v FROM (SELECT {src} AS v, COUNT(*) AS n FROM {name} WHERE NOT {_missing_sql(src, t)} "
                f"GROUP BY {src}) ORDER BY n DESC, v ASC LIMIT 1) AS f{i}")
            fill = f"s.f{i}"
        stats.append(f"COUNT(*) FILTER (WHERE {_missing_sql(src, t)}) AS m{i}")
        out.append((c, src, t, role, fill))
    return f"SELECT {', '.join(stats)} FROM {name}", out


def clean_table_sql(name: str) -> str:
    stats, cols = _fill_sql(name)
    select = []
    for c, src, t, role, fill in cols:
        if fill == "NULL":
            select.append(f"{src} AS {c}")
        else:
            select.append(f"CASE WHEN {_missing_sql(src, t)} AND {fill} IS NOT NULL THEN {fill} ELSE {src} END AS {c}")
    return f"WITH s AS ({stats}) SELECT {', '.join(select)} FROM {name}, s"


def clean_report_sql() -> str:
    parts = []
    for name in CREDIT_TABLES:
        stats, cols = _fill_sql(name)
        rows = []
        for i, (c, src, t, role, fill) in enumerate(cols):
            number = f"CAST({fill} AS DOUBLE)" if role == "numerical" else "CAST(NULL AS DOUBLE)"
            text = fill if role == "categorical" else "CAST(NULL AS VARCHAR)"
            rows.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, '{role}' AS role, "
                        f"CAST(s.m{i} AS BIGINT) AS missing_count, {number} AS fill_number, "
                        f"{text} AS fill_text FROM s WHERE s.m{i} > 0")
        parts.append(f"(WITH s AS ({stats}) {' UNION ALL '.join(rows)})")
    return " UNION ALL ".join(parts)


CLEAN_APPLICATION_TRAIN_SQL = clean_table_sql("application_train")
CLEAN_APPLICATION_TEST_SQL = clean_table_sql("application_test")
CLEAN_BUREAU_SQL = clean_table_sql("bureau")
CLEAN_BUREAU_BALANCE_SQL = clean_table_sql("bureau_balance")
CLEAN_PREVIOUS_APPLICATION_SQL = clean_table_sql("previous_application")
CLEAN_POS_CASH_BALANCE_SQL = clean_table_sql("pos_cash_balance")
CLEAN_INSTALLMENTS_PAYMENTS_SQL = clean_table_sql("installments_payments")
CLEAN_CREDIT_CARD_BALANCE_SQL = clean_table_sql("credit_card_balance")
CLEAN_ALL_TABLES_REPORT_SQL = clean_report_sql()
