"""Per-applicant rollups of the credit history tables.

Each rollup groups one history table by the applicant key ``SK_ID_CURR`` with an aggregate spec
(see ``rollfeat.operators.aggregate``). Output column ``<col>_MTD<n>`` holds the n-th function
listed for ``<col>``. Aggregates skip NULL and NaN, variances are sample variances, and repeated
rows count each time.

Every rollup is one shuffle on ``SK_ID_CURR`` with map-side partial aggregation, so a house
account owning a large share of the rows costs one partial row per map task. The bureau rollup
has two levels: per-account statistics of the monthly balance rows, an inner join to the
accounts, then the per-applicant aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfeat.functions.sqltext import ddl_columns, nan_as_null
from rollfeat.operators.aggregate import aggregate_by_spec, all_numeric_spec, first_text_columns
from rollfeat.operators.columns import rename_columns
from rollfeat.sources.tables import BUREAU_KEY, ENTITY_KEY, SCHEMA_DDL, read_table

# Renames applied before rolling up, so names stay unique in the joined feature table.
PREVIOUS_RENAMES = {"AMT_ANNUITY": "AMT_ANNUITY_PREV_APP", "NAME_CONTRACT_STATUS": "NAME_CONTRACT_STATUS_PREV_APP"}
POS_CASH_RENAMES = {
    "MONTHS_BALANCE": "MONTHS_BALANCE_POS_CASH",
    "SK_DPD": "SK_DPD_POS_CASH",
    "SK_DPD_DEF": "SK_DPD_DEF_POS_CASH",
}
BUREAU_RENAMES = {"AMT_ANNUITY": "AMT_ANNUITY_BUREAU"}

# Functions per column, in output order.
PREVIOUS_SPEC = {
    "AMT_ANNUITY_PREV_APP": ["max", "mean"],
    "AMT_APPLICATION": ["max", "mean"],
    "AMT_CREDIT": ["max", "mean"],
    "AMT_DOWN_PAYMENT": ["max", "mean"],
    "AMT_GOODS_PRICE": ["max", "mean"],
    "HOUR_APPR_PROCESS_START": ["max", "mean"],
    "RATE_DOWN_PAYMENT": ["max", "mean"],
    "DAYS_DECISION": ["max", "mean"],
    "CNT_PAYMENT": ["mean", "sum"],
}
POS_CASH_SPEC = {
    "MONTHS_BALANCE_POS_CASH": ["max", "mean"],
    "SK_DPD_POS_CASH": ["max", "mean"],
    "SK_DPD_DEF_POS_CASH": ["max", "mean"],
}
INSTALLMENTS_SPEC = {
    "NUM_INSTALMENT_VERSION": ["max", "mean", "sum", "min", "stddev_samp"],
    "NUM_INSTALMENT_NUMBER": ["max", "mean", "variance", "min", "stddev_samp"],
    "DAYS_INSTALMENT": ["max", "mean", "variance", "min", "stddev_samp"],
    "AMT_INSTALMENT": ["max", "mean", "sum", "min", "stddev_samp"],
    "AMT_PAYMENT": ["min", "max", "mean", "sum", "stddev_samp"],
    "DAYS_ENTRY_PAYMENT": ["max", "mean", "sum", "stddev_samp"],
}
BUREAU_SPEC = {
    "DAYS_CREDIT": ["mean", "var_samp"],
    "DAYS_CREDIT_ENDDATE": ["mean"],
    "DAYS_CREDIT_UPDATE": ["mean"],
    "CREDIT_DAY_OVERDUE": ["mean"],
    "AMT_CREDIT_MAX_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM": ["mean", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["mean", "sum"],
    "AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM_LIMIT": ["mean", "sum"],
    "AMT_ANNUITY_BUREAU": ["max", "mean"],
    "CNT_CREDIT_PROLONG": ["sum"],
    "MONTHS_BALANCE_MIN": ["min"],
    "MONTHS_BALANCE_MAX": ["max"],
    "MONTHS_BALANCE_MEAN": ["mean"],
    "MONTHS_BALANCE_SUM": ["sum"],
    "MONTHS_BALANCE_VAR": ["mean"],
}


# ---------------------------------------------------------------------------------------------
# Operators over DataFrames


def previous_application_rollup(previous: DataFrame) -> DataFrame:
    """Maxima, means and sums of earlier applications, plus one text value per column.

    The text values all come from the applicant's earliest application by ``SK_ID_PREV``.
    """
    df = rename_columns(previous, PREVIOUS_RENAMES)
    order = [c for c in ("SK_ID_PREV",) if c in df.columns]
    texts = first_text_columns(df.drop(ENTITY_KEY), order)
    return aggregate_by_spec(df, [ENTITY_KEY], PREVIOUS_SPEC, extra=texts)


def pos_cash_rollup(pos_cash: DataFrame) -> DataFrame:
    """Maximum and mean of month offset and days past due of instalment-loan snapshots."""
    return aggregate_by_spec(rename_columns(pos_cash, POS_CASH_RENAMES), [ENTITY_KEY], POS_CASH_SPEC)


def installments_rollup(installments: DataFrame) -> DataFrame:
    """29 statistics of instalment versions, numbers, due days, paid days and amounts."""
    return aggregate_by_spec(installments.drop("SK_ID_PREV"), [ENTITY_KEY], INSTALLMENTS_SPEC)


def credit_card_rollup(card: DataFrame) -> DataFrame:
    """Five statistics of every numeric column of the card statements, one text value per text column.

    The text values come from the applicant's statement with the smallest
    ``(SK_ID_PREV, MONTHS_BALANCE)``.
    """
    spec = all_numeric_spec(card.drop("SK_ID_PREV"))
    order = [c for c in ("SK_ID_PREV", "MONTHS_BALANCE") if c in card.columns]
    texts = first_text_columns(card.drop(ENTITY_KEY), order)
    return aggregate_by_spec(card, [ENTITY_KEY], spec, extra=texts)


def bureau_account_stats(bureau_balance: DataFrame) -> DataFrame:
    """Per bureau account: min, max, mean, sample variance and sum of the month offsets."""
    months = F.col("MONTHS_BALANCE")
    return bureau_balance.groupBy(BUREAU_KEY).agg(
        F.min(months).alias("MONTHS_BALANCE_MIN"),
        F.max(months).alias("MONTHS_BALANCE_MAX"),
        F.avg(months).alias("MONTHS_BALANCE_MEAN"),
        F.var_samp(months).alias("MONTHS_BALANCE_VAR"),
        F.sum(months).cast("bigint").alias("MONTHS_BALANCE_SUM"),
    )


def bureau_two_level_rollup(bureau: DataFrame, bureau_balance: DataFrame, how: str = "inner") -> DataFrame:
    """Per applicant: statistics of their bureau credits and of the credits' monthly histories.

    Accounts pair with their balance statistics on ``SK_ID_BUREAU``; with the default inner join,
    accounts without balance rows (and balance rows without an account) drop out. The monthly
    mean and variance are averaged over accounts, unweighted.
    """
    accounts = rename_columns(bureau, BUREAU_RENAMES).select(ENTITY_KEY, BUREAU_KEY, *[
        c for c in BUREAU_SPEC if not c.startswith("MONTHS_BALANCE_")
    ])
    paired = accounts.join(bureau_account_stats(bureau_balance), BUREAU_KEY, how).drop(BUREAU_KEY)
    return aggregate_by_spec(paired, [ENTITY_KEY], BUREAU_SPEC)


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables


def previous_application_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return previous_application_rollup(read_table(spark, data_dir, "previous_application"))


def pos_cash_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos_cash_rollup(read_table(spark, data_dir, "pos_cash_balance"))


def installments_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return installments_rollup(read_table(spark, data_dir, "installments_payments"))


def credit_card_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit_card_rollup(read_table(spark, data_dir, "credit_card_balance"))


def bureau_account_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bureau_account_stats(read_table(spark, data_dir, "bureau_balance"))


def bureau_two_level_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bureau_two_level_rollup(read_table(spark, data_dir, "bureau"),
                                   read_table(spark, data_dir, "bureau_balance"))


# ---------------------------------------------------------------------------------------------
# Check SQL (DuckDB dialect) stating what the jobs return, over views named like the tables.


_p = nan_as_null


BUREAU_ACCOUNT_STATS_SQL = """
SELECT SK_ID_BUREAU,
       MIN(MONTHS_BALANCE) AS MONTHS_BALANCE_MIN,
       MAX(MONTHS_BALANCE) AS MONTHS_BALANCE_MAX,
       AVG(MONTHS_BALANCE) AS MONTHS_BALANCE_MEAN,
       VAR_SAMP(MONTHS_BALANCE) AS MONTHS_BALANCE_VAR,
       CAST(SUM(MONTHS_BALANCE) AS BIGINT) AS MONTHS_BALANCE_SUM
FROM bureau_balance
GROUP BY SK_ID_BUREAU
"""

BUREAU_TWO_LEVEL_ROLLUP_SQL = f"""
WITH acct AS ({BUREAU_ACCOUNT_STATS_SQL}),
b AS (
  SELECT SK_ID_CURR, SK_ID_BUREAU, DAYS_CREDIT, {_p('DAYS_CREDIT_ENDDATE')} AS DAYS_CREDIT_ENDDATE,
         DAYS_CREDIT_UPDATE, CREDIT_DAY_OVERDUE,
         {_p('AMT_CREDIT_MAX_OVERDUE')} AS AMT_CREDIT_MAX_OVERDUE,
         {_p('AMT_CREDIT_SUM')} AS AMT_CREDIT_SUM, {_p('AMT_CREDIT_SUM_DEBT')} AS AMT_CREDIT_SUM_DEBT,
         {_p('AMT_CREDIT_SUM_OVERDUE')} AS AMT_CREDIT_SUM_OVERDUE,
         {_p('AMT_CREDIT_SUM_LIMIT')} AS AMT_CREDIT_SUM_LIMIT,
         {_p('AMT_ANNUITY')} AS AMT_ANNUITY_BUREAU, CNT_CREDIT_PROLONG
  FROM bureau
)
SELECT b.SK_ID_CURR,
       AVG(DAYS_CREDIT) AS DAYS_CREDIT_MTD1, VAR_SAMP(DAYS_CREDIT) AS DAYS_CREDIT_MTD2,
       AVG(DAYS_CREDIT_ENDDATE) AS DAYS_CREDIT_ENDDATE_MTD1,
       AVG(DAYS_CREDIT_UPDATE) AS DAYS_CREDIT_UPDATE_MTD1,
       AVG(CREDIT_DAY_OVERDUE) AS CREDIT_DAY_OVERDUE_MTD1,
       AVG(AMT_CREDIT_MAX_OVERDUE) AS AMT_CREDIT_MAX_OVERDUE_MTD1,
       AVG(AMT_CREDIT_SUM) AS AMT_CREDIT_SUM_MTD1, SUM(AMT_CREDIT_SUM) AS AMT_CREDIT_SUM_MTD2,
       AVG(AMT_CREDIT_SUM_DEBT) AS AMT_CREDIT_SUM_DEBT_MTD1, SUM(AMT_CREDIT_SUM_DEBT) AS AMT_CREDIT_SUM_DEBT_MTD2,
       AVG(AMT_CREDIT_SUM_OVERDUE) AS AMT_CREDIT_SUM_OVERDUE_MTD1,
       AVG(AMT_CREDIT_SUM_LIMIT) AS AMT_CREDIT_SUM_LIMIT_MTD1, SUM(AMT_CREDIT_SUM_LIMIT) AS AMT_CREDIT_SUM_LIMIT_MTD2,
       MAX(AMT_ANNUITY_BUREAU) AS AMT_ANNUITY_BUREAU_MTD1, AVG(AMT_ANNUITY_BUREAU) AS AMT_ANNUITY_BUREAU_MTD2,
       CAST(SUM(CNT_CREDIT_PROLONG) AS BIGINT) AS CNT_CREDIT_PROLONG_MTD1,
       MIN(MONTHS_BALANCE_MIN) AS MONTHS_BALANCE_MIN_MTD1,
       MAX(MONTHS_BALANCE_MAX) AS MONTHS_BALANCE_MAX_MTD1,
       AVG(MONTHS_BALANCE_MEAN) AS MONTHS_BALANCE_MEAN_MTD1,
       CAST(SUM(MONTHS_BALANCE_SUM) AS BIGINT) AS MONTHS_BALANCE_SUM_MTD1,
       AVG(MONTHS_BALANCE_VAR) AS MONTHS_BALANCE_VAR_MTD1
FROM b JOIN acct ON b.SK_ID_BUREAU = acct.SK_ID_BUREAU
GROUP BY b.SK_ID_CURR
"""

def _first_text_sql(table: str, order: list[str], renames: dict[str, str]) -> tuple[str, list[str]]:
    """A CTE body picking, per applicant, the text values of its first row by ``order`` (NULLs first)."""
    texts = [c for c, t in ddl_columns(SCHEMA_DDL[table]) if t == "string"]
    keys = ", ".join(f"{c} ASC NULLS FIRST" for c in order + texts)
    cols = ", ".join(f"{c} AS {renames.get(c, c)}_MTD1" for c in texts)
    body = (f"SELECT SK_ID_CURR, {cols} FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY SK_ID_CURR ORDER BY {keys}) "
            f"AS rn FROM {table}) WHERE rn = 1")
    return body, [f"{renames.get(c, c)}_MTD1" for c in texts]


PREVIOUS_APPLICATION_ROLLUP_NUMERIC_SQL = f"""
SELECT SK_ID_CURR,
       MAX({_p('AMT_ANNUITY')}) AS AMT_ANNUITY_PREV_APP_MTD1, AVG({_p('AMT_ANNUITY')}) AS AMT_ANNUITY_PREV_APP_MTD2,
       MAX({_p('AMT_APPLICATION')}) AS AMT_APPLICATION_MTD1, AVG({_p('AMT_APPLICATION')}) AS AMT_APPLICATION_MTD2,
       MAX({_p('AMT_CREDIT')}) AS AMT_CREDIT_MTD1, AVG({_p('AMT_CREDIT')}) AS AMT_CREDIT_MTD2,
       MAX({_p('AMT_DOWN_PAYMENT')}) AS AMT_DOWN_PAYMENT_MTD1, AVG({_p('AMT_DOWN_PAYMENT')}) AS AMT_DOWN_PAYMENT_MTD2,
       MAX({_p('AMT_GOODS_PRICE')}) AS AMT_GOODS_PRICE_MTD1, AVG({_p('AMT_GOODS_PRICE')}) AS AMT_GOODS_PRICE_MTD2,
       MAX(HOUR_APPR_PROCESS_START) AS HOUR_APPR_PROCESS_START_MTD1,
       AVG(HOUR_APPR_PROCESS_START) AS HOUR_APPR_PROCESS_START_MTD2,
       MAX({_p('RATE_DOWN_PAYMENT')}) AS RATE_DOWN_PAYMENT_MTD1, AVG({_p('RATE_DOWN_PAYMENT')}) AS RATE_DOWN_PAYMENT_MTD2,
       MAX(DAYS_DECISION) AS DAYS_DECISION_MTD1, AVG(DAYS_DECISION) AS DAYS_DECISION_MTD2,
       AVG({_p('CNT_PAYMENT')}) AS CNT_PAYMENT_MTD1, SUM({_p('CNT_PAYMENT')}) AS CNT_PAYMENT_MTD2
FROM previous_application
GROUP BY SK_ID_CURR
"""

POS_CASH_ROLLUP_SQL = """
SELECT SK_ID_CURR,
       MAX(MONTHS_BALANCE) AS MONTHS_BALANCE_POS_CASH_MTD1, AVG(MONTHS_BALANCE) AS MONTHS_BALANCE_POS_CASH_MTD2,
       MAX(SK_DPD) AS SK_DPD_POS_CASH_MTD1, AVG(SK_DPD) AS SK_DPD_POS_CASH_MTD2,
       MAX(SK_DPD_DEF) AS SK_DPD_DEF_POS_CASH_MTD1, AVG(SK_DPD_DEF) AS SK_DPD_DEF_POS_CASH_MTD2
FROM pos_cash_balance
GROUP BY SK_ID_CURR
"""

INSTALLMENTS_ROLLUP_SQL = f"""
WITH i AS (
  SELECT SK_ID_CURR, {_p('NUM_INSTALMENT_VERSION')} AS V, NUM_INSTALMENT_NUMBER AS N,
         {_p('DAYS_INSTALMENT')} AS D, {_p('AMT_INSTALMENT')} AS A, {_p('AMT_PAYMENT')} AS P,
         {_p('DAYS_ENTRY_PAYMENT')} AS E
  FROM installments_payments
)
SELECT SK_ID_CURR,
       MAX(V) AS NUM_INSTALMENT_VERSION_MTD1, AVG(V) AS NUM_INSTALMENT_VERSION_MTD2,
       SUM(V) AS NUM_INSTALMENT_VERSION_MTD3, MIN(V) AS NUM_INSTALMENT_VERSION_MTD4,
       STDDEV_SAMP(V) AS NUM_INSTALMENT_VERSION_MTD5,
       MAX(N) AS NUM_INSTALMENT_NUMBER_MTD1, AVG(N) AS NUM_INSTALMENT_NUMBER_MTD2,
       VAR_SAMP(N) AS NUM_INSTALMENT_NUMBER_MTD3, MIN(N) AS NUM_INSTALMENT_NUMBER_MTD4,
       STDDEV_SAMP(N) AS NUM_INSTALMENT_NUMBER_MTD5,
       MAX(D) AS DAYS_INSTALMENT_MTD1, AVG(D) AS DAYS_INSTALMENT_MTD2, VAR_SAMP(D) AS DAYS_INSTALMENT_MTD3,
       MIN(D) AS DAYS_INSTALMENT_MTD4, STDDEV_SAMP(D) AS DAYS_INSTALMENT_MTD5,
       MAX(A) AS AMT_INSTALMENT_MTD1, AVG(A) AS AMT_INSTALMENT_MTD2, SUM(A) AS AMT_INSTALMENT_MTD3,
       MIN(A) AS AMT_INSTALMENT_MTD4, STDDEV_SAMP(A) AS AMT_INSTALMENT_MTD5,
       MIN(P) AS AMT_PAYMENT_MTD1, MAX(P) AS AMT_PAYMENT_MTD2, AVG(P) AS AMT_PAYMENT_MTD3,
       SUM(P) AS AMT_PAYMENT_MTD4, STDDEV_SAMP(P) AS AMT_PAYMENT_MTD5,
       MAX(E) AS DAYS_ENTRY_PAYMENT_MTD1, AVG(E) AS DAYS_ENTRY_PAYMENT_MTD2, SUM(E) AS DAYS_ENTRY_PAYMENT_MTD3,
       STDDEV_SAMP(E) AS DAYS_ENTRY_PAYMENT_MTD4
FROM i
GROUP BY SK_ID_CURR
"""

_PREV_TEXT, _PREV_TEXT_COLS = _first_text_sql("previous_application", ["SK_ID_PREV"], PREVIOUS_RENAMES)
PREVIOUS_APPLICATION_ROLLUP_SQL = (
    f"WITH n AS ({PREVIOUS_APPLICATION_ROLLUP_NUMERIC_SQL}), t AS ({_PREV_TEXT}) "
    f"SELECT n.*, {', '.join('t.' + c for c in _PREV_TEXT_COLS)} FROM n JOIN t ON n.SK_ID_CURR IS NOT DISTINCT FROM t.SK_ID_CURR"
)


def _card_sql() -> str:
    columns = [(c, t) for c, t in ddl_columns(SCHEMA_DDL["credit_card_balance"])
               if t != "string" and not c.startswith("SK_ID_")]
    stats = []
    for c, t in columns:
        v = nan_as_null(c) if t == "double" else c
        total = f"CAST(SUM({v}) AS BIGINT)" if t in ("int", "bigint") else f"SUM({v})"
        stats += [f"MIN({v}) AS {c}_MTD1", f"MAX({v}) AS {c}_MTD2", f"AVG({v}) AS {c}_MTD3",
                  f"VAR_SAMP({v}) AS {c}_MTD4", f"{total} AS {c}_MTD5"]
    text, text_cols = _first_text_sql("credit_card_balance", ["SK_ID_PREV", "MONTHS_BALANCE"], {})
    return (f"WITH n AS (SELECT SK_ID_CURR, {', '.join(stats)} FROM credit_card_balance GROUP BY SK_ID_CURR), "
            f"t AS ({text}) SELECT n.*, {', '.join('t.' + c for c in text_cols)} "
            f"FROM n JOIN t ON n.SK_ID_CURR IS NOT DISTINCT FROM t.SK_ID_CURR")


CREDIT_CARD_ROLLUP_SQL = _card_sql()
