"""Reports on single loans from their payments and monthly statements.

Every history is brought down to one row per loan, instalment or month before anything is joined, so
rows of one history never multiply those of another, and a loan with very many rows reaches the
shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollfeat.sources.tables import read_table

LOAN_KEY = "SK_ID_PREV"
#: Stands in day columns for "no date".
NO_DATE = 365243


def _present(column: str) -> Column:
    """The number, or NULL for NaN."""
    return F.nanvl(column, F.lit(None).cast("double"))


def _dated(column: str) -> Column:
    """The day, or NULL for NaN and for the mark of a missing date."""
    return F.nullif(_present(column), F.lit(float(NO_DATE)))


def loan_months(pos_cash: DataFrame, cards: DataFrame) -> DataFrame:
    """Loan, month and days past due of all monthly statements of instalment loans and cards."""
    columns = [LOAN_KEY, "MONTHS_BALANCE", "SK_DPD"]
    return pos_cash.select(*columns).unionByName(cards.select(*columns))


def loan_performance(loans: DataFrame, payments: DataFrame, months: DataFrame) -> DataFrame:
    """Add to every loan what its payments and monthly statements say.

    Repeated rows count each time. Missing values are skipped, and a payment without both dates is not
    late. A loan without history has counts of 0 and no other figures.
    """
    late = F.count_if(_dated("DAYS_ENTRY_PAYMENT") > _dated("DAYS_INSTALMENT"))
    paid = payments.groupBy(LOAN_KEY).agg(
        F.count("*").alias("payment_rows"), late.alias("late_rows"), F.sum(_present("AMT_PAYMENT")).alias("paid_total"))
    reported = months.groupBy(LOAN_KEY).agg(
        F.count("*").alias("month_rows"), F.max("SK_DPD").alias("worst_dpd"), F.max("MONTHS_BALANCE").alias("last_month"))
    return loans.join(paid, LOAN_KEY, "left").join(reported, LOAN_KEY, "left").fillna(0, ["payment_rows", "late_rows", "month_rows"])


def previous_loan_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each earlier loan went: payments, late payments, worst days past due and latest reported month."""
    loans, payments, pos_cash, cards = (read_table(spark, data_dir, t) for t in (
        "previous_application", "installments_payments", "pos_cash_balance", "credit_card_balance"))
    loans = loans.select(LOAN_KEY, "SK_ID_CURR", "NAME_CONTRACT_STATUS", "AMT_CREDIT")
    return loan_performance(loans, payments, loan_months(pos_cash, cards))


def delinquency_episodes(months: DataFrame) -> DataFrame:
    """Every longest run of consecutive months in which a loan was past due.

    A month counts with its largest days past due; one without a statement ends the run. ``is_over`` says
    whether the loan has a later statement.
    """
    worst = months.groupBy(LOAN_KEY, "MONTHS_BALANCE").agg(F.max("SK_DPD").alias("dpd"))
    loan = Window.partitionBy(LOAN_KEY)
    late = (worst.withColumn("latest", F.max("MONTHS_BALANCE").over(loan)).where("dpd > 0")
            .withColumn("run", F.col("MONTHS_BALANCE") - F.row_number().over(loan.orderBy("MONTHS_BALANCE"))))
    return late.groupBy(LOAN_KEY, "run").agg(
        F.min("MONTHS_BALANCE").alias("first_month"), F.max("MONTHS_BALANCE").alias("last_month"),
        F.count("*").cast("int").alias("months"), F.max("dpd").alias("worst_dpd"),
        (F.max("latest") > F.max("MONTHS_BALANCE")).alias("is_over")).drop("run")


def delinquency_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell in which an instalment loan or card stayed past due."""
    return delinquency_episodes(loan_months(*[read_table(spark, data_dir, t) for t in ("pos_cash_balance", "credit_card_balance")]))


INSTALMENT = [LOAN_KEY, "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT"]
#: A shortfall below this is rounding.
SETTLED_WITHIN = 0.0005


def reconcile_instalments(payments: DataFrame) -> DataFrame:
    """Per instalment: its payments, what it still owes, when it was paid in full and how late.

    Rows equal in every column are one payment. A payment counts if it has an amount and a date. Days and
    differences that need a missing value are NULL.
    """
    day, amount = _dated("DAYS_ENTRY_PAYMENT"), _present("AMT_PAYMENT")
    counted = payments.select(*INSTALMENT, "DAYS_ENTRY_PAYMENT", "AMT_PAYMENT").distinct().select(
        *INSTALMENT, F.when(amount.isNotNull(), day).alias("day"), F.when(day.isNotNull(), amount).alias("amount"))
    by_day = counted.groupBy(*INSTALMENT, "day").agg(F.count("day").alias("payments"), F.sum("amount").alias("amount"))
    so_far = F.sum("amount").over(Window.partitionBy(*INSTALMENT).orderBy("day"))
    settled = by_day.withColumn("settled", F.when(so_far > _present("AMT_INSTALMENT") - SETTLED_WITHIN, F.col("day")))
    found = settled.groupBy(*INSTALMENT).agg(
        F.sum("payments").alias("payments"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("paid"), F.min("settled").alias("settled_day"))
    return found.select(*INSTALMENT, "payments", "paid", (_present("AMT_INSTALMENT") - F.col("paid")).alias("outstanding"),
                        "settled_day", (F.col("settled_day") - _dated("DAYS_INSTALMENT")).alias("days_late"))


def reconcile_instalments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments matched to the instalments they settle."""
    return reconcile_instalments(read_table(spark, data_dir, "installments_payments"))


# ---------------------------------------------------------------------------------------------
# Check SQL (DuckDB dialect).

_MONTHS = ("months AS (SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM pos_cash_balance "
           "UNION ALL SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM credit_card_balance)")
_NUMBER = "CASE WHEN CAST({0} AS VARCHAR) <> 'nan' THEN {0} END"
_DAY = "NULLIF(" + _NUMBER + ", 365243)"

PREVIOUS_LOAN_PERFORMANCE_SQL = f"""
WITH {_MONTHS},
paid AS (SELECT SK_ID_PREV, COUNT(*) AS payment_rows,
  COUNT(*) FILTER (WHERE {_DAY.format('DAYS_ENTRY_PAYMENT')} > {_DAY.format('DAYS_INSTALMENT')}) AS late_rows,
  SUM({_NUMBER.format('AMT_PAYMENT')}) AS paid_total FROM installments_payments GROUP BY SK_ID_PREV),
reported AS (SELECT SK_ID_PREV, COUNT(*) AS month_rows, MAX(SK_DPD) AS worst_dpd, MAX(MONTHS_BALANCE) AS last_month
  FROM months GROUP BY SK_ID_PREV)
SELECT l.SK_ID_PREV, l.SK_ID_CURR, l.NAME_CONTRACT_STATUS, l.AMT_CREDIT, COALESCE(payment_rows, 0) AS payment_rows,
  COALESCE(late_rows, 0) AS late_rows, paid_total, COALESCE(month_rows, 0) AS month_rows, worst_dpd, last_month
FROM previous_application l LEFT JOIN paid p ON l.SK_ID_PREV = p.SK_ID_PREV LEFT JOIN reported r ON l.SK_ID_PREV = r.SK_ID_PREV
"""

DELINQUENCY_EPISODES_SQL = f"""
WITH {_MONTHS},
worst AS (SELECT SK_ID_PREV, MONTHS_BALANCE AS m, MAX(SK_DPD) AS dpd FROM months GROUP BY ALL),
late AS (SELECT * FROM worst WHERE dpd > 0),
firsts AS (SELECT * FROM late a WHERE NOT EXISTS (SELECT 1 FROM late b WHERE b.SK_ID_PREV = a.SK_ID_PREV AND b.m = a.m - 1)),
runs AS (SELECT l.SK_ID_PREV, l.m, l.dpd, MAX(f.m) AS first_month FROM late l JOIN firsts f ON l.SK_ID_PREV = f.SK_ID_PREV AND f.m <= l.m GROUP BY ALL)
SELECT SK_ID_PREV, first_month, MAX(m) AS last_month, CAST(COUNT(*) AS INTEGER) AS months, MAX(dpd) AS worst_dpd,
  EXISTS (SELECT 1 FROM worst w WHERE w.SK_ID_PREV = r.SK_ID_PREV AND w.m > MAX(r.m)) AS is_over
FROM runs r GROUP BY SK_ID_PREV, first_month
"""

_KEYS = "SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT"
RECONCILE_INSTALMENTS_SQL = f"""
WITH rows AS (SELECT DISTINCT {_KEYS}, DAYS_ENTRY_PAYMENT, AMT_PAYMENT FROM installments_payments),
numbered AS (SELECT *, DENSE_RANK() OVER (ORDER BY {_KEYS}) AS i, {_DAY.format('DAYS_ENTRY_PAYMENT')} AS day, {_NUMBER.format('AMT_PAYMENT')} AS amount FROM rows),
counted AS (SELECT i, day, amount FROM numbered WHERE day IS NOT NULL AND amount IS NOT NULL),
so_far AS (SELECT a.i, a.day, SUM(b.amount) AS total FROM (SELECT DISTINCT i, day FROM counted) a JOIN counted b ON a.i = b.i AND b.day <= a.day GROUP BY ALL),
instalments AS (SELECT DISTINCT i, {_KEYS}, {_NUMBER.format('AMT_INSTALMENT')} AS due, {_DAY.format('DAYS_INSTALMENT')} AS due_day FROM numbered),
paid AS (SELECT i, COUNT(*) AS payments, SUM(amount) AS paid FROM counted GROUP BY i),
settled AS (SELECT i, MIN(day) AS settled_day FROM so_far JOIN instalments USING (i) WHERE total > due - 0.0005 GROUP BY i)
SELECT {_KEYS}, COALESCE(payments, 0) AS payments, COALESCE(paid, 0) AS paid, due - COALESCE(paid, 0) AS outstanding,
  settled_day, settled_day - due_day AS days_late
FROM instalments LEFT JOIN paid USING (i) LEFT JOIN settled USING (i)
"""
