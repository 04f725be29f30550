"""Data-quality and skew reports over the history tables.

Every report first aggregates each history table by its key (map-side combined, so a hot key
reaches the shuffle as one partial row per task) and only then joins the much smaller per-key
counts to the parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollfeat.operators.columns import UNLABELLED
from rollfeat.operators.profile import distinct_estimate
from rollfeat.session import new_run_dir
from rollfeat.sources.tables import BUREAU_KEY, CREDIT_TABLES, ENTITY_KEY, LABEL, read_table

# History tables that carry the applicant key, with the count column each gets in reports.
APPLICANT_HISTORY: dict[str, str] = {
    "bureau": "bureau_rows",
    "previous_application": "previous_rows",
    "pos_cash_balance": "pos_cash_rows",
    "installments_payments": "installment_rows",
    "credit_card_balance": "card_rows",
}


def applicant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL applicant keys of both application tables."""
    keys = [read_table(spark, data_dir, t).select(ENTITY_KEY) for t in ("application_train", "application_test")]
    return keys[0].unionByName(keys[1]).where(F.col(ENTITY_KEY).isNotNull()).distinct()


def rows_per_key(df: DataFrame, key: str, name: str = "rows") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def orphan_history_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per history table: rows whose parent applicant (or bureau account) is missing or NULL."""
    parents = {ENTITY_KEY: applicant_keys(spark, data_dir)}
    parents[BUREAU_KEY] = read_table(spark, data_dir, "bureau").select(BUREAU_KEY).where(
        F.col(BUREAU_KEY).isNotNull()).distinct()
    reports = []
    for table in CREDIT_TABLES[2:]:
        key = BUREAU_KEY if table == "bureau_balance" else ENTITY_KEY
        per_key = rows_per_key(read_table(spark, data_dir, table), key)
        found = parents[key].withColumn("__found", F.lit(True))
        joined = per_key.join(found, key, "left")
        orphan = F.col("__found").isNull()
        reports.append(joined.agg(
            F.lit(table).alias("table_name"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count_if(orphan & F.col(key).isNotNull()).alias("orphan_keys"),
        ))
    return reduce(DataFrame.unionByName, reports)


def duplicate_history_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: rows, distinct rows (NULL equals NULL, NaN equals NaN) and repeated rows."""
    reports = []
    for table in CREDIT_TABLES:
        df = read_table(spark, data_dir, table)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        reports.append(groups.agg(
            F.lit(table).alias("table_name"),
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows")))
    return reduce(DataFrame.unionByName, reports)


def _applications(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "application_train").select(ENTITY_KEY)
    test = read_table(spark, data_dir, "application_test").select(ENTITY_KEY)
    return train.unionByName(test)


def bureau_balance_rows_per_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly balance rows of each applicant's bureau accounts."""
    per_account = rows_per_key(read_table(spark, data_dir, "bureau_balance"), BUREAU_KEY, "bb_rows")
    owners = read_table(spark, data_dir, "bureau").select(ENTITY_KEY, BUREAU_KEY).where(
        F.col(ENTITY_KEY).isNotNull() & F.col(BUREAU_KEY).isNotNull()).distinct()
    return owners.join(per_account, BUREAU_KEY).groupBy(ENTITY_KEY).agg(
        F.sum("bb_rows").alias("bureau_balance_rows"))


def applicant_history_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application row: its row counts in every history table (0 when none)."""
    out = _applications(spark, data_dir)
    counts = {t: rows_per_key(read_table(spark, data_dir, t), ENTITY_KEY, c) for t, c in APPLICANT_HISTORY.items()}
    out = out.join(counts["bureau"], ENTITY_KEY, "left")
    out = out.join(bureau_balance_rows_per_applicant(spark, data_dir), ENTITY_KEY, "left")
    for t in list(APPLICANT_HISTORY)[1:]:
        out = out.join(counts[t], ENTITY_KEY, "left")
    cols = ["bureau_rows", "bureau_balance_rows", "previous_rows", "pos_cash_rows", "installment_rows", "card_rows"]
    return out.select(ENTITY_KEY, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def busiest_applicants_job(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The applicant keys with the most history rows, ranked (ties to the smaller key)."""
    tagged = reduce(DataFrame.unionByName, [
        read_table(spark, data_dir, t).select(ENTITY_KEY, F.lit(t == "installments_payments").alias("inst"))
        for t in APPLICANT_HISTORY
    ]).where(F.col(ENTITY_KEY).isNotNull())
    totals = tagged.groupBy(ENTITY_KEY).agg(F.count(F.lit(1)).alias("total_rows"),
                                            F.count_if("inst").alias("installment_rows"))
    # Top-k keeps k rows per task before the final merge; the ranking then runs over k rows.
    best = totals.orderBy(F.desc("total_rows"), F.asc(ENTITY_KEY)).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("total_rows"), F.asc(ENTITY_KEY)))
    return best.select(rank.cast("int").alias("rank"), ENTITY_KEY, "total_rows", "installment_rows")


def bureau_accounts_without_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant in bureau: accounts, accounts with monthly history, and whether none has any."""
    accounts = read_table(spark, data_dir, "bureau").select(ENTITY_KEY, BUREAU_KEY).where(
        F.col(ENTITY_KEY).isNotNull()).distinct()
    with_balance = read_table(spark, data_dir, "bureau_balance").select(BUREAU_KEY).where(
        F.col(BUREAU_KEY).isNotNull()).distinct().withColumn("__has", F.lit(True))
    joined = accounts.join(with_balance, BUREAU_KEY, "left")
    per_applicant = joined.groupBy(ENTITY_KEY).agg(
        F.count(BUREAU_KEY).alias("bureau_accounts"),
        F.count_if(F.col("__has").isNotNull() & F.col(BUREAU_KEY).isNotNull()).alias("accounts_with_balance"))
    return per_applicant.withColumn("dropped_from_bureau_features", F.col("accounts_with_balance") == 0)


def approx_distinct_applicants_job(spark: SparkSession, data_dir: str, lg_nominal_entries: int = 14) -> DataFrame:
    """Theta-sketch estimate of the distinct applicants per table that carries the applicant key."""
    tables = [t for t in CREDIT_TABLES if t != "bureau_balance"]
    return reduce(DataFrame.unionByName, [
        read_table(spark, data_dir, t).agg(
            F.lit(t).alias("table_name"),
            distinct_estimate(ENTITY_KEY, lg_nominal_entries).cast("bigint").alias("approx_applicants"))
        for t in tables
    ])


APPLICATION_RULES = ("label_is_marker", "label_missing", "key_repeated")


def failing_applications(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """All rows that break a rule, once per rule, with ``rule`` and ``table_name``.

    A labelled application must have a label other than the mark of unlabelled ones, and no key may stand
    on two rows of both tables together. Rows without a key are not repeated.
    """
    apps = labelled.withColumn("table_name", F.lit("application_train")).unionByName(
        unlabelled.withColumn("table_name", F.lit("application_test")), allowMissingColumns=True)
    repeated = rows_per_key(apps.where(F.col(ENTITY_KEY).isNotNull()), ENTITY_KEY, "key_rows").where("key_rows > 1")
    broken = {"label_is_marker": F.col(LABEL) == UNLABELLED,
              "label_missing": F.col(LABEL).isNull() & (F.col("table_name") == "application_train"),
              "key_repeated": F.col("key_rows").isNotNull()}
    rules = F.array_compact(F.array(*[F.when(broken[rule], F.lit(rule)) for rule in APPLICATION_RULES]))
    return apps.join(repeated, ENTITY_KEY, "left").withColumn("rule", F.explode(rules)).select("rule", "table_name", *labelled.columns)


def write_failing_applications(labelled: DataFrame, unlabelled: DataFrame, path: str) -> DataFrame:
    """Write the failing rows to ``path``, a folder per rule; return how many each rule has, 0 included."""
    failing_applications(labelled, unlabelled).write.partitionBy("rule").parquet(path)
    spark = labelled.sparkSession
    rules = spark.createDataFrame([(rule,) for rule in APPLICATION_RULES], "rule string")
    written = spark.read.schema("table_name string, rule string").parquet(path).groupBy("rule").agg(F.count("*").alias("failing_rows"))
    return rules.join(written, "rule", "left").fillna(0)


def validate_applications_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications that would land in the wrong part, in neither or in both when the tables are split for training."""
    tables = [read_table(spark, data_dir, t) for t in ("application_train", "application_test")]
    return write_failing_applications(*tables, f"{new_run_dir(spark, 'validate_applications')}/failing_rows")


# ---------------------------------------------------------------------------------------------
# Check SQL (DuckDB dialect).

_APPS = "(SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test)"

ORPHAN_HISTORY_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, "
    f"COUNT(*) FILTER (WHERE p.k IS NULL) AS orphan_rows, "
    f"COUNT(DISTINCT h.{k}) FILTER (WHERE p.k IS NULL) AS orphan_keys "
    f"FROM {t} h LEFT JOIN (SELECT DISTINCT {k} AS k FROM {parent} WHERE {k} IS NOT NULL) p ON h.{k} = p.k"
    for t, k, parent in [
        ("bureau", "SK_ID_CURR", _APPS), ("bureau_balance", "SK_ID_BUREAU", "bureau"),
        ("previous_application", "SK_ID_CURR", _APPS), ("pos_cash_balance", "SK_ID_CURR", _APPS),
        ("installments_payments", "SK_ID_CURR", _APPS), ("credit_card_balance", "SK_ID_CURR", _APPS),
    ]
)

DUPLICATE_HISTORY_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS distinct_rows, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows FROM {t}"
    for t in CREDIT_TABLES
)

APPLICANT_HISTORY_COUNTS_SQL = (
    "WITH apps AS (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test), "
    "bb AS (SELECT o.SK_ID_CURR, SUM(n) AS n FROM (SELECT DISTINCT SK_ID_CURR, SK_ID_BUREAU FROM bureau) o "
    "JOIN (SELECT SK_ID_BUREAU, COUNT(*) AS n FROM bureau_balance GROUP BY SK_ID_BUREAU) c "
    "ON o.SK_ID_BUREAU = c.SK_ID_BUREAU GROUP BY o.SK_ID_CURR) "
    "SELECT a.SK_ID_CURR, "
    "(SELECT COUNT(*) FROM bureau h WHERE h.SK_ID_CURR = a.SK_ID_CURR) AS bureau_rows, "
    "CAST(COALESCE((SELECT n FROM bb WHERE bb.SK_ID_CURR = a.SK_ID_CURR), 0) AS BIGINT) AS bureau_balance_rows, "
    "(SELECT COUNT(*) FROM previous_application h WHERE h.SK_ID_CURR = a.SK_ID_CURR) AS previous_rows, "
    "(SELECT COUNT(*) FROM pos_cash_balance h WHERE h.SK_ID_CURR = a.SK_ID_CURR) AS pos_cash_rows, "
    "(SELECT COUNT(*) FROM installments_payments h WHERE h.SK_ID_CURR = a.SK_ID_CURR) AS installment_rows, "
    "(SELECT COUNT(*) FROM credit_card_balance h WHERE h.SK_ID_CURR = a.SK_ID_CURR) AS card_rows "
    "FROM apps a"
)

BUSIEST_APPLICANTS_SQL = (
    "WITH h AS (SELECT SK_ID_CURR, 0 AS i FROM bureau UNION ALL SELECT SK_ID_CURR, 0 FROM previous_application "
    "UNION ALL SELECT SK_ID_CURR, 0 FROM pos_cash_balance UNION ALL SELECT SK_ID_CURR, 1 FROM installments_payments "
    "UNION ALL SELECT SK_ID_CURR, 0 FROM credit_card_balance), "
    "t AS (SELECT SK_ID_CURR, COUNT(*) AS total_rows, CAST(SUM(i) AS BIGINT) AS installment_rows FROM h "
    "WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR) "
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_rows DESC, SK_ID_CURR) AS INTEGER) AS rank, SK_ID_CURR, "
    "total_rows, installment_rows FROM t ORDER BY total_rows DESC, SK_ID_CURR LIMIT 20"
)

BUREAU_ACCOUNTS_WITHOUT_BALANCE_SQL = (
    "SELECT b.SK_ID_CURR, COUNT(DISTINCT b.SK_ID_BUREAU) AS bureau_accounts, "
    "COUNT(DISTINCT b.SK_ID_BUREAU) FILTER (WHERE bb.SK_ID_BUREAU IS NOT NULL) AS accounts_with_balance, "
    "COUNT(DISTINCT b.SK_ID_BUREAU) FILTER (WHERE bb.SK_ID_BUREAU IS NOT NULL) = 0 AS dropped_from_bureau_features "
    "FROM bureau b LEFT JOIN (SELECT DISTINCT SK_ID_BUREAU FROM bureau_balance) bb ON b.SK_ID_BUREAU = bb.SK_ID_BUREAU "
    "WHERE b.SK_ID_CURR IS NOT NULL GROUP BY b.SK_ID_CURR"
)

VALIDATE_APPLICATIONS_SQL = """
WITH apps AS (SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test)
SELECT 'label_is_marker' AS rule, COUNT(*) AS failing_rows FROM application_train WHERE TARGET = -23
UNION ALL SELECT 'label_missing', COUNT(*) FROM application_train WHERE TARGET IS NULL
UNION ALL SELECT 'key_repeated', COUNT(*) FROM apps WHERE SK_ID_CURR IN (SELECT SK_ID_CURR FROM apps GROUP BY SK_ID_CURR HAVING COUNT(*) > 1)
"""
