"""Jobs over the application tables: stacking, derived ratios and label statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfeat.functions.columns import safe_ratio, text_columns
from rollfeat.functions.sqltext import ddl_columns, nan_as_null
from rollfeat.operators.columns import stack_labelled
from rollfeat.sources.tables import ENTITY_KEY, SCHEMA_DDL, read_table

# Derived ratio features: output name -> (numerator, denominator, add one to the denominator).
RATIO_FEATURES: dict[str, tuple[str, str, bool]] = {
    "NEW_CREDIT_TO_ANNUITY_RATIO": ("AMT_CREDIT", "AMT_ANNUITY", False),
    "NEW_CREDIT_TO_GOODS_RATIO": ("AMT_CREDIT", "AMT_GOODS_PRICE", False),
    "NEW_INC_PER_CHILD": ("AMT_INCOME_TOTAL", "CNT_CHILDREN", True),
    "NEW_EMPLOY_TO_BIRTH_RATIO": ("DAYS_EMPLOYED", "DAYS_BIRTH", False),
    "NEW_ANNUITY_TO_INCOME_RATIO": ("AMT_ANNUITY", "AMT_INCOME_TOTAL", True),
    "NEW_CAR_TO_BIRTH_RATIO": ("OWN_CAR_AGE", "DAYS_BIRTH", False),
    "NEW_CAR_TO_EMPLOY_RATIO": ("OWN_CAR_AGE", "DAYS_EMPLOYED", False),
    "NEW_PHONE_TO_BIRTH_RATIO": ("DAYS_LAST_PHONE_CHANGE", "DAYS_BIRTH", False),
    "NEW_PHONE_TO_BIRTH_RATIO_EMPLOYER": ("DAYS_LAST_PHONE_CHANGE", "DAYS_EMPLOYED", False),
    "NEW_CREDIT_TO_INCOME_RATIO": ("AMT_CREDIT", "AMT_INCOME_TOTAL", False),
}

# Employment spans above this many days are impossible (pensioners carry a sentinel there).
MAX_DAYS_EMPLOYED = 0


def null_invalid_values(df: DataFrame, column: str = "DAYS_EMPLOYED", above: int = MAX_DAYS_EMPLOYED) -> DataFrame:
    """Set the column to NULL where it is above the bound; the bound itself stays."""
    return df.withColumn(column, F.when(F.col(column) > above, F.lit(None)).otherwise(F.col(column)))


def ratio_columns(ratios: dict[str, tuple[str, str, bool]] = RATIO_FEATURES) -> dict[str, Column]:
    out = {}
    for name, (num, den, plus_one) in ratios.items():
        d = F.col(den).cast("double")
        out[name] = safe_ratio(F.col(num), F.lit(1.0) + d if plus_one else d)
    return out


def engineer_applications(df: DataFrame) -> DataFrame:
    """Mark impossible employment spans missing, then append the ratio features in one projection."""
    return null_invalid_values(df).withColumns(ratio_columns())


def stacked_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return stack_labelled(read_table(spark, data_dir, "application_train"),
                          read_table(spark, data_dir, "application_test"))


def stack_applications_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled and unlabelled applications in one table, ``label`` last (-23 when unlabelled)."""
    return stacked_applications(spark, data_dir)


def application_engineered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application: the corrected employment span and the ten ratio features."""
    train = read_table(spark, data_dir, "application_train").drop("TARGET")
    test = read_table(spark, data_dir, "application_test")
    engineered = engineer_applications(train.unionByName(test))
    return engineered.select(ENTITY_KEY, "DAYS_EMPLOYED", *RATIO_FEATURES)


def label_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and share of each label value (NULL included) among labelled applications."""
    train = read_table(spark, data_dir, "application_train")
    total = train.count()
    counts = train.groupBy("TARGET").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("TARGET", "row_count", F.try_divide(F.col("row_count").cast("double"), F.lit(total))
                         .alias("share"))


def default_rate_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column value of the labelled applications: applicants, defaults and default rate."""
    train = read_table(spark, data_dir, "application_train")
    texts = text_columns(train)
    long = train.select("TARGET", *texts).unpivot(["TARGET"], texts, "column_name", "value")
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.count_if(F.col("TARGET") == 1).alias("defaults"),
        F.avg(F.col("TARGET").cast("double")).alias("default_rate"),
    )


def train_test_category_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each text value appears among labelled versus unlabelled applications."""
    train = read_table(spark, data_dir, "application_train")
    test = read_table(spark, data_dir, "application_test")
    texts = [c for c in text_columns(train) if c in set(text_columns(test))]

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(*texts).unpivot([], texts, "column_name", "value").withColumn("side", F.lit(tag))

    both = side(train, "train").unionByName(side(test, "test"))
    counts = both.groupBy("column_name", "value").agg(
        F.count_if(F.col("side") == "train").alias("train_rows"),
        F.count_if(F.col("side") == "test").alias("test_rows"))
    n_train, n_test = train.count(), test.count()
    return counts.select(
        "column_name", "value", "train_rows", "test_rows",
        F.try_divide(F.col("train_rows").cast("double"), F.lit(n_train)).alias("train_share"),
        F.try_divide(F.col("test_rows").cast("double"), F.lit(n_test)).alias("test_share"))


# ---------------------------------------------------------------------------------------------
# Check SQL (DuckDB dialect).

_TRAIN_COLUMNS = ddl_columns(SCHEMA_DDL["application_train"])
_TEST_COLUMNS = ddl_columns(SCHEMA_DDL["application_test"])
_TEXT = [c for c, t in _TRAIN_COLUMNS if t == "string"]

STACK_APPLICATIONS_SQL = (
    f"SELECT {', '.join(c for c, _ in _TEST_COLUMNS)}, TARGET AS label FROM application_train "
    f"UNION ALL SELECT {', '.join(c for c, _ in _TEST_COLUMNS)}, CAST(-23 AS INTEGER) AS label FROM application_test"
)


def ratio_sql(num: str, den: str, plus_one: bool) -> str:
    """A ratio in check SQL: NULL for a zero, NULL or NaN operand."""
    n = nan_as_null(f"CAST({num} AS DOUBLE)")
    d = nan_as_null(f"CAST({den} AS DOUBLE)")
    if plus_one:
        d = f"(1.0 + {d})"
    return f"({n} / NULLIF({d}, 0.0))"


APPLICATION_ENGINEERED_SQL = (
    "WITH a AS (SELECT SK_ID_CURR, CASE WHEN DAYS_EMPLOYED > 0 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED, "
    "AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, AMT_INCOME_TOTAL, CNT_CHILDREN, DAYS_BIRTH, OWN_CAR_AGE, "
    "DAYS_LAST_PHONE_CHANGE FROM (SELECT * EXCLUDE (TARGET) FROM application_train UNION ALL BY NAME "
    "SELECT * FROM application_test)) "
    f"SELECT SK_ID_CURR, DAYS_EMPLOYED, "
    + ", ".join(f"{ratio_sql(*spec)} AS {name}" for name, spec in RATIO_FEATURES.items())
    + " FROM a"
)

LABEL_DISTRIBUTION_SQL = (
    "SELECT TARGET, COUNT(*) AS row_count, COUNT(*) / (SELECT COUNT(*) FROM application_train) AS share "
    "FROM application_train GROUP BY TARGET"
)

DEFAULT_RATE_BY_CATEGORY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, COUNT(*) AS applicants, "
    f"COUNT(*) FILTER (WHERE TARGET = 1) AS defaults, AVG(CAST(TARGET AS DOUBLE)) AS default_rate "
    f"FROM application_train GROUP BY {c}"
    for c in _TEXT
)

TRAIN_TEST_CATEGORY_DRIFT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, v AS value, CAST(SUM(tr) AS BIGINT) AS train_rows, CAST(SUM(te) AS BIGINT) AS test_rows, "
    f"SUM(tr) / (SELECT COUNT(*) FROM application_train) AS train_share, "
    f"SUM(te) / (SELECT COUNT(*) FROM application_test) AS test_share FROM ("
    f"SELECT {c} AS v, 1 AS tr, 0 AS te FROM application_train UNION ALL "
    f"SELECT {c} AS v, 0 AS tr, 1 AS te FROM application_test) GROUP BY v"
    for c in _TEXT if c in dict(_TEST_COLUMNS)
)
