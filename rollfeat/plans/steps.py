"""Single building blocks applied to the credit tables, one job each.

Each job runs one operator on a real table so it can be run, timed and checked on its own:
reading and writing, renames and drops, the label handling, the missing-value filter and fills,
the join shapes, the aggregate helpers, the top-k and sort reports, the ratio rules and the error
metric. The composite jobs (cleaning, rollups, feature table, model) live in the other modules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollfeat.functions.columns import column_role, is_text, present_value
from rollfeat.functions.sqltext import ddl_columns, is_missing as sql_missing, nan_as_null
from rollfeat.operators.aggregate import first_text_columns
from rollfeat.operators.columns import (
    drop_by_pattern, drop_columns, missing_rows, move_last, rename_columns, select_with_aliases,
    split_by_label, stack_labelled, tag_unlabelled,
)
from rollfeat.operators.impute import apply_fill_values, fit_fill_values
from rollfeat.plans.applications import RATIO_FEATURES, null_invalid_values, ratio_columns, ratio_sql
from rollfeat.plans.modeling import clamp_below, single_fit_scores_job
from rollfeat.plans.profiling import MISSING_VALUE_PROFILE_SQL, missing_value_profile_job
from rollfeat.plans.rollups import BUREAU_RENAMES, PREVIOUS_RENAMES, bureau_account_stats
from rollfeat.session import new_run_dir
from rollfeat.sources.tables import ENTITY_KEY, SCHEMA_DDL, read_table, write_parquet
from rollfeat.sources.text import read_csv, write_csv

# ---------------------------------------------------------------------------------------------
# Sources and sinks


def csv_scan_infer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applications exported as headered CSV and read back guessing every column's type."""
    path = f"{new_run_dir(spark, 'csv_scan_infer')}/application_train"
    write_csv(read_table(spark, data_dir, "application_train"), path)
    return read_csv(spark, path, infer=True)


def parquet_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applications read from Parquet with their stored schema."""
    return read_table(spark, data_dir, "application_train")


def parquet_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau credits written as a Parquet dataset (replacing any earlier one) and read back."""
    path = f"{new_run_dir(spark, 'parquet_sink')}/bureau"
    return write_parquet(read_table(spark, data_dir, "bureau"), path)


def score_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of one full fit with fixed settings exported as one sorted CSV folder, read back."""
    scores = single_fit_scores_job(spark, data_dir).select(ENTITY_KEY, clamp_below("prediction").alias("TARGET"))
    path = f"{new_run_dir(spark, 'score_export')}/scores"
    write_csv(scores, path, sort_key=ENTITY_KEY)
    return read_csv(spark, path, schema="SK_ID_CURR bigint, TARGET double")


# ---------------------------------------------------------------------------------------------
# Projections and filters


def rename_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier applications with the columns renamed that would collide in the feature table."""
    return rename_columns(read_table(spark, data_dir, "previous_application"), PREVIOUS_RENAMES)


def label_last_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applications with TARGET renamed ``label`` and moved last."""
    return move_last(rename_columns(read_table(spark, data_dir, "application_train"), {"TARGET": "label"}), "label")


def tag_unlabelled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled applications with ``label = -23`` appended."""
    return tag_unlabelled(read_table(spark, data_dir, "application_test"))


def drop_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalments without the previous-loan key (unknown names are ignored)."""
    return drop_columns(read_table(spark, data_dir, "installments_payments"), ["SK_ID_PREV", "NOT_A_COLUMN"])


def drop_by_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applications without the building-summary columns (AVG, MODE, MEDI in the name)."""
    return drop_by_pattern(read_table(spark, data_dir, "application_train"))


def select_alias_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and the bureau annuity under its feature-table name."""
    return select_with_aliases(read_table(spark, data_dir, "bureau"),
                               {ENTITY_KEY: ENTITY_KEY, "SK_ID_BUREAU": "SK_ID_BUREAU", **BUREAU_RENAMES})


def split_by_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which part each stacked application lands in: train (real label) or test (-23)."""
    stacked = stack_labelled(read_table(spark, data_dir, "application_train"),
                             read_table(spark, data_dir, "application_test"))
    train, test = split_by_label(stacked)
    return (train.select(ENTITY_KEY, F.lit("train").alias("part"))
            .unionByName(test.select(ENTITY_KEY, F.lit("test").alias("part"))))


def missing_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applications whose occupation is missing (NULL or empty)."""
    return missing_rows(read_table(spark, data_dir, "application_train"), "OCCUPATION_TYPE")


# ---------------------------------------------------------------------------------------------
# Profiling and cleaning pieces


def missing_by_role_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomplete numerical and categorical columns of each table, by role."""
    profile = missing_value_profile_job(spark, data_dir)
    return profile.where(F.col("role").isin("numerical", "categorical")).select("table_name", "role", "column_name")


def _fill_only(df: DataFrame, role: str) -> DataFrame:
    roles = {f.name: column_role(f.name, f.dataType) for f in df.schema.fields}
    numeric = [c for c, r in roles.items() if r == "numerical"] if role == "numerical" else []
    text = [c for c, r in roles.items() if r == "categorical"] if role == "categorical" else []
    return apply_fill_values(df, fit_fill_values(df, numeric=numeric, text=text))


def impute_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau credits with every numerical gap filled by its column mean (text left as is)."""
    return _fill_only(read_table(spark, data_dir, "bureau"), "numerical")


def impute_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier applications with every text gap filled by its column mode (numbers left as is)."""
    return _fill_only(read_table(spark, data_dir, "previous_application"), "categorical")


def row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each application table, and rows whose income is above 200,000."""
    frames = []
    for name in ("application_train", "application_test"):
        df = read_table(spark, data_dir, name)
        frames.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                             F.count_if(F.col("AMT_INCOME_TOTAL") > 200000).alias("matching_rows")))
    return frames[0].unionByName(frames[1])


def column_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table mean of every numerical column of the labelled applications (NaN skipped)."""
    df = read_table(spark, data_dir, "application_train")
    fields = [f for f in df.schema.fields if column_role(f.name, f.dataType) == "numerical"]
    entries = df.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), present_value(f.name, f.dataType).cast("double").alias("v"))
        for f in fields])))
    return entries.groupBy("column_name").agg(F.avg("v").alias("mean_value"))


# ---------------------------------------------------------------------------------------------
# Joins and aggregate helpers


def inner_join_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau credits paired with their monthly-history statistics; credits without history drop out."""
    accounts = rename_columns(read_table(spark, data_dir, "bureau"), BUREAU_RENAMES)
    return accounts.join(bureau_account_stats(read_table(spark, data_dir, "bureau_balance")), "SK_ID_BUREAU", "inner")


def first_categorical_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant, the text values of its earliest earlier application (by SK_ID_PREV)."""
    df = rename_columns(read_table(spark, data_dir, "previous_application"), PREVIOUS_RENAMES)
    return df.groupBy(ENTITY_KEY).agg(*first_text_columns(df.drop(ENTITY_KEY), ["SK_ID_PREV"]))


# ---------------------------------------------------------------------------------------------
# Sorts, limits and top-k


def top_frequent_job(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The three most frequent values of every text column of the labelled applications (a top-k report)."""
    df = read_table(spark, data_dir, "application_train")
    texts = [f.name for f in df.schema.fields if is_text(f.dataType)]
    counts = df.select(*texts).unpivot([], texts, "column_name", "value").groupBy("column_name", "value").count()
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc_nulls_first("value")))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top).select(
        "column_name", "rank", "value", F.col("count").alias("row_count"))


def sort_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled applications in ascending key order (a global range-partitioned sort)."""
    return read_table(spark, data_dir, "application_test").orderBy(ENTITY_KEY)


# ---------------------------------------------------------------------------------------------
# Scalar rules and the error metric


def _applications(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "application_train").drop("TARGET")
    return train.unionByName(read_table(spark, data_dir, "application_test"))


def null_invalid_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment spans with impossible (positive) values set to NULL."""
    return null_invalid_values(_applications(spark, data_dir)).select(ENTITY_KEY, "DAYS_EMPLOYED")


def ratio_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight plain quotients (NULL for a zero, NULL or NaN operand), from the raw employment span."""
    plain = {k: v for k, v in RATIO_FEATURES.items() if not v[2]}
    return _applications(spark, data_dir).select(ENTITY_KEY, *[c.alias(k) for k, c in ratio_columns(plain).items()])


def smoothed_ratio_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two quotients with one added to the denominator."""
    smoothed = {k: v for k, v in RATIO_FEATURES.items() if v[2]}
    return _applications(spark, data_dir).select(ENTITY_KEY, *[c.alias(k) for k, c in ratio_columns(smoothed).items()])


def clamp_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and clamped (at 0 from below) scores of one full fit with fixed settings."""
    return single_fit_scores_job(spark, data_dir).select(ENTITY_KEY, "prediction", clamp_below("prediction").alias("clamped"))


def regression_rmse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of a fixed rule (one minus the mean external score, NULL or NaN scores counted as 0.5)."""
    df = read_table(spark, data_dir, "application_train")
    parts = [F.coalesce(present_value(c, df.schema[c].dataType), F.lit(0.5)) for c in
             ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")]
    prediction = F.lit(1.0) - (parts[0] + parts[1] + parts[2]) / F.lit(3.0)
    scored = df.where(F.col("TARGET").isNotNull()).select(F.col("TARGET").cast("double").alias("y"),
                                                          prediction.alias("p"))
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(F.pow(F.col("p") - F.col("y"), 2))).alias("rmse"))


# ---------------------------------------------------------------------------------------------
# Check SQL (DuckDB dialect).

_TRAIN = ddl_columns(SCHEMA_DDL["application_train"])

LABEL_LAST_SQL = (f"SELECT {', '.join(c for c, _ in _TRAIN if c != 'TARGET')}, TARGET AS label FROM application_train")
TAG_UNLABELLED_SQL = "SELECT *, CAST(-23 AS INTEGER) AS label FROM application_test"
DROP_BY_PATTERN_SQL = (
    "SELECT " + ", ".join(c for c, _ in _TRAIN if not any(s in c for s in ("AVG", "MODE", "MEDI")))
    + " FROM application_train")
MISSING_FILTER_SQL = f"SELECT * FROM application_train WHERE {sql_missing('OCCUPATION_TYPE', 'string')}"
ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE AMT_INCOME_TOTAL > 200000) "
    f"AS matching_rows FROM {t}" for t in ("application_train", "application_test"))
COLUMN_MEANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, AVG(CAST({nan_as_null(c) if t == 'double' else c} AS DOUBLE)) AS mean_value "
    f"FROM application_train" for c, t in _TRAIN if t != "string" and not c.startswith("SK_ID_") and c != "TARGET")
TOP_FREQUENT_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{c}' AS column_name, CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, {c} ASC NULLS FIRST) "
    f"AS INTEGER) AS rank, {c} AS value, COUNT(*) AS row_count FROM application_train GROUP BY {c}) WHERE rank <= 3"
    for c, t in _TRAIN if t == "string")
NULL_INVALID_VALUES_SQL = (
    "SELECT SK_ID_CURR, CASE WHEN DAYS_EMPLOYED > 0 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED "
    "FROM (SELECT SK_ID_CURR, DAYS_EMPLOYED FROM application_train UNION ALL "
    "SELECT SK_ID_CURR, DAYS_EMPLOYED FROM application_test)")
REGRESSION_RMSE_SQL = (
    "SELECT COUNT(*) AS rows, SQRT(AVG(POW((1.0 - ("
    + " + ".join(f"COALESCE({nan_as_null(c)}, 0.5)" for c in ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"))
    + ") / 3.0) - CAST(TARGET AS DOUBLE), 2))) AS rmse FROM application_train WHERE TARGET IS NOT NULL")

_APPS = ("(SELECT * EXCLUDE (TARGET) FROM application_train UNION ALL BY NAME SELECT * FROM application_test)")
PARQUET_SCAN_SQL = "SELECT * FROM application_train"
PARQUET_SINK_SQL = "SELECT * FROM bureau"
SORT_BY_KEY_SQL = "SELECT * FROM application_test"
RENAME_COLUMNS_SQL = (
    "SELECT " + ", ".join(f"{c} AS {PREVIOUS_RENAMES.get(c, c)}" for c, _ in ddl_columns(SCHEMA_DDL["previous_application"]))
    + " FROM previous_application")
DROP_COLUMNS_SQL = "SELECT * EXCLUDE (SK_ID_PREV) FROM installments_payments"
SELECT_ALIAS_SQL = "SELECT SK_ID_CURR, SK_ID_BUREAU, AMT_ANNUITY AS AMT_ANNUITY_BUREAU FROM bureau"
SPLIT_BY_LABEL_SQL = ("SELECT SK_ID_CURR, 'train' AS part FROM application_train WHERE TARGET <> -23 "
                      "UNION ALL SELECT SK_ID_CURR, 'test' AS part FROM application_test")
MISSING_BY_ROLE_SQL = (f"SELECT table_name, role, column_name FROM ({MISSING_VALUE_PROFILE_SQL}) "
                       "WHERE role IN ('numerical', 'categorical')")
RATIO_FEATURES_SQL = ("SELECT SK_ID_CURR, " + ", ".join(
    f"{ratio_sql(*spec)} AS {name}" for name, spec in RATIO_FEATURES.items() if not spec[2]) + f" FROM {_APPS}")
SMOOTHED_RATIO_FEATURES_SQL = ("SELECT SK_ID_CURR, " + ", ".join(
    f"{ratio_sql(*spec)} AS {name}" for name, spec in RATIO_FEATURES.items() if spec[2]) + f" FROM {_APPS}")
