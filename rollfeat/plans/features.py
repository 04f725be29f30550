"""The wide per-applicant feature table, its encoding and the model inputs.

Flow: the eight tables are cleaned (``plans.cleaning``), the application tables are stacked with
``label`` last (-23 for unlabelled rows), impossible employment spans are nulled and ten ratios
derived, and the five history rollups are left-joined on ``SK_ID_CURR``. Every application row
survives the joins exactly once (each rollup has one row per key). All rollups are aggregated
on the same key, so the sort-merge joins reuse their hash partitioning instead of shuffling the
wide base table five times; adaptive execution turns a join into a broadcast only when the
measured size of a side is under the broadcast threshold.

Model inputs: every text column is one-hot encoded with a category map fitted on the whole
feature table, numeric gaps left by the joins and ratios are filled with column means (0 for a
column with no values), and the rows are split into training (label != -23) and scoring rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfeat.functions.columns import is_text
from rollfeat.functions.sqltext import ddl_columns
from rollfeat.operators.columns import pack_columns, real_label, split_by_label
from rollfeat.operators.encode import (
    CategoryEncoder, FeatureEncoding, apply_encoder, assemble_features, category_map, fit_encoder,
)
from rollfeat.operators.impute import FillValues, column_entries, fit_fill_values
from rollfeat.plans.applications import engineer_applications
from rollfeat.plans.cleaning import clean_all
from rollfeat.plans.rollups import (
    bureau_two_level_rollup, credit_card_rollup, installments_rollup, pos_cash_rollup,
    previous_application_rollup,
)
from rollfeat.session import new_run_dir
from rollfeat.sources.tables import ENTITY_KEY, SCHEMA_DDL, read_table

LABEL = "label"


def build_feature_table(tables: dict[str, DataFrame]) -> DataFrame:
    """One wide row per application from cleaned tables (train with ``label``, test with ``label = -23``)."""
    train = tables["application_train"].withColumn(LABEL, real_label(LABEL))
    base = train.unionByName(tables["application_test"])
    base = engineer_applications(base)
    rollups = [
        previous_application_rollup(tables["previous_application"]),
        pos_cash_rollup(tables["pos_cash_balance"]),
        installments_rollup(tables["installments_payments"]),
        credit_card_rollup(tables["credit_card_balance"]),
        bureau_two_level_rollup(tables["bureau"], tables["bureau_balance"]),
    ]
    # Without packing, each of the joins would copy all columns that the joins before it have gathered.
    packed, columns = [], {}
    for n, part in enumerate([base, *rollups]):
        arrays, unpacked = pack_columns(part, [c for c in part.columns if c != ENTITY_KEY], f"PART_{n}_")
        packed.append(part.select(ENTITY_KEY, *arrays))
        columns |= unpacked
    return reduce(lambda left, right: left.join(right, ENTITY_KEY, "left"), packed).select(ENTITY_KEY, *columns.values())


def write_feature_table(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean the eight tables, build the feature table and write it; return it as written."""
    cleaned, _ = clean_all(spark, data_dir, f"{out_dir}/cleaned")
    path = f"{out_dir}/feature_table"
    build_feature_table(cleaned).write.parquet(path)
    return spark.read.parquet(path)


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide per-applicant feature table built from the cleaned tables."""
    return write_feature_table(spark, data_dir, new_run_dir(spark, "feature_table"))


def feature_missing_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-table columns that still hold missing values, with count and share.

    Text columns ending ``_MTD1`` are left out: which row they come from is an implementation choice.
    """
    table = feature_table_job(spark, data_dir)
    fields = [f for f in table.schema.fields if not (is_text(f.dataType) and f.name.endswith("_MTD1"))]
    counts = column_entries(table, fields, numeric_value=False).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("missing").alias("missing_count"))
    return counts.where(F.col("missing_count") > 0).select(
        "column_name", "missing_count", (F.col("missing_count") / F.col("rows")).alias("missing_share"))


# ---------------------------------------------------------------------------------------------
# Encoding and model inputs


def fit_feature_fills(features: DataFrame) -> FillValues:
    """Means of the numeric feature columns; 0 for a column with no value at all."""
    numeric = [f.name for f in features.schema.fields
               if f.name not in (ENTITY_KEY, LABEL) and not is_text(f.dataType)
               and f.dataType.typeName() in ("integer", "long", "double", "float", "short", "byte")]
    fills = fit_fill_values(features, numeric=numeric, text=[])
    for c in numeric:
        fills.numeric.setdefault(c, 0)
    return fills


def fit_feature_encoding(features: DataFrame) -> FeatureEncoding:
    """The stage that one-hot encodes every text column and fills the remaining numeric gaps."""
    return FeatureEncoding(fit_encoder(features), fit_feature_fills(features))


def write_model_inputs(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Feature table, its encoding and the training and scoring tables, all written under ``out_dir``."""
    features = write_feature_table(spark, data_dir, out_dir)
    encoding = fit_feature_encoding(features)
    encoding.transform(features).write.parquet(f"{out_dir}/model_inputs")
    inputs = spark.read.parquet(f"{out_dir}/model_inputs")
    train, test = split_by_label(inputs, LABEL)
    # The stacked input leaves few partitions; boosting passes over these rows many times.
    train.repartition(ENTITY_KEY).write.parquet(f"{out_dir}/train")
    test.write.parquet(f"{out_dir}/test")
    return {
        "dir": out_dir,
        "features": features,
        "inputs": inputs,
        "train": spark.read.parquet(f"{out_dir}/train"),
        "test": spark.read.parquet(f"{out_dir}/test"),
        "encoding": encoding,
    }


def vectors_as_arrays(df: DataFrame) -> DataFrame:
    """Expose vector columns as ``array<double>`` so they can be compared and exported."""
    return df.select(*[vector_to_array(F.col(f.name)).alias(f.name) if isinstance(f.dataType, VectorUDT)
                       else F.col(f.name) for f in df.schema.fields])


def model_inputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded, gap-free feature table (training and scoring rows), vectors as arrays."""
    return vectors_as_arrays(write_model_inputs(spark, data_dir, new_run_dir(spark, "model_inputs"))["inputs"])


def assemble_feature_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: key, label and the assembled feature vector (as an array)."""
    inputs = write_model_inputs(spark, data_dir, new_run_dir(spark, "assemble"))["inputs"]
    assembled = assemble_features(inputs)
    return assembled.select(ENTITY_KEY, F.col(LABEL).cast("int").alias(LABEL),
                            vector_to_array("FEATURES").alias("FEATURES"))


# ---------------------------------------------------------------------------------------------
# Category maps of the application tables


def _stacked_raw_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "application_train").drop("TARGET")
    test = read_table(spark, data_dir, "application_test")
    return train.unionByName(test)


def categorical_index_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category map of every application text column, fitted on both tables; the encoder is saved."""
    apps = _stacked_raw_applications(spark, data_dir)
    index_map = category_map(apps).select("column_name", "value", "category_index", "row_count")
    path = f"{new_run_dir(spark, 'category_map')}/category_map"
    index_map.write.parquet(path)
    return spark.read.parquet(path)


def one_hot_encode_applications_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot arrays of every application text column against the map fitted on both tables."""
    apps = _stacked_raw_applications(spark, data_dir)
    texts = [f.name for f in apps.schema.fields if is_text(f.dataType)]
    encoder = fit_encoder(apps, texts)
    return vectors_as_arrays(apply_encoder(apps.select(ENTITY_KEY, *texts), encoder))


def apply_saved_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode unlabelled applications with a map fitted on labelled ones, saved and loaded back."""
    train = read_table(spark, data_dir, "application_train")
    test = read_table(spark, data_dir, "application_test")
    texts = [f.name for f in test.schema.fields if is_text(f.dataType)]
    path = f"{new_run_dir(spark, 'saved_encoding')}/encoder"
    fit_encoder(train, texts).save(spark, path)
    saved = CategoryEncoder.load(spark, path)
    return vectors_as_arrays(apply_encoder(test.select(ENTITY_KEY, *texts), saved))


# ---------------------------------------------------------------------------------------------
# Check SQL (DuckDB dialect).

_APP_TEXT = [c for c, t in ddl_columns(SCHEMA_DDL["application_test"]) if t == "string"]
_STACKED_APPS = ("apps AS (SELECT * EXCLUDE (TARGET) FROM application_train "
                 "UNION ALL BY NAME SELECT * FROM application_test)")

_INDEX_MAP_TEMPLATE = (
    "SELECT '{c}' AS column_name, v AS value, "
    "CAST(CASE WHEN v IS NULL THEN (SELECT COUNT(DISTINCT {c}) FROM apps) "
    "ELSE ROW_NUMBER() OVER (PARTITION BY v IS NULL ORDER BY n DESC, v) - 1 END AS INTEGER) AS category_index, "
    "CAST(n AS BIGINT) AS row_count FROM ("
    "SELECT {c} AS v, COUNT(*) AS n FROM apps GROUP BY {c} "
    "UNION ALL SELECT NULL, 0 WHERE NOT EXISTS (SELECT 1 FROM apps WHERE {c} IS NULL))"
)


def _index_map_sql(source: str) -> str:
    return " UNION ALL ".join(_INDEX_MAP_TEMPLATE.replace("apps", source).format(c=c) for c in _APP_TEXT)


CATEGORICAL_INDEX_MAP_SQL = f"WITH {_STACKED_APPS} " + _index_map_sql("apps")


def _one_hot_sql(fit_source: str, apply_source: str) -> str:
    """One-hot arrays of ``apply_source`` rows against the map fitted on ``fit_source``."""
    joins, outputs = [], []
    for i, c in enumerate(_APP_TEXT):
        joins.append(f"LEFT JOIN (SELECT value, category_index FROM m WHERE column_name = '{c}' AND value IS NOT NULL) "
                     f"m{i} ON a.{c} = m{i}.value")
        outputs.append(
            f"list_transform(range((SELECT COUNT(DISTINCT {c}) FROM {fit_source})), "
            f"lambda i: CASE WHEN i = COALESCE(m{i}.category_index, -1) THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) "
            f"AS {c}_ONEHOT_ENCODED")
    return (f"m AS ({_index_map_sql(fit_source)}) SELECT a.SK_ID_CURR, {', '.join(outputs)} "
            f"FROM {apply_source} a {' '.join(joins)}")


ONE_HOT_ENCODE_APPLICATIONS_SQL = f"WITH {_STACKED_APPS}, " + _one_hot_sql("apps", "apps")
APPLY_SAVED_ENCODING_SQL = "WITH " + _one_hot_sql("application_train", "application_test")
