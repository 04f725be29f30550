"""Column profiles: roles, missing counts, value counts, modes, numeric summaries and sketches.

Each profile of a table is one aggregation over it, however many columns it has. Rows are
turned into (column, value, missing flag) entries with ``inline`` and grouped by column: the
aggregate stays narrow (a handful of functions, inside whole-stage code generation) instead of
one function per column and statistic, and map-side partial aggregation leaves one partial row
per column and task for the shuffle. No per-column actions, no driver loop over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfeat.functions.columns import (
    KEY_PREFIX, column_role, is_numeric, is_text, type_name,
)
from rollfeat.operators.impute import column_entries, modes_from_counts, text_value_counts


def _empty(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)


def column_roles(spark: SparkSession, table_name: str, df: DataFrame,
                 labels: tuple[str, ...] = ("TARGET",)) -> DataFrame:
    """(table_name, column_name, column_position, data_type, role) from the schema alone."""
    rows = [(table_name, f.name, i, type_name(f.dataType), column_role(f.name, f.dataType, labels=labels))
            for i, f in enumerate(df.schema.fields, start=1)]
    schema = "table_name string, column_name string, column_position int, data_type string, role string"
    return spark.createDataFrame(rows, schema)


def missing_profile(table_name: str, df: DataFrame, labels: tuple[str, ...] = ("TARGET",)) -> DataFrame:
    """(table_name, column_name, role, row_count, missing_count) for columns with a missing value."""
    fields = df.schema.fields
    if not fields:
        return _empty(df, "table_name string, column_name string, role string, row_count bigint, missing_count bigint")
    roles = F.create_map(*[x for f in fields
                           for x in (F.lit(f.name), F.lit(column_role(f.name, f.dataType, labels=labels)))])
    counts = column_entries(df, fields, numeric_value=False).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if("missing").alias("missing_count"))
    return counts.where(F.col("missing_count") > 0).select(
        F.lit(table_name).alias("table_name"), "column_name", roles[F.col("column_name")].alias("role"),
        "row_count", "missing_count")


def table_shape(table_name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.lit(table_name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                  F.lit(len(df.columns)).cast("int").alias("column_count"))


def value_counts(table_name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, value, row_count) over every text column; NULL is a value."""
    texts = [f.name for f in df.schema.fields if is_text(f.dataType)]
    return text_value_counts(df, texts).select(F.lit(table_name).alias("table_name"), "*")


def column_modes(table_name: str, df: DataFrame) -> DataFrame:
    """Most frequent non-missing value per text column (ties to the smallest), with its count.

    Text columns without any such value get a NULL mode and a count of 0.
    """
    spark = df.sparkSession
    texts = [f.name for f in df.schema.fields if is_text(f.dataType)]
    if not texts:
        return spark.createDataFrame([], "table_name string, column_name string, mode_value string, mode_count bigint")
    modes = modes_from_counts(text_value_counts(df, texts, skip_missing=True))
    names = spark.createDataFrame([(c,) for c in texts], "column_name string")
    return names.join(modes, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", "mode_value",
        F.coalesce("mode_count", F.lit(0).cast("bigint")).alias("mode_count"))


def numeric_summary(table_name: str, df: DataFrame) -> DataFrame:
    """Present and missing counts, min, max, mean and sample stddev per numeric column, as double."""
    fields = [f for f in df.schema.fields if is_numeric(f.dataType)]
    if not fields:
        return _empty(df, "table_name string, column_name string, value_count bigint, missing_count bigint, "
                          "min_value double, max_value double, mean_value double, stddev_value double")
    stats = column_entries(df, fields).groupBy("column_name").agg(
        F.count("value").alias("value_count"), F.count_if("missing").alias("missing_count"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"), F.stddev_samp("value").alias("stddev_value"))
    stats = _row_per_column(stats, [f.name for f in fields], ["value_count", "missing_count"])
    return stats.select(F.lit(table_name).alias("table_name"), "*")


def _row_per_column(stats: DataFrame, columns: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """One row for each column, with counts of 0 where the statistics have none (an empty table)."""
    names = stats.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(stats, "column_name", "left").fillna(0, list(counts))


def distinct_estimate(column: str, lg_nominal_entries: int = 14):
    """Theta-sketch distinct count of the non-NULL values: exact while they number fewer than
    2^lg_nominal_entries, about 1/sqrt(2^lg_nominal_entries) relative error beyond (0.8% at 14)."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, lg_nominal_entries))


def approx_cardinality(table_name: str, df: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values of every text column, from one bounded sketch per column."""
    texts = [f.name for f in df.schema.fields if is_text(f.dataType)]
    if not texts:
        return _empty(df, "table_name string, column_name string, approx_distinct bigint")
    long = df.select(*texts).unpivot([], texts, "column_name", "value")
    # The sketch passes over empty strings, so every value gets a first letter.
    stats = long.groupBy("column_name").agg(
        distinct_estimate(F.concat(F.lit("v"), "value"), lg_nominal_entries).cast("bigint").alias("approx_distinct"))
    return _row_per_column(stats, texts, ["approx_distinct"]).select(
        F.lit(table_name).alias("table_name"), "column_name", "approx_distinct")


def approx_quantiles(table_name: str, df: DataFrame, probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10_000, key_prefix: str = KEY_PREFIX) -> DataFrame:
    """Greenwald-Khanna quantile estimates (rank error at most n / accuracy) of numeric non-key columns."""
    fields = [f for f in df.schema.fields if is_numeric(f.dataType) and not f.name.startswith(key_prefix)]
    names = [f"q{int(p * 100)}" for p in probabilities]
    if not fields:
        return _empty(df, "table_name string, column_name string, value_count bigint, "
                          + ", ".join(f"{n} double" for n in names))
    stats = column_entries(df, fields).groupBy("column_name").agg(
        F.count("value").alias("value_count"),
        F.percentile_approx("value", list(probabilities), accuracy).alias("q"))
    stats = _row_per_column(stats, [f.name for f in fields], ["value_count"])
    return stats.select(F.lit(table_name).alias("table_name"), "column_name", "value_count",
                        *[F.col("q")[j].alias(n) for j, n in enumerate(names)])


def approx_modes(df: DataFrame, columns: Sequence[str], tracked: int = 10_000) -> DataFrame:
    """(column_name, mode_value, approx_count) per column with a non-missing value.

    A frequent-items sketch per column tracks up to ``tracked`` values, whatever their number; its
    counts are off by at most 3.5 / ``tracked`` of the rows.
    """
    long = df.select(*columns).unpivot([], list(columns), "column_name", "value").where("value != ''")
    top = long.groupBy("column_name").agg(F.expr(f"approx_top_k(value, 1, {tracked})")[0].alias("top"))
    return top.select("column_name", F.col("top.item").alias("mode_value"), F.col("top.count").alias("approx_count"))


def text_columns_of(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
