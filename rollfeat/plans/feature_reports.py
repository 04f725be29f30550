"""Reports on the numeric features: drift between labelled and unlabelled applicants, and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfeat.functions.columns import is_numeric, present_value
from rollfeat.operators.columns import UNLABELLED
from rollfeat.operators.running import running_sums
from rollfeat.plans.cleaning import TABLE_ROLES, reshape_for_role
from rollfeat.plans.features import LABEL, build_feature_table, write_model_inputs
from rollfeat.session import new_run_dir
from rollfeat.sources.tables import ENTITY_KEY, read_tables, write_parquet


def numeric_features(features: DataFrame) -> list[str]:
    return [f.name for f in features.schema.fields if is_numeric(f.dataType) and f.name not in (ENTITY_KEY, LABEL)]


def uncleaned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table built from the tables as they are, so that gaps stay gaps."""
    tables = {name: reshape_for_role(df, TABLE_ROLES[name]) for name, df in read_tables(spark, data_dir).items()}
    return build_feature_table(tables)


def value_counts(features: DataFrame, columns: Sequence[str], counted: dict[str, F.Column], digits: int = 6) -> DataFrame:
    """(column_name, value, counts...) of every different value of the numeric columns, rounded; gaps are a NULL value.

    ``counted`` names conditions; each becomes the number of rows that meet it.
    """
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.round(present_value(c, features.schema[c].dataType).cast("double"), digits).alias("value")) for c in columns]
    long = features.select(*[condition.alias(name) for name, condition in counted.items()], F.inline(F.array(*entries)))
    return long.groupBy("column_name", "value").agg(*[F.count_if(name).alias(name) for name in counted])


def distribution_distances(features: DataFrame, columns: Sequence[str], first: F.Column, second: F.Column, work: str) -> DataFrame:
    """Per column: how many values rows of both kinds have, and the two-sample Kolmogorov-Smirnov distance.

    The distance is the largest gap between the two shares of values at or below any number; NULL when a
    kind has no values. Different values are counted first, then summed up along one distributed sort, so
    neither a frequent value nor a column passes through one task.
    """
    counts = write_parquet(value_counts(features, columns, {"first": first, "second": second}), f"{work}/counts")
    sides = {"below_first": "first", "below_second": "second"}
    below = running_sums(counts.where("value IS NOT NULL"), ["column_name"], ["value"], sides, f"{work}/sorted")
    present = F.col("value").isNotNull()
    totals = counts.groupBy("column_name").agg(*[F.coalesce(F.sum(F.when(present, F.col(c))), F.lit(0)).alias(f"{c}_values") for c in sides.values()])
    share = [F.try_divide(F.col(f"below_{c}"), F.col(f"{c}_values")) for c in sides.values()]
    gaps = below.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(F.max(F.abs(share[0] - share[1])).alias("distance"))
    return totals.join(gaps, "column_name", "left")


def feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How differently every numeric feature is distributed among labelled and unlabelled applicants."""
    work = new_run_dir(spark, "feature_drift")
    features = uncleaned_features(spark, data_dir)
    unlabelled = F.col(LABEL) == UNLABELLED
    distances = distribution_distances(features, numeric_features(features), ~unlabelled, unlabelled, work)
    return distances.select("column_name", F.col("first_values").alias("train_values"), F.col("second_values").alias("test_values"), "distance")


#: A column whose values differ by less than this part of their size holds one value and rounding noise.
NOISE = 1e-12


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every two columns, which must have no gaps, as (column_a, column_b, correlation).

    The smaller name comes first. NULL where a column holds a single value or there are fewer than two
    rows. All pairs come from one matrix that the tasks add up, so the rows are read once for the means
    and once for the products; the matrix has one entry per pair and no part that grows with the rows.
    """
    names = sorted(columns)
    vectors = df.select(array_to_vector(F.array(*[F.col(c).cast("double") for c in names])).alias("values"))
    # Grouped, so that a table without rows has no summary.
    seen = vectors.groupBy(F.lit(1)).agg(Summarizer.metrics("count", "min", "max").summary(F.col("values")).alias("s")).first()
    spans = zip(seen.s["min"], seen.s["max"]) if seen and seen.s["count"] > 1 else []
    varies = [high - low > NOISE * max(abs(low), abs(high)) for low, high in spans] or [False] * len(names)
    matrix = Correlation.corr(vectors, "values").first()[0].toArray() if any(varies) else None
    pairs = [(a, b, float(matrix[i, j]) if varies[i] and varies[j] else None)
             for i, a in enumerate(names) for j, b in enumerate(names) if i < j]
    return df.sparkSession.createDataFrame(pairs, "column_a string, column_b string, correlation double")


def feature_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations of all numeric model inputs of labelled applicants with the label and each other."""
    train = write_model_inputs(spark, data_dir, new_run_dir(spark, "feature_correlations"))["train"]
    return correlations(train, [*numeric_features(train), LABEL])
