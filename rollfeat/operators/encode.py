"""Categorical encoding: a frequency-ordered category map, one-hot vectors and feature assembly.

The category map of a text column lists its distinct non-NULL values by descending row count,
ties broken by the value in code-point order, with indexes from 0. NULL and any value not in
the map share one extra slot, whose one-hot vector is all zeros; so a column with k values gives
vectors of k entries. Text compares exactly: empty strings, case and trailing blanks make
distinct values.

Fitting counts all columns' values in one aggregation and ranks them by a distributed sort. The
map stays a table, one folder per column; applying it joins each column's part on the value, and
only the number of categories per column reaches the driver. A column may have any number of
categories.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfeat.functions.columns import text_columns
from rollfeat.operators.columns import pack_columns
from rollfeat.operators.impute import FillValues, apply_fill_values, text_value_counts
from rollfeat.operators.running import places
from rollfeat.session import new_run_dir
from rollfeat.sources.tables import write_parquet

ONEHOT_SUFFIX = "_ONEHOT_ENCODED"
REST = "OTHER_COLUMNS_"
MAP_SCHEMA = "value string, category_index int, row_count bigint, column_name string"


def category_map(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value, category_index, row_count) for every text column.

    One row per distinct non-NULL value, plus one row per column with value NULL whose index is
    the number of distinct non-NULL values (the slot NULL and unseen values share).
    """
    columns = list(columns) if columns is not None else text_columns(df)
    work = new_run_dir(df.sparkSession, "category_counts")
    counts = write_parquet(text_value_counts(df, columns), f"{work}/counts")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    totals = counts.groupBy("column_name").agg(
        F.count("value").alias("k"), F.sum(F.when(F.col("value").isNull(), F.col("row_count"))).alias("n_null"))
    null_rows = names.join(totals, "column_name", "left").select(
        "column_name", F.lit(None).cast("string").alias("value"),
        F.coalesce("k", F.lit(0)).cast("int").alias("category_index"),
        F.coalesce("n_null", F.lit(0)).cast("bigint").alias("row_count"))
    ranked = places(counts.where("value IS NOT NULL"), ["column_name"], [F.desc("row_count"), "value"], f"{work}/placed")
    return ranked.select("column_name", "value", (F.col("place") - 1).cast("int").alias("category_index"), "row_count").unionByName(null_rows)


@dataclass
class CategoryEncoder:
    """A fitted category map: its table and the number of categories of each text column."""

    table: DataFrame
    sizes: dict[str, int]

    def size(self, column: str) -> int:
        return self.sizes[column]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each encoded text column with a sparse vector ``<col>_ONEHOT_ENCODED``, appended last.

        A vector holds 1.0 at the value's index; NULL and unseen values give zeros only.
        """
        encoded = [c for c in df.columns if c in self.sizes]
        if not encoded:
            return df
        keep = [c for c in df.columns if c not in self.sizes]
        index = {c: f"{c}{ONEHOT_SUFFIX}_INDEX" for c in encoded}
        present = self.table.where("value IS NOT NULL")
        arrays, kept = pack_columns(df, keep, REST)
        df = df.select(*arrays, *encoded)
        for c in encoded:
            values = present.where(F.col("column_name") == c)
            df = df.join(values.select(F.col("value").alias(c), F.col("category_index").alias(index[c])), c, "left")
        df = df.select(*kept.values(), *[
            F.coalesce(index[c], F.lit(self.sizes[c])).cast("double").alias(index[c]) for c in encoded])
        # The encoder takes the number of slots from the largest index: the shared one, which it leaves out.
        widest = df.sparkSession.createDataFrame(
            [tuple(float(self.sizes[c]) for c in encoded)], T.StructType([T.StructField(index[c], T.DoubleType()) for c in encoded]))
        slots = OneHotEncoder(inputCols=list(index.values()), outputCols=[c + ONEHOT_SUFFIX for c in encoded]).fit(widest)
        # Without a name per slot, the schema does not grow with the categories.
        return slots.transform(df).select(*keep, *[
            F.col(c + ONEHOT_SUFFIX).alias(c + ONEHOT_SUFFIX, metadata={"ml_attr": {"num_attrs": self.sizes[c]}})
            for c in encoded])

    def save(self, spark: SparkSession, path: str) -> None:
        self.table.write.partitionBy("column_name").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryEncoder":
        table = spark.read.schema(MAP_SCHEMA).parquet(path)
        return cls(table, {r.column_name: r.category_index for r in table.where("value IS NULL").collect()})


def fit_encoder(df: DataFrame, columns: Sequence[str] | None = None) -> CategoryEncoder:
    """Fit the category maps of the text columns (all of them by default)."""
    path = f"{new_run_dir(df.sparkSession, 'category_map')}/encoder"
    category_map(df, columns).write.partitionBy("column_name").parquet(path)
    return CategoryEncoder.load(df.sparkSession, path)


def apply_encoder(df: DataFrame, encoder: CategoryEncoder) -> DataFrame:
    return encoder.transform(df)


def feature_assembler(columns: Sequence[str], output: str = "FEATURES") -> VectorAssembler:
    """Puts numeric and vector columns into one vector, in the given order; mostly empty vectors stay sparse."""
    return VectorAssembler(inputCols=list(columns), outputCol=output)


def assemble_features(df: DataFrame, exclude: Sequence[str] = ("label", "SK_ID_CURR"),
                      output: str = "FEATURES") -> DataFrame:
    """Append ``output``: one ML vector of every other column in column order, arrays of numbers included."""
    columns = [f for f in df.schema.fields if f.name not in exclude]
    arrays = {f.name: f"{f.name}_VECTOR" for f in columns if isinstance(f.dataType, T.ArrayType)}
    vectors = df.withColumns({vector: array_to_vector(F.col(c).cast("array<double>")) for c, vector in arrays.items()})
    return feature_assembler([arrays.get(f.name, f.name) for f in columns], output).transform(vectors).drop(*arrays.values())


class FeatureEncoding(Transformer, MLWritable, MLReadable):
    """Pipeline stage that encodes the text columns of a feature table and fills its numeric gaps."""

    def __init__(self, encoder: CategoryEncoder, fills: FillValues) -> None:
        super().__init__()
        self.encoder, self.fills = encoder, fills

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply_fill_values(self.encoder.transform(dataset), self.fills)

    def write(self) -> MLWriter:
        return _EncodingWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _EncodingReader()


class _EncodingWriter(MLWriter):
    def __init__(self, stage: FeatureEncoding) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession, extraMetadata={"fills": self.stage.fills.numeric})
        self.stage.encoder.save(self.sparkSession, f"{path}/categories")


class _EncodingReader(MLReader):
    def load(self, path: str) -> FeatureEncoding:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = FeatureEncoding(CategoryEncoder.load(self.sparkSession, f"{path}/categories"), FillValues(numeric=metadata["fills"]))
        return stage._resetUid(metadata["uid"])
