"""Missing-value imputation: column means for numbers, modes for text.

Fitting is separate from applying, so the fill values can be kept, saved and reused (for
example to clean rows that arrive later with the statistics of the original table).

Fitting costs two passes over the table regardless of its width: one aggregation that
computes every numeric mean and every missing count together (the rows of very wide tables
become (column number, value) entries grouped by number, so that aggregate stays narrow), and one that counts
(column, value) pairs of the text columns after an unpivot. The second aggregation combines
map-side, so a value held by a third of the rows reaches the shuffle once per map task. Only the
fitted state (one value per column) comes back to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollfeat.functions.columns import column_role, is_integral, is_missing, is_numeric, present_value

#: Up to so many columns are summed up side by side; Spark takes long to compile wider aggregations.
SIDE_BY_SIDE = 60


@dataclass
class FillValues:
    """Fitted fill values, and the missing counts seen while fitting."""

    numeric: dict[str, float | int] = field(default_factory=dict)
    text: dict[str, str] = field(default_factory=dict)
    missing: dict[str, int] = field(default_factory=dict)
    roles: dict[str, str] = field(default_factory=dict)
    rows: int = 0

    def to_rows(self, table_name: str, only_incomplete: bool = True) -> list[tuple]:
        """(table, column, role, missing_count, fill_number, fill_text) per column."""
        out = []
        for name, role in self.roles.items():
            count = self.missing.get(name, 0)
            if only_incomplete and count == 0:
                continue
            number = self.numeric.get(name)
            out.append((table_name, name, role, count,
                        float(number) if number is not None else None, self.text.get(name)))
        return out


REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("missing_count", T.LongType()),
    T.StructField("fill_number", T.DoubleType()),
    T.StructField("fill_text", T.StringType()),
])


def column_entries(df: DataFrame, fields: Sequence[T.StructField], numeric_value: bool = True) -> DataFrame:
    """One row per (input row, column): ``column_name``, ``value`` and ``missing``.

    ``value`` is the present value as double (NULL when missing or when ``numeric_value`` is off).
    """
    entries = []
    for f in fields:
        value = (present_value(f.name, f.dataType).cast("double") if numeric_value and is_numeric(f.dataType)
                 else F.lit(None).cast("double"))
        entries.append(F.struct(F.lit(f.name).alias("column_name"), value.alias("value"),
                                is_missing(f.name, f.dataType).alias("missing")))
    return df.select(F.inline(F.array(*entries)))


def column_means(df: DataFrame) -> DataFrame:
    """One row per column: its ``position`` from 0, ``rows``, ``missing`` and the ``mean`` of its present values.

    The mean says nothing for columns that are not numeric. A table without rows gives no row.
    """
    # Two numbers per entry keep the rows that are grouped short; a missing value is NULL.
    values = [present_value(f.name, f.dataType).cast("double") if is_numeric(f.dataType)
              else F.when(~is_missing(f.name, f.dataType), F.lit(1.0)) for f in df.schema.fields]
    if len(values) <= SIDE_BY_SIDE:
        rows = F.count(F.lit(1))
        stats = [F.struct(F.lit(i).alias("position"), rows.alias("rows"), (rows - F.count(v)).alias("missing"), F.avg(v).alias("mean"))
                 for i, v in enumerate(values)]
        return df.agg(F.array(*stats).alias("stats")).select(F.inline("stats")).where("rows > 0")
    # The array is a column of its own first: Spark compiles the step that explodes it only if its input is narrow.
    entries = df.select(F.array(*values).alias("row_values")).select(F.posexplode("row_values").alias("position", "value"))
    return entries.groupBy("position").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("missing"), F.avg("value").alias("mean"))


def text_value_counts(df: DataFrame, columns: Sequence[str], skip_missing: bool = False) -> DataFrame:
    """(column_name, value, row_count) for every value of every listed text column.

    NULL is its own value unless ``skip_missing``, which also drops empty strings.
    """
    if not columns:
        schema = "column_name string, value string, row_count bigint"
        return df.sparkSession.createDataFrame([], schema)
    long = df.select(*columns).unpivot([], list(columns), "column_name", "value")
    if skip_missing:
        long = long.where(F.col("value").isNotNull() & (F.col("value") != ""))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def modes_from_counts(counts: DataFrame) -> DataFrame:
    """Most frequent value per column from ``text_value_counts``; ties go to the smallest value."""
    best = F.min_by(F.struct("value", "row_count"), F.struct(-F.col("row_count"), F.col("value")))
    return counts.groupBy("column_name").agg(best.alias("m")).select(
        "column_name", F.col("m.value").alias("mode_value"), F.col("m.row_count").alias("mode_count"))


def fit_fill_values(df: DataFrame, numeric: Sequence[str] | None = None,
                    text: Sequence[str] | None = None, label: str = "label") -> FillValues:
    """Means of the numerical columns and modes of the categorical ones, from non-missing values.

    Means of integral columns are truncated toward zero. A column with no non-missing value gets
    no fill value. Columns default to the roles from ``column_role``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    roles = {f.name: column_role(f.name, f.dataType, labels=("TARGET", label)) for f in df.schema.fields}
    if numeric is None:
        numeric = [c for c, r in roles.items() if r == "numerical"]
    if text is None:
        text = [c for c, r in roles.items() if r == "categorical"]

    wanted = set(numeric)
    stats = {df.columns[r.position]: r for r in column_means(df).collect()}

    fills = FillValues(roles=roles, rows=max((r.rows for r in stats.values()), default=0))
    fills.missing = {c: int(stats[c].missing) if c in stats else 0 for c in df.columns}
    for c in numeric:
        mean = stats[c].mean if c in stats else None
        if c not in wanted or mean is None or (isinstance(mean, float) and math.isnan(mean)):
            continue
        fills.numeric[c] = int(math.trunc(mean)) if is_integral(types[c]) else float(mean)

    # Complete columns get one too: rows that come later may have gaps there.
    if text:
        modes = modes_from_counts(text_value_counts(df, text, skip_missing=True))
        fills.text = {r["column_name"]: r["mode_value"] for r in modes.collect()}
    return fills


def apply_fill_values(df: DataFrame, fills: FillValues) -> DataFrame:
    """Replace missing values with the fitted fills in one projection; present values stay."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in df.columns:
        value = fills.numeric.get(c, fills.text.get(c))
        if value is None or c not in types:
            out.append(F.col(c))
            continue
        out.append(F.when(is_missing(c, types[c]), F.lit(value).cast(types[c]))
                   .otherwise(F.col(c)).alias(c))
    return df.select(*out)


def impute(df: DataFrame, **kwargs) -> tuple[DataFrame, FillValues]:
    """Fit and apply in one call."""
    fills = fit_fill_values(df, **kwargs)
    return apply_fill_values(df, fills), fills
