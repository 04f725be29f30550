"""Rolling child tables up to their parent's key with an aggregate spec.

A spec maps a column to an ordered list of functions; each function is a name from
``AGGREGATES`` or any ``Column -> Column`` callable. The whole spec becomes one
``groupBy(...).agg(...)``, so Spark runs one partial (map-side) aggregation per input partition
and one final aggregation after a single shuffle on the keys. A key that holds a large share of
the rows therefore reaches the shuffle as one partial row per map task, not as its raw rows.

NaN is skipped like NULL: floating inputs go through ``nanvl(c, NULL)`` first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollfeat.functions.columns import KEY_PREFIX, is_numeric, is_text, present_value

AggFunc = Callable[[Column], Column]

# Aggregate functions by name.
AGGREGATES: dict[str, AggFunc] = {
    "min": F.min,
    "max": F.max,
    "mean": F.avg,
    "avg": F.avg,
    "sum": F.sum,
    "var_samp": F.var_samp,
    "variance": F.var_samp,
    "stddev_samp": F.stddev_samp,
    "stddev": F.stddev_samp,
    "count": F.count,
}

# The five statistics of a whole-column summary, with their name suffixes.
FIVE_STATS: dict[str, str] = {"MIN": "min", "MAX": "max", "MEAN": "mean", "VAR": "var_samp", "SUM": "sum"}

Spec = Mapping[str, Sequence[str | AggFunc]]


def _resolve(func: str | AggFunc) -> AggFunc:
    if callable(func):
        return func
    try:
        return AGGREGATES[func]
    except KeyError:
        raise ValueError(f"unknown aggregate function {func!r}") from None


def spec_columns(df: DataFrame, spec: Spec, naming: str = "mtd") -> list[Column]:
    """Aggregate expressions for a spec.

    ``naming="mtd"`` names the n-th function of a column ``<col>_MTD<n>``; ``naming="suffix"``
    names it ``<col>_<FUNCTION>`` (upper-cased function name).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs: list[Column] = []
    names: set[str] = set()
    for column, funcs in spec.items():
        value = present_value(column, types[column])
        for n, func in enumerate(funcs, start=1):
            if naming == "mtd":
                out = f"{column}_MTD{n}"
            else:
                label = func if isinstance(func, str) else getattr(func, "__name__", str(n))
                out = f"{column}_{label.upper()}"
            if out in names:
                raise ValueError(f"duplicate output column {out}")
            names.add(out)
            exprs.append(_resolve(func)(value).alias(out))
    return exprs


def aggregate_by_spec(df: DataFrame, keys: Sequence[str], spec: Spec,
                      naming: str = "mtd", extra: Sequence[Column] = ()) -> DataFrame:
    """Group by the keys and apply the spec in one aggregation."""
    exprs = spec_columns(df, spec, naming) + list(extra)
    return df.groupBy(*keys).agg(*exprs)


def five_stat_summary(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key: min, max, mean, sample variance and sum of each column as ``<col>_MIN`` ... ``<col>_SUM``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for column in columns:
        value = present_value(column, types[column])
        for suffix, func in FIVE_STATS.items():
            exprs.append(AGGREGATES[func](value).alias(f"{column}_{suffix}"))
    return df.groupBy(*keys).agg(*exprs)


def all_numeric_spec(df: DataFrame, funcs: Sequence[str] = tuple(FIVE_STATS.values()),
                     key_prefix: str = KEY_PREFIX, skip_suffix: str = "_STRING_INDEXED") -> dict:
    """The same function list for every numeric column that is not a key or an index."""
    return {
        f.name: list(funcs)
        for f in df.schema.fields
        if is_numeric(f.dataType) and not f.name.startswith(key_prefix) and not f.name.endswith(skip_suffix)
    }


def first_text_columns(df: DataFrame, order: Sequence[str], naming: str = "mtd") -> list[Column]:
    """One value per group for every text column, all taken from the same row.

    The row is the one with the smallest ``order`` tuple (ties broken by the text values
    themselves), so the choice does not depend on partitioning. The values of that row are kept
    as they are, NULL included. Implemented as one ``min_by`` over a struct, which Spark combines
    map-side like any other aggregate.
    """
    texts = [f.name for f in df.schema.fields if is_text(f.dataType)]
    if not texts:
        return []
    picked = F.min_by(F.struct(*[F.col(c) for c in texts]),
                      F.struct(*[F.col(c) for c in order], *[F.col(c) for c in texts]))
    suffix = "_MTD1" if naming == "mtd" else "_FIRST"
    return [picked.getField(c).alias(f"{c}{suffix}") for c in texts]
