"""Running totals over tables of any size.

A window over a whole group puts that group into one task. Here a global sort deals the rows to
tasks in stretches; each task sums its own stretch, and the totals of earlier stretches are added.
Only those totals, one row per group and stretch, meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollfeat.sources.tables import write_parquet


def running_sums(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column], sums: dict[str, str], path: str) -> DataFrame:
    """Add running totals along ``order`` within ``groups``, each row's own value included.

    ``sums`` maps a new column to the column it totals. ``order`` must leave no ties within a group.
    NULL is a group of its own. The sorted rows are written to ``path``.
    """
    rows = write_parquet(df.orderBy(*groups, *order).withColumn("stretch", F.spark_partition_id()), path)
    here = Window.partitionBy(*groups, "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*groups).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    keys = [*groups, "stretch"]
    before = (rows.groupBy(*keys).agg(*[F.sum(value).alias(name) for name, value in sums.items()])
              .select(*[F.col(k).alias(f"{k}_before") for k in keys], *[F.sum(name).over(earlier).alias(f"{name}_before") for name in sums]))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"{k}_before")) for k in keys])
    return (rows.withColumns({name: F.sum(value).over(here) for name, value in sums.items()}).join(before, same)
            .select(*df.columns, *[(F.col(name) + F.coalesce(f"{name}_before", F.lit(0))).alias(name) for name in sums]))


def places(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column], path: str, name: str = "place") -> DataFrame:
    """Add each row's place along ``order`` within ``groups``, counted from 1."""
    return running_sums(df.withColumn("one", F.lit(1)), groups, order, {name: "one"}, path).drop("one")
