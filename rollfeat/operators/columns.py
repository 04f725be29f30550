"""Projection, renaming, filtering and stacking operators.

All are single projections or filters, so Catalyst collapses them into the scan's stage and
pushes the filters down.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rollfeat.functions.columns import is_missing

UNLABELLED = -23


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names not in the frame are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def move_last(df: DataFrame, name: str) -> DataFrame:
    """Put one column last, keeping the order of the others."""
    return df.select(*[c for c in df.columns if c != name], name)


def tag_unlabelled(df: DataFrame, label: str = "label", sentinel: int = UNLABELLED) -> DataFrame:
    """Append a constant int label marking rows without a real one."""
    return df.withColumn(label, F.lit(sentinel).cast("int"))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the listed columns; unknown names are ignored."""
    return df.drop(*list(names))


def keep_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Keep columns by position, so names differing only in case are told apart exactly."""
    names = df.columns
    slots = [f"_c{i}" for i in range(len(names))]
    return df.toDF(*slots).select(*[slots[i] for i in positions]).toDF(*[names[i] for i in positions])


def drop_by_pattern(df: DataFrame, substrings: Sequence[str] = ("AVG", "MODE", "MEDI")) -> DataFrame:
    """Drop every column whose name contains one of the substrings (case-sensitive)."""
    keep = [i for i, c in enumerate(df.columns) if not any(s in c for s in substrings)]
    return df if len(keep) == len(df.columns) else keep_positions(df, keep)


def pack_columns(df: DataFrame, names: Sequence[str], prefix: str) -> tuple[list[Column], dict[str, Column]]:
    """One array per type (``<prefix><n>``) that holds the listed columns, and the way back to each column.

    Spark compiles joins only if their rows have few fields, those within structs included. Columns that a join
    does not need travel through it in these arrays. Where an outer join leaves an array NULL, so are its columns.
    """
    by_type: dict[DataType, list[str]] = {}
    for name in names:
        by_type.setdefault(df.schema[name].dataType, []).append(name)
    groups = {f"{prefix}{n}": group for n, group in enumerate(by_type.values())}
    unpacked = {c: F.col(array)[i].alias(c, metadata=df.schema[c].metadata) for array, group in groups.items() for i, c in enumerate(group)}
    return [F.array(*group).alias(array) for array, group in groups.items()], {c: unpacked[c] for c in names}


def split_by_label(df: DataFrame, label: str = "label",
                   sentinel: int = UNLABELLED) -> tuple[DataFrame, DataFrame]:
    """Training rows (label present and not the sentinel) and scoring rows (sentinel, label dropped).

    A NULL label lands in neither part.
    """
    train = df.where(F.col(label) != F.lit(sentinel))
    test = df.where(F.col(label) == F.lit(sentinel)).drop(label)
    return train, test


def real_label(column: str, sentinel: int = UNLABELLED) -> Column:
    """The label as int; a real label equal to the sentinel fails the job, since its row would be scored."""
    label = F.col(column).cast("int")
    return F.when(label == sentinel, F.raise_error(F.lit(f"{column} holds {sentinel}, the mark of unlabelled rows"))
                  ).otherwise(label)


def stack_labelled(train: DataFrame, test: DataFrame, target: str = "TARGET",
                   label: str = "label", sentinel: int = UNLABELLED) -> DataFrame:
    """Stack labelled and unlabelled rows by column name, the label last.

    Columns are those of the unlabelled table, then ``label``: the target for labelled rows and the
    sentinel for the others.
    """
    base = [c for c in test.columns if c != label]
    left = train.select(*base, real_label(target, sentinel).alias(label))
    right = test.select(*base, F.lit(sentinel).cast("int").alias(label))
    return left.unionByName(right)


def missing_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is missing for its type (NULL, empty text, or NaN when floating)."""
    return df.where(is_missing(column, df.schema[column].dataType))


def select_with_aliases(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select columns under new names, in the mapping's order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
