"""Incremental per-applicant rollups maintained from batches of new rows.

The state of a key is a set of mergeable moments per column: count, mean, sum of squared
deviations (M2), sum, minimum and maximum. A batch is aggregated into the same moments per key
(map-side combined), merged with the current state of only the keys it touches (Chan et al.'s
pairwise update, numerically stable), and written as that batch's changelog partition. Means,
sample variances and standard deviations are derived from the moments at read time, so the
result equals a full recomputation up to floating-point rounding.

A batch id that is already in the changelog is skipped, so delivering a batch twice changes
nothing; re-running a batch that failed halfway overwrites its partial output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfeat.functions.columns import present_value
from rollfeat.plans.rollups import INSTALLMENTS_SPEC
from rollfeat.session import new_run_dir
from rollfeat.sources.tables import ENTITY_KEY, read_table
from rollfeat.streaming.state import latest_rows, snapshot, write_batch, written_batches

MOMENTS = ("n", "mean", "m2", "sum", "min", "max")


def _m(column: str, moment: str) -> str:
    return f"{column}__{moment}"


def batch_moments(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per key, the moments of each column over the batch's present values."""
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for c in columns:
        v = present_value(c, types[c])
        exprs += [F.count(v).alias(_m(c, "n")), F.avg(v.cast("double")).alias(_m(c, "mean")),
                  (F.var_pop(v.cast("double")) * F.count(v)).alias(_m(c, "m2")), F.sum(v).alias(_m(c, "sum")),
                  F.min(v).alias(_m(c, "min")), F.max(v).alias(_m(c, "max"))]
    return df.groupBy(key).agg(*exprs)


def _merge(c: str) -> list[Column]:
    """Merged moments of column ``c`` from the state (``s.``) and the batch (``b.``) sides."""
    def side(prefix: str, moment: str) -> Column:
        return F.col(f"{prefix}.{_m(c, moment)}")

    n1, n2 = F.coalesce(side("s", "n"), F.lit(0)), F.coalesce(side("b", "n"), F.lit(0))
    n = n1 + n2
    mean1, mean2 = side("s", "mean"), side("b", "mean")
    delta = mean2 - mean1
    mean = (F.when(n1 == 0, mean2).when(n2 == 0, mean1)
            .otherwise(mean1 + delta * n2.cast("double") / n.cast("double")))
    m2 = (F.when(n1 == 0, side("b", "m2")).when(n2 == 0, side("s", "m2"))
          .otherwise(side("s", "m2") + side("b", "m2") + delta * delta * n1.cast("double") * n2.cast("double")
                     / n.cast("double")))
    total = (F.when(n1 == 0, side("b", "sum")).when(n2 == 0, side("s", "sum"))
             .otherwise(side("s", "sum") + side("b", "sum")))
    low = F.least(side("s", "min"), side("b", "min"))
    high = F.greatest(side("s", "max"), side("b", "max"))
    return [n.alias(_m(c, "n")), mean.alias(_m(c, "mean")), m2.alias(_m(c, "m2")), total.alias(_m(c, "sum")),
            low.alias(_m(c, "min")), high.alias(_m(c, "max"))]


def apply_batch(spark: SparkSession, state_dir: str, batch: DataFrame, batch_id: int, key: str,
                columns: Sequence[str]) -> bool:
    """Merge one batch into the state; returns False when the batch was already applied."""
    if batch_id in written_batches(spark, state_dir):
        return False
    moments = batch_moments(batch, key, columns)
    state_columns = [_m(c, m) for c in columns for m in MOMENTS]
    if written_batches(spark, state_dir):
        current = latest_rows(spark, state_dir, [key], state_columns)
        touched = moments.alias("b").join(current.alias("s"), key, "left")
        merged = touched.select(key, *[x for c in columns for x in _merge(c)])
    else:
        merged = moments.select(key, *state_columns)
    write_batch(merged, state_dir, batch_id)
    return True


def finalize(state: DataFrame, key: str, spec: Mapping[str, Sequence[str]]) -> DataFrame:
    """The rollup columns (``<col>_MTD<n>``) from the moments."""
    out = [F.col(key)]
    for c, funcs in spec.items():
        n = F.col(_m(c, "n"))
        var = F.when(n >= 2, F.col(_m(c, "m2")) / (n - 1).cast("double"))
        values = {
            "max": F.col(_m(c, "max")), "min": F.col(_m(c, "min")), "sum": F.col(_m(c, "sum")),
            "mean": F.col(_m(c, "mean")), "avg": F.col(_m(c, "mean")),
            "variance": var, "var_samp": var, "stddev_samp": F.sqrt(var), "stddev": F.sqrt(var),
        }
        out += [values[f].alias(f"{c}_MTD{i}") for i, f in enumerate(funcs, start=1)]
    return state.select(*out)


def yearly_batch_bounds(spark: SparkSession, df: DataFrame, column: str, start: float = -2190,
                        width: float = 365) -> list[tuple[int, float | None, float | None]]:
    """(batch id, lower bound, upper bound) of each batch: everything below ``start`` first, then
    one batch per ``width`` span upward until the largest value is covered."""
    top = df.agg(F.max(F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double")))).first()[0]
    bounds = [(0, None, start)]
    if top is None:
        return bounds
    b, low = 1, start
    while low <= top:
        bounds.append((b, low, low + width))
        b, low = b + 1, low + width
    return bounds


def batch_rows(df: DataFrame, column: str, low: float | None, high: float | None) -> DataFrame:
    """Rows of one batch as a range filter that Parquet can push down; NULL and NaN go to the first batch."""
    c = F.col(column)
    if low is None:
        return df.where((c < high) | c.isNull() | F.isnan(c))
    return df.where((c >= low) & (c < high))


def incremental_installments_rollup(spark: SparkSession, installments: DataFrame, state_dir: str,
                                    replay_last: bool = False, snapshot_every: int = 8) -> DataFrame:
    """Feed the instalment table in yearly due-day batches and return the maintained rollup.

    Every ``snapshot_every`` applied batches the state is snapshotted, so later batches read
    the snapshot and the few batches after it instead of the whole changelog.
    """
    columns = list(INSTALLMENTS_SPEC)
    rows = installments.select(ENTITY_KEY, *columns)
    bounds = yearly_batch_bounds(spark, rows, "DAYS_INSTALMENT")
    state_columns = [_m(c, m) for c in columns for m in MOMENTS]
    for batch_id, low, high in bounds:
        applied = apply_batch(spark, state_dir, batch_rows(rows, "DAYS_INSTALMENT", low, high), batch_id,
                              ENTITY_KEY, columns)
        if applied and snapshot_every and (batch_id + 1) % snapshot_every == 0:
            snapshot(spark, state_dir, [ENTITY_KEY], state_columns, batch_id)
    if replay_last:
        batch_id, low, high = bounds[-1]
        apply_batch(spark, state_dir, batch_rows(rows, "DAYS_INSTALMENT", low, high), batch_id, ENTITY_KEY, columns)
    state = latest_rows(spark, state_dir, [ENTITY_KEY], state_columns)
    return finalize(state, ENTITY_KEY, INSTALLMENTS_SPEC)


def incremental_installments_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instalment rollup maintained batch by batch (one delivery repeated to show it is ignored)."""
    state_dir = f"{new_run_dir(spark, 'incremental_installments')}/state"
    return incremental_installments_rollup(spark, read_table(spark, data_dir, "installments_payments"),
                                           state_dir, replay_last=True)
