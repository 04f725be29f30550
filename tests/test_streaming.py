"""Incremental and streaming rollups equal the batch rollups, survive restarts and ignore repeats."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_frames_match, spark_frame
from rollfeat.plans import rollups
from rollfeat.sources.tables import read_table
from rollfeat.streaming.incremental import incremental_installments_rollup
from rollfeat.streaming.rollups import run_ingest_stream, run_rollup_stream


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="rollfeat-stream-test-")


def test_incremental_rollup_equals_batch_and_ignores_repeats(spark, small_dir):
    table = read_table(spark, small_dir, "installments_payments")
    state = os.path.join(_scratch(), "state")
    once = spark_frame(incremental_installments_rollup(spark, table, state, snapshot_every=2))
    again = spark_frame(incremental_installments_rollup(spark, table, state, replay_last=True, snapshot_every=2))
    assert os.path.isdir(state + "_snapshots")
    expected = spark_frame(rollups.installments_rollup(table))
    assert_frames_match(once, expected, ["SK_ID_CURR"], rel=1e-9)
    assert_frames_match(again, expected, ["SK_ID_CURR"], rel=1e-9)


def test_stream_rollup_resumes_after_restart(spark, small_dir):
    table = read_table(spark, small_dir, "pos_cash_balance")
    work = _scratch()
    landing = os.path.join(work, "landing")
    # The table arrives as two deliveries of shuffled chunks; the job is restarted in between.
    first, second = table.randomSplit([0.5, 0.5], seed=3)
    first.repartition(3, F.rand(1)).write.parquet(os.path.join(landing, "part1"))
    partial = run_rollup_stream(spark, "pos_cash_balance", os.path.join(landing, "*"), table.schema,
                                os.path.join(work, "state"), files_per_batch=1)
    assert partial.count() > 0
    second.repartition(3, F.rand(2)).write.parquet(os.path.join(landing, "part2"))
    final = run_rollup_stream(spark, "pos_cash_balance", os.path.join(landing, "*"), table.schema,
                              os.path.join(work, "state"), files_per_batch=1)
    assert_frames_match(spark_frame(final), spark_frame(rollups.pos_cash_rollup(table)), ["SK_ID_CURR"], rel=1e-9)


def test_stream_ingest_keeps_every_row_once(spark, small_dir):
    table = read_table(spark, small_dir, "installments_payments")
    work = _scratch()
    landing = os.path.join(work, "landing")
    table.repartition(4, F.rand(5)).write.parquet(landing)
    target, checkpoint = os.path.join(work, "target"), os.path.join(work, "checkpoint")
    run_ingest_stream(spark, landing, table.schema, target, checkpoint, files_per_batch=1)
    out = run_ingest_stream(spark, landing, table.schema, target, checkpoint, files_per_batch=1)
    assert out.exceptAll(table).count() == 0 and table.exceptAll(out).count() == 0


def test_stream_with_nothing_arrived_is_empty(spark, small_dir):
    table = read_table(spark, small_dir, "pos_cash_balance")
    work = _scratch()
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    out = run_rollup_stream(spark, "pos_cash_balance", landing, table.schema, os.path.join(work, "state"))
    assert out.count() == 0 and out.columns == rollups.pos_cash_rollup(table).columns


def test_yearly_batches_cover_every_row(spark):
    from rollfeat.streaming.incremental import batch_rows, yearly_batch_bounds
    # Due days chosen for the test: below the first bound, on bounds, NULL and NaN.
    rows = [(-5000.0,), (-2190.0,), (-1826.0,), (-1825.0,), (0.0,), (364.0,), (None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "DAYS_INSTALMENT double")
    bounds = yearly_batch_bounds(spark, df, "DAYS_INSTALMENT")
    assert bounds[0] == (0, None, -2190)
    assert bounds[-1][1] <= 364.0 < bounds[-1][2]
    sizes = [batch_rows(df, "DAYS_INSTALMENT", low, high).count() for _, low, high in bounds]
    assert sum(sizes) == len(rows)
    assert sizes[0] == 3 and sizes[1] == 2
