"""Result tables after failures, and profiles of odd tables."""

from __future__ import annotations

import pytest

from rollfeat.operators import profile
from rollfeat.operators.impute import apply_fill_values, fit_fill_values
from rollfeat.streaming import state


def _rows(spark, table_dir):
    return sorted(tuple(r) for r in state.latest_rows(spark, table_dir, ["k"], ["v"]).collect())


def test_half_written_batches_and_snapshots_do_not_count(spark, tmp_path):
    table, frame = str(tmp_path / "log"), lambda *rows: spark.createDataFrame(rows, "k long, v long")
    state.write_batch(frame((1, 10), (2, 20)), table, 0)
    # What a job leaves that fails while it writes: files, but no note in the commit log.
    frame((1, 99)).write.parquet(f"{table}/batch_id=1")
    frame((3, 99)).write.parquet(f"{table}_snapshots/upto=0")
    assert state.written_batches(spark, table) == {0} and state.latest_snapshot(spark, table) is None
    assert _rows(spark, table) == [(1, 10), (2, 20)]
    state.write_batch(frame((1, 11)), table, 1)
    assert state.snapshot(spark, table, ["k"], ["v"]) == 1
    state.write_batch(frame((4, 40)), table, 2)
    assert _rows(spark, table) == [(1, 11), (2, 20), (4, 40)]


def test_a_failing_listing_is_an_error(spark):
    """No such file system: the log's state is unknown, which must not read as an empty table."""
    with pytest.raises(Exception):
        state.written_batches(spark, "nosuchstore://bucket/log")


def test_profiles_have_a_row_for_every_column(spark):
    df = spark.createDataFrame([("", 1.0), ("a", 2.0), ("b", None)], "s string, x double")
    assert profile.approx_cardinality("t", df).first().approx_distinct == 3
    empty = df.limit(0)
    assert tuple(profile.approx_cardinality("t", empty).first()) == ("t", "s", 0)
    assert tuple(profile.numeric_summary("t", empty).first())[:4] == ("t", "x", 0, 0)
    assert tuple(profile.approx_quantiles("t", empty).first())[:3] == ("t", "x", 0)


def test_later_gaps_in_a_complete_text_column_are_filled(spark):
    fills = fit_fill_values(spark.createDataFrame([("a",), ("b",), ("b",)], "s string"))
    assert apply_fill_values(spark.createDataFrame([(None,)], "s string"), fills).first().s == "b"
