"""CSV export and read-back, sorted exports, declared-schema loads."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rollfeat.sources import ingest
from rollfeat.sources.tables import declared_schema, table_path
from rollfeat.sources.text import read_csv, write_csv


def test_sorted_export_is_sorted_across_part_files(spark):
    df = spark.range(5000).select(F.col("id").alias("k"), (F.col("id") % 7).cast("double").alias("v"))
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    write_csv(df.repartition(6, F.rand(3)), path, sort_key="k")
    keys = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part) as handle:
            keys += [int(line.split(",")[0]) for line in handle.read().splitlines()[1:]]
    assert keys == sorted(keys) and len(keys) == 5000


def test_export_fails_when_target_exists(spark):
    df = spark.range(3)
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    write_csv(df, path)
    with pytest.raises(Exception):
        write_csv(df, path)


def test_text_round_trip_keeps_awkward_values(spark):
    # Values with commas, quotes, blanks, non-ASCII text and NaN, made up for the test.
    rows = [(1, 'a, "quoted" value', float("nan")), (2, "  padded  ", None), (3, "Ünïcode ✓", -0.0), (4, None, 1e300)]
    df = spark.createDataFrame(rows, "k bigint, s string, x double")
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    write_csv(df, path)
    back = sorted(read_csv(spark, path, schema=df.schema).collect(), key=lambda r: r.k)
    assert back[0].s == 'a, "quoted" value' and back[0].x != back[0].x
    assert back[1].s == "  padded  " and back[1].x is None
    assert back[2].s == "Ünïcode ✓" and back[3].s is None and back[3].x == 1e300


def test_declared_schema_mismatch_fails(spark, small_dir):
    declared = declared_schema("bureau_balance")
    wrong = declared_schema("bureau")
    with pytest.raises(ingest.SchemaMismatch):
        ingest.check_schema(spark.read.parquet(table_path(small_dir, "bureau_balance")).schema, wrong, "bureau_balance")
    ingest.check_schema(spark.read.parquet(table_path(small_dir, "bureau_balance")).schema, declared, "bureau_balance")


def test_quarantine_splits_rows(spark):
    # Rows without a key, made up for the test.
    declared = declared_schema("bureau_balance")
    rows = [(1, -1, "0"), (None, -2, "X"), (2, None, "C")]
    src = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "src")
    spark.createDataFrame(rows, declared).write.parquet(src)
    target = os.path.join(os.path.dirname(src), "target")
    ingest.load_table(spark, src, declared, ("SK_ID_BUREAU",), target, "bureau_balance")
    counts = ingest.load_counts(spark, target, "bureau_balance", declared).collect()[0]
    assert (counts.rows_read, counts.rows_loaded, counts.rows_quarantined) == (3, 2, 1)
    assert ingest.read_loaded(spark, target, declared).columns == declared.fieldNames()
    reasons = [r.quarantine_reason for r in ingest.read_quarantined(spark, target, declared).collect()]
    assert reasons == ["missing SK_ID_BUREAU"]


def test_quarantine_names_every_missing_key(spark):
    # Rows without keys, made up for the test.
    declared = declared_schema("bureau")
    keys = ("SK_ID_CURR", "SK_ID_BUREAU")
    rows = spark.createDataFrame([(None, None), (1, None), (1, 2)], "SK_ID_CURR bigint, SK_ID_BUREAU bigint")
    reasons = [r[0] for r in rows.select(ingest.quarantine_reason(keys)).collect()]
    assert reasons == ["missing SK_ID_CURR, missing SK_ID_BUREAU", "missing SK_ID_BUREAU", None]
    assert declared.fieldNames()[:2] == list(keys)
