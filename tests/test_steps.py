"""Single-step jobs against pandas over the same tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from conftest import spark_frame
from rollfeat.plans import steps
from rollfeat.session import new_run_dir
from rollfeat.sources.tables import table_path
from rollfeat.sources.text import read_csv, write_csv


def _table(data_dir, name):
    return pd.read_parquet(table_path(data_dir, name))


def test_scans_return_the_table(spark, small_dir):
    stored = _table(small_dir, "application_train").set_index("SK_ID_CURR").sort_index()
    for job in (steps.parquet_scan_job, steps.csv_scan_infer_job):
        found = spark_frame(job(spark, small_dir)).set_index("SK_ID_CURR").sort_index()
        assert list(found.columns) == list(stored.columns) and list(found.index) == list(stored.index)
        assert np.allclose(found["AMT_CREDIT"].astype(float), stored["AMT_CREDIT"])
        assert list(found["ORGANIZATION_TYPE"]) == list(stored["ORGANIZATION_TYPE"])


def test_several_tasks_read_one_large_file(spark):
    path = f"{new_run_dir(spark, 'test_csv')}/large"
    df = spark.range(200_000).select("id", F.format_string('%d, "quoted"', "id").alias("s"))
    write_csv(df, path, single_file=True)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        back = read_csv(spark, path, schema=df.schema)
        readers = back.select(F.spark_partition_id()).distinct().count()
        assert readers > 3 and back.exceptAll(df).isEmpty() and back.count() == 200_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_breaks_survive_when_asked_for(spark):
    df = spark.createDataFrame([(1, "two\nlines"), (2, "one")], "k long, s string")
    path = f"{new_run_dir(spark, 'test_csv')}/lines"
    write_csv(df, path)
    assert sorted(read_csv(spark, path, schema=df.schema, multi_line=True).collect()) == sorted(df.collect())


def test_sorted_by_key(spark, small_dir):
    keys = [r.SK_ID_CURR for r in steps.sort_by_key_job(spark, small_dir).collect()]
    assert keys == sorted(_table(small_dir, "application_test")["SK_ID_CURR"])


def test_gaps_get_means_or_modes(spark, small_dir):
    bureau = _table(small_dir, "bureau").set_index("SK_ID_BUREAU").sort_index()
    found = spark_frame(steps.impute_mean_job(spark, small_dir)).set_index("SK_ID_BUREAU").sort_index()
    assert np.allclose(found["AMT_ANNUITY"].astype(float), bureau["AMT_ANNUITY"].fillna(bureau["AMT_ANNUITY"].mean()))
    loans = _table(small_dir, "previous_application").set_index("SK_ID_PREV").sort_index()
    found = spark_frame(steps.impute_mode_job(spark, small_dir)).set_index("SK_ID_PREV").sort_index()
    for c in loans.select_dtypes("object"):
        present = loans[c].where(loans[c] != "")
        assert list(found[c]) == list(present.fillna(min(present.mode())))


def test_accounts_without_months_drop_out(spark, small_dir):
    months = _table(small_dir, "bureau_balance").groupby("SK_ID_BUREAU")["MONTHS_BALANCE"]
    found = spark_frame(steps.inner_join_rollup_job(spark, small_dir)).set_index("SK_ID_BUREAU")
    accounts = set(_table(small_dir, "bureau")["SK_ID_BUREAU"]) & set(months.groups)
    assert set(found.index) == accounts and len(found) == len(accounts)
    smallest = [c for c in found.columns if "MONTHS_BALANCE" in c][0]
    assert all(found[smallest].astype(int) == months.min().reindex(found.index))


def test_text_of_the_first_loan(spark, small_dir):
    first = _table(small_dir, "previous_application").sort_values("SK_ID_PREV").groupby("SK_ID_CURR").head(1).set_index("SK_ID_CURR")
    found = spark_frame(steps.first_categorical_job(spark, small_dir)).set_index("SK_ID_CURR")
    column = [c for c in found.columns if c.startswith("NAME_CONTRACT_STATUS")][0]
    assert dict(found[column]) == dict(first["NAME_CONTRACT_STATUS"])
