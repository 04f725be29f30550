"""Plan properties: no Python in the row path, pruned scans, partial aggregation, constant job counts."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import functions as F

from rollfeat.operators import impute
from rollfeat.operators.encode import fit_encoder
from rollfeat.operators.impute import column_means, fit_fill_values
from rollfeat.plans import applications, features, quality, rollups
from rollfeat.sources.tables import read_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollups_stay_in_the_jvm_and_aggregate_partially(spark, small_dir):
    for job in (rollups.installments_rollup_job, rollups.bureau_two_level_rollup_job, rollups.pos_cash_rollup_job,
                quality.applicant_history_counts_job, applications.application_engineered_job):
        plan = _plan(job(spark, small_dir))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    plan = _plan(rollups.installments_rollup_job(spark, small_dir))
    assert "partial_" in plan
    # Only the rolled-up columns are read.
    assert "SK_ID_PREV" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_feature_table_shuffles_the_base_once(spark, small_dir):
    tables = read_tables(spark, small_dir)
    tables["application_train"] = tables["application_train"].withColumnRenamed("TARGET", "label")
    tables["application_test"] = tables["application_test"].withColumn("label", F.lit(-23))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = features.build_feature_table(tables)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("SortMergeJoin") == 6
    assert "EvalPython" not in plan


def test_feature_table_joins_are_compiled(spark, small_dir):
    tables = read_tables(spark, small_dir)
    tables["application_train"] = tables["application_train"].withColumnRenamed("TARGET", "label")
    tables["application_test"] = tables["application_test"].withColumn("label", F.lit(-23))
    joins = _steps(spark, lambda: features.build_feature_table(tables), "Join")
    assert len(joins) == 6 and all(step.startswith("*(") for step in joins)


def _jobs_run(spark, action) -> int:
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "count jobs")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_imputation_job_count_does_not_grow_with_width(spark):
    def frame(width):
        cols = [F.when(F.col("id") % (i + 2) == 0, None).otherwise(F.col("id") * 1.0).alias(f"x{i}")
                for i in range(width)]
        cols += [F.when(F.col("id") % 3 == 0, None).otherwise((F.col("id") % 5).cast("string")).alias(f"s{i}")
                 for i in range(width)]
        return spark.range(200).select(*cols)

    narrow = _jobs_run(spark, lambda: fit_fill_values(frame(2)))
    wide = _jobs_run(spark, lambda: fit_fill_values(frame(25)))
    assert wide == narrow


def _steps(spark, make_frame, name: str) -> list[str]:
    """The plan's lines for the steps of this name; those that Spark compiles start with ``*(``."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return re.findall(rf"(?:\*\(\d+\) )?\w*{name}\b", _plan(make_frame()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def _wide(spark):
    numbers = [(F.col("id") + i).cast(("int", "bigint", "double")[i % 3]).alias(f"x{i}") for i in range(150)]
    return spark.range(20).select(*numbers, *[(F.col("id") % k).cast("string").alias(f"s{k}") for k in (2, 3)])


def test_encoding_joins_of_wide_rows_are_compiled(spark):
    wide = _wide(spark)
    encoder = fit_encoder(wide)
    joins = _steps(spark, lambda: encoder.transform(wide), "Join")
    assert len(joins) == 2 and all(step.startswith("*(") for step in joins)
    numbers = wide.columns[:150]
    encoded = encoder.transform(wide)
    assert encoded.columns[:150] == numbers
    assert sorted(encoded.select(*numbers).collect()) == sorted(wide.select(*numbers).collect())


def test_column_means_of_wide_rows_are_compiled(spark):
    explodes = _steps(spark, lambda: column_means(_wide(spark)), "Generate")
    assert len(explodes) == 1 and explodes[0].startswith("*(")


def test_column_means_of_narrow_rows_make_no_row_per_value(spark, monkeypatch):
    table = spark.createDataFrame([(1, 0.5, "a"), (2, float("nan"), ""), (None, 2.5, None)], "n int, x double, s string")
    plan = _plan(column_means(table))
    assert plan.index("Generate") < plan.index("Aggregate")  # Plans list the last step first.
    found = {r.position: r for r in column_means(table).collect()}
    assert [(found[i].rows, found[i].missing) for i in range(3)] == [(3, 1), (3, 1), (3, 2)]
    assert (found[0]["mean"], found[1]["mean"]) == (1.5, 1.5)
    assert column_means(table.where("n > 5")).isEmpty()
    monkeypatch.setattr(impute, "SIDE_BY_SIDE", 0)
    assert {r.position: r for r in column_means(table).collect()} == found
