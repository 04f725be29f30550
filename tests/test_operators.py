"""Edge cases of the operators on small frames built here, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rollfeat.functions.columns import column_role
from rollfeat.operators.aggregate import aggregate_by_spec, first_text_columns
from rollfeat.operators.columns import drop_by_pattern, split_by_label, stack_labelled
from rollfeat.operators.encode import assemble_features, category_map, fit_encoder
from rollfeat.operators.impute import impute
from rollfeat.operators.profile import approx_modes, missing_profile
from rollfeat.plans.applications import engineer_applications, null_invalid_values
from rollfeat.plans.rollups import bureau_two_level_rollup


def test_roles_by_name_and_type(spark):
    df = spark.createDataFrame([], "SK_ID_X bigint, TARGET int, label_x bigint, s string, d date, x double")
    roles = {f.name: column_role(f.name, f.dataType) for f in df.schema.fields}
    assert roles == {"SK_ID_X": "key", "TARGET": "label", "label_x": "numerical", "s": "categorical",
                     "d": "other", "x": "numerical"}


def test_missing_counts_by_type(spark):
    df = spark.createDataFrame(
        [(1.0, "", 1), (float("nan"), None, 2), (None, "NaN", 3)], "d double, s string, i int")
    rows = {r.column_name: r.missing_count for r in missing_profile("t", df).collect()}
    assert rows == {"d": 2, "s": 2}


def test_mean_fill_truncates_integers_and_skips_nan(spark):
    df = spark.createDataFrame(
        [(1, -1, 1.0), (2, -2, float("nan")), (2, -2, None), (None, None, 3.0)], "a int, b int, c double")
    filled, fills = impute(df)
    assert fills.numeric == {"a": 1, "b": -1, "c": 2.0}
    assert [tuple(r) for r in filled.orderBy(F.col("c").asc_nulls_last()).collect()][-1][2] == 3.0
    values = sorted(r.c for r in filled.collect())
    assert values == [1.0, 2.0, 2.0, 3.0]


def test_mode_fill_ties_to_smallest_and_empty_is_missing(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), (None,), ("",), (None,)], "s string")
    filled, fills = impute(df)
    assert fills.text == {"s": "a"}
    assert sorted(r.s for r in filled.collect()) == ["a", "a", "a", "a", "a", "b", "b"]


def test_column_without_values_stays(spark):
    df = spark.createDataFrame([(None, None), (None, None)], "x double, s string")
    filled, fills = impute(df)
    assert fills.numeric == {} and fills.text == {}
    assert filled.where("x IS NULL AND s IS NULL").count() == 2


def test_fill_is_idempotent_and_keeps_present_values(spark):
    df = spark.createDataFrame([(1.5, "x"), (None, None), (3.5, "y"), (3.5, "y")], "v double, s string")
    once, _ = impute(df)
    twice, _ = impute(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r.v for r in once.collect()} >= {1.5, 3.5}


def test_first_text_follows_order(spark):
    df = spark.createDataFrame([(1, 2, "a"), (1, 1, "c"), (1, 1, "b")], "k int, o int, v string")
    out = df.groupBy("k").agg(*first_text_columns(df.drop("k"), ["o"])).collect()
    assert out[0]["v_MTD1"] == "b"


def test_aggregate_spec_names_and_variance_of_one_row(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 3.0), (2, 5.0)], "k int, x double")
    out = {r.k: r for r in aggregate_by_spec(df, ["k"], {"x": ["max", "mean", "var_samp"]}).collect()}
    assert out[1].x_MTD1 == 3.0 and out[1].x_MTD2 == 2.0 and out[1].x_MTD3 == 2.0
    assert out[2].x_MTD3 is None
    with pytest.raises(ValueError):
        aggregate_by_spec(df, ["k"], {"x": ["max", "nope"]})


def test_bureau_rollup_uses_unweighted_account_means(spark):
    bureau = spark.createDataFrame(
        [(1, 10, 0.0), (1, 11, 0.0), (1, 12, 0.0)], "SK_ID_CURR bigint, SK_ID_BUREAU bigint, AMT_ANNUITY double")
    for c in ["DAYS_CREDIT", "CREDIT_DAY_OVERDUE", "CNT_CREDIT_PROLONG", "DAYS_CREDIT_UPDATE"]:
        bureau = bureau.withColumn(c, F.lit(1))
    for c in ["DAYS_CREDIT_ENDDATE", "AMT_CREDIT_MAX_OVERDUE", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT",
              "AMT_CREDIT_SUM_OVERDUE", "AMT_CREDIT_SUM_LIMIT"]:
        bureau = bureau.withColumn(c, F.lit(1.0))
    balance = spark.createDataFrame([(10, -1), (10, -3), (11, -8)], "SK_ID_BUREAU bigint, MONTHS_BALANCE int")
    row = bureau_two_level_rollup(bureau, balance).collect()[0]
    assert row.MONTHS_BALANCE_MIN_MTD1 == -8 and row.MONTHS_BALANCE_MAX_MTD1 == -1
    assert row.MONTHS_BALANCE_SUM_MTD1 == -12 and row.MONTHS_BALANCE_MEAN_MTD1 == -5.0
    assert row.MONTHS_BALANCE_VAR_MTD1 == 2.0


def test_invalid_employment_and_ratios(spark):
    df = spark.createDataFrame([(5,), (0,), (-5,), (None,)], "DAYS_EMPLOYED int")
    assert [r[0] for r in null_invalid_values(df).collect()] == [None, 0, -5, None]
    apps = spark.createDataFrame(
        [(1.0, 0.0, 1.0, 1.0, -1, 1, 1, 1.0, 1.0, 1.0)],
        "AMT_CREDIT double, AMT_ANNUITY double, AMT_GOODS_PRICE double, AMT_INCOME_TOTAL double, "
        "CNT_CHILDREN int, DAYS_BIRTH int, DAYS_EMPLOYED int, OWN_CAR_AGE double, DAYS_LAST_PHONE_CHANGE double, x double")
    row = engineer_applications(apps).collect()[0]
    assert row.NEW_CREDIT_TO_ANNUITY_RATIO is None
    assert row.NEW_INC_PER_CHILD is None
    assert row.DAYS_EMPLOYED is None and row.NEW_CAR_TO_EMPLOY_RATIO is None


def test_drop_pattern_and_label_split(spark):
    df = spark.createDataFrame([], "A_AVG int, MEDIA int, a_avg int")
    assert drop_by_pattern(df).columns == ["a_avg"]
    labelled = spark.createDataFrame([(0,), (1,), (-23,), (None,)], "label int")
    train, test = split_by_label(labelled)
    assert sorted(r.label for r in train.collect()) == [0, 1]
    assert test.count() == 1 and test.columns == []


def test_stack_by_name(spark):
    train = spark.createDataFrame([(1, 0, "a")], "SK_ID_CURR bigint, TARGET int, s string")
    test = spark.createDataFrame([("b", 2)], "s string, SK_ID_CURR bigint")
    out = stack_labelled(train, test)
    assert out.columns == ["s", "SK_ID_CURR", "label"]
    assert sorted(map(tuple, out.collect())) == [("a", 1, 0), ("b", 2, -23)]


def test_real_label_equal_to_the_sentinel_fails(spark):
    train = spark.createDataFrame([(1, -23)], "SK_ID_CURR bigint, TARGET int")
    with pytest.raises(Exception, match="TARGET holds -23"):
        stack_labelled(train, spark.createDataFrame([(2,)], "SK_ID_CURR bigint")).collect()


def test_category_map_and_unseen_values(spark):
    fit = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), (None,)], "s string")
    rows = {(r.value, r.category_index, r.row_count) for r in category_map(fit).collect()}
    assert rows == {("b", 0, 2), ("a", 1, 1), ("c", 2, 1), (None, 3, 1)}
    encoder = fit_encoder(fit)
    apply = spark.createDataFrame([("b",), ("a",), ("c",), (None,), ("zz",)], "s string")
    out = [list(r.s_ONEHOT_ENCODED) for r in encoder.transform(apply).collect()]
    assert out == [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]


def test_encoder_save_and_load(spark, tmp_path):
    # Values with blanks, case variants and an empty string are made up for the test.
    fit = spark.createDataFrame([("x ",), ("X",), ("",), ("x ",)], "s string")
    encoder = fit_encoder(fit)
    path = str(tmp_path / "enc")
    encoder.save(spark, path)
    from rollfeat.operators.encode import CategoryEncoder
    loaded = CategoryEncoder.load(spark, path)
    for e in (encoder, loaded):
        assert e.sizes == {"s": 3}
        order = e.table.where("column_name = 's' AND value IS NOT NULL").orderBy("category_index").collect()
        assert [(r.category_index, r.value) for r in order] == [(0, "x "), (1, ""), (2, "X")]


def test_assembled_vector_order(spark):
    df = spark.createDataFrame([(1, 0, 2.0, [1.0, 0.0], 3)], "SK_ID_CURR bigint, label int, a double, b array<double>, c int")
    row = assemble_features(df).collect()[0]
    assert list(row.FEATURES) == [2.0, 1.0, 0.0, 3.0]


def test_frequent_value_sketch_finds_mode(spark):
    rows = [("hot",)] * 500 + [(f"v{i}",) for i in range(3000)] + [("",)] * 100 + [(None,)] * 10
    df = spark.createDataFrame(rows, "s string").repartition(4)
    out = approx_modes(df, ["s"]).collect()[0]
    assert out.mode_value == "hot"
    assert abs(out.approx_count - 500) <= len(rows) / 51


def test_encoder_takes_any_number_of_categories(spark):
    n = 150_000
    df = spark.range(n).select(F.format_string("%06d", "id").alias("s"), F.lit(None).cast("string").alias("none"))
    encoder = fit_encoder(df)
    assert encoder.sizes == {"s": n, "none": 0}
    ranks = encoder.table.where("column_name = 's' AND value IS NOT NULL")
    assert ranks.where("category_index = CAST(value AS INT)").count() == n
    probe = spark.createDataFrame([("000000", "x"), ("149999", None), ("unseen", None), (None, None)], "s string, none string")
    out = [(r.s_ONEHOT_ENCODED, r.none_ONEHOT_ENCODED) for r in encoder.transform(probe).collect()]
    assert all(len(s) == n and len(none) == 0 for s, none in out)
    assert sorted(tuple(s.indices) for s, _ in out) == [(), (), (0,), (n - 1,)]


def test_command_line_lists_and_resolves_jobs():
    from rollfeat.__main__ import available_jobs, resolve
    jobs = available_jobs()
    assert "rollups:installments_rollup_job" in jobs and "incremental:incremental_installments_rollup_job" in jobs
    assert all(callable(resolve(j)) for j in jobs)


def test_assembled_rows_do_not_grow_with_categories(spark):
    df = spark.range(3000).select(F.col("id").alias("SK_ID_CURR"), F.lit(1).alias("label"), F.col("id").cast("string").alias("s"), F.lit(2.5).alias("x"))
    rows = assemble_features(fit_encoder(df).transform(df)).select("FEATURES").take(5)
    assert all(r.FEATURES.size == 3001 and r.FEATURES.numNonzeros() == 2 and len(r.FEATURES.indices) == 2 for r in rows)


def _plan_nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _plan_nodes(children.apply(i))


def _plan(df, kind):
    return [n for n in _plan_nodes(df._jdf.queryExecution().optimizedPlan()) if n.nodeName() == kind]


def test_encoding_joins_copy_no_wide_rows(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, "b", None), (2, "a", "")], "k long, s string, t string")
    wide = df.select("*", *[(F.col("k") * i).alias(f"n{i}") for i in range(150)])
    encoder = fit_encoder(wide)
    encoded = encoder.transform(wide)
    joins = _plan(encoded, "Join")
    assert len(joins) == 2 and all(j.output().size() < 10 for j in joins)
    assert encoded.columns == ["k", *[f"n{i}" for i in range(150)], "s_ONEHOT_ENCODED", "t_ONEHOT_ENCODED"]
    rows = sorted((r.k, r.n149, *r.s_ONEHOT_ENCODED.toArray(), *r.t_ONEHOT_ENCODED.toArray()) for r in encoded.collect())
    assert rows == [(1, 149, 1, 0, 0, 1), (2, 298, 0, 1, 0, 0), (2, 298, 1, 0, 1, 0)]
    # A table of text columns only has nothing else to carry.
    assert encoder.transform(df.select("s", "t")).count() == 3
