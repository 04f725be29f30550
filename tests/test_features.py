"""Values of the feature table and of the vectors made from it."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from rollfeat.operators.encode import assemble_features
from rollfeat.plans.features import write_model_inputs
from rollfeat.session import new_run_dir
from rollfeat.sources.tables import read_table


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return write_model_inputs(spark, small_dir, new_run_dir(spark, "feature_test"))


def test_every_application_has_one_feature_row(spark, small_dir, inputs):
    keys = read_table(spark, small_dir, "application_train").select("SK_ID_CURR").union(
        read_table(spark, small_dir, "application_test").select("SK_ID_CURR"))
    made = inputs["features"].select("SK_ID_CURR")
    assert made.exceptAll(keys).isEmpty() and keys.exceptAll(made).isEmpty()
    assert inputs["train"].count() == read_table(spark, small_dir, "application_train").count()


def test_rollups_are_joined_and_absent_history_is_null(spark, small_dir, inputs):
    # The payments have no gaps in this column, so cleaning leaves the statistic as it is.
    paid = read_table(spark, small_dir, "installments_payments").where("SK_ID_CURR IS NOT NULL")
    expected = dict(paid.groupBy("SK_ID_CURR").agg(F.max("NUM_INSTALMENT_NUMBER")).collect())
    made = dict(inputs["features"].select("SK_ID_CURR", "NUM_INSTALMENT_NUMBER_MTD1").collect())
    assert made == {key: expected.get(key) for key in made}
    assert None in made.values() and len(set(made.values())) > 2


def test_vectors_hold_every_input_in_column_order(inputs):
    table = inputs["inputs"]
    row = assemble_features(table).withColumn("all", vector_to_array("FEATURES")).orderBy("SK_ID_CURR").first()
    expected = []
    for c in table.columns:
        if c not in ("SK_ID_CURR", "label"):
            expected += list(row[c].toArray()) if c.endswith("_ONEHOT_ENCODED") else [float(row[c])]
    assert row["all"] == expected
    lengths = assemble_features(table).select(F.size(vector_to_array("FEATURES")).alias("n")).distinct().collect()
    assert [r.n for r in lengths] == [len(expected)]
