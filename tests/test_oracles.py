"""Every job that has check SQL returns exactly what the SQL returns (DuckDB over the same tables)."""

from __future__ import annotations

import os

import pytest

from conftest import assert_frames_match, duckdb_frame, spark_frame
from rollfeat.plans import applications, cleaning, exchange, features, loans, profiling, quality, rollups, steps

CASES = [
    ("bureau_balance_account_stats", rollups.bureau_account_stats_job, rollups.BUREAU_ACCOUNT_STATS_SQL, ["SK_ID_BUREAU"]),
    ("bureau_two_level_rollup", rollups.bureau_two_level_rollup_job, rollups.BUREAU_TWO_LEVEL_ROLLUP_SQL, ["SK_ID_CURR"]),
    ("pos_cash_rollup", rollups.pos_cash_rollup_job, rollups.POS_CASH_ROLLUP_SQL, ["SK_ID_CURR"]),
    ("installments_rollup", rollups.installments_rollup_job, rollups.INSTALLMENTS_ROLLUP_SQL, ["SK_ID_CURR"]),
    ("previous_application_rollup", rollups.previous_application_rollup_job, rollups.PREVIOUS_APPLICATION_ROLLUP_SQL,
     ["SK_ID_CURR"]),
    ("credit_card_rollup", rollups.credit_card_rollup_job, rollups.CREDIT_CARD_ROLLUP_SQL, ["SK_ID_CURR"]),
    ("application_engineered", applications.application_engineered_job, applications.APPLICATION_ENGINEERED_SQL, ["SK_ID_CURR"]),
    ("stack_applications", applications.stack_applications_job, applications.STACK_APPLICATIONS_SQL, ["SK_ID_CURR"]),
    ("label_distribution", applications.label_distribution_job, applications.LABEL_DISTRIBUTION_SQL, ["TARGET"]),
    ("default_rate_by_category", applications.default_rate_by_category_job, applications.DEFAULT_RATE_BY_CATEGORY_SQL,
     ["column_name", "value"]),
    ("train_test_category_drift", applications.train_test_category_drift_job,
     applications.TRAIN_TEST_CATEGORY_DRIFT_SQL, ["column_name", "value"]),
    ("clean_application_train", cleaning.clean_application_train_job, cleaning.CLEAN_APPLICATION_TRAIN_SQL, ["SK_ID_CURR"]),
    ("clean_application_test", cleaning.clean_application_test_job, cleaning.CLEAN_APPLICATION_TEST_SQL, ["SK_ID_CURR"]),
    ("clean_bureau", cleaning.clean_bureau_job, cleaning.CLEAN_BUREAU_SQL, None),
    ("clean_bureau_balance", cleaning.clean_bureau_balance_job, cleaning.CLEAN_BUREAU_BALANCE_SQL, None),
    ("clean_previous_application", cleaning.clean_previous_application_job, cleaning.CLEAN_PREVIOUS_APPLICATION_SQL, None),
    ("clean_pos_cash_balance", cleaning.clean_pos_cash_balance_job, cleaning.CLEAN_POS_CASH_BALANCE_SQL, None),
    ("clean_installments_payments", cleaning.clean_installments_payments_job, cleaning.CLEAN_INSTALLMENTS_PAYMENTS_SQL, None),
    ("clean_credit_card_balance", cleaning.clean_credit_card_balance_job, cleaning.CLEAN_CREDIT_CARD_BALANCE_SQL, None),
    ("clean_all_tables", cleaning.clean_all_tables_job, cleaning.CLEAN_ALL_TABLES_REPORT_SQL, ["table_name", "column_name"]),
    ("column_roles", profiling.column_roles_job, profiling.COLUMN_ROLES_SQL, ["table_name", "column_name"]),
    ("missing_value_profile", profiling.missing_value_profile_job, profiling.MISSING_VALUE_PROFILE_SQL,
     ["table_name", "column_name"]),
    ("table_shapes", profiling.table_shapes_job, profiling.TABLE_SHAPES_SQL, ["table_name"]),
    ("categorical_value_counts", profiling.categorical_value_counts_job, profiling.CATEGORICAL_VALUE_COUNTS_SQL,
     ["table_name", "column_name", "value"]),
    ("column_modes", profiling.column_modes_job, profiling.COLUMN_MODES_SQL, ["table_name", "column_name"]),
    ("numeric_column_summary", profiling.numeric_column_summary_job, profiling.NUMERIC_COLUMN_SUMMARY_SQL,
     ["table_name", "column_name"]),
    ("orphan_history_rows", quality.orphan_history_rows_job, quality.ORPHAN_HISTORY_ROWS_SQL, ["table_name"]),
    ("duplicate_history_rows", quality.duplicate_history_rows_job, quality.DUPLICATE_HISTORY_ROWS_SQL, ["table_name"]),
    ("applicant_history_counts", quality.applicant_history_counts_job, quality.APPLICANT_HISTORY_COUNTS_SQL, ["SK_ID_CURR"]),
    ("busiest_applicants", quality.busiest_applicants_job, quality.BUSIEST_APPLICANTS_SQL, ["rank"]),
    ("bureau_accounts_without_balance", quality.bureau_accounts_without_balance_job,
     quality.BUREAU_ACCOUNTS_WITHOUT_BALANCE_SQL, ["SK_ID_CURR"]),
    ("categorical_index_map", features.categorical_index_map_job, features.CATEGORICAL_INDEX_MAP_SQL,
     ["column_name", "value"]),
    ("infer_raw_schemas", exchange.infer_raw_schemas_job, exchange.INFER_RAW_SCHEMAS_SQL, ["table_name", "column_name"]),
    ("ingest_raw_tables", exchange.ingest_raw_tables_job, exchange.INGEST_RAW_TABLES_SQL, ["table_name"]),
    ("parquet_sink", steps.parquet_sink_job, steps.PARQUET_SINK_SQL, ["SK_ID_BUREAU"]),
    ("rename_columns", steps.rename_columns_job, steps.RENAME_COLUMNS_SQL, ["SK_ID_PREV"]),
    ("label_last", steps.label_last_job, steps.LABEL_LAST_SQL, ["SK_ID_CURR"]),
    ("tag_unlabelled", steps.tag_unlabelled_job, steps.TAG_UNLABELLED_SQL, ["SK_ID_CURR"]),
    ("drop_columns", steps.drop_columns_job, steps.DROP_COLUMNS_SQL, None),
    ("drop_by_pattern", steps.drop_by_pattern_job, steps.DROP_BY_PATTERN_SQL, ["SK_ID_CURR"]),
    ("select_alias", steps.select_alias_job, steps.SELECT_ALIAS_SQL, ["SK_ID_BUREAU"]),
    ("split_by_label", steps.split_by_label_job, steps.SPLIT_BY_LABEL_SQL, ["SK_ID_CURR"]),
    ("missing_filter", steps.missing_filter_job, steps.MISSING_FILTER_SQL, ["SK_ID_CURR"]),
    ("missing_by_role", steps.missing_by_role_job, steps.MISSING_BY_ROLE_SQL, ["table_name", "column_name"]),
    ("row_count", steps.row_count_job, steps.ROW_COUNT_SQL, ["table_name"]),
    ("column_means", steps.column_means_job, steps.COLUMN_MEANS_SQL, ["column_name"]),
    ("top_frequent", steps.top_frequent_job, steps.TOP_FREQUENT_SQL, ["column_name", "rank"]),
    ("null_invalid_values", steps.null_invalid_values_job, steps.NULL_INVALID_VALUES_SQL, ["SK_ID_CURR"]),
    ("ratio_features", steps.ratio_features_job, steps.RATIO_FEATURES_SQL, ["SK_ID_CURR"]),
    ("smoothed_ratio_features", steps.smoothed_ratio_features_job, steps.SMOOTHED_RATIO_FEATURES_SQL, ["SK_ID_CURR"]),
    ("previous_loan_performance", loans.previous_loan_performance_job, loans.PREVIOUS_LOAN_PERFORMANCE_SQL, ["SK_ID_PREV"]),
    ("delinquency_episodes", loans.delinquency_episodes_job, loans.DELINQUENCY_EPISODES_SQL, ["SK_ID_PREV", "first_month"]),
    ("reconcile_instalments", loans.reconcile_instalments_job, loans.RECONCILE_INSTALMENTS_SQL, loans.INSTALMENT),
    ("validate_applications", quality.validate_applications_job, quality.VALIDATE_APPLICATIONS_SQL, ["rule"]),
    ("regression_rmse", steps.regression_rmse_job, steps.REGRESSION_RMSE_SQL, ["rows"]),
]


def _folders(root: str) -> list[str]:
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_check_sql(spark, data_root, name, job, sql, keys):
    for folder in _folders(data_root):
        actual = spark_frame(job(spark, folder))
        expected = duckdb_frame(sql, folder)
        assert_frames_match(actual, expected, keys or list(actual.columns), rel=1e-7)


def _arrays_equal(actual, expected, key):
    a = actual.sort_values(key).reset_index(drop=True)
    e = expected.sort_values(key).reset_index(drop=True)
    assert list(a.columns) == list(e.columns)
    assert len(a) == len(e)
    for c in a.columns:
        for x, y in zip(a[c], e[c]):
            if not isinstance(x, (int, str)) and x is not None:
                x, y = list(x), list(y)
            assert x == y, (c, x, y)


@pytest.mark.parametrize("job,sql", [
    (features.one_hot_encode_applications_job, features.ONE_HOT_ENCODE_APPLICATIONS_SQL),
    (features.apply_saved_encoding_job, features.APPLY_SAVED_ENCODING_SQL),
], ids=["one_hot_encode_applications", "apply_saved_encoding"])
def test_one_hot_arrays_match_check_sql(spark, data_root, job, sql):
    for folder in _folders(data_root):
        _arrays_equal(spark_frame(job(spark, folder)), duckdb_frame(sql, folder), ["SK_ID_CURR"])


def test_csv_export_round_trip(spark, data_root):
    for folder in _folders(data_root):
        actual = spark_frame(exchange.export_table_csv_job(spark, folder))
        expected = duckdb_frame(exchange.EXPORT_TABLE_CSV_SQL, folder)
        for c in actual.columns:
            if actual[c].dtype == object:
                # An empty string and NULL look the same in the export.
                actual[c] = actual[c].map(lambda v: None if v == "" else v)
                expected[c] = expected[c].map(lambda v: None if v == "" else v)
        assert_frames_match(actual, expected, ["SK_ID_CURR"], rel=0, abs_tol=0)
