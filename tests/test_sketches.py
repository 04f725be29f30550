"""Approximate profiles stay within their stated error bounds against exact answers."""

from __future__ import annotations

import math
import os

import pytest

from conftest import duckdb_frame
from rollfeat.functions.sqltext import ddl_columns, nan_as_null
from rollfeat.plans import profiling, quality
from rollfeat.sources.tables import CREDIT_TABLES, SCHEMA_DDL


def _folders(root):
    return [os.path.join(root, "sf0.01")] + ([os.path.join(root, "odd")] if os.path.isdir(os.path.join(root, "odd")) else [])


def test_cardinality_within_five_percent(spark, data_root):
    for folder in _folders(data_root):
        approx = {(r.table_name, r.column_name): r.approx_distinct
                  for r in profiling.approx_category_cardinality_job(spark, folder).collect()}
        sql = " UNION ALL ".join(f"SELECT '{t}' t, '{c}' c, COUNT(DISTINCT {c}) d FROM {t}"
                                 for t in CREDIT_TABLES for c, ty in ddl_columns(SCHEMA_DDL[t]) if ty == "string")
        exact = duckdb_frame(sql, folder)
        assert len(approx) == len(exact)
        for t, c, d in exact.itertuples(index=False):
            assert abs(approx[(t, c)] - d) <= 0.05 * d, (t, c, approx[(t, c)], d)


def test_distinct_applicants_within_five_percent(spark, data_root):
    for folder in _folders(data_root):
        approx = {r.table_name: r.approx_applicants for r in quality.approx_distinct_applicants_job(spark, folder).collect()}
        for t, n in approx.items():
            d = duckdb_frame(f"SELECT COUNT(DISTINCT SK_ID_CURR) FROM {t}", folder).iloc[0, 0]
            assert abs(n - d) <= 0.05 * d


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_quantile_ranks_within_one_percent(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    rows = profiling.approx_numeric_quantiles_job(spark, folder).collect()
    assert rows
    for r in rows:
        values = duckdb_frame(
            f"SELECT v FROM (SELECT CAST({nan_as_null(r.column_name)} AS DOUBLE) v FROM {r.table_name}) "
            f"WHERE v IS NOT NULL ORDER BY v", folder)["v"].tolist()
        n = len(values)
        assert r.value_count == n
        if n == 0:
            assert r.q25 is None
            continue
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, (r.table_name, r.column_name, q)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_modes_within_bounds(spark, data_root):
    for folder in _folders(data_root):
        approx = {(r.table_name, r.column_name): r for r in profiling.approx_column_modes_job(spark, folder).collect()}
        for t in CREDIT_TABLES:
            n = duckdb_frame(f"SELECT COUNT(*) FROM {t}", folder).iloc[0, 0]
            for c, ty in ddl_columns(SCHEMA_DDL[t]):
                if ty != "string":
                    continue
                counts = duckdb_frame(f"SELECT {c} v, COUNT(*) f FROM {t} WHERE {c} <> '' GROUP BY {c}", folder)
                got = approx[(t, c)]
                if counts.empty:
                    assert got.mode_value is None and got.approx_count == 0
                    continue
                freq = dict(zip(counts.v, counts.f))
                assert freq.get(got.mode_value, 0) >= counts.f.max() - 0.01 * n
                assert abs(got.approx_count - freq[got.mode_value]) <= 0.01 * n
