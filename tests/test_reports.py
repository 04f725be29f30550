"""Feature and model reports against plain computations."""

from __future__ import annotations

import numpy as np
import pytest

from rollfeat.operators.columns import UNLABELLED
from rollfeat.plans import feature_reports


def _distance(a, b):
    """The two-sample Kolmogorov-Smirnov distance."""
    a, b, at = np.sort(a), np.sort(b), np.concatenate([a, b])
    return np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()


def test_feature_drift(spark, small_dir):
    features = feature_reports.uncleaned_features(spark, small_dir)
    names = feature_reports.numeric_features(features)
    rows = np.array([[np.nan if v is None else float(v) for v in r] for r in features.select("label", *names).collect()])
    found = {r.column_name: r for r in feature_reports.feature_drift_job(spark, small_dir).collect()}
    assert sorted(found) == sorted(names) and len(names) > 80
    unlabelled = rows[:, 0] == UNLABELLED
    for i, name in enumerate(names, 1):
        values = np.round(rows[:, i], 6)
        a, b = (values[kind & ~np.isnan(values)] for kind in (~unlabelled, unlabelled))
        assert (found[name].train_values, found[name].test_values) == (len(a), len(b))
        assert found[name].distance is None if not len(a) or not len(b) else abs(found[name].distance - _distance(a, b)) < 1e-9


def test_correlations(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=200)
    table = {"b": x, "a": 1e9 + 3 * x, "c": -x + rng.normal(size=200), "fixed": np.full(200, 0.1), "noise": 0.1 + rng.integers(0, 2, 200) * 1e-17}
    df = spark.createDataFrame([tuple(map(float, row)) for row in zip(*table.values())], list(table))
    found = {(r.column_a, r.column_b): r.correlation for r in feature_reports.correlations(df, list(table)).collect()}
    assert len(found) == 10 and all(a < b for a, b in found)
    for (a, b), value in found.items():
        if {"fixed", "noise"} & {a, b}:
            assert value is None
        else:
            assert abs(value - np.corrcoef(table[a], table[b])[0, 1]) < 1e-6
    assert all(r.correlation is None for r in feature_reports.correlations(df.limit(1), ["a", "b"]).collect())
    assert feature_reports.correlations(df.where("a IS NULL"), ["a", "b"]).first().correlation is None
