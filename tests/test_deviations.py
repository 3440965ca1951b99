"""Deviations of sparse features against values worked out by hand."""

import math

import pytest

from intakeline.operators import features as fx


def test_constant_small_and_sparse_features(spark):
    rows = [("constant", 1.1)] * 1000 + [("near", 1e9 + (i % 2)) for i in range(1000)] + [("rare", 3.0)] * 10
    found = {r.feature: r.std for r in fx.feature_deviations(spark.createDataFrame(rows, "feature string, value double"), 1000).collect()}
    assert found["constant"] == 0.0
    assert found["near"] == pytest.approx(math.sqrt(250 / 999), rel=1e-6)
    assert found["rare"] == pytest.approx(math.sqrt((10 * 9 - 30 * 30 / 1000) / 999), rel=1e-12)
