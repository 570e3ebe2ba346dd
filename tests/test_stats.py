"""Distributed exact median against numpy, including many equal values and multi-pass search."""

from __future__ import annotations

import numpy as np
import pytest

from faretrack.functions import stats


@pytest.mark.parametrize("accuracy", [10, 10_000])
@pytest.mark.parametrize("n", [1, 2, 7, 1000, 1001])
def test_exact_median(spark, n, accuracy, monkeypatch):
    monkeypatch.setattr(stats, "_ACCURACY", accuracy)
    rng = np.random.default_rng(n)
    values = np.round(rng.exponential(3.0, size=n), 1)
    values[: n // 3] = 1.5
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    assert stats.exact_median(df, "v") == pytest.approx(float(np.median(values)), abs=1e-12)


def test_exact_median_of_nothing(spark):
    assert stats.exact_median(spark.createDataFrame([(None,)], "v double"), "v") is None
