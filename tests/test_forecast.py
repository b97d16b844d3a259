"""Forecasts on worked series, and the ARIMA fit against a dense likelihood."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.functions import arima


def series(spark, points, key="s"):
    rows = [(key, m, float(v)) for m, v in points]
    return (spark.createDataFrame(rows, "k string, month string, actual double")
                 .withColumn("month", F.col("month").cast("date")))


def test_arima_objective_equals_dense_likelihood():
    rng = np.random.default_rng(3)
    w = rng.normal(size=15)
    m = len(w)
    for phi, theta in ((0.5, 0.4), (-0.3, 0.2), (0.8, -0.6)):
        g0 = (1 + 2 * phi * theta + theta ** 2) / (1 - phi ** 2)
        g1 = (1 + phi * theta) * (phi + theta) / (1 - phi ** 2)
        cov = np.array([[g0 if i == j else g1 * phi ** (abs(i - j) - 1) for j in range(m)] for i in range(m)])
        dense = m * np.log(w @ np.linalg.solve(cov, w) / m) + np.linalg.slogdet(cov)[1]
        obj, _, _ = arima._objective(w[None, :], np.array([[phi]]), np.array([[theta]]))
        assert obj[0, 0] == pytest.approx(dense, rel=1e-10)


def test_arima_recovers_known_parameters():
    rng = np.random.default_rng(11)
    levels = []
    for _ in range(12):
        e = rng.normal(size=700)
        w = np.zeros(700)
        for t in range(1, 700):
            w[t] = 0.6 * w[t - 1] + e[t] - 0.3 * e[t - 1]
        levels.append(np.cumsum(w[200:]))
    ok, out, phi, theta, sigma2 = arima.forecast_arima111(levels, 3)
    assert ok.all()
    assert phi.mean() == pytest.approx(0.6, abs=0.06)
    assert theta.mean() == pytest.approx(-0.3, abs=0.06)
    assert sigma2.mean() == pytest.approx(1.0, abs=0.1)


def test_arima_interval_matches_simulation():
    rng = np.random.default_rng(21)
    phi, theta, sigma2 = np.array([0.5]), np.array([0.3]), np.array([2.0])
    var = arima.forecast_variance(phi, theta, sigma2, 3)[0]
    # Simulate three future steps of the differenced process from a known state.
    e = rng.normal(scale=np.sqrt(2.0), size=(200_000, 4))
    w1 = e[:, 1] + theta[0] * e[:, 0] * 0
    w2 = phi[0] * w1 + e[:, 2] + theta[0] * e[:, 1]
    w3 = phi[0] * w2 + e[:, 3] + theta[0] * e[:, 2]
    levels = np.cumsum(np.stack([w1, w2, w3], axis=1), axis=1)
    assert var == pytest.approx(levels.var(axis=0), rel=0.02)
