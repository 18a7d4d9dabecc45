"""Series operators on short seeded series with known answers."""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F
from blotter.plans import series
from blotter.plans.series import decompose, difference, lag_correlation_table, trailing_mean


def _series(spark, values, name="s"):
    base = dt.date(2007, 1, 1)
    rows = [(name, base + dt.timedelta(days=i), i, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series string, date date, t int, y double")


def test_decompose_even_period_example(spark):
    d = decompose(_series(spark, [1, 0, 3, 2, 5, 4]), 2).orderBy("t").collect()
    assert [r["trend"] for r in d] == [None, 1.0, 2.0, 3.0, 4.0, None]
    assert [r["seasonal"] for r in d] == [1.0, -1.0, 1.0, -1.0, 1.0, -1.0]
    assert [r["resid"] for r in d][1:5] == [0.0, 0.0, 0.0, 0.0]


def test_decompose_matches_direct_computation(spark):
    rng = np.random.default_rng(5)
    y = rng.poisson(6, 60).astype(float)
    for p in (7, 30):
        got = decompose(_series(spark, y), p).orderBy("t").collect()
        h = p // 2
        w = np.ones(p + 1 if p % 2 == 0 else p)
        if p % 2 == 0:
            w[0] = w[-1] = 0.5
        w /= p
        trend = np.full(len(y), np.nan)
        for t in range(h, len(y) - h):
            trend[t] = float(np.dot(w, y[t - h: t + h + 1]))
        det = y - trend
        s = np.array([np.nanmean(det[j::p]) for j in range(p)])
        s -= s.mean()
        for r in got:
            t = r["t"]
            if np.isnan(trend[t]):
                assert r["trend"] is None
            else:
                assert r["trend"] == pytest.approx(trend[t], abs=1e-9)
                assert r["resid"] == pytest.approx(y[t] - trend[t] - s[t % p], abs=1e-9)
            assert r["seasonal"] == pytest.approx(s[t % p], abs=1e-9)


def test_difference_law(spark):
    out = difference(_series(spark, [1, 4, 9, 16, 25]), [1, 2]).orderBy("t").collect()
    assert [r["value"] for r in out] == [4.0, 4.0]


def test_trailing_mean_example(spark):
    out = _series(spark, [1, 2, 3, 4]).withColumn("ma", trailing_mean(F.col("y"), 3)).orderBy("t").collect()
    assert [r["ma"] for r in out] == [None, None, 2.0, 3.0]


def test_lag_correlation_example(spark):
    out = lag_correlation_table(_series(spark, [1, 2, 3, 4, 100]), max_lag=3, block=2).orderBy("lag").collect()
    assert out[0]["r"] == pytest.approx(1.0)
    assert out[1]["r"] is None and out[2]["r"] is None  # fewer than two pairs


def test_arima_walk_forward_recovers_a_simulated_process(spark):
    rng = np.random.default_rng(4)
    e = rng.normal(size=1501)
    z = 0.05 + e[1:] - 0.5 * e[:-1]
    y = np.concatenate([[20.0], 20 + np.cumsum(z)])
    from blotter.plans.series import arima_walk_forward_table

    out = arima_walk_forward_table(_series(spark, y), holdout=50).orderBy("date").collect()
    assert len(out) == 50
    resid = np.array([r["y"] - r["forecast"] for r in out])
    # One-step errors of the true model are its innovations, variance 1.
    assert 0.6 < float(np.mean(resid ** 2)) < 1.5
    naive = np.array([r["y"] for r in out])[1:] - np.array([r["y"] for r in out])[:-1]
    assert float(np.mean(resid[1:] ** 2)) < float(np.mean(naive ** 2))


def test_lags_longer_than_the_series_leave_no_rows(spark, monkeypatch):
    days = [(n, dt.date(2007, 1, 1) + dt.timedelta(i), i, float(i % 7)) for n in "ab" for i in range(20)]
    monkeypatch.setattr(series, "series_table", lambda *_: spark.createDataFrame(days, "series string, date date, t int, y double"))
    scan = spark.createDataFrame([("a", k, 0.9, -9.0) for k in range(1, 8)], "series string, lag int, r double, adf double")
    monkeypatch.setattr(series, "lag_scan_stage", lambda *_: scan)
    got = series.auto_difference(spark, "").collect()
    assert len(got) == 20 and all(r["series"] == "b" and r["lags"] == [] for r in got)


def test_lag_scan_tests_each_lag_once(spark, tmp_path):
    def noted(pdf):
        (tmp_path / f"{uuid.uuid4()}").touch()
        return pdf

    rows = _series(spark, np.random.default_rng(6).normal(size=90)).select("series", "t", "y")
    scan = series.lag_scan_table(rows.groupBy("series").applyInPandas(noted, rows.schema), max_lag=6, block=3).collect()
    assert len(list(tmp_path.iterdir())) == 1
    assert [r["lag"] for r in scan if r["is_min_adf"]] == [min(scan, key=lambda r: (r["adf"], r["lag"]))["lag"]]
    assert [r["lag"] for r in scan if r["is_max_corr"]] == [max(scan, key=lambda r: (abs(r["r"]), r["lag"]))["lag"]]
