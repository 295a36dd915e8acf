"""Forecasts from every midnight equal refits from scratch, and ranges agree with each other."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesflow.plans import traffic, traffic_forecasts


def refit(y):
    """Least-squares AR(2) on the differences of ``y``, and a forecast of the next 24 values."""
    w = np.diff(y)
    phi = np.linalg.lstsq(np.column_stack([w[1:-1], w[:-2]]), w[2:], rcond=None)[0]
    w, level, out = list(w), y[-1], []
    for _ in range(24):
        w.append(phi[0] * w[-1] + phi[1] * w[-2])
        level += w[-1]
        out.append(level)
    return np.array(out)


def made_up_series(spark, lengths):
    draw = np.random.default_rng(2)
    start, rows = datetime.datetime(2024, 3, 1, 5), []
    for site, n in lengths.items():
        y = 5 + np.sin(np.arange(n) / 4) + 0.1 * draw.normal(size=n).cumsum() if site != "flat" else np.full(n, 2.0)
        rows += [(site, start + datetime.timedelta(hours=i), i, float(v)) for i, v in enumerate(y)]
    return rows, spark.createDataFrame(rows, "site string, hour timestamp_ntz, pos long, y double").repartition(3)


def test_rolling_backtest_equals_refits(spark):
    rows, df = made_up_series(spark, {"a": 24 * 9 + 7, "short": 70, "shorter": 60, "flat": 100})
    found = {(r.site, r.h): r for r in traffic_forecasts.rolling_errors(df).collect()}
    assert {s for s, _ in found} == {"a", "short"} and len(found) == 48
    for site in ("a", "short"):
        y, hours = (np.array([r[i] for r in rows if r[0] == site]) for i in (3, 1))
        origins = [i for i in range(24, len(y) - 23) if hours[i].hour == 0]
        errors = np.array([y[o : o + 24] - refit(y[:o]) for o in origins])
        seasonal = np.array([y[o : o + 24] - y[o - 24 : o] for o in origins])
        for h in range(1, 25):
            r, e = found[site, h], errors[:, h - 1]
            assert r.n_origins == len(origins)
            assert (r.rmse, r.mae, r.seasonal_rmse) == pytest.approx((math.sqrt((e**2).mean()), np.abs(e).mean(), math.sqrt((seasonal[:, h - 1] ** 2).mean())), rel=1e-6)


def test_ranges_agree(spark, tmp_path):
    rows, df = made_up_series(spark, {"a": 130, "b": 40, "flat": 50})
    model_dir = str(tmp_path / "models")
    traffic_forecasts.save_range_models(df, model_dir)
    n = F.col("n")
    whole = {(r.site, r.pos): r for r in traffic_forecasts.predict_range(spark, model_dir, F.lit(0), n + 99).collect()}
    assert len(whole) == 130 + 97 + 40 + 97
    for start, end in ((n - 30, n + 23), (n + 5, n + 6), (F.lit(3), F.lit(9)), (F.lit(9), F.lit(8))):
        part = traffic_forecasts.predict_range(spark, model_dir, start, end).collect()
        assert all(r == whole[r.site, r.pos] for r in part)
    for site, size in (("a", 130), ("b", 40)):
        y = np.array([r[3] for r in rows if r[0] == site])
        later = [whole[site, size - 24 + i] for i in range(24)]
        assert [math.log(r.predicted) for r in later] == pytest.approx(refit(y[:-24]))
        assert [math.log(r.observed) for r in later] == pytest.approx(y[-24:]) and {r.part for r in later} == {"holdout"}
        assert whole[site, size].part == "future" and whole[site, size].observed is None
        assert whole[site, size].ts == rows[[r[0] for r in rows].index(site)][1] + datetime.timedelta(hours=size)


def test_range_job_covers_its_positions(spark, sf01):
    found = traffic_forecasts.hourly_traffic_prediction_range(spark, sf01)
    sites = traffic.log_series(spark, sf01, 34).select("site").distinct().count()
    assert found.count() == 120 * sites and found.filter("predicted IS NULL").count() == 0
