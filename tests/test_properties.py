"""Laws the jobs promise, checked on the bundled tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesflow.plans import monthly_users, traffic


def test_density_integrates_to_one(spark, sf01):
    d = monthly_users.monthly_users_density(spark, sf01).toPandas()
    for _, g in d.groupby("site"):
        g = g.sort_values("i")
        x, y = g["x"].to_numpy(), g["density"].to_numpy()
        area = float(np.sum((y[1:] + y[:-1]) / 2 * np.diff(x)))
        assert area == pytest.approx(1.0, abs=0.02)


def test_model_table_and_forecast_agree(spark, sf01):
    fc = traffic.ar_css_forecast_intervals(spark, sf01).orderBy("h").collect()
    assert all(r.lower < r.forecast < r.upper for r in fc)
    widths = [r.upper - r.lower for r in fc]
    assert all(b >= a - 1e-12 for a, b in zip(widths, widths[1:]))


def test_fitted_plus_residual_is_observed(spark, sf01):
    df = traffic.ar_css_fitted_values(spark, sf01)
    assert df.filter(F.abs(F.col("fitted") + F.col("resid") - F.col("y")) > 1e-9).count() == 0
