"""Least-squares AR(2) on first differences, fitted and forecast with Spark expressions.

The model ``w[t] = phi1*w[t-1] + phi2*w[t-2] + e[t]`` on ``w[t] = y[t] - y[t-1]``
is fitted by conditional least squares from five cross-product sums per series,
so fitting is one aggregate; forecasts, psi weights and intervals are a
fixed-length recursion evaluated with ``aggregate`` over ``sequence(1, h)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Z95 = 1.959964


def lagged(df: DataFrame, keys: Sequence[str], pos: str, y: str) -> DataFrame:
    """Add ``w``, ``w1`` and ``w2``: the difference and its first two lags."""
    o = Window.partitionBy(*keys).orderBy(pos)
    df = df.withColumn("w", F.col(y) - F.lag(y, 1).over(o))
    return df.withColumn("w1", F.lag("w", 1).over(o)).withColumn("w2", F.lag("w", 2).over(o))


def fit(rows: DataFrame, keys: Sequence[str], pos: str, min_obs: int = 10) -> DataFrame:
    """Coefficients per series from rows with ``w``, ``w1``, ``w2`` (``pos >= 3`` fitted).

    Series with fewer than ``min_obs`` rows or collinear regressors give no row.
    """
    use = F.col(pos) >= 3
    s = {
        "s11": F.col("w1") * F.col("w1"),
        "s12": F.col("w1") * F.col("w2"),
        "s22": F.col("w2") * F.col("w2"),
        "s1y": F.col("w1") * F.col("w"),
        "s2y": F.col("w2") * F.col("w"),
    }
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_obs"),
        *[F.sum(F.when(use, e)).alias(k) for k, e in s.items()],
    )
    return solve(agg.filter(F.col("n_obs") >= min_obs))


def solve(sums: DataFrame) -> DataFrame:
    """Add ``det``, ``phi1`` and ``phi2`` to rows with the five sums of products; collinear ones are dropped."""
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    scale = F.col("s11") * F.col("s22")
    sums = sums.withColumn("det", det).filter(F.abs(F.col("det")) > F.lit(1e-12) * scale)
    return sums.withColumn("phi1", (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / F.col("det")).withColumn(
        "phi2", (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / F.col("det")
    )


def fitted_values(rows: DataFrame, coefs: DataFrame, keys: Sequence[str], pos: str, y: str) -> DataFrame:
    """One-step predictions ``y[t-1] + phi1*w[t-1] + phi2*w[t-2]`` and residuals, ``t >= 3``."""
    df = rows.join(coefs.select(*keys, "phi1", "phi2"), list(keys)).filter(F.col(pos) >= 3)
    fitted = F.col(y) - F.col("w") + F.col("phi1") * F.col("w1") + F.col("phi2") * F.col("w2")
    return df.withColumn("fitted", fitted).withColumn("resid", F.col(y) - F.col("fitted"))


def model_table(fitted: DataFrame, coefs: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Parameters, standard errors and fit criteria per series, plus the forecast state."""
    agg = fitted.groupBy(*keys).agg(
        F.sum(F.col("resid") * F.col("resid")).alias("sse"),
        F.count(F.lit(1)).alias("m"),
        F.max_by(F.struct(time, F.col("w").alias("wl"), F.col("w1").alias("wl1"), F.col("y").alias("yl")), time).alias("_last"),
    )
    df = agg.join(coefs, list(keys))
    m = F.col("m")
    s2 = F.col("sse") / (m - 2)
    loglik = -(m / 2) * (F.log(2 * math.pi * F.col("sse") / m) + 1)
    return df.select(
        *keys,
        F.lit("arima(2,1,0)").alias("model"),
        F.col(f"_last.{time}").alias("last_ts"),
        "n_obs",
        "phi1",
        F.sqrt(s2 * F.col("s22") / F.col("det")).alias("se_phi1"),
        "phi2",
        F.sqrt(s2 * F.col("s11") / F.col("det")).alias("se_phi2"),
        (F.col("sse") / m).alias("sigma2"),
        "sse",
        loglik.alias("loglik"),
        (-2 * loglik + 6).alias("aic"),
        F.col("_last.yl").alias("last_y"),
        F.col("_last.wl").alias("last_w"),
        F.col("_last.wl1").alias("last_w1"),
    )


def forecast(models: DataFrame, keys: Sequence[str], horizon: int | Column = 24, z: float = Z95) -> DataFrame:
    """Forecasts ``h = 1..horizon`` (a number, or a column of ``models``) with ``forecast -/+ z * sqrt(sigma2 * sum psi^2)`` bounds.

    ``psi`` are the weights of the integrated model:
    ``psi[j] = (1 + phi1) psi[j-1] + (phi2 - phi1) psi[j-2] - phi2 psi[j-3]``.
    """
    init = F.struct(
        F.col("last_w").alias("a"),
        F.col("last_w1").alias("b"),
        F.col("last_y").alias("y"),
        F.lit(1.0).alias("p1"),
        F.lit(0.0).alias("p2"),
        F.lit(0.0).alias("p3"),
        F.lit(0.0).alias("cum"),
        F.array().cast("array<struct<h:int,forecast:double,var:double>>").alias("out"),
    )
    phi1, phi2 = F.col("phi1"), F.col("phi2")

    def step(acc, h):
        w = phi1 * acc["a"] + phi2 * acc["b"]
        y = acc["y"] + w
        cum = acc["cum"] + acc["p1"] * acc["p1"]
        nxt = (1 + phi1) * acc["p1"] + (phi2 - phi1) * acc["p2"] - phi2 * acc["p3"]
        cell = F.struct(h.cast("int").alias("h"), y.alias("forecast"), cum.alias("var"))
        return F.struct(
            w.alias("a"),
            acc["a"].alias("b"),
            y.alias("y"),
            nxt.alias("p1"),
            acc["p1"].alias("p2"),
            acc["p2"].alias("p3"),
            cum.alias("cum"),
            F.concat(acc["out"], F.array(cell)).alias("out"),
        )

    steps = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)["out"]
    df = models.select(*keys, "last_ts", "sigma2", F.inline(steps))
    half = F.lit(z) * F.sqrt(F.col("sigma2") * F.col("var"))
    return df.select(
        *keys,
        "h",
        F.timestamp_add("HOUR", F.col("h"), F.col("last_ts")).alias("ts"),
        "forecast",
        (F.col("forecast") - half).alias("lower"),
        (F.col("forecast") + half).alias("upper"),
    )
