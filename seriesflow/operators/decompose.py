"""Classical seasonal decomposition with window expressions.

Trend is a centred moving average over ``period`` rows (odd period) or
``period + 1`` rows with half weights at both ends (even period).  Seasonal
components are phase means of the detrended values, normalised over one cycle;
the residual is what remains.  Input: gap-free series with a 0-based ``pos``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def centred_trend(
    df: DataFrame, keys: Sequence[str], pos: str, value: str, period: int, out: str = "trend"
) -> DataFrame:
    half = period // 2
    w = Window.partitionBy(*keys).orderBy(pos).rowsBetween(-half, half)
    o = Window.partitionBy(*keys).orderBy(pos)
    width = 2 * half + 1
    full = F.count(value).over(w) == width
    if period % 2:
        trend = F.avg(value).over(w)
    else:
        ends = F.lag(value, half).over(o) + F.lead(value, half).over(o)
        trend = (F.sum(value).over(w) - 0.5 * ends) / period
    return df.withColumn(out, F.when(full, trend))


def extrapolate_trend(
    df: DataFrame, keys: Sequence[str], pos: str, trend: str, npoints: int
) -> DataFrame:
    """Fill the missing ends of the trend from least-squares lines.

    The start line is fitted to the first ``npoints`` valid trend values; the end
    line to the ``npoints`` values before the last valid one, excluding it.
    """
    wk = Window.partitionBy(*keys)
    p, t = F.col(pos).cast("double"), F.col(trend)
    df = df.withColumn("_f", F.min(F.when(t.isNotNull(), F.col(pos))).over(wk)).withColumn(
        "_b", F.max(F.when(t.isNotNull(), F.col(pos))).over(wk)
    )
    head = (F.col(pos) >= F.col("_f")) & (F.col(pos) < F.col("_f") + npoints)
    tail = (F.col(pos) >= F.greatest(F.col("_f"), F.col("_b") - npoints)) & (F.col(pos) < F.col("_b"))
    df = (
        df.withColumn("_hs", F.regr_slope(F.when(head, t), F.when(head, p)).over(wk))
        .withColumn("_hi", F.regr_intercept(F.when(head, t), F.when(head, p)).over(wk))
        .withColumn("_ts", F.regr_slope(F.when(tail, t), F.when(tail, p)).over(wk))
        .withColumn("_ti", F.regr_intercept(F.when(tail, t), F.when(tail, p)).over(wk))
    )
    filled = (
        F.when(t.isNotNull(), t)
        .when(F.col(pos) < F.col("_f"), F.col("_hi") + F.col("_hs") * p)
        .when(F.col(pos) > F.col("_b"), F.col("_ti") + F.col("_ts") * p)
    )
    return df.withColumn(trend, filled).drop("_f", "_b", "_hs", "_hi", "_ts", "_ti")


def _phase_means(df: DataFrame, keys: Sequence[str], pos: str, detrended, period: int):
    """Per-row mean of ``detrended`` at the row's phase, and the mean of the phase means."""
    df = df.withColumn("_ph", F.col(pos) % period)
    df = df.withColumn("_pm", F.avg(detrended).over(Window.partitionBy(*keys, "_ph")))
    wk = Window.partitionBy(*keys)
    # each phase contributes its mean once: weight every row by 1 / rows of its phase
    df = df.withColumn("_pn", F.count(F.lit(1)).over(Window.partitionBy(*keys, "_ph")))
    n_phases = F.size(F.collect_set(F.when(F.col("_pm").isNotNull(), F.col("_ph"))).over(wk))
    df = df.withColumn("_mm", F.sum(F.col("_pm") / F.col("_pn")).over(wk) / n_phases)
    return df


def additive(
    df: DataFrame, keys: Sequence[str], pos: str, value: str, period: int, extrapolate: bool = False
) -> DataFrame:
    """``observed = trend + seasonal + resid``."""
    df = centred_trend(df, keys, pos, value, period)
    if extrapolate:
        df = extrapolate_trend(df, keys, pos, "trend", period)
    df = _phase_means(df, keys, pos, F.col(value) - F.col("trend"), period)
    return (
        df.withColumn("seasonal", F.col("_pm") - F.col("_mm"))
        .withColumn("resid", F.col(value) - F.col("trend") - F.col("seasonal"))
        .drop("_ph", "_pm", "_pn", "_mm")
    )


def multiplicative(
    df: DataFrame, keys: Sequence[str], pos: str, value: str, period: int, extrapolate: bool = True
) -> DataFrame:
    """``observed = trend * seasonal * resid``; the input must be positive."""
    df = centred_trend(df, keys, pos, value, period)
    if extrapolate:
        df = extrapolate_trend(df, keys, pos, "trend", period)
    df = _phase_means(df, keys, pos, F.try_divide(F.col(value), F.col("trend")), period)
    return (
        df.withColumn("seasonal", F.try_divide(F.col("_pm"), F.col("_mm")))
        .withColumn("resid", F.try_divide(F.col(value), F.col("trend") * F.col("seasonal")))
        .drop("_ph", "_pm", "_pn", "_mm")
    )
