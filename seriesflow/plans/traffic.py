"""Hourly site traffic: ingest, regular grid, head/tail and AR(2) fleet jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.functions.time import parse_day_first_hour
from seriesflow.operators import autoregression as ar
from seriesflow.operators import series, stats
from seriesflow.operators.clean import by_series, mean_per_period, one_per_id
from seriesflow.session import cut_lineage, run_dir
from seriesflow.sources.tables import read_table

KEY = ["site"]


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ``obs_id`` with ``hour`` parsed from day-first text (NULL if unreadable)."""
    raw = by_series(read_table(spark, data_dir, "site_hourly_traffic"), KEY)
    raw = one_per_id(raw, "obs_id", KEY)
    return raw.withColumn("hour", parse_day_first_hour(F.col("logged_at")))


def ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the typed hourly table and a quarantine of unparseable times to ``out_dir``."""
    rows = parsed(spark, data_dir).cache()
    rows.filter(F.col("hour").isNull()).select("obs_id", "site", "logged_at", "active_users").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")
    rows.filter(F.col("hour").isNotNull()).select("obs_id", "site", "hour", "active_users").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/hourly")
    rows.unpersist()
    return spark.read.parquet(f"{out_dir}/hourly")


def hourly_traffic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hourly traffic, one row per observation; unparseable times quarantined."""
    return ingest(spark, data_dir, run_dir(spark, "hourly_traffic_ingest"))


def grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour per site from first to last, gaps interpolated linearly and flagged."""
    ok = parsed(spark, data_dir).filter(F.col("hour").isNotNull() & F.col("active_users").isNotNull())
    hourly = mean_per_period(ok, KEY, "hour", ["active_users"]).withColumnRenamed("active_users", "observed")
    df = series.on_grid(hourly, KEY, "hour", "1 hour")
    df = series.interpolate_linear(df, KEY, "hour", "observed", "filled")
    return df.select("site", "hour", "observed", "filled", F.col("observed").isNull().alias("is_filled"))


def hourly_traffic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular hourly series per site with interpolated gaps."""
    return grid(spark, data_dir)


def series_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last five parsed hours of each site."""
    ok = parsed(spark, data_dir).filter(F.col("hour").isNotNull())
    return series.head_tail(ok, KEY, ["hour", "obs_id"], 5).select(
        "site", "side", "pos", "obs_id", "hour", "active_users"
    )


def log_series(spark: SparkSession, data_dir: str, min_hours: int = 0) -> DataFrame:
    """``(site, hour, pos, y)`` with ``y = ln(filled)``; sites with a non-positive value,
    or fewer than ``min_hours`` hours, are left out."""
    df = grid(spark, data_dir)
    wk = Window.partitionBy(*KEY)
    df = df.withColumn("_bad", F.max((F.col("filled") <= 0).cast("int")).over(wk)).withColumn(
        "_n", F.count(F.lit(1)).over(wk)
    )
    df = df.filter((F.col("_bad") == 0) & (F.col("_n") >= min_hours))
    df = series.with_position(df, KEY, ["hour"])
    return df.select("site", "hour", "pos", F.log("filled").alias("y"))


# ------------------------------------------------------------ least-squares AR(2)


def _ar_parts(df: DataFrame):
    # the lagged series feeds the fit, the fitted values and the model table: write it once
    rows = cut_lineage(ar.lagged(df, KEY, "pos", "y"))
    coefs = ar.fit(rows, KEY, "pos", min_obs=10)
    return rows, coefs


def ar_css_fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample one-step predictions and residuals of the least-squares AR(2)."""
    rows, coefs = _ar_parts(log_series(spark, data_dir))
    return ar.fitted_values(rows, coefs, KEY, "pos", "y").select("site", "hour", "y", "fitted", "resid")


def ar_models(df: DataFrame) -> DataFrame:
    rows, coefs = _ar_parts(df)
    fitted = ar.fitted_values(rows, coefs, KEY, "pos", "y")
    return ar.model_table(fitted, coefs, KEY, "hour")


MODEL_COLUMNS = [
    "site", "model", "last_ts", "n_obs", "phi1", "se_phi1", "phi2", "se_phi2", "sigma2", "sse", "loglik", "aic",
]


def ar_css_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one AR(2) model row per site; forecasts are made from it without refitting."""
    out = run_dir(spark, "ar_css_model_table")
    ar_models(log_series(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*MODEL_COLUMNS)


def ar_css_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-hour AR(2) forecasts with 95% intervals, on log scale."""
    models = ar_models(log_series(spark, data_dir))
    return ar.forecast(models, KEY, 24)


def ar_css_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each site's last 24 hours, fit on the rest, and score forecasts by step."""
    df = cut_lineage(log_series(spark, data_dir))
    n = F.count(F.lit(1)).over(Window.partitionBy(*KEY))
    df = df.withColumn("_n", n)
    train = df.filter(F.col("pos") < F.col("_n") - 24).drop("_n")
    test = df.filter(F.col("pos") >= F.col("_n") - 24).withColumn("h", (F.col("pos") - F.col("_n") + 25).cast("int"))
    models = ar_models(train)
    fc = ar.forecast(models, KEY, 24)
    paired = test.join(fc.select("site", "h", "forecast"), ["site", "h"]).join(
        models.select("site", "last_y", "n_obs"), KEY
    )
    metrics = stats.error_metrics(paired.withColumn("naive", F.col("last_y")), KEY, "y", "forecast")
    naive = paired.groupBy(*KEY).agg(F.sqrt(F.avg(F.pow(F.col("y") - F.col("last_y"), 2))).alias("naive_rmse"))
    sizes = models.select("site", F.col("n_obs").alias("n_train"))
    return (
        metrics.join(naive, KEY)
        .join(sizes, KEY)
        .select("site", "n_train", F.col("n").alias("n_test"), "rmse", "mae", "mse", "naive_rmse")
    )


# ------------------------------------------------------------ expected results in SQL (DuckDB)

# One row per obs_id with the hour parsed from exact dd-MM-yyyy HH:mm text.
_PARSED_CTE = r"""
WITH one AS (SELECT DISTINCT ON (obs_id) * FROM site_hourly_traffic ORDER BY obs_id),
parsed AS (
  SELECT obs_id, site, active_users,
         CASE WHEN regexp_full_match(logged_at, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}')
              THEN try_strptime(logged_at, '%d-%m-%Y %H:%M') END AS hour
  FROM one)
"""

HOURLY_TRAFFIC_INGEST_SQL = _PARSED_CTE + """
SELECT obs_id, site, hour, active_users FROM parsed WHERE hour IS NOT NULL
"""

SERIES_HEAD_TAIL_SQL = _PARSED_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY hour, obs_id) AS a,
            row_number() OVER (PARTITION BY site ORDER BY hour DESC, obs_id DESC) AS z
  FROM parsed WHERE hour IS NOT NULL)
SELECT site, 'head' AS side, a::INT AS pos, obs_id, hour, active_users FROM ranked WHERE a <= 5
UNION ALL
SELECT site, 'tail' AS side, z::INT AS pos, obs_id, hour, active_users FROM ranked WHERE z <= 5
"""

# Every hour per site between its first and last valid hour; gaps interpolated in time.
_GRID_CTE = _PARSED_CTE + """,
hourly AS (
  SELECT site, hour, avg(active_users)::DOUBLE AS observed FROM parsed
  WHERE hour IS NOT NULL AND active_users IS NOT NULL GROUP BY site, hour),
bounds AS (SELECT site, min(hour) AS lo, max(hour) AS hi FROM hourly GROUP BY site),
grid AS (SELECT site, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM bounds),
joined AS (SELECT g.site, g.hour, h.observed FROM grid g LEFT JOIN hourly h ON g.site = h.site AND g.hour = h.hour),
nb AS (
  SELECT *,
    last_value(CASE WHEN observed IS NOT NULL THEN epoch(hour) END IGNORE NULLS) OVER before AS t0,
    last_value(observed IGNORE NULLS) OVER before AS v0,
    first_value(CASE WHEN observed IS NOT NULL THEN epoch(hour) END IGNORE NULLS) OVER after AS t1,
    first_value(observed IGNORE NULLS) OVER after AS v1
  FROM joined
  WINDOW before AS (PARTITION BY site ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         after AS (PARTITION BY site ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
filled AS (
  SELECT site, hour, observed,
         coalesce(observed, v0 + (v1 - v0) * CASE WHEN t1 > t0 THEN (epoch(hour) - t0) / (t1 - t0) ELSE 0 END) AS filled,
         observed IS NULL AS is_filled
  FROM nb)
"""

HOURLY_TRAFFIC_GRID_SQL = _GRID_CTE + """
SELECT site, hour, observed, filled, is_filled FROM filled
"""

AR_CSS_FITTED_VALUES_SQL = _GRID_CTE + """,
logs AS (
  SELECT site, hour, ln(filled) AS y, row_number() OVER (PARTITION BY site ORDER BY hour) - 1 AS pos
  FROM filled WHERE site NOT IN (SELECT site FROM filled WHERE filled <= 0)),
w AS (SELECT *, y - lag(y) OVER (PARTITION BY site ORDER BY pos) AS w FROM logs),
lags AS (SELECT *, lag(w, 1) OVER (PARTITION BY site ORDER BY pos) AS w1,
                   lag(w, 2) OVER (PARTITION BY site ORDER BY pos) AS w2 FROM w),
sums AS (
  SELECT site, count(*) AS n,
         sum(w1 * w1) FILTER (WHERE pos >= 3) AS s11, sum(w1 * w2) FILTER (WHERE pos >= 3) AS s12,
         sum(w2 * w2) FILTER (WHERE pos >= 3) AS s22, sum(w1 * w) FILTER (WHERE pos >= 3) AS s1y,
         sum(w2 * w) FILTER (WHERE pos >= 3) AS s2y
  FROM lags GROUP BY site),
coef AS (
  SELECT site, (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS phi1,
               (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS phi2
  FROM sums WHERE n >= 10 AND abs(s11 * s22 - s12 * s12) > 1e-12 * s11 * s22)
SELECT l.site, l.hour, l.y, l.y - l.w + c.phi1 * l.w1 + c.phi2 * l.w2 AS fitted,
       l.w - c.phi1 * l.w1 - c.phi2 * l.w2 AS resid
FROM lags l JOIN coef c ON l.site = c.site WHERE l.pos >= 3
"""


# ------------------------------------------------------------ exponential smoothing fleets


def _future_hours(last, horizon: int):
    import pandas as pd

    return [pd.Timestamp(last) + pd.Timedelta(hours=h) for h in range(1, horizon + 1)]


def ses_fleet_forecast(spark: SparkSession, data_dir: str, horizon: int = 24) -> DataFrame:
    """Simple exponential smoothing with an optimised weight per site; next 24 hours."""
    import pandas as pd

    from seriesflow.operators import smoothing
    from seriesflow.operators.fleet import per_series

    def fit(pdf):
        y = pdf["y"].to_numpy(dtype="float64")
        if len(y) < 3:
            return None
        f = smoothing.fit_ses(y)
        return pd.DataFrame({
            "h": list(range(1, horizon + 1)),
            "ts": _future_hours(pdf["hour"].iloc[-1], horizon),
            "forecast": [f["level"]] * horizon,
            "alpha": f["alpha"],
            "sse": f["sse"],
        })

    schema = "h int, ts timestamp_ntz, forecast double, alpha double, sse double"
    return per_series(log_series(spark, data_dir), KEY, "pos", ["hour", "y"], fit, schema)


def holt_fleet_forecast(spark: SparkSession, data_dir: str, horizon: int = 24) -> DataFrame:
    """Holt's linear trend with optimised weights per site; next 24 hours."""
    import numpy as np
    import pandas as pd

    from seriesflow.operators import smoothing
    from seriesflow.operators.fleet import per_series

    def fit(pdf):
        y = pdf["y"].to_numpy(dtype="float64")
        if len(y) < 3:
            return None
        f = smoothing.fit_holt(y)
        h = np.arange(1, horizon + 1)
        return pd.DataFrame({
            "h": h.astype("int32"),
            "ts": _future_hours(pdf["hour"].iloc[-1], horizon),
            "forecast": f["level"] + h * f["slope"],
            "alpha": f["alpha"],
            "beta": f["beta"],
            "sse": f["sse"],
        })

    schema = "h int, ts timestamp_ntz, forecast double, alpha double, beta double, sse double"
    return per_series(log_series(spark, data_dir), KEY, "pos", ["hour", "y"], fit, schema)


def holt_winters_fleet_forecast(spark: SparkSession, data_dir: str, horizon: int = 24, period: int = 24) -> DataFrame:
    """Additive Holt-Winters with a 24-hour season per site; next ``horizon`` hours."""
    import numpy as np
    import pandas as pd

    from seriesflow.operators import smoothing
    from seriesflow.operators.fleet import per_series

    def fit(pdf):
        y = pdf["y"].to_numpy(dtype="float64")
        if len(y) < 2 * period + 1:
            return None
        f = smoothing.fit_holt_winters(y, period)
        return pd.DataFrame({
            "h": np.arange(1, horizon + 1, dtype="int32"),
            "ts": _future_hours(pdf["hour"].iloc[-1], horizon),
            "forecast": smoothing.holt_winters_forecast(f, period, horizon),
            "alpha": f["alpha"],
            "beta": f["beta"],
            "gamma": f["gamma"],
            "sse": f["sse"],
        })

    schema = "h int, ts timestamp_ntz, forecast double, alpha double, beta double, gamma double, sse double"
    return per_series(log_series(spark, data_dir), KEY, "pos", ["hour", "y"], fit, schema)


# ------------------------------------------------------------ exact-likelihood ARIMA fleets


def _arima_rows(pdf, spec, horizon: int, min_hours: int, with_phi: bool):
    import numpy as np
    import pandas as pd

    from seriesflow.operators import arima

    y = pdf["y"].to_numpy(dtype="float64")
    if len(y) < min_hours:
        return None
    ts = _future_hours(pdf["hour"].iloc[-1], horizon)
    h = np.arange(1, horizon + 1, dtype="int32")
    fitted = arima.fit(y, spec)
    out = pd.DataFrame({"h": h, "ts": ts})
    if fitted.status != "ok":
        for c in ["forecast", "lower", "upper", "sigma2"] + (["phi1", "phi2"] if with_phi else []):
            out[c] = None
        out["status"] = "failed"
        return out
    mean, lo, hi = arima.forecast(y, fitted, horizon)
    out["forecast"], out["lower"], out["upper"] = mean, lo, hi
    if with_phi:
        out["phi1"], out["phi2"] = float(fitted.phi[0]), float(fitted.phi[1])
    out["sigma2"] = fitted.sigma2
    out["status"] = "ok"
    return out


def arima_fleet_forecast(spark: SparkSession, data_dir: str, horizon: int = 24) -> DataFrame:
    """ARIMA(2,1,0) by exact likelihood per site; 24-hour forecasts with 95% intervals."""
    from seriesflow.operators.arima import Spec
    from seriesflow.operators.fleet import per_series

    spec = Spec(p=2, d=1)
    schema = (
        "h int, ts timestamp_ntz, forecast double, lower double, upper double, "
        "phi1 double, phi2 double, sigma2 double, status string"
    )
    return per_series(
        log_series(spark, data_dir), KEY, "pos", ["hour", "y"],
        lambda pdf: _arima_rows(pdf, spec, horizon, 50, True), schema,
    ).select("site", "h", "ts", "forecast", "lower", "upper", "phi1", "phi2", "sigma2", "status")


def sarima_fleet_forecast(spark: SparkSession, data_dir: str, horizon: int = 48) -> DataFrame:
    """Seasonal ARIMA (6,1,0)(0,1,1) with period 24 by exact likelihood per site; 48 hours ahead."""
    from seriesflow.operators.arima import Spec
    from seriesflow.operators.fleet import per_series

    spec = Spec(p=6, d=1, D=1, Q=1, s=24)
    schema = "h int, ts timestamp_ntz, forecast double, lower double, upper double, sigma2 double, status string"
    return per_series(
        log_series(spark, data_dir), KEY, "pos", ["hour", "y"],
        lambda pdf: _arima_rows(pdf, spec, horizon, 200, False), schema,
    ).select("site", "h", "ts", "forecast", "lower", "upper", "sigma2", "status")
