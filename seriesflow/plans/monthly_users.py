"""Monthly active users per site: ingest, profiles, transforms and decomposition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.functions.time import parse_month
from seriesflow.functions.transforms import boxcox_value, log_value, sqrt_value
from seriesflow.operators import decompose, series, stats
from seriesflow.operators.clean import by_series, exact_distinct, mean_per_period
from seriesflow.session import run_dir
from seriesflow.sources.tables import read_table

KEY = ["site"]
ORDER = ["month"]


def parsed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows with the month parsed; unreadable months have NULL ``month``."""
    raw = by_series(read_table(spark, data_dir, "site_monthly_users"), KEY)
    raw = exact_distinct(raw.withColumn("month", F.trim("month")), KEY)  # padding doesn't make a row another one
    return raw.withColumnRenamed("month", "month_text").withColumn("month", parse_month(F.col("month_text")))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(site, month, value, n_rows)``: distinct valid rows averaged per site and month."""
    rows = parsed_rows(spark, data_dir).filter(F.col("month").isNotNull())
    return mean_per_period(rows, KEY, "month", ["active_users"], count_as="n_rows").withColumnRenamed(
        "active_users", "value"
    )


def present_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly series with NULL months dropped."""
    return monthly_series(spark, data_dir).filter(F.col("value").isNotNull())


def ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the typed monthly series and a quarantine of unreadable months to ``out_dir``."""
    rows = parsed_rows(spark, data_dir).cache()
    rows.filter(F.col("month").isNull()).select("site", "month_text", "active_users").write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")
    ok = rows.filter(F.col("month").isNotNull())
    series_ = mean_per_period(ok, KEY, "month", ["active_users"], count_as="n_rows")
    series_.write.mode("overwrite").parquet(f"{out_dir}/series")
    rows.unpersist()
    return spark.read.parquet(f"{out_dir}/series")


def monthly_users_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw monthly log into one typed row per site and month."""
    return ingest(spark, data_dir, run_dir(spark, "monthly_users_ingest")).select(
        "site", "month", F.col("active_users").cast("double"), "n_rows"
    )


def rolling_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 12-month mean and sample standard deviation per site."""
    df = monthly_series(spark, data_dir)
    return series.rolling_mean_std(df, KEY, ORDER, "value", 12).select(
        "site", "month", "value", "rolling_mean", "rolling_std"
    )


def ewma_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted mean (alpha 0.15, normalised weights) per site."""
    df = monthly_series(spark, data_dir)
    return series.ewma(df, KEY, ORDER, "value", 0.15).select("site", "month", "value", "ewma")


def moving_average_detrend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value minus its trailing 12-month mean, and value minus its EWMA."""
    df = monthly_series(spark, data_dir)
    df = series.rolling_mean_std(df, KEY, ORDER, "value", 12)
    df = series.ewma(df, KEY, ORDER, "value", 0.15)
    return df.select(
        "site",
        "month",
        "value",
        (F.col("value") - F.col("rolling_mean")).alias("ma_detrended"),
        (F.col("value") - F.col("ewma")).alias("ewma_detrended"),
    )


def chained_lead_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward differences ``y[t] - y[t+3]``, then of that ``d3[t] - d3[t+1]``."""
    df = present_values(spark, data_dir)
    df = series.lead_difference(df, KEY, ORDER, "value", 3, "d3").filter(F.col("d3").isNotNull())
    df = series.lead_difference(df, KEY, ORDER, "d3", 1, "d31")
    return df.select("site", "month", "value", "d3", "d31")


def yearly_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics per site and calendar year."""
    df = present_values(spark, data_dir).withColumn("year", F.year("month"))
    return stats.box_stats(df, ["site", "year"], "value")


def monthly_users_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each site's values on 1,000 grid points."""
    return stats.kernel_density(present_values(spark, data_dir), KEY, "value", 1000)


def boxcox_lambda_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood Box-Cox exponent per site."""
    return stats.boxcox_lambda(present_values(spark, data_dir), KEY, "value")


def series_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log, square root and fitted Box-Cox of each site's values."""
    values = present_values(spark, data_dir)
    lam = stats.boxcox_lambda(values, KEY, "value").select("site", "lambda")
    df = values.join(lam, KEY, "left")
    v = F.col("value")
    return df.select(
        "site",
        "month",
        "value",
        log_value(v).alias("log_value"),
        sqrt_value(v).alias("sqrt_value"),
        "lambda",
        boxcox_value(v, F.col("lambda")).alias("boxcox_value"),
    )


def qualifying(df: DataFrame, keys, time: str, months: bool, min_len: int, positive: bool) -> DataFrame:
    """Series whose periods run without gap, have at least ``min_len`` values (no NULLs)."""
    wk = Window.partitionBy(*keys)
    span = (
        F.months_between(F.max(time).over(wk), F.min(time).over(wk)) + 1
        if months
        else F.datediff(F.max(time).over(wk), F.min(time).over(wk)) + 1
    )
    n = F.count(F.lit(1)).over(wk)
    ok = (span == n) & (n >= min_len) & (F.count("value").over(wk) == n)
    if positive:
        ok = ok & (F.min("value").over(wk) > 0)
    return df.withColumn("_ok", ok).filter("_ok").drop("_ok")


def decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiplicative decomposition, period 12 with extrapolated trend, per qualifying site."""
    df = qualifying(present_values(spark, data_dir), KEY, "month", True, 24, True)
    df = series.with_position(df, KEY, ORDER)
    df = decompose.multiplicative(df, KEY, "pos", "value", 12, extrapolate=True)
    return df.select("site", "month", F.col("value").alias("observed"), "trend", "seasonal", "resid")


def monthly_users_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose every qualifying site and write the result as a table."""
    out = run_dir(spark, "monthly_users_decomposition")
    decomposition(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------ expected results in SQL (DuckDB)

# Distinct raw rows with the month parsed from trimmed yyyy-MM or yyyy-M text, then
# one value per site and month: the mean of the non-null values.
_MONTHLY_CTE = r"""
WITH raw AS (SELECT DISTINCT site, trim(month) AS month, active_users FROM site_monthly_users),
parsed AS (
  SELECT site, active_users,
         CASE WHEN regexp_full_match(trim(month), '\d{4}-\d{1,2}')
               AND TRY_CAST(split_part(trim(month), '-', 2) AS INT) BETWEEN 1 AND 12
              THEN make_date(TRY_CAST(split_part(trim(month), '-', 1) AS INT),
                             TRY_CAST(split_part(trim(month), '-', 2) AS INT), 1) END AS month
  FROM raw),
series AS (
  SELECT site, month, avg(active_users)::DOUBLE AS value, count(*) AS n_rows
  FROM parsed WHERE month IS NOT NULL GROUP BY site, month)
"""

MONTHLY_USERS_INGEST_SQL = _MONTHLY_CTE + """
SELECT site, month, value AS active_users, n_rows FROM series
"""

ROLLING_MEAN_STD_SQL = _MONTHLY_CTE + """
SELECT site, month, value,
       CASE WHEN count(value) OVER w = 12 THEN avg(value) OVER w END AS rolling_mean,
       CASE WHEN count(value) OVER w = 12 THEN stddev_samp(value) OVER w END AS rolling_std
FROM series
WINDOW w AS (PARTITION BY site ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

CHAINED_LEAD_DIFFERENCES_SQL = _MONTHLY_CTE + """,
d3 AS (
  SELECT site, month, value, value - lead(value, 3) OVER (PARTITION BY site ORDER BY month) AS d3
  FROM series WHERE value IS NOT NULL)
SELECT site, month, value, d3, d3 - lead(d3) OVER (PARTITION BY site ORDER BY month) AS d31
FROM d3 WHERE d3 IS NOT NULL
"""

YEARLY_BOX_STATS_SQL = _MONTHLY_CTE + """,
v AS (SELECT site, year(month) AS year, value FROM series WHERE value IS NOT NULL),
q AS (
  SELECT site, year, count(*) AS n, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM v GROUP BY site, year)
SELECT q.site, q.year, q.n, q.q1, q.median, q.q3,
       min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE v.value < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR v.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN v ON q.site = v.site AND q.year = v.year
GROUP BY q.site, q.year, q.n, q.q1, q.median, q.q3
"""


def monthly_users_stationarity_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and transform (raw, log, square root, Box-Cox, moving-average and EWMA
    detrending, first and chained forward differences): ADF test with a verdict, the mean and spread
    of the trailing 12-month statistics, and ``acf``, the autocorrelations at lags 1 to 13."""
    from seriesflow.operators import diagnostics

    values = present_values(spark, data_dir)
    lam = stats.boxcox_lambda(values, KEY, "value").select("site", "lambda")
    base = values.join(lam, KEY, "left")
    base = series.rolling_mean_std(base, KEY, ORDER, "value", 12)
    base = series.ewma(base, KEY, ORDER, "value", 0.15)
    base = series.difference(base, KEY, ORDER, "value", 1, "diff1")
    base = series.lead_difference(base, KEY, ORDER, "value", 3, "d3")
    base = series.lead_difference(base, KEY, ORDER, "d3", 1, "d31")
    v = F.col("value")
    transforms = {
        "raw": v,
        "log": log_value(v),
        "sqrt": sqrt_value(v),
        "boxcox": boxcox_value(v, F.col("lambda")),
        "ma_detrended": v - F.col("rolling_mean"),
        "ewma_detrended": v - F.col("ewma"),
        "diff1": F.col("diff1"),
        "lead_diff_3_1": F.col("d31"),
    }
    cells = F.array(*[F.struct(F.lit(k).alias("transform"), e.cast("double").alias("x")) for k, e in transforms.items()])
    long = base.select("site", "month", F.inline(cells)).filter(F.col("x").isNotNull())
    keys = ["site", "transform"]
    long = series.with_position(long, keys, ["month"])
    roll = series.rolling_mean_std(long, keys, ["month"], "x", 12).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("rolling_mean").alias("rolling_mean_spread"),
        F.avg("rolling_std").alias("rolling_std_mean"),
    )
    adf = diagnostics.adf(long, keys, "pos", "x").select(*keys, "lags", "stat", "p_value", "crit5", "stationary")
    acf = diagnostics.acf(long, keys, "pos", "x", nlags=F.least(F.lit(13), F.col("_n") - 1)).filter("lag > 0")
    acf = acf.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("lag", "acf")))["acf"].alias("acf"))
    return roll.join(adf, keys, "left").join(acf, keys, "left")
