"""Forecasts of hourly site traffic from any point of the history, checked against what came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.operators import autoregression as ar
from seriesflow.plans.traffic import KEY, log_series
from seriesflow.session import cut_lineage, run_dir

DAY = 24


def daily_models(df: DataFrame) -> DataFrame:
    """One model per site and midnight, fitted on all hours before it.

    The sums of products behind each fit run on from hour to hour, so one pass over a site's hours fits
    all its midnights. Each row also has the ``actual`` values of the 24 hours from midnight on and those of the day ``before``.
    Midnights without a whole day on both sides, or with collinear regressors, have no row.
    """
    in_order = Window.partitionBy(*KEY).orderBy("pos")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    products = {"s11": ("w1", "w1"), "s12": ("w1", "w2"), "s22": ("w2", "w2"), "s1y": ("w1", "w"), "s2y": ("w2", "w")}
    sums = {name: F.sum(F.when(F.col("pos") >= 3, F.col(a) * F.col(b))).over(earlier) for name, (a, b) in products.items()}
    last = {"last_ts": "hour", "last_y": "y", "last_w": "w", "last_w1": "w1"}
    rows = ar.lagged(df, KEY, "pos", "y").select(
        "site", "hour", "pos",
        *(s.alias(name) for name, s in sums.items()),
        *(F.lag(c).over(in_order).alias(name) for name, c in last.items()),
        F.collect_list("y").over(in_order.rowsBetween(0, DAY - 1)).alias("actual"),
        F.collect_list("y").over(in_order.rowsBetween(-DAY, -1)).alias("before"),
    )
    origins = rows.filter((F.hour("hour") == 0) & (F.col("pos") >= DAY) & (F.size("actual") == DAY))
    return ar.solve(origins).withColumn("sigma2", F.lit(None).cast("double"))


def rolling_errors(df: DataFrame) -> DataFrame:
    """Errors by lead time ``h`` of the day-ahead forecasts made at every midnight of each site."""
    ahead = ar.forecast(daily_models(df), [*KEY, "actual", "before"], DAY)
    at_h = lambda values: F.get(values, F.col("h") - 1)
    errors = ahead.select("site", "h", (at_h("actual") - F.col("forecast")).alias("e"), (at_h("actual") - at_h("before")).alias("seasonal"))
    rmse = lambda e: F.sqrt(F.avg(F.col(e) * F.col(e)))
    return errors.groupBy("site", "h").agg(
        F.count("*").alias("n_origins"), rmse("e").alias("rmse"), F.avg(F.abs("e")).alias("mae"), rmse("seasonal").alias("seasonal_rmse")
    )


def hourly_traffic_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit at every midnight, forecast the next 24 hours, and report the error by lead time."""
    return rolling_errors(log_series(spark, data_dir))


# ------------------------------------------------------------ any range of positions


def save_range_models(df: DataFrame, out_dir: str, holdout: int = DAY) -> None:
    """Fit each site on all but its last ``holdout`` hours; save the series and one model row per site below ``out_dir``."""
    n = F.count("*").over(Window.partitionBy(*KEY))
    rows = cut_lineage(ar.lagged(df, KEY, "pos", "y").withColumn("n", n).withColumn("n_train", F.col("n") - holdout))
    train = rows.filter("pos < n_train")
    last = F.max_by(F.struct(F.col("hour").alias("last_ts"), F.col("y").alias("last_y"), F.col("w").alias("last_w"), F.col("w1").alias("last_w1"), "n", "n_train"), "pos")
    models = ar.fit(train, KEY, "pos").select("site", "phi1", "phi2").join(train.groupBy(*KEY).agg(last.alias("last")), KEY)
    models.select("site", "phi1", "phi2", "last.*", F.lit(None).cast("double").alias("sigma2")).write.parquet(f"{out_dir}/models")
    rows.write.parquet(f"{out_dir}/series")


def predict_range(spark: SparkSession, model_dir: str, start: Column, end: Column) -> DataFrame:
    """Predictions for the positions ``start`` to ``end`` of each site, both included, from its saved model.

    Both may use ``n``, the site's number of hours. Train hours are predicted one step ahead from position 3 on, later
    ones all from the last train hour, so a range gives the same values as any longer one.
    """
    models = spark.read.parquet(f"{model_dir}/models").withColumn("start", start).withColumn("end", end)
    wanted = F.col("pos").between(F.col("start"), F.col("end"))
    series = spark.read.parquet(f"{model_dir}/series").drop("n", "n_train").join(models.select("site", "n_train", "start", "end"), KEY).filter(wanted)
    fitted = ar.fitted_values(series.filter("pos < n_train"), models, KEY, "pos", "y").select("site", "pos", F.col("hour").alias("ts"), "fitted", F.lit("train").alias("part"))
    steps = F.col("end") - F.col("n_train") + 1
    ahead = ar.forecast(models.filter(steps > 0).withColumn("steps", steps), [*KEY, "n", "n_train", "start", "end"], F.col("steps"))
    ahead = ahead.withColumn("pos", F.col("n_train") + F.col("h") - 1).filter(wanted)
    ahead = ahead.select("site", "pos", "ts", F.col("forecast").alias("fitted"), F.when(F.col("pos") < F.col("n"), "holdout").otherwise("future").alias("part"))
    found = fitted.unionByName(ahead).join(series.select("site", "pos", "y"), ["site", "pos"], "left")
    return found.select("site", "pos", "ts", "part", F.exp("y").alias("observed"), F.exp("fitted").alias("predicted"))


def hourly_traffic_prediction_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last 96 hours of each site, a day of them held out, and the 24 hours after."""
    model_dir = run_dir(spark, "hourly_traffic_prediction_range")
    save_range_models(log_series(spark, data_dir, min_hours=DAY + 10), model_dir)
    return predict_range(spark, model_dir, F.greatest(F.lit(3), F.col("n") - 96), F.col("n") + 23)
