"""Monthly store sales: calendar regression per store, saved models and deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.time import parse_strict_month
from seriesflow.operators import regression
from seriesflow.operators.clean import by_series, exact_distinct, mean_per_period
from seriesflow.operators.sampling import hashed_split
from seriesflow.session import run_dir
from seriesflow.sources.csv import write_csv
from seriesflow.sources.tables import read_table

KEY = ["store_id"]
FEATURES = ["year", "month_number"]
SPLIT_SEED = 70


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = exact_distinct(by_series(read_table(spark, data_dir, "store_monthly_revenue"), KEY), KEY)
    raw = raw.withColumn("month", parse_strict_month(F.col("month"))).filter(
        F.col("month").isNotNull() & F.col("sales").isNotNull()
    )
    df = mean_per_period(raw, KEY, "month", ["sales"])
    df = df.withColumn("year", F.year("month")).withColumn("month_number", F.month("month"))
    return hashed_split(df, ["store_id", "month"], 0.3, SPLIT_SEED)


def train(spark: SparkSession, data_dir: str, model_dir: str, output_dir: str) -> DataFrame:
    """Fit every store, save the model table, write held-out predictions and test RMSE.

    Entry point: ``data_dir`` holds the input table, ``model_dir`` receives the
    models (replacing earlier ones) and ``output_dir`` the prediction files.
    """
    df = monthly_sales(spark, data_dir).cache()
    fits = regression.ols_by_group(df.filter(F.col("split") == "train"), KEY, FEATURES, "sales")
    fits.write.mode("overwrite").parquet(model_dir)
    models = spark.read.parquet(model_dir)
    scored = df.join(models, KEY, "left").withColumn("prediction", regression.linear_prediction(FEATURES))
    scored = scored.select("store_id", "month", "sales", "split", "prediction")
    scored.write.mode("overwrite").parquet(f"{output_dir}/scored")
    result = spark.read.parquet(f"{output_dir}/scored")
    write_csv(result.filter(F.col("split") == "test"), f"{output_dir}/valid")
    err = F.col("sales") - F.col("prediction")
    result.filter(F.col("split") == "test").groupBy(*KEY).agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.count(err).alias("n")
    ).write.mode("overwrite").parquet(f"{output_dir}/test_rmse")
    df.unpersist()
    return result


def retail_regression_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar regression per store on a repeatable random 70% of months."""
    root = run_dir(spark, "retail_regression_training")
    return train(spark, data_dir, f"{root}/models", f"{root}/output")


def deploy(spark: SparkSession, model_dir: str, output_dir: str, start: str = "2025-01-01", end: str = "2025-06-01") -> DataFrame:
    """Forecast every store with a unique fit for each month from ``start`` to ``end``.

    Entry point: reads the saved models and writes forecast files, replacing earlier ones.
    """
    models = spark.read.parquet(model_dir).filter(F.col("intercept").isNotNull())
    cal = F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("interval 1 month")))
    fc = models.select(*KEY, "intercept", "coef", cal.alias("month"))
    fc = fc.withColumn("year", F.year("month")).withColumn("month_number", F.month("month"))
    fc = fc.select("store_id", "month", regression.linear_prediction(FEATURES).alias("prediction"))
    write_csv(fc, output_dir)
    return fc


def retail_forecast_deploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the store models, then load them and forecast January to June 2025."""
    root = run_dir(spark, "retail_forecast_deploy")
    train(spark, data_dir, f"{root}/models", f"{root}/training")
    return deploy(spark, f"{root}/models", f"{root}/forecast")
