"""Rating predictions for users who joined after the factorisation was trained.

A new user's factors are estimated from their own ratings and the saved item factors. The factors of the trained users
say which values are likely beforehand, so a handful of ratings is enough.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.operators.sampling import unit_uniform
from seriesflow.plans.ratings import _ids, als_estimator, valid
from seriesflow.session import cut_lineage, run_dir, ship_package

NEW_SHARE = 0.1
NEW_SEED = 11
KNOWN_SHARE = 0.8


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)


def train(rows: DataFrame, model_dir: str) -> None:
    """Fit the factorisation on ``rows`` and save it to ``model_dir``, with what new users need beside it.

    ``model_dir/likely_users`` holds one row: the mean and covariance of the users' factors, and the variance that the
    model leaves in their ratings.
    """
    rows = cut_lineage(_ids(rows))
    als_estimator().fit(rows).write().save(f"{model_dir}/factors")
    model = ALSModel.load(f"{model_dir}/factors")
    size = model.rank
    at = [F.get("features", F.lit(i)).cast("double") for i in range(size)]
    mean = F.array(*(F.avg(f) for f in at)).alias("mean")
    covariance = F.array(*(F.covar_pop(at[i], at[j]) for i in range(size) for j in range(size))).alias("covariance")
    left = model.transform(rows).agg(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("variance"))
    model.userFactors.agg(mean, covariance).join(F.broadcast(left)).write.parquet(f"{model_dir}/likely_users")


def estimate_factors(known: DataFrame, model_dir: str) -> DataFrame:
    """``user_id``, ``n_known`` and ``features`` of users by their ``known`` ratings, from the model in ``model_dir`` alone.

    ``known`` has ``user_id``, the rated item's factors ``v`` and ``rating``. Each user's sums are built by partial
    aggregation, so a user may have any number of ratings; users don't affect each other.
    """
    spark = known.sparkSession
    ship_package(spark)
    likely = spark.read.parquet(f"{model_dir}/likely_users").first()
    mean = np.array(likely.mean)
    size = len(mean)
    noise = max(likely.variance, 1e-6)
    inverse = np.linalg.inv(np.array(likely.covariance).reshape(size, size) + 1e-6 * np.eye(size))
    at = [F.get("v", F.lit(i)).cast("double") for i in range(size)]
    sums = known.groupBy("user_id").agg(
        F.count("*").alias("n_known"),
        F.array(*(F.sum(at[i] * at[j]) for i in range(size) for j in range(size))).alias("products"),
        F.array(*(F.sum(f * F.col("rating")) for f in at)).alias("towards"),
    )

    @F.pandas_udf("array<double>")
    def solve(products: pd.Series, towards: pd.Series) -> pd.Series:
        if products.empty:
            return pd.Series([], dtype=object)
        left = np.stack(products).reshape(-1, size, size) / noise + inverse
        right = np.stack(towards) / noise + inverse @ mean
        return pd.Series(list(np.linalg.solve(left, right[..., None])[..., 0]))

    return sums.select("user_id", "n_known", solve("products", "towards").alias("features"))


def predict_new_users(spark: SparkSession, rows: DataFrame, model_dir: str) -> DataFrame:
    """Predict the later ratings of new users from their first ones and the saved model.

    Entry point: ``rows`` has ``user_id``, ``item_id``, ``date`` and ``rating``. Of each user's rows in order of date, the
    first 80% are known. Items that the model doesn't hold are left out; users without a known row then get no prediction.
    """
    items = ALSModel.load(f"{model_dir}/factors").itemFactors.select(F.col("id").cast("bigint").alias("item_id"), F.col("features").alias("v"))
    user = Window.partitionBy("user_id")
    order = F.row_number().over(user.orderBy("date", "item_id", "rating"))
    rows = rows.withColumn("known", order <= F.floor(KNOWN_SHARE * F.count("*").over(user)))
    rows = cut_lineage(rows.join(items, "item_id"))
    users = estimate_factors(rows.filter("known"), model_dir)
    found = rows.filter(~F.col("known")).join(users, "user_id")
    return found.select("user_id", "item_id", "date", "rating", "n_known", _dot("v", "features").alias("prediction"))


def ratings_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without a tenth of the users, then predict their later ratings from their first ones."""
    rows = valid(spark, data_dir).withColumn("new", unit_uniform(["user_id"], NEW_SEED) < NEW_SHARE)
    model_dir = run_dir(spark, "ratings_new_users")
    train(rows.filter(~F.col("new")), model_dir)
    return predict_new_users(spark, rows.filter("new").drop("new"), model_dir)
