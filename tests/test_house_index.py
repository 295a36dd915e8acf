"""The price index against one dense regression, and its laws."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seriesflow.plans.house_index import price_index

SCHEMA = "sold_on date, price double, type string, bedrooms int, postcode string"


def _sales(spark, n=300):
    draw = np.random.default_rng(5)
    rows = [
        (datetime.date(2020, int(draw.integers(1, 9)), int(draw.integers(1, 28))), float(np.exp(draw.normal(12, 0.4))), str(draw.choice(["flat", "house"])), int(draw.integers(1, 6)), f"p{draw.integers(0, 12)}")
        for _ in range(n)
    ]
    alone = (datetime.date(2020, 12, 1), 5e5, "flat", 2, "far away")  # its postcode has no other sale
    unknown = (datetime.date(2021, 1, 1), 5e5, "flat", None, "p1")
    return spark.createDataFrame([*rows, alone, unknown], SCHEMA)


def _index(sales):
    return price_index(sales).toPandas().sort_values("month").reset_index(drop=True)


def test_index_equals_dense_regression(spark):
    sales = _sales(spark)
    found = _index(sales)
    rows = sales.toPandas().dropna()
    month = pd.to_datetime(rows["sold_on"]).dt.to_period("M")
    dummies = pd.get_dummies(pd.DataFrame({"m": month.astype(str), "p": rows["postcode"], "t": rows["type"]}), dtype=float)
    design = np.column_stack([dummies, rows["bedrooms"]])
    fit = np.linalg.lstsq(design, np.log(rows["price"]), rcond=None)[0]
    levels = fit[: month.nunique()]
    assert np.allclose(found["index"][:-1], 100 * np.exp(levels - levels[0])[:-1])
    assert found["index"].isna().tolist() == [False] * 8 + [True]
    assert found["n_sales"].sum() == 301 and found["unadjusted"][0] == pytest.approx(100) and found["index"][0] == pytest.approx(100)


def test_dearer_postcode_or_currency_changes_no_index(spark):
    sales = _sales(spark)
    found = _index(sales)
    one = _index(sales.withColumn("price", F.when(F.col("postcode") == "p3", 2 * F.col("price")).otherwise(F.col("price"))))
    every = _index(sales.withColumn("price", 2 * F.col("price")))
    assert np.allclose(found["index"], one["index"], equal_nan=True) and not np.allclose(found["unadjusted"], one["unadjusted"])
    assert np.allclose(found["index"], every["index"], equal_nan=True) and np.allclose(found["unadjusted"], every["unadjusted"])


def test_no_sales(spark):
    assert price_index(spark.createDataFrame([], SCHEMA)).count() == 0
