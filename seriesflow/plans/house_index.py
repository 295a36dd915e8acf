"""A monthly price index that compares like with like.

Each month sells another mix of types, sizes and postcodes. One regression of the log price on month, postcode, type and
bedrooms over all sales separates the months' own level from that mix.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.plans.house import ingest
from seriesflow.session import cut_lineage, run_dir

UNDETERMINED = 1e-10  # share of a column's variation below which the sales say nothing about it


def _normal_equations(sales: DataFrame) -> DataFrame:
    """Sums of products ``(a, b, total, within)`` of the model's columns, over all sales and within postcodes.

    Columns are named ``month <first day>``, ``type <type>``, ``bedrooms`` and ``log_price``. Sales are first summed per
    postcode, month and type. Then each postcode adds the products of its column sums, divided by its number of sales,
    so the constants of any number of postcodes drop out without being estimated.
    """
    b, y = F.col("b"), F.col("y")
    cells = sales.groupBy("postcode", "month", "type").agg(
        F.count("*").cast("double").alias("n"), F.sum(b).alias("b"), F.sum(y).alias("y"), F.sum(b * b).alias("bb"), F.sum(b * y).alias("by"), F.sum(y * y).alias("yy")
    )
    cells = cut_lineage(cells.withColumn("month", F.concat_ws(" ", F.lit("month"), "month")).withColumn("type", F.concat_ws(" ", F.lit("type"), "type")))
    product = lambda a, b, value: F.struct(a.alias("a"), b.alias("b"), F.col(value).alias("total"))
    month, kind, rooms, price = F.col("month"), F.col("type"), F.lit("bedrooms"), F.lit("log_price")
    products = F.array(
        product(month, month, "n"), product(kind, kind, "n"), product(month, kind, "n"),
        product(month, rooms, "b"), product(kind, rooms, "b"), product(month, price, "y"), product(kind, price, "y"),
        product(rooms, rooms, "bb"), product(rooms, price, "by"), product(price, price, "yy"),
    )
    totals = cells.select(F.inline(products)).groupBy("a", "b").agg(F.sum("total").alias("total"))

    column = lambda name, value: F.struct(name.alias("a"), F.col(value).alias("s"))
    sums = cells.select("postcode", "n", F.inline(F.array(column(month, "n"), column(kind, "n"), column(rooms, "b"), column(price, "y"))))
    sums = sums.groupBy("postcode", "a").agg(F.sum("s").alias("s"))
    sizes = cells.groupBy("postcode").agg(F.sum("n").alias("n"))
    sums = cut_lineage(sums.join(sizes, "postcode"))
    other = sums.select("postcode", F.col("a").alias("b"), F.col("s").alias("t"))
    between = sums.join(other, "postcode").groupBy("a", "b").agg(F.sum(F.col("s") * F.col("t") / F.col("n")).alias("between"))
    return between.join(totals, ["a", "b"], "left")


def _month_levels(equations: list, months: list) -> list[float | None]:
    """Each month's constant minus the first month's; None where the sales don't determine the difference."""
    names = sorted({r.a for r in equations} - {"log_price"}, key=lambda a: (not a.startswith("month "), a))
    at = {name: i for i, name in enumerate([*names, "log_price"])}
    total, between = np.zeros((2, len(at), len(at)))
    for r in equations:
        between[at[r.a], at[r.b]] = r.between
        if r.total is not None:
            total[at[r.a], at[r.b]] = total[at[r.b], at[r.a]] = r.total
    scale = np.sqrt(np.maximum(np.diag(total), 1e-9))[:-1]
    within = total - between
    values, vectors = np.linalg.eigh(within[:-1, :-1] / np.outer(scale, scale))
    told = values > UNDETERMINED * max(values.max(), 1e-300)
    solution = vectors[:, told] @ ((vectors[:, told].T @ (within[:-1, -1] / scale)) / values[told]) / scale
    levels = []
    for i in range(len(months)):
        difference = np.zeros(len(names))
        difference[i] += 1 / scale[i]
        difference[0] -= 1 / scale[0]
        untold = np.linalg.norm(vectors[:, ~told].T @ difference) > 1e-6 * np.linalg.norm(difference)
        levels.append(None if untold else float(solution[i] - solution[0]))
    return levels


def price_index(sales: DataFrame) -> DataFrame:
    """``month``, ``n_sales``, ``index`` and ``unadjusted``, both 100 in the first month with a sale.

    ``sales`` has ``sold_on``, ``price``, ``type``, ``bedrooms`` and ``postcode``; rows without bedrooms are left out.
    ``unadjusted`` compares plain geometric means. The equations that reach the driver have one row per pair of months
    and types, whatever the number of sales and postcodes. No sales give an empty table.
    """
    rows = sales.filter("bedrooms IS NOT NULL").select("postcode", "type", F.trunc("sold_on", "month").alias("month"), F.col("bedrooms").cast("double").alias("b"), F.log("price").alias("y"))
    centre = rows.agg(F.avg("b").alias("b"), F.avg("y").alias("y")).first()
    rows = cut_lineage(rows.withColumn("b", F.col("b") - F.lit(centre.b)).withColumn("y", F.col("y") - F.lit(centre.y)))
    monthly = rows.groupBy("month").agg(F.count("*").alias("n_sales"), F.avg("y").alias("level"))
    months = [r.month for r in monthly.select("month").sort("month").collect()]  # one row per calendar month
    levels = _month_levels(_normal_equations(rows).collect(), months) if months else []
    known = sales.sparkSession.createDataFrame(list(zip(months, levels)), "month date, adjusted double")
    first = F.first("level").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    unadjusted = 100 * F.exp(F.col("level") - first)
    return monthly.join(known, "month").select("month", "n_sales", (100 * F.exp("adjusted")).alias("index"), unadjusted.alias("unadjusted"))


def house_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly index of house prices at an unchanged mix of postcodes, types and sizes."""
    return price_index(ingest(spark, data_dir, run_dir(spark, "house_price_index")))
