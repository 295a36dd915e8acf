"""Known answers and properties of the operators, on small frames built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesflow.operators import  sampling, series, stats


def _series(spark, values, key="a"):
    rows = [(key, i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, t int, v double")


def test_ewma_known_answer(spark):
    df = series.ewma(_series(spark, [0, 1, 4, 9, 16]), ["k"], ["t"], "v", 0.15)
    got = [r.ewma for r in df.orderBy("t").collect()]
    assert got == pytest.approx([0, 0.540541, 1.885326, 4.117993, 7.321872], abs=1e-6)


def test_ewma_null_ages_older_values(spark):
    df = series.ewma(_series(spark, [None, 2, None, 4]), ["k"], ["t"], "v", 0.5)
    got = [r.ewma for r in df.orderBy("t").collect()]
    assert got[0] is None
    assert got[1] == pytest.approx(2.0)
    assert got[2] == pytest.approx(2.0)
    assert got[3] == pytest.approx((4 + 0.25 * 2) / 1.25)


def test_differences_known_answers(spark):
    base = _series(spark, [0, 1, 4, 9, 16])
    d = series.difference(base, ["k"], ["t"], "v", 1, "d").orderBy("t").collect()
    assert [r.d for r in d] == [None, 1, 3, 5, 7]
    lead = series.lead_difference(base, ["k"], ["t"], "v", 1, "d").orderBy("t").collect()
    assert [r.d for r in lead] == [-1, -3, -5, -7, None]
    d3 = series.lead_difference(base, ["k"], ["t"], "v", 3, "d3").filter("d3 is not null")
    d31 = series.lead_difference(d3, ["k"], ["t"], "d3", 1, "d31").orderBy("t").collect()
    assert d31[0].d31 == 6


def test_sequences_count_and_blocks(spark):
    df = spark.range(80).select(F.lit("s").alias("k"), F.col("id").alias("pos"), F.col("id").cast("double").alias("x"))
    w = series.sequences(df, ["k"], "pos", F.array("x"), 5, block_rows=7)
    rows = w.orderBy("pos").collect()
    assert len(rows) == 76
    assert all([c[0] for c in r.readings] == [float(r.pos + j) for j in range(5)] for r in rows)


def test_block_positions_match_row_number(spark):
    rows = [("hot" if i % 3 else "cold", i * 977 % 5000, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, sec int, id int").withColumn(
        "ts", F.timestamp_seconds(F.col("sec")).cast("timestamp_ntz")
    )
    got = series.block_positions(df, ["k"], "ts", "id", block_seconds=60)
    ref = series.with_position(df, ["k"], ["ts", "id"], "ref")
    joined = got.join(ref.select("id", "ref"), "id")
    assert joined.filter(F.col("pos") != F.col("ref")).count() == 0


def test_exact_split_size_and_repeatability(spark):
    df = spark.range(1003).select((F.col("id") % 17).alias("a"), (F.col("id") % 5).alias("b"))
    one = sampling.exact_split(df, 0.2, 123)
    assert one.filter("split = 'test'").count() == math.ceil(0.2 * 1003)
    two = sampling.exact_split(df.repartition(7), 0.2, 123)
    key = ["a", "b", "split"]
    assert sorted(map(tuple, one.select(key).collect())) == sorted(map(tuple, two.select(key).collect()))


def test_exact_sample_size(spark):
    df = spark.range(5000).select((F.col("id") % 100).alias("x"))
    s = sampling.exact_sample(df, 1000, 7)
    assert s.count() == 1000
    again = sampling.exact_sample(df.repartition(3), 1000, 7)
    assert sorted(r.x for r in s.collect()) == sorted(r.x for r in again.collect())


def test_boxcox_lambda_recovers_log(spark):
    rng = np.random.default_rng(3)
    ys = np.exp(rng.normal(3, 0.4, 400))
    df = spark.createDataFrame([("a", float(v)) for v in ys], "k string, v double")
    lam = stats.boxcox_lambda(df, ["k"], "v").collect()[0]
    grid = np.linspace(lam["lambda"] - 0.01, lam["lambda"] + 0.01, 201)
    brute = stats._boxcox_profile(ys, grid)
    assert lam["loglik"] >= brute.max() - 1e-6 * abs(brute.max())


def test_time_differences_ignore_the_session_zone(spark):
    from seriesflow.functions.time import micros, seconds_between

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # 02:30 doesn't exist there on that day
        row = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-09 02:30:00.000001' a, TIMESTAMP_NTZ'2025-03-09 03:30:00' b").select(
            seconds_between(F.col("b"), F.col("a")).alias("gap"), micros(F.col("b")).alias("at")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert float(row.gap) == 3599.999999 and row["at"] == 1741491000000000


def test_boxcox_exponent_beyond_the_first_range(spark):
    from seriesflow.operators.stats import boxcox_lambda

    y = [(1, (1 + 0.002 * k) ** (1 / 18)) for k in range(1, 200)]
    found = boxcox_lambda(spark.createDataFrame(y, "k int, y double"), ["k"], "y").first()
    assert found["lambda"] > 10
