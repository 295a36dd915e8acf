"""Repeatable random splits and samples that do not depend on partitioning or row order.

Randomness comes from a seeded 64-bit hash of a row's own values, so a row's
fate is fixed by its content and the seed.  Exact-size selections avoid a
global sort: rows are counted per hash bucket, a running sum over the small
bucket table finds the bucket where the quota is reached, and only that one
bucket is ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNIT = float(2 ** 53)


def row_hash(cols: Sequence[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def unit_uniform(cols: Sequence[str] | Sequence[Column], seed: int) -> Column:
    """A uniform number in (0, 1) fixed by the values and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / F.lit(_UNIT)


def hashed_split(df: DataFrame, cols: Sequence[str], test_fraction: float, seed: int, out: str = "split") -> DataFrame:
    """Each row is 'test' with probability ``test_fraction``, by its own values."""
    return df.withColumn(out, F.when(unit_uniform(cols, seed) < test_fraction, "test").otherwise("train"))


def exact_split(
    df: DataFrame, test_fraction: float, seed: int, out: str = "split", bucket_bits: int = 16
) -> DataFrame:
    """Exactly ``ceil(test_fraction * n)`` rows are 'test', chosen uniformly with ``seed``.

    Rows are ordered by a seeded hash of all their values (ties by the values
    themselves, so identical rows are interchangeable).  The quota is found on
    a table of ``2^bucket_bits`` bucket counts; only the boundary bucket is ranked.
    """
    cols = list(df.columns)
    h = row_hash(cols, seed)
    d = df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 64 - bucket_bits))
    counts = d.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    cum = counts.withColumn(
        "_before", F.coalesce(F.sum("_c").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("_n", F.sum("_c").over(Window.partitionBy()))
    cum = cum.withColumn("_k", F.ceil(F.col("_n") * F.lit(test_fraction)))
    # at most 2^bucket_bits rows: a bounded broadcast
    d = d.join(F.broadcast(cum.select("_b", "_before", "_c", "_k")), "_b")
    inside = F.row_number().over(Window.partitionBy("_b").orderBy("_h", *cols))
    d = d.withColumn(
        "_test",
        F.when(F.col("_before") + F.col("_c") <= F.col("_k"), True)
        .when(F.col("_before") >= F.col("_k"), False)
        .otherwise(None),
    )
    fixed = d.filter(F.col("_test").isNotNull())
    ranked = d.filter(F.col("_test").isNull()).withColumn("_test", F.col("_before") + inside <= F.col("_k"))
    out_df = fixed.unionByName(ranked)
    return out_df.withColumn(out, F.when(F.col("_test"), "test").otherwise("train")).drop(
        "_h", "_b", "_before", "_c", "_k", "_test"
    )


def exact_sample(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, repeatable for a seed.

    The ``n`` smallest seeded hashes win; Spark keeps a top-``n`` per partition
    and merges them, so no full sort happens.
    """
    cols = list(df.columns)
    return df.withColumn("_h", row_hash(cols, seed)).orderBy("_h", *cols).limit(n).drop("_h")
