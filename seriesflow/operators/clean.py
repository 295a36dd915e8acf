"""Deduplication and per-period averaging of raw rows.

Series tables hold many series of bounded length, so their jobs hash-partition
once by the series key; every later dedupe, aggregate and window on that key
then runs without another exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def by_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition rows by series key: the one shuffle of a series job."""
    return df.repartition(*keys)


def exact_distinct(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Keep one copy of exact repeats.

    ``keys`` only helps the planner: rows that are exact repeats share their key,
    so dropping duplicates over ``keys`` first in the column list keeps the
    partitioning by key.
    """
    cols = list(keys) + [c for c in df.columns if c not in keys]
    return df.dropDuplicates(cols)


def one_per_id(df: DataFrame, id_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """One row per id, for tables where rows sharing an id are copies."""
    return df.dropDuplicates(list(keys) + [id_col])


def mean_per_period(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Average distinct rows of one series and period, column by column.

    ``avg`` skips NULLs and gives NULL when all are NULL.
    """
    aggs: list[Column] = [F.avg(v).alias(v) for v in values]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys, time).agg(*aggs)


def drop_shared_periods(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Drop every row of a series and period held by more than one distinct row."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys, time)
    return df.withColumn("_n", F.count(F.lit(1)).over(w)).filter("_n = 1").drop("_n")
