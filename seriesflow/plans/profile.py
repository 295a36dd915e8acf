"""Profile of the raw tables: rows, column types and non-null counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.sources.tables import RAW_TABLES, read_stored


def profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: type in DDL form, table rows and non-null values (one scan)."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    cells = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return agg.select(F.lit(table).alias("table_name"), F.col("_rows").alias("rows"), F.inline(cells)).select(
        "table_name", "column_name", "data_type", "rows", "non_null"
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, type and non-null count of every column of every raw table."""
    parts = [profile(read_stored(spark, data_dir, t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)
