"""CSV readers and writers for series files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv(spark: SparkSession, path: str, schema: str | None = None, header: bool = True) -> DataFrame:
    """Read a CSV file or folder; pass ``schema`` to avoid inference."""
    reader = spark.read.option("header", header)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def read_series(spark: SparkSession, path: str, time: str, fmt: str | None = None, schema: str | None = None) -> DataFrame:
    """Read a CSV and parse column ``time`` with ``fmt`` into ``timestamp_ntz``."""
    df = read_csv(spark, path, schema)
    parsed = F.to_timestamp_ntz(F.col(time), F.lit(fmt)) if fmt else F.col(time).cast("timestamp_ntz")
    return df.withColumn(time, parsed)


UNREADABLE = "unreadable_record"


def load_csv(spark: SparkSession, path: str, schema: str, out_dir: str) -> DataFrame:
    """Load CSV files with header lines into typed columns, with unreadable records kept apart.

    Writes ``out_dir`` in one pass over the files and returns the readable records. Records with a field that
    doesn't fit its column's type, or with too few or too many fields, are in ``quarantine(spark, out_dir)``. Quoted
    fields may hold commas, doubled quotes and line breaks; therefore one task reads a whole file. An empty
    field is null. Files whose header doesn't name the columns of ``schema`` raise an error.
    """
    options = {"header": True, "enforceSchema": False, "mode": "PERMISSIVE", "multiLine": True, "quote": '"', "escape": '"'}
    records = spark.read.options(**options, columnNameOfCorruptRecord=UNREADABLE).schema(f"{schema}, {UNREADABLE} string").csv(path)
    records.withColumn("readable", F.col(UNREADABLE).isNull()).write.partitionBy("readable").parquet(out_dir)
    return _loaded(spark, out_dir).filter("readable").drop("readable", UNREADABLE)


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The text of the records that ``load_csv`` could not read."""
    return _loaded(spark, out_dir).filter("NOT readable").select(UNREADABLE)


def _loaded(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).withColumn("readable", F.col("readable").cast("boolean"))


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with header CSV; missing values become empty fields."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("nullValue", "").csv(path)
