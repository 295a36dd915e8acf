"""Explicit schemas of the raw tables and a typed reader.

Reading with a declared schema keeps jobs independent of inference and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "sensor_readings": (
        "reading_id bigint, sensor_id string, timestamp timestamp_ntz, temperature double, "
        "humidity double, pressure double, ingested_at timestamp_ntz"
    ),
    "sensor_messages": "msg_id bigint, sensor_id string, sent_at timestamp_ntz, payload string",
    "site_hourly_traffic": "obs_id bigint, site string, logged_at string, active_users bigint",
    "site_monthly_users": "site string, month string, active_users bigint",
    "store_monthly_revenue": "store_id bigint, month string, sales bigint",
    "supply_daily": "sku_id bigint, day date, volume double",
    "energy_monthly": "region string, date date, energy_demand double, temperature double",
    "house_sales": (
        "sale_id bigint, sold_on date, price double, type string, bedrooms int, postcode string"
    ),
    "site_visits": (
        "site string, day date, day_of_week int, holiday int, active_marketing_campaign int, "
        "average_conversion_rate double, num_visits_previous_day int, num_visits int"
    ),
    "ratings": "date date, user_id bigint, item_id bigint, rating double",
}

RAW_TABLES = tuple(SCHEMAS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its files (for profiling as stored)."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_source(data_dir: str, name: str) -> str:
    """Path pattern a file stream source can watch for table ``name`` (file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"
