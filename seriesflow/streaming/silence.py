"""Alerts for sensors that stop reporting, kept right while readings arrive in any order.

A sensor's arrivals form stretches without a silence. Only the first and last arrival of each stretch are kept, and a
new arrival lengthens a stretch, joins two or starts one. The stretches of all arrivals so far thus follow from the
stored ones and the new batch alone, in whatever order and batches the readings come. Silences are what lies between
the stretches, and after the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.functions.time import micros, seconds_between
from seriesflow.session import run_dir
from seriesflow.sources.tables import SCHEMAS, stream_source
from seriesflow.streaming.sinks import read_sink, write_batch

SILENCE_HOURS = 6
STRETCH_SCHEMA = "sensor_id string, start timestamp_ntz, end timestamp_ntz, batch bigint"
ALERT_SCHEMA = "sensor_id string, silent_from timestamp_ntz, silent_until timestamp_ntz, hours double, batch bigint"


def _last_batch(spark: SparkSession, out_dir: str, before: int | None = None) -> int | None:
    """The last batch (before ``before``) that stored stretches; each batch writes its tables whole."""
    stored = read_sink(spark, f"{out_dir}/stretches", STRETCH_SCHEMA)
    stored = stored if before is None else stored.filter(F.col("batch") < before)
    return stored.agg(F.max("batch")).first()[0]


def _of_batch(spark: SparkSession, path: str, schema: str, batch: int | None) -> DataFrame:
    return read_sink(spark, path, schema).filter(F.col("batch") == F.lit(batch)).drop("batch")


def by_hour(readings: DataFrame) -> DataFrame:
    """First and last arrival per sensor and hour: short stretches, made without gathering a whole sensor."""
    hour = F.floor(micros(F.col("ingested_at")) / 3_600_000_000).alias("hour")
    return readings.groupBy("sensor_id", hour).agg(F.min("ingested_at").alias("start"), F.max("ingested_at").alias("end")).drop("hour")


def join_stretches(parts: DataFrame) -> DataFrame:
    """Join stretches of a sensor that overlap or lie at most ``SILENCE_HOURS`` apart."""
    in_order = Window.partitionBy("sensor_id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    silent = F.coalesce(seconds_between(F.col("start"), reached) > SILENCE_HOURS * 3600, F.lit(False))
    parts = parts.withColumn("silent", silent.cast("int"))
    parts = parts.withColumn("stretch", F.sum("silent").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return parts.groupBy("sensor_id", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("stretch")


def silences(stretches: DataFrame) -> DataFrame:
    """Every silence between stretches, and those that last until the latest arrival of all sensors."""
    until = F.lead("start").over(Window.partitionBy("sensor_id").orderBy("start"))
    now = stretches.agg(F.max("end").alias("now"))  # one row
    seconds = seconds_between(F.coalesce("silent_until", "now"), F.col("silent_from"))
    found = stretches.select("sensor_id", F.col("end").alias("silent_from"), until.alias("silent_until")).join(F.broadcast(now))
    return found.filter(seconds > SILENCE_HOURS * 3600).select("sensor_id", "silent_from", "silent_until", (seconds / 3600).alias("hours"))


def run_alerts(spark: SparkSession, source: str, out_dir: str, checkpoint: str, max_files: int = 1000) -> DataFrame:
    """Follow the readings in ``source`` and return the alerts once caught up.

    Entry point; restarts resume from ``checkpoint``. Each batch writes the alerts as they stand to ``out_dir/alerts``:
    a sensor that is still silent has no ``silent_until`` yet, and an alert that a later row disproves is gone or changed
    in the next batch. A batch that is run again replaces what it wrote.
    """
    stream = spark.readStream.schema(SCHEMAS["sensor_readings"]).option("maxFilesPerTrigger", max_files).parquet(source)

    def update(readings: DataFrame, batch: int) -> None:
        number = F.lit(batch).cast("bigint").alias("batch")
        earlier = _of_batch(spark, f"{out_dir}/stretches", STRETCH_SCHEMA, _last_batch(spark, out_dir, batch))
        write_batch(join_stretches(by_hour(readings).unionByName(earlier)).select("*", number), f"{out_dir}/stretches", batch)
        stored = _of_batch(spark, f"{out_dir}/stretches", STRETCH_SCHEMA, batch)
        write_batch(silences(stored).select("*", number), f"{out_dir}/alerts", batch)

    arrivals = stream.select("sensor_id", "ingested_at").filter("ingested_at IS NOT NULL")
    query = arrivals.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return _of_batch(spark, f"{out_dir}/alerts", ALERT_SCHEMA, _last_batch(spark, out_dir))


def sensor_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of more than six hours in which a sensor sent nothing."""
    root = run_dir(spark, "sensor_silence_alerts")
    return run_alerts(spark, stream_source(data_dir, "sensor_readings"), f"{root}/out", f"{root}/checkpoint")
