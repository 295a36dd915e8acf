"""Streaming ingest of the sensor log: deduplicate, quarantine incomplete readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.session import run_dir
from seriesflow.sources.tables import SCHEMAS, stream_source
from seriesflow.streaming.sinks import read_sink, write_batch

FEATURES = ["temperature", "humidity", "pressure"]
CLEAN_SCHEMA = SCHEMAS["sensor_readings"] + ", reading_date date"


def _complete() -> F.Column:
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return cond


def run_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Stream readings into the clean table and the quarantine, each reading id once.

    Entry point.  Deduplication keeps every seen id in the state store, so a
    repeat is dropped however late it comes and nothing is dropped for lateness.
    """
    stream = spark.readStream.schema(SCHEMAS["sensor_readings"]).parquet(source)
    unique = stream.dropDuplicates(["reading_id"]).withColumn("reading_date", F.to_date("timestamp"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("_ok", _complete()).cache()
        write_batch(batch.filter("_ok").drop("_ok"), f"{out_dir}/readings", batch_id)
        write_batch(batch.filter(~F.col("_ok")).drop("_ok"), f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    query = unique.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return read_sink(spark, f"{out_dir}/readings", CLEAN_SCHEMA)


def sensor_readings_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor log ingested as a stream; equals the batch ingest."""
    root = run_dir(spark, "sensor_readings_stream_ingest")
    out = run_ingest(spark, stream_source(data_dir, "sensor_readings"), f"{root}/out", f"{root}/checkpoint")
    return out.select(
        "reading_id", "sensor_id", "timestamp", "temperature", "humidity", "pressure", "ingested_at", "reading_date"
    )
