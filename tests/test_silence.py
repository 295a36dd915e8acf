"""Silence alerts: any order and batching of the readings gives the alerts of the whole log."""

import datetime

import pandas as pd
from pyspark.sql import functions as F

from seriesflow.sources.tables import SCHEMAS, read_table
from seriesflow.streaming.silence import run_alerts


def _expected(arrivals: pd.DataFrame) -> set:
    end, found = arrivals["ingested_at"].max(), set()
    for sensor, times in arrivals.groupby("sensor_id")["ingested_at"]:
        times = sorted(times.unique())
        for a, b in zip(times, [*times[1:], None]):
            if (end if b is None else b) - a > pd.Timedelta(hours=6):
                found.add((sensor, a, b))
    return found


def _rows(alerts) -> set:
    return {(r.sensor_id, pd.Timestamp(r.silent_from), r.silent_until and pd.Timestamp(r.silent_until)) for r in alerts.collect()}


def test_shuffled_batches_equal_the_whole_log(spark, sf01, tmp_path):
    log = read_table(spark, sf01, "sensor_readings")
    log = log.filter(F.xxhash64("reading_id") % 200 == 0)  # thinned, so that silences are frequent
    log.repartition(6, F.xxhash64("reading_id")).write.parquet(str(tmp_path / "in"))
    found = run_alerts(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint"), max_files=2)
    expected = _expected(log.select("sensor_id", "ingested_at").toPandas())
    assert len(expected) > 10 and _rows(found) == expected


def test_alert_is_raised_then_corrected_after_a_restart(spark, tmp_path):
    start = datetime.datetime(2025, 1, 1)

    def add(*arrivals):
        rows = [(i, s, start, None, None, None, start + datetime.timedelta(hours=h)) for i, (s, h) in enumerate(arrivals)]
        spark.createDataFrame(rows, SCHEMAS["sensor_readings"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        return {(r.sensor_id, r.hours, r.silent_until is None) for r in run_alerts(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint")).collect()}

    assert add(("a", 0), ("b", 0), ("b", 6), ("b", 12)) == {("a", 12.0, True)}
    assert add(("a", 9), ("a", 9)) == {("a", 9.0, False)}
    assert add(("a", 5), ("a", 5)) == set()
