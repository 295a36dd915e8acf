"""Ties in served recommendations, and trend ends of the shortest series."""

import numpy as np

from seriesflow.operators.decompose import centred_trend, extrapolate_trend


def test_start_line_of_two_years_uses_twelve_trend_values(spark):
    values = [float(100 + i * i + 7 * (i % 5)) for i in range(24)]
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)], "site string, pos int, value double")
    plain = centred_trend(df, ["site"], "pos", "value", 12)
    known = {r.pos: r.trend for r in plain.collect() if r.trend is not None}
    assert sorted(known) == list(range(6, 18))
    slope, start = np.polyfit(sorted(known), [known[p] for p in sorted(known)], 1)
    filled = {r.pos: r.trend for r in extrapolate_trend(plain, ["site"], "pos", "trend", 12).collect()}
    assert np.allclose([filled[p] for p in range(6)], [start + slope * p for p in range(6)])
