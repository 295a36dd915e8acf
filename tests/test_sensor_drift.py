"""Distances between distributions, quantiles and thresholds against plain sorting."""

import random

import numpy as np
import pytest

from seriesflow.operators import stats


def test_quantiles_equal_sorting(spark):
    draw = random.Random(2)
    groups = {"wide": [draw.lognormvariate(3, 3) * draw.choice([1, 1, -1]) for _ in range(999)], "hot": [60.0] * 700 + [1.5, 61.0], "one": [7.25], "two": [-1.0, 1.0]}
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in [*vs, None]], "k string, v double").repartition(5)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 1.0]
    for r in stats.exact_quantiles(df, ["k"], "v", probs, [f"q{i}" for i in range(6)]).collect():
        assert tuple(r)[1:] == pytest.approx(tuple(np.quantile(groups[r.k], probs)), rel=1e-9)
