"""Per-group least squares and scoring.

Each group (a store, a postcode) is fitted on its own rows in one task; the
groups here are calendars of bounded length, so a group's rows fit in memory
while the number of groups scales out.  Scoring is a join and a dot product
in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.session import ship_package, spread_for_fits


def ols_by_group(train: DataFrame, keys: Sequence[str], features: Sequence[str], label: str) -> DataFrame:
    """Unregularised least squares with intercept per group.

    Returns ``keys, intercept, coef array<double>, n_train``; groups whose rows
    don't determine a unique fit get NULL coefficients.  Features are centred
    before solving, which changes nothing but the conditioning.
    """
    keys, features = list(keys), list(features)
    ship_package(train.sparkSession)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        X = pdf[features].to_numpy(dtype="float64")
        y = pdf[label].to_numpy(dtype="float64")
        mu = X.mean(axis=0) if len(X) else np.zeros(len(features))
        A = np.column_stack([np.ones(len(X)), X - mu])
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out["n_train"] = [len(y)]
        if len(y) > len(features) and np.linalg.matrix_rank(A) == A.shape[1]:
            beta, *_ = np.linalg.lstsq(A, y, rcond=None)
            out["intercept"] = [float(beta[0] - beta[1:] @ mu)]
            out["coef"] = [[float(b) for b in beta[1:]]]
        else:
            out["intercept"], out["coef"] = [None], [None]
        return pd.DataFrame(out)

    kschema = train.select(*keys).schema.simpleString()[len("struct<"):-1]
    schema = f"{kschema}, n_train bigint, intercept double, coef array<double>"
    data = spread_for_fits(train.select(*keys, *features, label), keys)
    return data.groupBy(*keys).applyInPandas(solve, schema)


def linear_prediction(features: Sequence[str]) -> F.Column:
    """``intercept + sum(coef[i] * feature_i)`` for rows joined to their group's fit."""
    pred = F.col("intercept")
    for i, f in enumerate(features):
        pred = pred + F.col("coef")[i] * F.col(f).cast("double")
    return pred
