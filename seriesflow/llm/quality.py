"""Scoring text quality by pairwise comparison.

A Bradley-Terry model gives each document a score from its features, so that the
difference of two scores is the log odds that the first is the better one. It
is fitted on all pairs of a good and a poor document, by logistic loss on the
differences of their features. Pairs are not listed: how a document fares
against all of the other kind follows from the distribution of their scores. The
quantile of scores that the share of poor documents suggests becomes the
threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.hashing import Pieces, words
from seriesflow.llm.tables import row_groups, stored, text_bytes
from seriesflow.operators.stats import exact_quantiles
from seriesflow.session import ship_package

SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
LOWER, UPPER, DIGIT, SPACE, LINE, WIDE = range(6)
CLASSES = np.full(256, SPACE, np.int64)
CLASSES[97:123], CLASSES[65:91], CLASSES[48:58], CLASSES[10], CLASSES[128:] = LOWER, UPPER, DIGIT, LINE, WIDE
CLASSES[SIGNS] = np.arange(6, 6 + len(SIGNS))
KINDS = 6 + len(SIGNS)
N_FEATURES = KINDS + 2
KEEP = 0.7  # a score from here on means good


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per row, square roots of shares: each kind of character among all bytes, repeated words, and long words."""
    n = len(offsets) - 1
    length = np.diff(offsets)
    kinds = CLASSES[data]
    kinds += np.repeat(np.arange(n) * KINDS, length)
    shares = np.bincount(kinds, minlength=n * KINDS).reshape(n, KINDS) / np.maximum(length, 1)[:, None]
    starts, ends, first = words(data, offsets)
    hashes = Pieces(data).of(starts, ends)
    n_words = np.diff(first)
    same = np.zeros(len(starts) + 1)
    same[1:-1] = hashes[1:] == hashes[:-1] if len(starts) else 0
    same[first[:-1]] = 0
    totals = [np.concatenate(([0.0], np.cumsum(x))) for x in (same[:-1] if len(starts) else same[:0], ends - starts > 24)]
    more = [(t[first[1:]] - t[first[:-1]]) / np.maximum(n_words, 1) for t in totals]
    return np.sqrt(np.column_stack([shares, *more]))


@dataclass(frozen=True)
class PairwiseModel:
    """Weights of the features, and the raw score and spread that set the scale from 0 to 1."""

    weights: np.ndarray
    threshold: float
    spread: float

    def score(self, features: np.ndarray) -> np.ndarray:
        odds = (features @ self.weights - self.threshold) / self.spread + np.log(KEEP / (1 - KEEP))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


GRID = 4096  # points at which the distribution of scores is held


def _known(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    features = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    return features, batch.column("good").to_numpy(zero_copy_only=False).astype(bool)


def _summed(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(features, good)`` over all rows; each task returns one array."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(*_known(batch))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["total"])

    return np.sum([r.total for r in rows.mapInArrow(add, "total array<double>").toLocalIterator()], axis=0)


def _places(scores: np.ndarray, reach: float) -> np.ndarray:
    """Places of scores from ``-reach`` to ``reach`` on the grid."""
    return np.clip((scores + reach) * ((GRID - 1) / (2 * reach)), 0, GRID - 1.001)


def _distribution(scores: np.ndarray, reach: float) -> np.ndarray:
    """Scores counted on the grid, each one shared by the two points beside it."""
    places = _places(scores, reach)
    low = places.astype(np.int64)
    return np.bincount(low, 1 - (places - low), GRID) + np.bincount(low + 1, places - low, GRID)


def fit_weights(rows: DataFrame, penalty: float = 1e-3) -> np.ndarray:
    """Weights from ``good`` and ``features`` of all rows, by Newton's method on all pairs of a good and a poor one.

    Each step reads the rows twice: for the distribution of both kinds' scores, and for the slope and curvature.
    """
    sizes = _summed(rows, lambda x, good: np.array([good.sum(), (~good).sum()]))
    pairs, width = sizes[0] * sizes[1], len(rows.first().features)
    weights = np.zeros(width)
    for _ in range(100):
        reach = float(np.abs(weights).sum()) + 1.0  # features lie between 0 and 1
        held = _summed(rows, lambda x, good: np.stack([_distribution(x[k] @ weights, reach) for k in (good, ~good)])).reshape(2, GRID)
        ahead = 1 / (1 + np.exp(-np.clip(np.arange(1 - GRID, GRID) * (2 * reach / (GRID - 1)), -500, 500)))
        beaten = sizes[1] - np.convolve(ahead, held[1], "valid"), np.convolve(ahead, held[0], "valid")
        unsure = [np.convolve(ahead * (1 - ahead), held[k], "valid") for k in (1, 0)]

        def sums(x: np.ndarray, good: np.ndarray) -> np.ndarray:
            out = []
            for k, kind in enumerate((good, ~good)):
                own = x[kind]
                places = _places(own @ weights, reach)
                wrong, bend = (np.interp(places, np.arange(GRID), f[k]) for f in (beaten, unsure))
                out.append(np.vstack([wrong @ own, bend @ own, (own * bend[:, None]).T @ own]))
            return np.stack(out)

        good, poor = _summed(rows, sums).reshape(2, width + 2, width)
        slope = (poor[0] - good[0]) / pairs + penalty * weights
        both = np.outer(good[1], poor[1]) / max(float(held[0] @ unsure[0]), 1e-300)
        curve = (good[2:] + poor[2:] - both - both.T) / pairs + penalty * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-3 * max(1.0, np.abs(weights).max()):
            break
    return weights


def fit_pairs(rows: DataFrame) -> PairwiseModel:
    """Fit the model on all ``rows``, with ``good`` and ``features``.

    Without rows of both kinds there are no pairs, and all documents score alike, as good.
    """
    n, n_poor = rows.agg(F.count("*"), F.count_if(~F.col("good"))).first()
    if n_poor in (0, n):
        return PairwiseModel(np.zeros(N_FEATURES), 0.0, 1.0)
    weights = fit_weights(rows)

    @F.arrow_udf("double")
    def raw(features: pa.Array) -> pa.Array:
        return pa.array(features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1) @ weights)

    scores = rows.select(F.lit(0).alias("all"), raw("features").alias("raw"))
    # as many documents score below the threshold as are poor
    threshold = exact_quantiles(scores, ["all"], "raw", [(n_poor - 0.5) / (n - 1)], ["threshold"]).first().threshold
    spread = scores.agg(F.stddev_pop("raw")).first()[0]
    return PairwiseModel(weights, float(threshold), float(max(spread, 1e-9)) / 4)


def _features(column: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(column)
    groups = row_groups(offsets, 400_000)
    found = [text_features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in groups]
    return np.concatenate(found) if found else np.zeros((0, N_FEATURES))


def train(docs: DataFrame, labels: DataFrame) -> PairwiseModel:
    """Fit on all labelled documents.

    ``labels`` has ``doc_id`` and ``quality``; rows with a null in either are left out.
    """
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality").distinct()

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        found = _features(texts)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, N_FEATURES, np.int32)), pa.array(found.ravel()))

    ship_package(docs.sparkSession)
    # features are smaller than texts, so they are what the join moves
    rows = docs.select("doc_id", features(F.col("text").cast("string")).alias("features")).join(known, "doc_id")
    return fit_pairs(stored(rows.select((F.col("quality") >= 1).alias("good"), "features"), "quality_features"))


def with_score(docs: DataFrame, model: PairwiseModel) -> DataFrame:
    """``docs`` with the ``score`` of each row's text; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_features(texts)))

    ship_package(docs.sparkSession)
    return docs.withColumn("score", score(F.col("text").cast("string")))
