"""Exact top-k search by reading sorted lists, without looking up single rows.

Each dimension of the vectors is a list sorted by value. A query reads every
list from its better end, step by step. What is read so far gives each candidate a lower and an
upper bound of its score: an unread entry lies between the last one read and the list's end, and all of a
candidate's unread entries together can't give more than their length times the query's. Candidates
whose upper bound is below the k-th best lower bound are out. Later steps read only the entries of the others, and
reading stops when few are left, whose scores are then resolved.
Candidates and queries meet in blocks; each block keeps its own best k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.session import ship_package

FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component; null for a vector with a null or non-finite one."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * scale)))


def bounds(queries: np.ndarray, rows: np.ndarray, places: np.ndarray, lists: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of every query's score with every row, after ``depth`` entries of each list.

    A query reads a dimension from the top where its own component is positive, else from the bottom. Both
    ways stand side by side here, so all queries share the same products.
    """
    both = np.hstack([queries.clip(min=0), queries.clip(max=0)])
    unread = np.hstack([places < len(lists) - depth, places >= depth]).astype(np.float64)
    twice = np.hstack([rows, rows])
    known = both @ (twice * (1 - unread)).T
    low = (both * np.hstack([lists[0], lists[-1]])) @ unread.T
    high = (both * np.hstack([lists[-depth], lists[depth - 1]])) @ unread.T  # no unread entry gives more
    squares = (both != 0).astype(np.float64) @ (twice * twice * unread).T
    length = np.sqrt(squares * ((both * both) @ unread.T)) * (1 + 1e-9)
    return known + np.maximum(low, -length), known + np.minimum(high, length)


def best_scores(queries: np.ndarray, rows: np.ndarray, places: np.ndarray, lists: np.ndarray, k: int, first: float = 0.7) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each query the rows that can be among its ``k`` best, their scores, and the share of the lists read for that.

    ``lists`` holds each dimension in ascending order and ``places`` each row's place in it. All
    numbers are whole; doubles hold their sums exactly up to 2^53. The first step reads the share ``first`` of each
    list, as bounds from less exclude little; each later step reads a twentieth more.
    """
    shares = np.append(np.arange(first, 1, 0.05), 1) if len(rows) > 4 * k else []
    remaining = lambda lower, upper: np.nonzero(upper >= np.partition(lower, -k)[-k])[0]
    started = zip(*bounds(queries, rows, places, lists, int(len(rows) * first))) if len(shares) else None
    for query in queries:
        active, read = np.arange(len(rows)), 0.0
        for share in shares:
            if len(active) <= 4 * k:
                break
            if read:
                lower, upper = (b[0] for b in bounds(query[None], rows[active], places[active], lists, int(len(rows) * share)))
            else:
                lower, upper = next(started)
            active, read = active[remaining(lower, upper)], share
        yield active, (rows[active] @ query).astype(np.int64), read


def _search(k: int):
    def search(key, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(candidates):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        candidates = candidates.sort_values("vec_id", kind="stable")
        ids, rows = candidates["vec_id"].to_numpy(), np.array(candidates["numbers"].tolist(), np.float64)
        order = np.argsort(rows, axis=0, kind="stable")
        places = np.empty(order.shape, np.int32)
        np.put_along_axis(places, order, np.arange(len(rows), dtype=np.int32)[:, None], axis=0)
        lists = np.take_along_axis(rows, order, axis=0)
        found = []
        asked = np.array(queries["numbers"].tolist(), np.float64)
        for query_id, (at, score, _) in zip(queries["query_id"], best_scores(asked, rows, places, lists, min(k + 1, len(rows)))):
            own = ids[at] != query_id
            at, score = at[own], score[own]
            best = np.lexsort((ids[at], -score))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at[best]], "score": score[best]}))
        return pd.concat(found)

    return search


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, candidates_per_block: int = 8192, queries_per_block: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query, ties by smaller ``vec_id``.

    Both tables have ``vec_id`` and ``embedding``. A query's own id is no candidate. Vectors
    that are null or hold null or non-finite components, or are of another length than
    the query, take no part; nor do rows without ``vec_id``. Rows that repeat a ``vec_id`` are candidates of their own.
    Empty tables give an empty result.
    """
    ship_package(vectors.sparkSession)

    def numbers(df: DataFrame) -> DataFrame:
        found = df.select("vec_id", whole_numbers(F.col("embedding")).alias("numbers")).filter("vec_id IS NOT NULL AND numbers IS NOT NULL")
        return found.withColumn("width", F.size("numbers"))

    queries, vectors = numbers(queries), numbers(vectors)
    n_rows, n_queries = (max(1, -(-df.count() // size)) for df, size in ((vectors, candidates_per_block), (queries, queries_per_block)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    keys = ["row_block", "query_block", "width"]
    left = queries.withColumn("query_block", block(n_queries)).withColumn("row_block", every(n_rows)).withColumnRenamed("vec_id", "query_id")
    right = vectors.withColumn("row_block", block(n_rows)).withColumn("query_block", every(n_queries))
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_search(k), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
