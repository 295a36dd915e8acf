"""Ranked search for texts in documents by a tree of balls over their term weights.

Only terms that a query holds matter, so a document is a short sparse vector. Documents meet all queries in
blocks. Each block becomes a binary tree: a ball around each subtree, with a centre and a radius for every term,
bounds the score of all documents in it. A query opens the ball with the highest bound first and stops when none
can beat its ten best. Documents in the leaves are scored in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.tables import stored
from seriesflow.llm.terms import LETTERS_AND_DIGITS, digests_of, find_terms
from seriesflow.session import ship_package

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LEAF, CELLS = 8, 1 << 24
QUERY_BYTES = 1 << 23


def _vectors(digests: np.ndarray) -> Callable:
    """Each document's number of terms, and which of the queries' terms it holds how often. ``digests`` are sorted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, _, _, _, rows, found in find_terms(batch.column("text"), LETTERS_AND_DIGITS):
                places = np.minimum(np.searchsorted(digests, found), len(digests) - 1)
                known = digests[places] == found
                keys, times = np.unique(rows[known] * len(digests) + places[known], return_counts=True)
                offsets = pa.array(np.searchsorted(keys, np.arange(end - first + 1) * len(digests)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in ((keys % len(digests)).astype(np.int32), times)]
                n_terms = pa.array(np.bincount(rows, minlength=end - first))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), n_terms, *lists], ["doc_id", "n_terms", "terms", "times"])

    return count


class BallTree:
    """Rows of a table of non-negative whole numbers, halved again and again between two unlike rows.

    The nodes are numbered like a heap: 1 is the root, ``2 i`` and ``2 i + 1`` are the halves of ``i``.
    """

    def __init__(self, table: np.ndarray, scale: np.ndarray):
        rows, terms = np.nonzero(table)
        values = table[rows, terms] * scale[terms]
        self.depth = max(0, math.ceil(math.log2(max(1, len(table)) / LEAF)))
        node = np.zeros(len(table), np.int64)
        along = lambda direction: np.bincount(rows, values * direction[node[rows], terms], len(table))

        def ends(order: np.ndarray) -> np.ndarray:
            """The row of each node that comes last by ``order``."""
            by_node = np.lexsort((order, node))
            return by_node[np.searchsorted(node[by_node], np.arange(node.max() + 1), side="right") - 1]

        order, scaled = np.arange(len(table)), lambda at: table[at] * scale
        for level in range(self.depth):
            longest = scaled(ends(along(np.ones((1 << level, table.shape[1])))))
            other = scaled(ends(-along(longest)))
            order = np.lexsort((along(longest - other), node))
            sizes = np.bincount(node, minlength=1 << level)
            place = np.empty(len(table), np.int64)
            place[order] = np.arange(len(table)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            node = 2 * node + (place >= (sizes // 2)[node])
        order = np.argsort(node, kind="stable")
        self.leaves = np.split(order, np.searchsorted(node[order], np.arange(1, 1 << self.depth)))
        centre = np.array([table[leaf].mean(axis=0) for leaf in self.leaves])
        radius = np.array([np.abs(table[leaf] - c).max(axis=0) for leaf, c in zip(self.leaves, centre)])
        levels = [centre + radius]  # with weights of 0 and more, only a ball's far side counts
        while len(levels[0]) > 1:
            levels.insert(0, np.maximum(levels[0][::2], levels[0][1::2]))
        self.far = np.concatenate([np.zeros((1, table.shape[1])), *levels])

    def bounds(self, weights: np.ndarray) -> np.ndarray:
        """No row of a node has a higher product with a column of ``weights``, also after rounding."""
        return self.far @ weights * (1 + 1e-9) + 1

    def visit(self, bounds: np.ndarray, least: int, score: Callable[[np.ndarray], int]) -> None:
        """Open subtrees by ``bounds``, the best first, as long as they reach ``least``, which scoring a leaf's rows raises."""
        heap = [(-bounds[1], 1)]
        while heap and -heap[0][0] >= least:
            node = heapq.heappop(heap)[1]
            if node >> self.depth:
                least = score(self.leaves[node - (1 << self.depth)])
                continue
            for half in (2 * node, 2 * node + 1):
                if bounds[half] >= least:
                    heapq.heappush(heap, (-bounds[half], half))


class _Best:
    """The ``k`` best documents so far: highest score above 0 first, equal ones by ``doc_id``."""

    def __init__(self, k: int):
        self.k, self.rows = k, []

    @property
    def least(self) -> int:
        return self.rows[-1][0] if len(self.rows) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> int:
        better = np.flatnonzero(scores >= self.least)
        if len(better):
            self.rows = heapq.nlargest(self.k, self.rows + [(int(scores[i]), -int(ids[i])) for i in better])
        return self.least


def _search(queries: list[np.ndarray], weights: np.ndarray, n_docs: int, all_terms: int, k: int) -> Callable:
    """The ``k`` best documents of a partition for each query, given as places in ``weights``."""
    spread = np.zeros((len(weights), len(queries)))
    for i, terms in enumerate(queries):
        spread[terms, i] = weights[terms]
    per_block = max(LEAF, CELLS // len(weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in queries]
        for batch in (b.slice(at, per_block) for b in batches for at in range(0, b.num_rows, per_block)):
            ids, terms = batch.column("doc_id").to_numpy(), batch.column("terms").flatten().to_numpy()
            rows = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy())
            times = batch.column("times").flatten().to_numpy()
            length = np.array([10 + 90 * n * n_docs // all_terms for n in batch.column("n_terms").to_pylist()], np.int64)
            table = np.zeros((len(ids), len(weights)), np.int32)
            table[rows, terms] = 1_000_000_000 * times // (1000 * times + 8 * length[rows])
            tree = BallTree(table, np.sqrt(weights))
            bounds = tree.bounds(spread)
            for i, own in enumerate(queries):
                score = lambda leaf, i=i, own=own: best[i].add(table[np.ix_(leaf, own)].astype(np.int64) @ weights[own], ids[leaf])
                tree.visit(bounds[:, i], best[i].least, score)
        found = [(i, -doc, score) for i, kept in enumerate(best) for score, doc in kept.rows]
        columns = list(zip(*found)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return search


def _search_block(docs: DataFrame, items: list, item_type: str, k: int, docs_per_task: int) -> DataFrame:
    """Results for a bounded number of queries, given as rows of ``item_id`` and ``terms``."""
    spark = docs.sparkSession
    words = sorted({term for item in items for term in item.terms})
    digests = digests_of(words, LETTERS_AND_DIGITS)
    order = np.argsort(digests)
    digests, place = digests[order], {words[at]: i for i, at in enumerate(order)}
    vectors = stored(docs.mapInArrow(_vectors(digests), "doc_id long, n_terms long, terms array<int>, times array<long>"), "term_vectors")
    n_docs, all_terms = vectors.filter("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.full(len(words), math.floor(1000 * math.log(2 * n_docs + 2)), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row for each query term
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))

    search = _search([np.array([place[t] for t in item.terms]) for item in items], weights, n_docs, all_terms, k)
    n_tasks = max(spark.sparkContext.defaultParallelism * 2, n_docs // docs_per_task + 1)
    found = vectors.filter("doc_id IS NOT NULL AND size(terms) > 0").repartition(n_tasks).mapInArrow(search, "query long, doc_id long, score long")
    names = spark.createDataFrame([(i, item.item_id) for i, item in enumerate(items)], f"query long, item_id {item_type}")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def search(items: DataFrame, docs: DataFrame, k: int = 10, docs_per_task: int = 1 << 20) -> DataFrame:
    """The ``k`` best documents for each item's text: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A document scores by the item's different terms: rare terms weigh more, and repeats count less the shorter
    the document. Rows with the same ``item_id`` are one item; items without terms and documents that share none get no
    row. Documents without a ``doc_id`` count in the statistics only. Items are taken in blocks of about 8 MB of text.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    folded = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = items.select("item_id", F.explode(F.regexp_extract_all(folded, F.lit(TERM), F.lit(0))).alias("term")).groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    n_blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found, item_type = None, dict(items.dtypes)["item_id"]
    for block in range(n_blocks):
        own = terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).collect()
        part = _search_block(docs, own, item_type, k, docs_per_task) if own else None
        found = part if found is None else found.unionByName(part) if part else found
    return found if found is not None else docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
