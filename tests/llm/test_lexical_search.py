"""Ranked search against scoring every document, and the bounds of the ball tree."""

import math
import random
import re
from collections import Counter

import numpy as np

from seriesflow.llm import lexical_search
from seriesflow.llm.lexical_search import BallTree, search

DOCS, ITEMS = "doc_id long, text string, score string, terms int", "item_id long, text string, rank int"


def terms_of(text):
    return re.findall(lexical_search.TERM, (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))


def plain_search(items, docs, k):
    counts = [(d, Counter(terms_of(t))) for d, t, *_ in docs]
    n_docs, all_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text, *_ in items:
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n_docs // all_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms_of(text)) if c[t])
            scores += [(-score, doc)] if score and doc is not None else []
        out |= {(item, i, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "CELLS", 30 * 60)
    draw = random.Random(5)
    words = ["The", "é", "É", "x1", "X1", "日本", "o'clock", "end.", " ", "007"] + [f"w{i}" for i in range(40)]
    text = lambda n: " ".join(words[min(int(draw.expovariate(0.1)), len(words) - 1)] for _ in range(n))
    docs = [(i, text(draw.choice([0, 3, 20, 90])), "x", 1) for i in range(400)]
    docs += [(1000, None, "", 1), (1001, "w39 " * 100_000, "", 1), (None, "w1 w2", "", 1), docs[7], docs[7]]
    docs += [(2000 + i, "same words w30 w31", "", 1) for i in range(40)]
    items = [(i, text(12), 1) for i in range(8)] + [(20, None, 1), (21, "...", 1), (22, "unknown", 1), (23, "w30 w31 words", 1)]
    found = search(spark.createDataFrame(items, ITEMS), spark.createDataFrame(docs, DOCS).repartition(3), 5)
    assert sorted(tuple(r) for r in found.collect()) == sorted(plain_search(items, docs, 5) | set())
    assert search(spark.createDataFrame([], ITEMS), spark.createDataFrame(docs[:5], DOCS)).count() == 0
    assert search(spark.createDataFrame(items, ITEMS), spark.createDataFrame([], DOCS)).count() == 0


def test_balls_bound_their_documents_and_spare_most():
    draw = np.random.default_rng(1)
    topic = np.repeat(np.arange(40), 25)
    table = np.zeros((1000, 400), np.int32)
    for i, t in enumerate(topic):
        table[i, 10 * t + draw.integers(0, 10, 6)] = draw.integers(1, 10**6, 6)
    weights = draw.integers(0, 9000, (400, 40)) * (np.arange(400)[:, None] // 10 == np.arange(40))
    tree = BallTree(table, np.ones(400))
    assert sorted(np.concatenate(tree.leaves)) == list(range(1000))
    bounds, scores = tree.bounds(weights), table.astype(np.int64) @ weights
    for leaf, bound in zip(tree.leaves, bounds[1 << tree.depth :]):
        assert (scores[leaf] <= bound).all()
    seen = []
    for i in range(40):
        best = lexical_search._Best(10)
        tree.visit(bounds[:, i], 1, lambda leaf: seen.append(len(leaf)) or best.add(scores[leaf, i], leaf))
        assert [s for s, _ in best.rows] == sorted(scores[:, i])[:-11:-1]
    assert sum(seen) < 0.1 * 1000 * 40
