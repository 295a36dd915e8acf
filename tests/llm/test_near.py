"""Near-duplicate documents and vectors against comparing all pairs."""

import math
import random
import re

import numpy as np

from seriesflow.llm import near_copies, projection_forest
from seriesflow.llm.components import connected_components


def roots(ids, links):
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {i: find(i) for i in ids}


def test_components(spark):
    draw = random.Random(4)
    links = [(i, i + 1) for i in range(60)] + [(draw.randint(100, 400), draw.randint(100, 400)) for _ in range(150)] + [(7, 7), (3, 4), (4, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = [(a, b) for a, b in links if a != b]
    assert found == roots({i for pair in linked for i in pair}, linked)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_all_pairs(spark):
    draw = random.Random(9)
    word = lambda: draw.choice("abcdefghij") + str(draw.randint(0, 300))
    texts = {}
    for _ in range(6):  # made-up groups whose members drift apart by random edits
        base = [word() for _ in range(draw.choice([9, 40, 120]))]
        for _ in range(25):
            copy = [word() if draw.random() < draw.choice([0, 0.01, 0.04]) else w for w in base]
            texts[len(texts)] = draw.choice([" ", "\n", "\t "]).join(copy)
    for text in ("", None, " \n", "one", "ONE", "É x", "é x", "a b c d", "a b c d ", "a b c d e", "x " * 5000, "X " * 4000):
        texts[len(texts)] = text
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and sets[a]]
    expected = roots(sets, links)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(None, "one", 1)], "doc_id long, text string, n_shingles int").repartition(3)
    for block in (4_000, 7):
        found = {r.doc_id: r for r in near_copies.near_copies(docs, block).collect()}
        assert found.pop(None).component_id is None
        assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
        assert {i: r.component_id for i, r in found.items()} == expected
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    noise = np.random.default_rng(1)
    centres = noise.normal(size=(60, 24))
    rows = [centres[i % 60] * noise.uniform(0.5, 2) + noise.normal(size=24) * 0.12 for i in range(700)]
    vectors = {i: (i % 60 % 3, v) for i, v in enumerate(rows)} | {1000 + i: (0, rows[0]) for i in range(30)}
    odd = [(2000, None, 1), (2001, [0.0] * 24, 1), (2002, [math.nan] * 24, 1), (2003, [None] * 24, 1), (2004, [math.inf] * 24, 1), (2005, rows[0].tolist(), None), (2006, [], 1)]
    df = spark.createDataFrame([(i, v.tolist(), c) for i, (c, v) in vectors.items()] + odd, "vec_id long, embedding array<double>, label int")
    ids = list(vectors)
    unit = np.array([v / np.linalg.norm(v) for _, v in vectors.values()])
    label = np.array([c for c, _ in vectors.values()])
    a, b = np.nonzero((unit @ unit.T >= 0.98) & (label[:, None] == label))
    links = [(ids[x], ids[y]) for x, y in zip(a, b) if x != y]
    assert len(links) > 2000
    for group, leaf in ((20_000, 40), (60, 40)):
        monkeypatch.setattr(projection_forest, "GROUP", group)
        monkeypatch.setattr(projection_forest, "LEAF", leaf)
        found = {r.vec_id: r for r in projection_forest.near_vectors(df.repartition(3)).collect()}
        assert len(found) == len(vectors) + len(odd)
        assert all(found[i].n_links == 0 and found[i].component_id == i for i, _, _ in odd)
        assert sum(r.n_links for r in found.values()) >= 0.99 * len(links)
        expected = roots(ids, [(x, y) for x, y in links if x < y])
        assert sum(found[i].component_id == expected[i] for i in ids) >= 0.99 * len(ids)
    assert projection_forest.near_vectors(df.limit(0)).count() == 0


def test_dense_group_is_counted_without_listing_its_pairs(spark, monkeypatch):
    noise = np.random.default_rng(2)
    centre = noise.normal(size=32)
    centre /= np.linalg.norm(centre)
    rows = [centre + noise.normal(size=32) * 0.022 for _ in range(500)] + list(noise.normal(size=(1000, 32)))
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & ~np.eye(len(rows), dtype=bool)
    listed = []

    def counting(links):
        listed.append(links.count())
        return connected_components(links)

    monkeypatch.setattr(projection_forest, "connected_components", counting)
    monkeypatch.setattr(projection_forest, "GROUP", 150)
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in projection_forest.near_vectors(df).collect()}
    assert near.sum() > 100_000 and listed[0] < 40 * len(rows)
    assert [found[i].n_links for i in range(len(rows))] == near.sum(axis=1).tolist()
    assert {i: r.component_id for i, r in found.items()} == roots(range(len(rows)), zip(*(x.tolist() for x in np.nonzero(near))))
