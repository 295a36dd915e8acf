"""Repeated passages against comparing every string with all others."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from seriesflow.llm import repeats


def expected(texts, size):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + size] for r in raw for i in range(len(r) - size + 1))
    out = []
    for r in raw:
        gone = np.zeros(len(r) + 1, bool)
        for i in range(len(r) - size + 1):
            if seen[r[i : i + size]] > 1:
                gone[i : i + size] = True
        runs = int((gone[:-1] & ~np.concatenate(([False], gone[:-2]))).sum()) if len(r) else 0
        out.append((bytes(b for b, g in zip(r, gone) if not g), len(r), int(gone.sum()), runs))
    return out


def test_longest_matches_by_hand():
    draw = random.Random(2)
    bodies = ["".join(draw.choices("ab", k=draw.randint(1, 30))).encode() for _ in range(60)] + [b"abab", b"abab", b"a"]
    text, ends = np.frombuffer(b"".join(bodies), np.uint8), np.cumsum([len(b) for b in bodies])
    found = repeats.matches_elsewhere(text, ends)
    suffixes = [b[i:] for b in bodies for i in range(len(b))]

    def common(a, b):
        n = 0
        while n < min(len(a), len(b)) and a[n] == b[n]:
            n += 1
        return n

    assert found.tolist() == [max(common(s, o) for j, o in enumerate(suffixes) if j != i) for i, s in enumerate(suffixes)]


@pytest.mark.parametrize("hot", [10_000, 2])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT", hot)
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(k) for k in (40, 45, 60, 200)]  # made-up passages that many texts share, whole or in part
    texts = ["", None, "short", "x" * 199, "x" * 200, "x" * 201 + "y", "ab " * 150, "é" * 150]
    for _ in range(60):
        p = draw.choice(passages)
        a = draw.randint(0, 40)
        texts.append(prose(draw.randint(0, 60)) + p[a : len(p) - draw.randint(0, 40)] + prose(draw.randint(0, 60)))
    texts += [texts[20]] * 3 + [texts[21][:-1] + "!", prose(300)]
    rows = [(i, t, b"x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key binary").repartition(4)
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, row in enumerate(expected(texts, 200)):
        assert (bytes(found[i].cut.kept), found[i].cut.n_bytes, found[i].cut.n_removed, found[i].cut.n_spans) == row, i
        assert found[i].text == texts[i]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_index_takes_little_memory_for_its_text():
    rng = np.random.default_rng(3)
    passage, ends = rng.integers(97, 123, 230).astype(np.uint8), np.arange(1, 1001) * 350
    text = rng.integers(97, 123, 350_000).astype(np.uint8)
    for start in ends - 350:
        text[start + 60 : start + 290] = passage
    tracemalloc.start()
    found = repeats.matches_elsewhere(text, ends)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found.reshape(-1, 350)[:, 60] >= 230).all()
    assert peak < 70 * len(text)
