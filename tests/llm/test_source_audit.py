"""The audit of sources against a plain restatement, also when terms share digests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from seriesflow.llm.source_audit import audit

COLUMNS = "lang string, source string, text string, n long, digest string"


def plain_audit(rows, min_docs, top):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text, *_ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(fold))
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        own = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum(abs(p[s][t] - p[r][t]) for t in kept), r.encode()) for r in own if r != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("bits", [64, 5])
def test_audit_equals_plain_counts(spark, bits):
    draw = random.Random(4)
    words = ["The", "the", "é", "É", "café", "x1y", "a", "zebra", "日本", "o'clock", "end.", " ", "Z", "rare"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = []
    for i in range(300):
        k = draw.choice([3, 8, len(words)])
        rows.append((draw.choice(["en", "en", "fr", None]), draw.choice(["hot"] * 5 + ["b", None, "Ü"]), " ".join(draw.choices(words[:k], k=draw.randint(0, 30))), i, "x"))
    rows += [("en", "b", None, 0, None), ("none", "p", "", 0, None), ("none", "q", "few words", 0, None), rows[0], rows[0]]
    df = spark.createDataFrame(rows, COLUMNS).repartition(4)
    found = audit(df, min_docs=12, top=6, digest_bits=bits).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain_audit(rows, 12, 6)


def test_audit_of_long_and_no_texts(spark):
    rows = [("en", s, word * 400_000, 1, "") for s, word in (("a", "one two "), ("b", "two "))]
    found = {tuple(r) for r in audit(spark.createDataFrame(rows, COLUMNS), min_docs=1).collect()}
    assert found == plain_audit(rows, 1, 50)
    assert audit(spark.createDataFrame([], COLUMNS)).count() == 0
