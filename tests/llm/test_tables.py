"""Mixing, quality, URL, chat and search operators against plain restatements of their rules."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesflow.llm import chat_format, jobs, mixing, quality, ranked_lists, url_filter


# ------------------------------------------------------------------ mixing


def shared_targets(sizes, weights, repeats):
    """Share by weight again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, left = {}, dict(weight)
    while True:
        rest = sum(sizes.values()) - sum(capped.values())
        over = [s for s in left if rest * weight[s] / sum(left.values()) >= repeats * sizes[s]]
        if not over:
            return capped | {s: rest * weight[s] / sum(left.values()) for s in left}
        for s in over:
            capped[s] = repeats * sizes[s]
            del left[s]


def test_mix_meets_targets(spark):
    draw = random.Random(3)
    shares = ["a"] * 60 + ["b"] * 4 + ["Z", None, "é", "c"] * 2 + ["empty"]
    rows = [(i, None if s == "empty" else "w\t " * draw.randint(0, 40), s, "x") for i, s in enumerate(draw.choices(shares, k=900))]
    rows += [(5000, "one\x0btwo\u00a0x", "a", "x"), (5000, "one\x0btwo\u00a0x", "a", "x"), (None, "w", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string").repartition(5)
    found = mixing.mix(docs, [5.0, 2.0, 1.0]).collect()
    assert len(found) == len(rows)
    sizes, taken, longest = {}, {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        longest[r.source] = max(longest.get(r.source, 0), r.size)
        assert 0 <= r.copies <= 3
    assert [r.size for r in found if r.doc_id == 5000] == [2, 2]
    targets = shared_targets(sizes, [5.0, 2.0, 1.0], 3)
    for r in found:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, targets[r.source], abs_tol=1e-6)
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= longest[s], s
    assert sum(taken.values()) <= sum(sizes.values())
    key = lambda r: (r.doc_id or -1, r.size, r.copies)
    assert sorted(map(key, mixing.mix(docs.repartition(2), [5.0, 2.0, 1.0]).collect())) == sorted(map(key, found))
    assert mixing.mix(docs.limit(0), [1.0]).count() == 0


# ------------------------------------------------------------------ quality


def test_quality_on_held_out_documents(spark, sf01):
    scored = jobs.quality_scores(spark, sf01).filter("held_out").join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").collect()
    assert len(scored) > 50
    assert sum(r.predicted == r.quality for r in scored) / len(scored) > 0.97


def test_quality_features_count_by_hand():
    texts = ["", "aa aa b", "A!b 1\n"]
    raw = [t.encode() for t in texts]
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in raw])))
    found = quality.text_features(np.frombuffer(b"".join(raw), np.uint8), offsets) ** 2
    assert found[0].sum() == 0
    assert found[1][[quality.LOWER, quality.SPACE, quality.KINDS]] == pytest.approx([5 / 7, 2 / 7, 1 / 3])
    assert found[2][[quality.UPPER, quality.DIGIT, quality.LINE, 6]] == pytest.approx([1 / 6] * 4)


def test_quality_weights_are_best_over_all_pairs(spark):
    random = np.random.default_rng(3)
    x, good = random.random((90, 3)), random.random(90) < 0.3
    x[good, 0] += 0.4 * (1 - x[good, 0])
    rows = spark.createDataFrame([(bool(g), v.tolist()) for g, v in zip(good, x)], "good boolean, features array<double>")
    gaps = (x[good][:, None] - x[~good][None]).reshape(-1, 3)
    weights = quality.fit_weights(rows.repartition(3))
    slope = gaps.T @ (-1 / (1 + np.exp(gaps @ weights))) / len(gaps) + 1e-3 * weights
    assert np.abs(slope).max() < 1e-4 < np.abs(gaps.mean(axis=0)).max() / 2


def test_quality_without_labels_keeps_all(spark):
    docs = spark.createDataFrame([(1, None), (None, "x")], "doc_id long, text string")
    model = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score >= quality.KEEP - 1e-9 for r in quality.with_score(docs, model).collect()] == [True, True]
    assert quality.with_score(docs.limit(0), model).count() == 0


# ------------------------------------------------------------------ URLs

# Made-up addresses for the rules and for odd shapes.
URLS = {
    "http://A.B.Example.NET/en/1?q=/x": ("a.b.example.net", "/en/1", "example.net/en/"),
    "https://example.net/EN/1": ("example.net", "/EN/1", "net/"),
    "x://notexample.com/de/": ("notexample.com", "/de/", None),
    "http://m.example.com/de/2#a": ("m.example.com", "/de/2", "example.com/de/"),
    "http://example.org/fr/": ("example.org", "/fr/", "org/fr/"),
    "http://site.net": ("site.net", "", None),
    "http://site.net?x=/en/": ("site.net", "", None),
    "no address": ("", "", None), "": ("", "", None), "a://b://c/d": ("b:", "//c/d", None),
}


def test_url_rules_and_model(spark):
    good, bad = ["garden", "museum", "weather"], ["pills", "casino", "bets"]
    labelled = spark.createDataFrame(
        [(f"http://{p}{h}.example/{i}", int(h in bad)) for h in good + bad for i, p in enumerate(("", "www.", "my-"))] + [(None, None)], "url string, blocked int"
    )
    model = url_filter.train(labelled)
    pages = [(i, u, "x") for i, u in enumerate(URLS)] + [(50, None, "x"), (51, "http://casino-pills.example/", "x"), (52, "http://the-museum.example/", "x")]
    rows = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(pages, "page_id long, url string, host string"), model, jobs.URL_RULES).collect()}
    assert len(rows) == len(pages)
    verdicts = {r.pattern: r.verdict for r in jobs.URL_RULES}
    for i, (host, path, rule) in enumerate(URLS.values()):
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == verdicts.get(rule, rows[i].verdict)
    assert rows[50].host == "" and rows[51].verdict == "block" and rows[52].verdict == "allow"


def test_very_long_url_and_empty_tables(spark):
    letters = random.Random(4)
    long_url = "http://casino.example/" + "".join(letters.choices("abcdé🙂/", k=400_000))
    grams = url_filter.with_parts(spark.createDataFrame([(long_url,), ("a://bé",), ("",)], "url string")).select("path", "ngrams").collect()
    path = f"^{grams[0].path}$"
    expected = ["p" + path[i : i + n] for n in url_filter.SIZES for i in range(len(path) - n + 1)]
    assert grams[0].ngrams[-len(expected) :] == expected
    assert grams[1].ngrams == ["h^bé", "hbé$", "h^bé$"] and grams[2].ngrams == []
    model = url_filter.train(spark.createDataFrame([("http://a.example/", 1), ("http://b.example/", 0)], "url string, blocked int"))
    pages = spark.createDataFrame([(1, "http://a.example/"), (1, "http://a.example/"), (2, None)], "page_id long, url string")
    assert url_filter.judge(pages, model, jobs.URL_RULES).count() == 3
    assert url_filter.judge(pages.limit(0), model, jobs.URL_RULES).count() == 0


# ------------------------------------------------------------------ conversations

# Made-up turns that hold the template's own markers, plain and escaped.
PARTS = ["[INST]", "[/INST]", "</s>", "[\\INST]", "<\\\\/s>", "<\\/s>", "\\", "<", "/s>", "[", "é🙂", "\n", "$1", ""]


def test_chat_round_trip(spark):
    draw = random.Random(1)
    text = lambda: "".join(draw.choices(PARTS, k=draw.randint(0, 6)))
    turns = [(c, t, draw.choice(["user", "assistant", "[INST]x", None]), draw.choice([text(), None, "plain"]), 1) for c in range(40) for t in range(draw.randint(1, 7))]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, loss_mask int").repartition(3)
    formatted = chat_format.format_conversations(df)
    texts = {r.conv_id: r for r in formatted.collect()}
    for row in chat_format.digests(formatted).collect():
        own = [(r or "", t or "") for c, _, r, t, _ in turns if c == row.conv_id]
        learned = "".join(t for r, t in own if r == "assistant")
        whole = "".join(f"{r}\n{t}\n" for r, t in own)
        assert (row.n_turns, row.turns_sha256) == (len(own), hashlib.sha256(whole.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert row.formatted_chars == len(texts[row.conv_id].text)
        assert len(re.findall("</s>", texts[row.conv_id].text)) == len(own)
    assert formatted.filter("conv_id < 0").count() == 0
    assert chat_format.digests(chat_format.format_conversations(df.limit(0))).count() == 0
    plain = chat_format.format_conversations(df.limit(1).withColumn("text", F.lit("a\\b")).withColumn("role", F.lit("user"))).first()
    assert plain.text == "[INST]user[/INST]a\\b</s>" and plain.loss_mask == []


# ------------------------------------------------------------------ search


def test_ranked_lists_equal_brute_force(spark):
    random_rows = np.random.default_rng(2).normal(size=(300, 6)).round(2)
    vectors = [(i, v.tolist()) for i, v in enumerate(random_rows)] + [(300 + i, random_rows[7].tolist()) for i in range(20)]
    odd = [(400, None), (500, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (600, [math.nan] * 6), (700, [math.inf] * 6), (800, [0.0] * 6), (900, [1.0])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("x")).repartition(4)
    found = {}
    for r in ranked_lists.top_k(df.filter("vec_id % 100 = 0"), df, 10, candidates_per_block=70, queries_per_block=2).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    usable = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in vectors} | {800: np.zeros(6, int)}
    assert set(found) == {0, 100, 200, 300, 800}
    for q, rows in found.items():
        best = sorted(((-int(usable[q] @ v), i) for i, v in usable.items() if i != q))[:10]
        assert [rows[i + 1] for i in range(10)] == [(i, -s) for s, i in best]
    assert ranked_lists.top_k(df.limit(0), df).count() == ranked_lists.top_k(df, df.limit(0)).count() == 0


def test_bounds_exclude_rows_before_the_lists_end():
    draw = np.random.default_rng(6)
    rows = np.floor(1024 * draw.normal(size=(4000, 64)) / 8)
    places = np.argsort(np.argsort(rows, axis=0, kind="stable"), axis=0, kind="stable")
    for query, (at, scores, read) in zip(rows, ranked_lists.best_scores(rows[:20], rows, places, np.sort(rows, axis=0), 11)):
        exact = rows @ query
        assert read < 1 and len(at) < 400
        assert sorted(scores)[-11:] == sorted(exact.astype(int))[-11:] and (exact[at] == scores).all()
