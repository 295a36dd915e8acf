"""Each stage of the pipeline on documents with repeated rows, missing ids and odd characters."""

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 1) for i, t, s in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def prose():
    draw = random.Random(9)
    return lambda n: " ".join("".join(draw.choices("aeioubcdfglmnprst", k=draw.randint(2, 9))) for _ in range(n))


def rows_of(df):
    assert df.columns == pipeline.COLUMNS
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_one_row_of_each_group_stays(spark, prose):
    a, b, c = prose(80), prose(80), prose(80)
    rows = [(1, a, "x"), (1, a, "x"), (2, a + " end", "y"), (3, b, "x"), (None, c, "x"), (None, None, "x"), (4, "", None), (5, "", None)]
    found = rows_of(pipeline.keep_first_copies(spark, frame(spark, rows), ""))
    assert found == sorted([(1, a), (3, b), (None, c), (None, None), (4, ""), (5, "")], key=repr)


def test_only_repeated_passages_change(spark, prose):
    shared, own = "é" * 150, "kept � " + prose(60)
    rows = [(1, own, "x"), (2, "�a" + shared + "b", "x"), (3, "c" + shared + "�d", "x"), (4, None, "x"), (None, "short", "x")]
    found = rows_of(pipeline.cut_repeats(spark, frame(spark, rows), ""))
    assert found == sorted([(1, own), (2, "�ab"), (3, "c�d"), (4, None), (None, "short")], key=repr)


def test_mix_takes_documents_without_ids(spark, prose):
    texts = [prose(30) for _ in range(60)]
    rows = [(None if i % 2 else i, t, "ab"[i % 2]) for i, t in enumerate(texts)]
    found = pipeline.mix_sources(spark, frame(spark, rows), "").collect()
    assert {(r.doc_id, r.text, r.source) for r in found} <= set(rows)
    words = {s: sum(len(r.text.split()) for r in found if r.source == s) for s in "ab"}
    assert abs(words["a"] - 1800 * 5 / 7) <= 30 and abs(words["b"] - 1800 * 2 / 7) <= 30


def test_stages_chain(spark, sf01):
    docs, sizes = spark.read.parquet(f"{sf01}/documents.parquet"), []
    for _, stage in pipeline.STAGES[:1]:
        kept = stage(spark, docs, sf01)
        assert kept.columns == pipeline.COLUMNS
        sizes.append(kept.count())
    assert 0.5 * docs.count() < sizes[0] < docs.count()
    pieces = pipeline.pack_sequences(spark, kept.limit(50), sf01)
    assert {"doc_id", "sequence_id", "offset"} <= set(pieces.columns) and pieces.count() >= 50
