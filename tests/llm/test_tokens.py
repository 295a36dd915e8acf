"""Token ids, wavelet matrices and packed sequences, against encoding each text by itself."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from seriesflow.llm import packing, wavelet
from seriesflow.llm.word_encoder import WordEncoder

# Made up to hold every kind of word border, white space and letter.
TEXTS = [
    "", None, " ", "a", "It's we'll o'clock 'tis 's", "a  b   c\n\n  d\t\te \n f", "x1y22 (z)!? --- 'quoted' \"two\"", "  lead and trail  ",
    "Été çà Straße ΣΑΣ ñandú İstanbul", "中文 字符。 emoji 🙂🙂 áe", "a b   c d", "<|endoftext|> <|startoftext|>x", "tab\tnew\nline\r\nend\n",
    "word " * 3000, "same text", "same text", "\x1c\x1f a\x0bb\x0cc", "!'s a'b' c'", "1,234.5 6th",
]


def ids_of(path, texts, end):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_equals_whole_texts(name):
    path = wavelet.tokenizer_path(name)
    texts = [t or "" for t in TEXTS]
    raw = [t.encode() for t in texts]
    encoder = WordEncoder(path, memory=40)
    assert encoder.by_word and encoder.by_model
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in raw])))
    found = []
    for first, end, ids, ends in encoder.encode(np.frombuffer(b"".join(raw), np.uint8), offsets, size=100):
        found += [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]
    expected = [ids[:-1] for ids in ids_of(path, texts, 0)]
    assert found == expected


def test_wavelet_matrix_access_rank_select():
    ids = np.random.default_rng(5).integers(0, 37, 9001).astype(np.uint16) ** 2
    built = wavelet.WaveletMatrix.build(ids, np.array([4, 9]), np.array([5000, 9001]))
    matrix = wavelet.WaveletMatrix.from_bytes(built.to_bytes())
    assert (matrix.decode() == ids).all()
    assert [matrix.access(i) for i in range(0, 9001, 501)] == ids[::501].tolist()
    for token in (0, 25, 36**2):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places)
        assert matrix.rank(token, 4444) == (places < 4444).sum()
        assert [matrix.select(token, k) for k in (0, 7, len(places) - 1)] == places[[0, 7, -1]].tolist()
    assert matrix.count(7) == 0
    one = wavelet.WaveletMatrix.build(np.zeros(3, np.uint16), np.array([1]), np.array([3]))
    assert one.decode().tolist() == [0, 0, 0] and one.select(0, 2) == 2


def frame(spark, texts):
    rows = [(7 * i % 101, t, "kept out") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3), dict((r[0], r[1]) for r in rows)


def test_token_store_round_trip(spark, tmp_path):
    docs, by_id = frame(spark, TEXTS)
    path = wavelet.tokenizer_path("byte_bpe_50k.json")
    wavelet.write_tokens(docs, path, 2, str(tmp_path / "tokens"), shard_tokens=50)
    rows = wavelet.read_tokens(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, ids) in zip(rows, zip(sorted(by_id), ids_of(path, [by_id[k] for k in sorted(by_id)], 2)), strict=True):
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), crc(ids))
        start += len(ids)
    word = Tokenizer.from_file(path).encode("word").ids[0]
    found = wavelet.find_token(spark, str(tmp_path / "tokens"), word).collect()
    assert [tuple(r) for r in found] == [(k, 0) for k in by_id if (by_id[k] or "").startswith("word ")]
    assert wavelet.find_token(spark, str(tmp_path / "tokens"), 2).count() == len(TEXTS)


def test_token_store_of_no_documents(spark, tmp_path):
    wavelet.write_tokens(frame(spark, TEXTS)[0].limit(0), wavelet.tokenizer_path("byte_bpe_50k.json"), 2, str(tmp_path / "none"))
    assert wavelet.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_packing_keeps_every_id_once(spark):
    docs, by_id = frame(spark, TEXTS * 5)
    path = wavelet.tokenizer_path("word_bpe_49k.json")
    packed = packing.pack(docs, path, 1, size=64, windows=3).cache()
    ids = {(r.doc_id, r.start): np.frombuffer(r.ids, "<u4").tolist() for r in packed.collect()}
    rows = packing.digests(packed).collect()
    texts = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        texts.setdefault(row.doc_id, []).append(row)
    expected = {k: ids for k, ids in zip(by_id, ids_of(path, by_id.values(), 1))}
    assert set(texts) == set(expected)
    for k, pieces in texts.items():
        at = 0
        for p in pieces:
            assert p.start == at and p.doc_tokens == len(expected[k]) and p.ids_crc32 == crc(expected[k][at : at + p.length])
            assert ids[k, at] == expected[k][at : at + p.length]
            at += p.length
        assert at == len(expected[k])
    sequences = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert sorted(sequences.values())[1:] == [64] * (len(sequences) - 1)
    assert packing.pack(docs.limit(0), path, 1).count() == 0
