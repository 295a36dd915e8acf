"""Removing long passages that occur more than once in a corpus.

Any 200 bytes contain a smallest 32-byte hash, their anchor, and equal
passages have equal anchors. So each document is cut into segments of
neighbouring starts with one anchor, and segments meet by anchor. Equal segments
collapse to one: with two copies or more, all of it is repeated. The distinct segments of
an anchor go into a run-length Burrows-Wheeler index. Only where runs end is a match
measured; along the text a match just gets shorter byte by byte, which gives the longest
match elsewhere from every position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.hashing import Pieces, mix
from seriesflow.llm.tables import row_groups, text_bytes
from seriesflow.session import ship_package

ANCHOR = 32
HOT = 10_000  # distinct segments of one anchor from which on they are told apart start by start
INDEX_BYTES = 150_000  # bodies of small groups share an index of about this size, which fits a processor cache
SEGMENT = "anchor long, segment long, key long, at int, n int"
PIECE = "group long, key long, at int, body binary"


def segments(data: np.ndarray, offsets: np.ndarray, size: int):
    """Segments of all rows: anchor hash, content hash, row, first start in the row and number of starts."""
    if len(data) < size:
        return [np.zeros(0, np.int64)] * 5
    pieces, width = Pieces(data), size - ANCHOR + 1
    hashes = mix(pieces.windows(ANCHOR))
    low = np.uint64((1 << 32) - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)  # ties go to the first
    step = 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if step < width:
        least = np.minimum(least[: step - width], least[width - step :])
    anchors = np.full(len(data) + 1, -1, np.int64)
    anchors[: len(least)] = (least & low).astype(np.int64)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        anchors[max(start, end - size + 1) : end] = -1  # no passage crosses a border
    borders = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    first, last = np.concatenate(([0], borders)), np.concatenate((borders, [len(anchors)])) - 1
    found = anchors[first] >= 0
    first, last = first[found], last[found]
    row = np.searchsorted(offsets, first, side="right") - 1
    content = mix(pieces.of(first, last + size) + (last - first).astype(np.uint64))
    return hashes[anchors[first]].view(np.int64), content.view(np.int64), row, first - offsets[row], last - first + 1


def suffix_order(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Suffixes of the bodies that end at ``ends``, sorted; a body's end comes before any byte, the first body's first.

    Positions are 32-bit and large arrays are let go early, as bodies of one anchor take megabytes.
    """
    n = len(text)
    left = np.repeat(ends.astype(np.int32), np.diff(np.concatenate(([0], ends)))) - np.arange(n, dtype=np.int32)
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    key = np.zeros(n, np.uint64)
    for k in range(7):
        key = (key << np.uint64(9)) | np.where(left > k, padded[k : k + n].astype(np.uint64) + np.uint64(1), np.uint64(0))
    order = np.argsort(key).astype(np.int32)
    key = key[order]
    new = np.concatenate(([True], key[1:] != key[:-1]))
    del key
    rank = np.empty(n, np.int32)
    rank[order] = np.flatnonzero(new).astype(np.int32)[np.cumsum(new, dtype=np.int32) - 1]
    del order, new
    depth, longest = 7, int(left.max())
    while depth < longest:
        size = np.bincount(rank, minlength=n).astype(np.int32)
        open_ = np.flatnonzero((size[rank] > 1) & (left >= depth)).astype(np.int32)
        if not len(open_):
            break
        following = np.where(left[open_] > depth, rank[np.minimum(open_ + depth, n - 1)] + 1, 0)
        by = np.argsort(rank[open_].astype(np.int64) * (n + 1) + following).astype(np.int32)
        open_, following = open_[by], following[by]
        del by
        old = rank[open_]
        group = np.concatenate(([True], old[1:] != old[:-1]))
        part = group | np.concatenate(([True], following[1:] != following[:-1]))
        at = np.arange(len(open_), dtype=np.int32)
        # suffixes that ended before are fewer in the same group and stay at its front
        ended = size[old] - np.diff(np.append(np.flatnonzero(group), len(open_))).astype(np.int32)[np.cumsum(group, dtype=np.int32) - 1]
        rank[open_] = old + ended + np.maximum.accumulate(np.where(part, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        depth *= 2
    return np.argsort(rank, kind="stable").astype(np.int32)


def _common(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common beginning of the suffixes at ``a`` and ``b``, up to ``most``."""
    words = np.lib.stride_tricks.sliding_window_view(np.concatenate((text, np.zeros(8, np.uint8))), 8)
    words = np.ascontiguousarray(words).view(np.uint64).ravel()
    length, going = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(going):
        x = words[a[going] + length[going]] ^ words[b[going] + length[going]]
        bits = x & (~x + np.uint64(1))  # the lowest differing bit lies in the first differing byte
        same = np.where(x == 0, 8, np.bitwise_count(bits - np.uint64(1)) // 8).astype(np.int64)
        length[going] = np.minimum(length[going] + same, most[going])
        going = going[(same == 8) & (length[going] < most[going])]
    return length


def matches_elsewhere(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """From each position, the length of the longest match that starts elsewhere.

    In suffix order, neighbours with the same byte before them belong to one run of
    the transform, and their match began earlier in the text. So matches are measured at run
    ends only, and reach as far from the positions that follow.
    """
    starts = np.concatenate(([0], ends[:-1]))
    order = suffix_order(text, ends)
    body = np.repeat(np.arange(len(ends), dtype=np.int32), ends - starts)
    before = text[order - 1].astype(np.int32)
    first = order == starts[body[order]]
    before[first] = -1 - np.flatnonzero(first)  # nothing precedes a body's start, so it is a run of its own
    edge = np.flatnonzero(before[1:] != before[:-1])
    a, b = order[edge], order[edge + 1]
    del order, before, first, edge
    length = _common(text, a, b, np.minimum(ends[body[a]] - a, ends[body[b]] - b))
    at = np.arange(len(text), dtype=np.int32)
    best = np.zeros(len(text), np.int32)
    for side in (a, b):  # each suffix has a neighbour on either side
        reach = at.copy()
        reach[side] = side + length
        best = np.maximum(best, np.maximum.accumulate(reach) - at)
    return best


def _segment_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            data, offsets = text_bytes(batch.column(1))
            for a, b in row_groups(offsets, 400_000):
                anchor, content, row, at, n = segments(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], size)
                columns = [anchor, content, keys[a:b][row], at.astype(np.int32), n.astype(np.int32)]
                yield pa.record_batch([pa.array(c) for c in columns], ["anchor", "segment", "key", "at", "n"])

    return run


def _cut_out(size: int):
    """Bodies of the wanted segments; of hot anchors, the hash of each start's bytes instead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text, wanted in zip(*(batch.column(i).to_pylist() for i in range(3))):
                text = text.encode()
                for w in wanted:
                    at, n = w["at"], w["n"]
                    body = text[at : at + n - 1 + size]
                    if w["hot"]:
                        hashes = mix(Pieces(np.frombuffer(body, np.uint8)).windows(size)).view(np.int64)
                        out += [(h, key, at + i, None) for i, h in enumerate(hashes.tolist())]
                    else:
                        out.append((w["anchor"], key, at, body))
            if out:
                group, keys, at, bodies = zip(*out)
                columns = [pa.array(group), pa.array(keys), pa.array(at, pa.int32()), pa.array(bodies, pa.binary())]
                yield pa.record_batch(columns, ["group", "key", "at", "body"])

    return run


def _find(size: int):
    """Spans of passages that occur twice among rows sorted by group."""

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        alone = rows["body"].isna()
        single = rows[alone]
        single = single[single.duplicated("group", keep=False)]
        found = [pd.DataFrame({"key": single["key"], "start": single["at"], "end": single["at"] + size})]
        rows = rows[~alone]
        if len(rows):
            text = np.frombuffer(b"".join(rows["body"]), np.uint8)
            ends = np.cumsum(rows["body"].str.len().to_numpy(np.int64))
            starts = np.concatenate(([0], ends[:-1]))
            repeated = np.concatenate(([False], matches_elsewhere(text, ends) >= size, [False]))
            first, end = np.flatnonzero(repeated[1:] & ~repeated[:-1]), np.flatnonzero(repeated[:-1] & ~repeated[1:])
            row = np.searchsorted(ends, first, side="right")
            offset = rows["at"].to_numpy(np.int64)[row] - starts[row]
            found.append(pd.DataFrame({"key": rows["key"].to_numpy()[row], "start": first + offset, "end": end - 1 + size + offset}))
        return pd.concat(found).astype({"start": "int32", "end": "int32"})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, held_bytes = [], 0
        for frame in frames:
            if not len(frame):
                continue
            group = frame["group"].to_numpy()
            lengths = frame["body"].str.len().fillna(16).to_numpy(np.int64)
            begin = 0
            for cut in [*(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(frame)]:
                if held and held_bytes >= INDEX_BYTES and held[-1]["group"].iloc[-1] != group[begin]:
                    yield spans(pd.concat(held))
                    held, held_bytes = [], 0
                held.append(frame.iloc[begin:cut])
                held_bytes += int(lengths[begin:cut].sum())
                begin = cut
        if held:
            yield spans(pd.concat(held))

    return run


def repeated_spans(texts: DataFrame, size: int) -> DataFrame:
    """``key`` and ``spans`` (``start`` and ``end`` in bytes) of all passages in ``key``, ``text`` that occur again."""
    found = texts.mapInArrow(_segment_rows(size), SEGMENT).repartition("anchor")
    same, anchor = Window.partitionBy("anchor", "segment"), Window.partitionBy("anchor")
    found = found.withColumn("copy", F.row_number().over(same.orderBy("key", "at"))).withColumn("copies", F.count("*").over(same))
    found = found.withColumn("distinct", F.sum((F.col("copy") == 1).cast("long")).over(anchor)).filter("copies > 1 OR distinct > 1")
    span = F.struct(F.col("at").alias("start"), (F.col("at") + F.col("n") - 1 + size).alias("end"))
    wanted = F.struct("at", "n", "anchor", (F.col("distinct") > HOT).alias("hot"))
    known = found.groupBy("key").agg(
        F.collect_list(F.when(F.col("copies") > 1, span)).alias("whole"),
        F.collect_list(F.when((F.col("distinct") > 1) & (F.col("copy") == 1), wanted)).alias("wanted"),
    )
    bodies = texts.join(known.filter(F.size("wanted") > 0).select("key", "wanted"), "key").select("key", "text", "wanted")
    grouped = bodies.mapInArrow(_cut_out(size), PIECE).repartition("group").sortWithinPartitions("group")
    indexed = grouped.mapInPandas(_find(size), "key long, start int, end int").groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    whole = known.select("key", F.col("whole").alias("spans")).filter(F.size("spans") > 0)
    return whole.unionByName(indexed).groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans"))


CUT = "kept binary, n_bytes long, n_removed long, n_spans long"


def remove_repeats(docs: DataFrame, size: int = 200) -> DataFrame:
    """``docs`` with ``cut``: the bytes ``kept`` and the numbers of bytes, removed bytes and removed runs.

    A byte goes if any ``size`` bytes around it also start elsewhere, in the same document
    or another; all copies go. Null texts are empty. Repeated rows are copies of each other.
    """

    @F.pandas_udf(CUT)
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, spans):
            text = (text or "").encode()
            kept, at, runs, last = [], 0, 0, -1
            for start, end in sorted((s["start"], s["end"]) for s in own) if own is not None else ():
                if start > last:
                    kept.append(text[at:start])
                    runs += 1
                at = last = max(last, end)
            kept = b"".join([*kept, text[at:]])
            out.append((kept, len(text), len(text) - len(kept), runs))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", text))
    spans = repeated_spans(keyed.select(F.col("_key").alias("key"), text.alias("text")), size)
    spans = spans.select(F.col("key").alias("_key"), F.col("spans").alias("_spans"))
    return keyed.join(spans, "_key", "left").withColumn("cut", cut(text, F.col("_spans"))).drop("_key", "_spans")
