"""Packing documents into training sequences through a few open windows.

Each partition reads its documents once and keeps a fixed number of sequences
open. What is left of a document after its whole sequences goes where it fits
best. If it fits nowhere, its head fills up the fullest window, which is
emitted. Windows still open at a partition's end are merged with those of its
neighbours, so that only the last sequence of each merge is padded.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.tables import stored, text_bytes
from seriesflow.llm.word_encoder import encoder
from seriesflow.session import ship_package

PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
NAMES = [c.split()[0] for c in PIECE.split(", ")]
ID = "<u4"  # how token ids are stored as bytes
MERGED_PARTITIONS = 64
SEQUENCES = 1 << 40  # numbers reserved for the sequences of one partition


class Packer:
    """Places documents into at most ``windows`` open sequences of ``size`` tokens."""

    def __init__(self, size: int, windows: int, first_sequence: int):
        self.size, self.windows, self.next = size, windows, first_sequence
        self.free: list[tuple[int, int]] = []  # free tokens and sequence of each open window, ascending
        self.held: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        n, start = len(ids), 0
        while n - start >= self.size:
            self._emit([(doc_id, start, ids[start : start + self.size], n)], self._number())
            start += self.size
        while start < n:
            at = bisect_left(self.free, (n - start, 0))
            if at == len(self.free):
                if len(self.free) < self.windows:
                    room, sequence = self.size, self._number()
                    self.held[sequence] = []
                else:
                    room, sequence = self.free.pop(0)
            else:
                room, sequence = self.free.pop(at)
            piece = ids[start : start + room]
            self.held[sequence].append((doc_id, start, piece.copy(), n))
            start += len(piece)
            if len(piece) == room:
                self._emit(self.held.pop(sequence), sequence)
            else:
                insort(self.free, (room - len(piece), sequence))

    def _number(self) -> int:
        self.next += 1
        return self.next - 1

    def _emit(self, pieces: list[tuple], sequence: int) -> None:
        offset = 0
        for doc_id, start, ids, n in pieces:
            self.done.append((doc_id, start, len(ids), n, sequence, offset, ids.astype(ID).tobytes()))
            offset += len(ids)

    def take(self) -> list[tuple]:
        done, self.done = self.done, []
        return done

    def leftovers(self) -> list[tuple]:
        """Pieces of the windows still open, fullest first, without an offset."""
        return [
            (doc_id, start, len(ids), n, sequence, None, ids.astype(ID).tobytes())
            for _, sequence in self.free
            for doc_id, start, ids, n in self.held[sequence]
        ]


def _merge(size: int):
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        """Lay the pieces of all open windows end to end and cut at every ``size`` tokens."""
        rows = rows.sort_values(["sequence_id", "doc_id", "start"], kind="stable")
        out, offset, sequence = [], 0, int(rows["sequence_id"].min())
        free = iter(sorted(set(rows["sequence_id"])))
        for row in rows.itertuples(index=False):
            ids, at = np.frombuffer(row.ids, ID), 0
            while at < len(ids):
                if offset == 0:
                    sequence = next(free)
                piece = ids[at : at + size - offset]
                out.append((row.doc_id, row.start + at, len(piece), row.doc_tokens, sequence, offset, piece.tobytes()))
                at, offset = at + len(piece), (offset + len(piece)) % size
        return pd.DataFrame(out, columns=NAMES).astype({"doc_id": "Int64"})

    return merge


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 2048, windows: int = 32) -> DataFrame:
    """Pieces of all documents in sequences of at most ``size`` tokens.

    A document is the ids of its text and ``end_id``; a null or empty text is
    ``end_id`` alone, and repeated rows are documents of their own. Each piece has
    its ``start`` in the document, its ``length``, the document's ``doc_tokens``, its
    ``sequence_id``, the ``offset`` there and its token ``ids``, four little-endian
    bytes each. The pieces of a sequence in the order of ``offset`` are its tokens.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_file)
        packer = Packer(size, windows, TaskContext.get().partitionId() * SEQUENCES)
        schema = pa.schema([(n, pa.int64()) for n in NAMES[:-1]] + [("ids", pa.binary())])

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, end, ids, offsets in words.encode(*text_bytes(batch.column(1))):
                ids = np.insert(ids, offsets[1:], end_id)
                ends = (offsets + np.arange(len(offsets))).tolist()
                for k in range(first, end):
                    packer.add(keys[k], ids[ends[k - first] : ends[k - first + 1]])
                if rows := packer.take():
                    yield batch_of(rows)
        if rows := packer.leftovers():
            yield batch_of(rows)

    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored(rows.mapInArrow(place, PIECE), "packing")
    neighbours = F.floor(F.col("sequence_id") / F.lit(SEQUENCES * MERGED_PARTITIONS))
    merged = pieces.filter("offset IS NULL").groupBy(neighbours.alias("neighbours")).applyInPandas(_merge(size), PIECE)
    return pieces.filter("offset IS NOT NULL").unionByName(merged)


def digests(pieces: DataFrame) -> DataFrame:
    """The places of packed pieces, with a checksum for the token ids of each."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
