"""A token corpus in wavelet matrices, one compressed shard of documents after the other.

A wavelet matrix keeps a sequence of token ids as bit planes. With counts of set
bits at regular places it gives any token, the number of times a token occurs
before a place, and the place of its k-th occurrence, without unpacking the
rest. Shards follow ascending ``doc_id``; each is a row with its file image, so
that Spark's writer commits it whole even when an executor is lost.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.llm.tables import text_bytes
from seriesflow.llm.word_encoder import encoder
from seriesflow.session import ship_package

MAGIC = b"WVLT0001"
HEADER = struct.Struct("<8sQQII")
BLOCK = 512  # bytes of a plane between two stored counts
IMAGE = "n_docs long, n_tokens long, image binary"
SHARDS = f"{IMAGE}, shard long"  # shards are numbered in document order
DOCUMENTS = "shard long, doc_id long, place long, n_tokens long, ids_crc32 long"


class WaveletMatrix:
    """Token ids of consecutive documents with access, rank and select."""

    def __init__(self, symbols, planes, zeros, counts, n, doc_ids, doc_ends):
        self.symbols, self.planes, self.zeros, self.counts, self.n = symbols, planes, zeros, counts, n
        self.doc_ids, self.doc_ends = doc_ids, doc_ends

    @classmethod
    def build(cls, ids: np.ndarray, doc_ids: np.ndarray, doc_ends: np.ndarray) -> WaveletMatrix:
        present = np.bincount(ids, minlength=1) > 0
        symbols = np.flatnonzero(present).astype(np.uint32)
        rank = (np.cumsum(present) - 1).astype(np.uint16 if len(symbols) <= 1 << 16 else np.uint32)
        codes = rank[ids]
        levels = max(1, int(len(symbols) - 1).bit_length()) if len(symbols) else 0
        planes, zeros = [], []
        for level in reversed(range(levels)):
            bit = (codes & codes.dtype.type(1 << level)) != 0
            planes.append(np.packbits(bit))
            low = codes[~bit]
            zeros.append(len(low))
            codes = np.concatenate((low, codes[bit]))
        return cls(symbols, planes, zeros, [cls._count(p) for p in planes], len(ids), doc_ids, doc_ends)

    @staticmethod
    def _count(plane: np.ndarray) -> np.ndarray:
        """Set bits before each block."""
        sums = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), BLOCK), dtype=np.uint32)
        return np.concatenate((np.zeros(1, np.uint32), np.cumsum(sums, dtype=np.uint32)))

    def to_bytes(self) -> bytes:
        head = HEADER.pack(MAGIC, self.n, len(self.doc_ids), len(self.symbols), len(self.planes))
        parts = [self.doc_ids.astype("<i8"), self.doc_ends.astype("<i8"), self.symbols.astype("<u4")]
        for zeros, counts, plane in zip(self.zeros, self.counts, self.planes):
            parts += [np.array([zeros], "<i8"), counts.astype("<u4"), plane]
        return head + b"".join(p.tobytes() for p in parts)

    @classmethod
    def from_bytes(cls, image: bytes) -> WaveletMatrix:
        magic, n, n_docs, n_symbols, levels = HEADER.unpack_from(image)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        at = HEADER.size

        def take(dtype: str, size: int) -> np.ndarray:
            nonlocal at
            part = np.frombuffer(image, dtype, size, at)
            at += part.nbytes
            return part

        doc_ids, doc_ends, symbols = take("<i8", n_docs), take("<i8", n_docs), take("<u4", n_symbols)
        width = (n + 7) // 8
        planes, zeros, counts = [], [], []
        for _ in range(levels):
            zeros.append(int(take("<i8", 1)[0]))
            counts.append(take("<u4", (width + BLOCK - 1) // BLOCK + 1))
            planes.append(take("u1", width))
        return cls(symbols, planes, zeros, counts, n, doc_ids, doc_ends)

    def _ones(self, level: int, i: int) -> int:
        """Set bits of a plane before position ``i``."""
        byte, rest = divmod(i, 8)
        block = byte // BLOCK
        count = int(self.counts[level][block]) + int(np.bitwise_count(self.planes[level][block * BLOCK : byte]).sum())
        return count + (int(self.planes[level][byte] >> (8 - rest)).bit_count() if rest else 0)

    def access(self, i: int) -> int:
        """The token at position ``i``."""
        code = 0
        for level in range(len(self.planes)):
            ones = self._ones(level, i)
            bit = self._ones(level, i + 1) - ones
            code = code << 1 | bit
            i = self.zeros[level] + ones if bit else i - ones
        return int(self.symbols[code])

    def _walk(self, token: int, i: int) -> tuple[int, int] | None:
        """Where the token's occurrences start in the last order, and how many lie before ``i``."""
        code = int(np.searchsorted(self.symbols, token))
        if code == len(self.symbols) or self.symbols[code] != token:
            return None
        start = 0
        for level in range(len(self.planes)):
            before, upto = self._ones(level, start), self._ones(level, i)
            if code >> (len(self.planes) - 1 - level) & 1:
                start, i = self.zeros[level] + before, self.zeros[level] + upto
            else:
                start, i = start - before, i - upto
        return start, i - start

    def rank(self, token: int, i: int) -> int:
        """Occurrences of ``token`` before position ``i``."""
        found = self._walk(token, i)
        return found[1] if found else 0

    def count(self, token: int) -> int:
        return self.rank(token, self.n)

    def select(self, token: int, k: int) -> int:
        """Position of the ``k``-th occurrence of ``token``, counted from 0."""
        found = self._walk(token, self.n)
        if not found or not 0 <= k < found[1]:
            raise IndexError(k)
        code, at = int(np.searchsorted(self.symbols, token)), found[0] + k
        for level in reversed(range(len(self.planes))):
            one = code >> (len(self.planes) - 1 - level) & 1
            k = at - self.zeros[level] if one else at
            low, high = 0, self.n - 1
            while low < high:  # the position whose count of such bits, itself included, first passes k
                mid = (low + high) // 2
                ones = self._ones(level, mid + 1)
                if (ones if one else mid + 1 - ones) > k:
                    high = mid
                else:
                    low = mid + 1
            at = low
        return at

    def decode(self) -> np.ndarray:
        """All token ids in order, by undoing the planes from the last to the first."""
        codes = np.zeros(self.n, np.uint16 if len(self.symbols) <= 1 << 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            bit = np.unpackbits(self.planes[level], count=self.n).view(bool)
            ordered = np.empty_like(codes)
            ordered[~bit] = codes[: self.zeros[level]]
            ordered[bit] = codes[self.zeros[level] :] | codes.dtype.type(1 << (len(self.planes) - 1 - level))
            codes = ordered
        return self.symbols[codes] if self.n else codes.astype(np.uint32)


def _shard(ids: list, doc_ids: list, lengths: list) -> pa.RecordBatch:
    all_ids, docs = np.concatenate(ids), np.concatenate(doc_ids)
    image = WaveletMatrix.build(all_ids, docs, np.cumsum(np.concatenate(lengths))).to_bytes()
    columns = [pa.array([len(docs)]), pa.array([len(all_ids)]), pa.array([image], pa.binary())]
    return pa.record_batch(columns, ["n_docs", "n_tokens", "image"])


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, path: str, shard_tokens: int = 1_000_000) -> None:
    """Encode every text, end it with ``end_id`` and write shards in ascending ``doc_id`` order.

    A null or empty text is the end id alone. Rows that repeat a ``doc_id`` are
    documents of their own, next to each other; rows without one are left out.
    A shard ends after ``shard_tokens`` tokens; no document is divided.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_file)
        ids, doc_ids, lengths, held = [], [], [], 0
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, found, offsets in words.encode(*text_bytes(batch.column(1))):
                ids.append(np.insert(found, offsets[1:], end_id))
                doc_ids.append(keys[first:end])
                lengths.append(np.diff(offsets) + 1)
                held += len(ids[-1])
                if held >= shard_tokens:
                    yield _shard(ids, doc_ids, lengths)
                    ids, doc_ids, lengths, held = [], [], [], 0
        if held:
            yield _shard(ids, doc_ids, lengths)

    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.filter("doc_id IS NOT NULL").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(encode, IMAGE).withColumn("shard", F.monotonically_increasing_id())
    shards.write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """A row per document of the shards at ``path``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own and
    ``ids_crc32`` is the checksum of its ids as little-endian 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, image in zip(batch.column(0), batch.column(1)):
                shard = WaveletMatrix.from_bytes(image.as_py())
                ids = memoryview(shard.decode().astype("<u4", copy=False)).cast("B")
                places = np.concatenate(([0], shard.doc_ends))
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(places.tolist(), places[1:].tolist())]
                columns = [np.full(len(sums), number.as_py()), shard.doc_ids, places[:-1], np.diff(places), np.array(sums, np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], ["shard", "doc_id", "place", "n_tokens", "ids_crc32"])

    ship_package(spark)
    shards = spark.read.schema(SHARDS).parquet(path)
    shards = shards.withColumn("part", F.shiftright("shard", 33))  # the partition that wrote it
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    in_part = F.coalesce(F.sum("n_tokens").over(before.partitionBy("part").orderBy("shard")), F.lit(0))
    starts = shards.select("part", "shard", in_part.alias("in_part")).join(parts, "part")
    starts = starts.select("shard", (F.col("part_start") + F.col("in_part")).alias("shard_start"))
    documents = shards.select("shard", "image").mapInArrow(decode, DOCUMENTS)
    return documents.join(starts, "shard").select(
        "doc_id", (F.col("shard_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of ``token``: the document and the position in it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for image in batch.column(0):
                shard = WaveletMatrix.from_bytes(image.as_py())
                places = np.array([shard.select(token, k) for k in range(shard.count(token))], np.int64)
                doc = np.searchsorted(shard.doc_ends, places, side="right")
                starts = np.concatenate(([0], shard.doc_ends))
                yield pa.record_batch([pa.array(shard.doc_ids[doc]), pa.array(places - starts[doc])], ["doc_id", "position"])

    ship_package(spark)
    return spark.read.schema(SHARDS).parquet(path).select("image").mapInArrow(find, "doc_id long, position long")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
