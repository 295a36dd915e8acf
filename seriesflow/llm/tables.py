"""Reading the text tables, writing intermediate tables and viewing text columns as bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.session import run_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder) in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    Steps that use a table more than once read the files, so an expensive
    stage runs once and a lost executor costs no recomputation.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Whole UTF-8 characters, with each byte read as one character, or else a single stray byte.
CHARACTER_OR_STRAY = r"([\x00-\x7F]+|(?:[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3}))|[\x80-\xFF]"


def whole_characters(data: Column) -> Column:
    """UTF-8 text of a binary column without the bytes of characters that were split."""
    as_bytes = F.decode(data, "ISO-8859-1")
    return F.encode(F.regexp_replace(as_bytes, CHARACTER_OR_STRAY, "$1"), "ISO-8859-1").cast("string")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; a null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    ends = ends.astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def row_groups(offsets: np.ndarray, size: int, rows: int = 1 << 14):
    """Consecutive row ranges ``(first, end)`` of about ``size`` bytes and at most ``rows`` rows; a longer row stands alone."""
    first = 0
    while first < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        end = min(max(end, first + 1), first + rows, len(offsets) - 1)
        yield first, end
        first = end
