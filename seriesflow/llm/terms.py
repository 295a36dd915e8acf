"""The terms of texts as 64-bit digests: runs of chosen characters with A-Z in lower case."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from seriesflow.llm.hashing import Pieces, mix, words
from seriesflow.llm.tables import row_groups, text_bytes


def _table(others: bytes) -> np.ndarray:
    """For every byte what it counts as: letters as lower case, bytes of non-ASCII characters and ``others`` as they are, the rest as a space."""
    table = np.full(256, ord(" "), np.uint8)
    table[128:] = np.arange(128, 256)
    for kept in others + bytes(range(ord("a"), ord("z") + 1)):
        table[kept] = kept
    table[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return table


LETTERS = _table(b"")
LETTERS_AND_DIGITS = _table(b"0123456789")


def find_terms(column: pa.Array, table: np.ndarray, size: int = 400_000):
    """Terms of a text column in groups of rows of about ``size`` bytes.

    Yields the first row and the end of each group, its bytes as they count, the start and end of each
    term in them, each term's row in the group and its digest. Null texts have no terms.
    """
    data, offsets = text_bytes(column)
    for first, end in row_groups(offsets, size):
        own = table[data[offsets[first] : offsets[end]]]
        starts, ends, firsts = words(own, offsets[first : end + 1] - offsets[first])
        digests = mix(Pieces(own).of(starts, ends)).view(np.int64) if len(starts) else np.zeros(0, np.int64)
        yield first, end, own, starts, ends, np.repeat(np.arange(end - first), np.diff(firsts)), digests


def digests_of(terms: list[str], table: np.ndarray) -> np.ndarray:
    """The digests that ``find_terms`` gives to single terms."""
    found = [digests for *_, digests in find_terms(pa.array(terms, pa.string()), table)]
    return np.concatenate(found) if found else np.zeros(0, np.int64)
