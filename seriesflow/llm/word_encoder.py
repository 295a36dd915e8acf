"""Tokenizing whole texts with the ``tokenizers`` library, each distinct word only once.

Byte-pair encoding works within words, and a corpus repeats its words. A text
is cut where the tokenizer always cuts too, the distinct pieces are encoded by
the library, and their ids are put back in order. The ids are those of encoding
the whole text.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from seriesflow.llm.tables import row_groups

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a worker on each core

# Byte classes: white space, letter, digit, other ASCII, not ASCII, apostrophe, space.
SPACE, LETTER, DIGIT, SIGN, WIDE, APOSTROPHE, BLANK = range(7)
LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
PROBE = "It's a Probe, of\n\n 12 Wörter  und\tcafé's (end)."


def _byte_classes() -> np.ndarray:
    classes = np.full(256, WIDE, np.uint8)
    classes[:128] = SIGN
    classes[[*range(65, 91), *range(97, 123)]] = LETTER
    classes[48:58] = DIGIT
    classes[9:14] = SPACE
    classes[28:32] = WIDE
    classes[39] = APOSTROPHE
    classes[32] = BLANK
    return classes


def _cut_between() -> np.ndarray:
    """Whether two neighbouring byte classes always belong to different words."""
    kind = {APOSTROPHE: SIGN, BLANK: SPACE}
    table = np.zeros((8, 8), bool)
    for a in range(7):
        for b in range(7):
            table[a, b] = kind.get(a, a) != kind.get(b, b) and WIDE not in (a, b) and a not in (APOSTROPHE, BLANK)
    return table.ravel()


CLASSES, CUT = _byte_classes(), _cut_between()


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where words start, row starts included, and the end of the data.

    A letter next to a sign, digit or white space is cut, except after an
    apostrophe or a space, which belong to the next word. Runs of white space
    stay whole with what follows, as their last character may join the next word.
    """
    kind = CLASSES[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)  # with the next byte, a letter from À to ÿ, but for × and ÷
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = LETTER
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        cut[1:-1] = CUT[kind[:-1] * np.uint8(8) + kind[1:]]
        loose = (kind == SPACE) | (kind == BLANK) | (kind == WIDE)
        cut[2:-1] &= ~((kind[1:-1] == SPACE) & loose[:-2])
    cut[offsets] = True
    return np.flatnonzero(cut)


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder:
    """Token ids of texts; remembers the ids of at most ``memory`` distinct words."""

    def __init__(self, path: str, memory: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.memory = memory
        self.known: dict[bytes, bytes] = {}
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.letters = _byte_letters()
        self.folds_case = self.tokenizer.normalizer is not None
        self.by_model = True
        self.by_word = self._agrees()
        if not self.by_word:
            self.by_model = False
            self.known = {}
            self.by_word = self._agrees()
        self.known = {}

    def _agrees(self) -> bool:
        data = np.frombuffer(PROBE.encode(), np.uint8)
        ids, _ = self._by_words(data, np.array([0, len(data)]))
        return ids.tolist() == self.tokenizer.encode(PROBE, add_special_tokens=False).ids

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words; words of Latin letters alone go straight to the merging model."""
        tokenize, known, code, rest = self.tokenizer.model.tokenize, self.known, np.dtype(self.dtype).char, []
        for word in words:
            if self.by_model and (word.isalpha() or LATIN_WORD.fullmatch(word.decode())):
                if self.folds_case:
                    letters = word.decode().strip(" ").lower()
                else:
                    letters = word.decode()
                if not letters.isascii() or letters[0] == " ":
                    letters = letters.encode().decode("latin-1").translate(self.letters)
                known[word] = array(code, [t.id for t in tokenize(letters)]).tobytes()
            else:
                rest.append(word)
        for word, found in zip(rest, self.tokenizer.encode_batch([w.decode() for w in rest], add_special_tokens=False)):
            known[word] = array(code, found.ids).tobytes()

    def _by_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = word_starts(data, offsets)
        pieces = pa.Array.from_buffers(
            pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)]
        ).dictionary_encode()
        distinct = pieces.dictionary
        ends = np.frombuffer(distinct.buffers()[1], np.int32)[: len(distinct) + 1].tolist()
        raw = distinct.buffers()[2].to_pybytes() if len(distinct) and distinct.buffers()[2] else b""
        words = [raw[a:b] for a, b in zip(ends, ends[1:])]
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > self.memory:
            self.known, new = {}, words
        self._learn(new)
        found = [self.known[w] for w in words]
        ids = np.frombuffer(b"".join(found), self.dtype)
        width = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype().itemsize
        source = np.concatenate(([0], np.cumsum(width)))[:-1]
        which = pieces.indices.to_numpy()
        lengths = width[which]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        take = np.repeat(source[which] - ends[:-1], lengths)
        take += np.arange(len(take))
        return ids[take], ends[np.searchsorted(starts, offsets)]

    def encode(self, data: np.ndarray, offsets: np.ndarray, size: int = 400_000):
        """Ids of each row range of about ``size`` bytes: ``(first row, end row, ids, row offsets)``."""
        for first, end in row_groups(offsets, size):
            own = offsets[first : end + 1] - offsets[first]
            part = np.ascontiguousarray(data[offsets[first] : offsets[end]])
            if len(part) == 0:
                yield first, end, np.zeros(0, self.dtype), np.zeros(len(own), np.int64)
            elif self.by_word:
                yield first, end, *self._by_words(part, own)
            else:
                texts = [part[a:b].tobytes().decode() for a, b in zip(own, own[1:])]
                found = [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
                yield first, end, np.concatenate(found), np.concatenate(([0], np.cumsum([len(x) for x in found])))


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for the tokenizer file at ``path``, loaded once per process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
