"""Words and word-sequence hashes of many texts at once, for use inside Spark tasks.

Texts arrive as Arrow columns. Words are runs of bytes other than the six ASCII
white-space characters, so they can be found on the UTF-8 bytes of a whole batch
without building Python strings. Hashes are 64-bit polynomials over bytes (for a
word) or over word hashes (for a sequence of words); equal sequences get equal
hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
# Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4_000_000
# Shorter sequences share their powers, which a task then computes once.
FEW = 1 << 18

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_BYTE_CODES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a one-to-one function."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _new_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@cache
def _first_powers(base: int) -> np.ndarray:
    return _new_powers(base, FEW)


def _powers(base: int, n: int) -> np.ndarray:
    return _first_powers(base)[:n + 1] if n <= FEW else _new_powers(base, n)


class _Roller:
    """Hashes of any stretch of a sequence from two running sums."""

    def __init__(self, values: np.ndarray, base: int):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(base, len(values))[:-1], out=self.sums[1:])
        self.back = _powers(pow(base, -1, 2**64), len(values))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def sequences_of(words: np.ndarray) -> _Roller:
    """Gives the hash of any run of word hashes by its first and the one after its last."""
    return _Roller(words, _WORD_BASE)


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text; a longer text stands alone."""
    column = batch.column(batch.schema.get_field_index(text))
    lengths = np.asarray(pc.fill_null(pc.binary_length(column), 0), np.int64)
    at = 0
    while at < batch.num_rows:
        n = max(1, int(np.searchsorted(np.cumsum(lengths[at:at + 100_000]), size, side="right")))
        yield batch.slice(at, n)
        at += n


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more entry for the end). Null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a column of texts.

    ``start`` and ``end`` are byte positions in ``raw``; ``first[i]`` to
    ``first[i + 1]`` are the words of text ``i``; ``hash`` has one value a word,
    on request with A-Z read as a-z; ``bytes`` hashes any stretch of bytes alike.
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        self.raw, self.texts = text_bytes(column)
        inside = np.zeros(len(self.raw) + 2, np.int8)
        inside[1:-1] = ~_IS_SPACE[self.raw]
        # A text's last word ends where the next text starts, even without white space between.
        edges = np.diff(inside)
        start = np.flatnonzero(edges == 1)
        end = np.flatnonzero(edges == -1)
        cuts = self.texts[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(self.raw))])
        cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
        if len(cuts):
            start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
        self.start, self.end = start, end
        self.first = np.searchsorted(start, self.texts)
        self.counts = np.diff(self.first)
        self.bytes = _Roller((_LOWER_CODES if lower else _BYTE_CODES)[self.raw], _BYTE_BASE)
        self.hash = self.bytes.of(start, end)

    def __len__(self) -> int:
        return len(self.start)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sequences(self) -> _Roller:
        """Gives the hash of any run of words by its first word and the word after its last."""
        return sequences_of(self.hash)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words within a text, and the text each belongs to.

    A text with fewer words gives its whole word sequence as one; a text without words gives none.
    """
    text = words.text_of_word()
    at = np.arange(len(words))
    last = words.first[1:][text]
    keep = (at + n <= last) | (at == words.first[:-1][text])
    at, text = at[keep], text[keep]
    return words.sequences().of(at, np.minimum(at + n, last[keep])), text
