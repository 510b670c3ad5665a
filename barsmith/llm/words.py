"""Words of Arrow text columns as numpy arrays: boundaries, 64-bit hashes and window hashes.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Hashes depend on nothing but the words'
bytes, so every executor computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
#: For words without punctuation: runs of ASCII letters, digits and non-ASCII characters.
LETTERS_AND_DIGITS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BYTE = np.random.default_rng(20).integers(0, 2**64, 256, np.uint64)
_FOLDED = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = {b: (_powers(b, _BLOCK), _powers(pow(b, -1, 2**64), _BLOCK)) for b in (_BASE, _BASE + 2)}


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """Polynomial hashes of ``values[start:end]``, from running sums; both bounds ascend."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        lo = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, lo + _BLOCK, "right")))
        n = int(ends[j - 1]) - lo
        up, down = _POWERS[base] if n <= _BLOCK else (_powers(base, n), _powers(pow(base, -1, 2**64), n))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[lo:lo + n] * up[:n], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - lo] - sums[starts[i:j] - lo]) * down[starts[i:j] - lo]
        i = j
    return mix(out)


class Words(NamedTuple):
    """Words of several texts, one after another.

    ``data``: the texts' bytes; ``offsets``: where each text begins there, and the end;
    ``starts``, ``ends``: bounds of each word; ``first``: each text's first word, and their number.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, fold: bool = False) -> np.ndarray:
        """A hash for each word; ``fold`` takes A-Z as a-z."""
        table = _BYTE[_FOLDED] if fold else _BYTE
        out, step = np.empty(len(self.starts), np.uint64), 1 << 17
        for i in range(0, len(out), step):
            s, e = self.starts[i:i + step], self.ends[i:i + step]
            out[i:i + step] = _range_hashes(table[self.data[s[0]:e[-1]]], s - s[0], e - s[0])
        return out

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> np.ndarray:
        """First words of all windows of ``size`` words that lie in one text."""
        last = np.repeat(self.first[1:], np.diff(self.first)) - size
        return np.flatnonzero(np.arange(len(last)) <= last)


def window_hashes(hashes: np.ndarray, starts: np.ndarray, size: int, second: bool = False) -> np.ndarray:
    """Hashes of the word sequences of ``size`` words at ``starts``; ``second``: from an independent function."""
    return _range_hashes(hashes, starts, starts + size, _BASE + 2 * second)


def split_words(texts: pa.Array | pa.ChunkedArray, inside: np.ndarray = _IS_WORD) -> Words:
    """The words of each text, as runs of the bytes that ``inside`` marks; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = inside[data]
    inner = offsets[:-1][np.diff(offsets) > 0]
    begins = word[1:-1] & ~word[:-2]
    begins[inner] = word[1:-1][inner]
    closes = word[1:-1] & ~word[2:]
    closes[inner[1:] - 1] = word[1:-1][inner[1:] - 1]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def in_slices(table: pa.Table | pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.Table]:
    """The rows in order, cut so that the texts of a slice have ``most`` bytes or it has one row."""
    size = np.cumsum(pc.fill_null(pc.binary_length(table[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)) if len(table) else []
    i = 0
    while i < len(table):
        j = max(i + 1, int(np.searchsorted(size, (size[i - 1] if i else 0) + most, "right")))
        yield table.slice(i, j - i)
        i = j
