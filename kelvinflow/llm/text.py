"""Words and shingles of whole Arrow text columns as 64-bit hashes, without a Python loop over words.

A word is a run of bytes other than the six ASCII white-space characters, with A-Z read as a-z.  A shingle is five
consecutive words; a text of one to four words has a single shingle of all its words, an empty text has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 21

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_STEP_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=_U)
_WORD_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, SHINGLE_WORDS, dtype=_U) | _U(1)


class Words(NamedTuple):
    """Word hashes of consecutive texts; the words of text i are hashes[bounds[i]:bounds[i + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its texts; null is the empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` text bytes, so that temporary arrays stay small."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_cached: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _both_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(SLICE_BYTES + 1, 1 << max(n, 1).bit_length())
    if size not in _cached:
        _cached.clear()
        _cached[size] = (_powers(_STEP, size), _powers(_STEP_INVERSE, size))
    return _cached[size]


def value_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of 64-bit values times powers of an odd number, modulo 2^64, from which any span can be hashed."""
    sums = np.zeros(len(values) + 1, _U)
    np.cumsum(values * _both_powers(len(values))[0][:len(values)], out=sums[1:])
    return sums


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums of bytes, from which any span can be hashed."""
    return value_sums(_BYTE_VALUES[data])


def span_hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the bytes or values from ``begin`` to ``end``; equal spans have equal hashes wherever they stand."""
    return mix((sums[end] - sums[begin]) * _both_powers(len(sums))[1][begin])


def word_places(data: np.ndarray, offsets: np.ndarray, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the texts of ``text_bytes`` starts and ends."""
    n = len(data)
    space = spaces[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~space & (edge[:-1] | np.concatenate([[True], space[:-1]])[:n]))
    return starts, np.flatnonzero(~space & (edge[1:] | np.concatenate([space[1:], [True]])[:n])) + 1


def split_words(column: pa.Array, spaces: np.ndarray = SPACES) -> Words:
    """Hash every word of every text; ``spaces`` marks the byte values that part words."""
    data, offsets = text_bytes(column)
    starts, ends = word_places(data, offsets, spaces)
    return Words(span_hashes(byte_sums(LOWER[data]), starts, ends), np.searchsorted(starts, offsets), starts, ends)


def rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words, at most SHINGLE_WORDS, across the bounds of texts too."""
    n = max(len(hashes) - size + 1, 0)
    out = np.zeros(n, _U)
    for i in range(size):
        out += hashes[i:i + n] * _WORD_FACTORS[i]
    return mix(out)


def shingles(words: Words) -> list[np.ndarray]:
    """Shingle hashes of each text, one per word position that begins a shingle, repeats included."""
    h, k = words.hashes, SHINGLE_WORDS
    runs = rolled(h, k)
    out = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= k:
            out.append(runs[a:b - k + 1])
        else:
            out.append(mix((h[a:b] * _WORD_FACTORS[:b - a]).sum(keepdims=True, dtype=_U)) if b > a else h[:0])
    return out


END = 10


def byte_stream(column: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as one stream of grams: (grams, first, size), text i being grams[first[i]:first[i] + size[i]].

    A text is spelt as its words, A-Z as a-z, with one space between them and one end mark after the last.  A gram
    packs a byte below the ``depth`` bytes before it (at most 7); before a text come end marks.
    """
    data, offsets = text_bytes(column)
    starts, ends = word_places(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    space = SPACES[data]
    kept = ~space
    kept[ends[ends < len(data)]] = True
    last = ends[bounds[1:][np.diff(bounds) > 0] - 1]
    last = last[last < len(data)]
    kept[last[space[last]]] = False
    edge = np.concatenate([[0], np.cumsum(kept)])[offsets]
    spelt = np.where(space, np.uint8(32), LOWER[data])[kept]
    # words of adjoining texts touch where the first text does not end in white space: the end marks part them
    stream = np.insert(spelt, np.repeat(edge, depth), END).astype(np.int64)
    grams = stream[depth:].copy()
    for k in range(1, depth + 1):
        grams |= stream[depth - k:len(stream) - k] << (8 * k)
    return grams, edge[:-1] + depth * np.arange(len(column)), np.diff(edge) + 1


class GramTable:
    """Positions of distinct non-negative integer keys, found for whole arrays at once in an open-addressed table.

    The table itself is built where it is first used, so only the keys travel.
    """

    def __init__(self, keys: np.ndarray):
        self.keys, self._slots = keys, None

    def __getstate__(self):
        return {"keys": self.keys, "_slots": None}

    def _first(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _STEP) >> _U(64 - self._bits)).view(np.int64)

    def _build(self) -> None:
        self._bits = max(4, (2 * len(self.keys)).bit_length())
        self._slots = np.full(1 << self._bits, -1, np.int64)
        self._place = np.full(1 << self._bits, len(self.keys), np.int32)
        left, at = np.arange(len(self.keys)), self._first(self.keys)
        while len(left):
            free = self._slots[at] < 0
            self._slots[at[free]] = self.keys[left[free]]
            own = self._slots[at] == self.keys[left]
            self._place[at[own]] = left[own]
            left, at = left[~own], (at[~own] + 1) & ((1 << self._bits) - 1)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Position of each wanted key; the number of keys for those that are missing."""
        if self._slots is None:
            self._build()
        at = self._first(wanted)
        found, out = self._slots[at], self._place[at]
        left = np.flatnonzero((found != wanted) & (found >= 0))
        at = at[left]
        while len(left):
            at = (at + 1) & ((1 << self._bits) - 1)
            found = self._slots[at]
            out[left] = self._place[at]
            more = (found != wanted[left]) & (found >= 0)
            left, at = left[more], at[more]
        return out
