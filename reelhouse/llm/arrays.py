"""Array views of text batches.

The Python operators of this package work on Arrow batches. Here a run of
texts becomes flat NumPy arrays (word spans, word hashes, rolling n-gram
hashes), so their inner loops cost a few nanoseconds a byte and their memory
is bounded by ``SLICE_BYTES`` or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = (1 << 21) - 1

# White space that separates words: space, tab, line feed, vertical tab,
# form feed, carriage return.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that hold at most ``limit`` bytes each, or one row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    lo, done = 0, 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(sizes, done + limit, side="right")))
        yield lo, hi
        lo, done = hi, int(sizes[hi - 1])


_tables: list[np.ndarray] = [np.zeros(0, dtype=np.uint64)] * 2


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse; the tables grow with
    the longest run of texts seen."""
    if len(_tables[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(1 << (n - 1).bit_length(), base, dtype=np.uint64)
            table[0] = 1
            _tables[k] = np.multiply.accumulate(table)
    return _tables[0][:n], _tables[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of codes[start:end] for every span."""
    up, down = _powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of consecutive texts."""

    data: np.ndarray  # the texts' bytes, one after another
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word, and the number of words

    def __post_init__(self) -> None:
        self._hashes: np.ndarray | None = None

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = span_hashes(_BYTE_CODES[self.data], self.starts, self.ends)
        return self._hashes

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rolling(self, n: int) -> np.ndarray:
        """Hashes of every n consecutive words, also across texts."""
        at = np.arange(max(len(self.starts) - n + 1, 0))
        return span_hashes(self.hashes, at, at + n)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all n-word windows within texts, in order, and the index
        of each text's first window (and their number). Texts shorter than n
        words have none."""
        each = np.maximum(self.counts - n + 1, 0)
        first = np.concatenate([[0], np.cumsum(each)])
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], each)
        return self.rolling(n)[at], first

    def text(self, lo: int, hi: int) -> bytes:
        """Words lo to hi - 1 of one text, joined by single spaces."""
        s, e, raw = self.starts[lo:hi], self.ends[lo:hi], self.data
        return b" ".join([raw[a:b].tobytes() for a, b in zip(s.tolist(), e.tolist(), strict=True)])


def words_of(texts: pa.Array) -> Words:
    """Words (runs of anything but ASCII white space) of every text; null
    texts have none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    raw = texts.buffers()[2]
    lo, hi = (int(offsets[0]), int(offsets[-1])) if n else (0, 0)
    data = np.frombuffer(raw, dtype=np.uint8)[lo:hi] if raw is not None and hi > lo else np.zeros(0, dtype=np.uint8)
    offsets = offsets - lo if n else np.zeros(1, dtype=np.int64)
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate([[False], solid[:-1]]) if len(data) else solid
    after = np.concatenate([solid[1:], [False]]) if len(data) else solid
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
