"""Words and word shingles of whole text columns as 64-bit hashes, computed on the UTF-8 bytes.

The functions take Arrow string arrays and work on all bytes of a slice of documents at once, so
the cost is a few nanoseconds a byte and no Python object is made per word. A word is a run of
bytes outside ``[\\x20\\x09-\\x0D]``; A-Z may be lower-cased. Slices hold about ``SLICE_BYTES`` of
text (a longer document is a slice of its own), which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
STEM_BYTES = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[65:91] += 32


class Words(NamedTuple):
    """Word hashes of consecutive documents: document i has ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int  # position of the first document in the array
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray  # bytes of each word within the slice
    ends: np.ndarray
    offsets: np.ndarray  # bytes of each document within the slice
    sums: np.ndarray

    def part(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any byte ranges; equal bytes give equal hashes."""
        return mix((self.sums[ends] - self.sums[starts]) * _powers(int(self.offsets[-1]))[1][starts])

    def stems(self) -> np.ndarray:
        """Hashes of the first STEM_BYTES bytes of each word."""
        return self.part(self.starts, np.minimum(self.ends, self.starts + STEM_BYTES))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct inputs stay distinct)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int, cache: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the base and of its inverse modulo 2**64."""
    if len(cache.get("up", ())) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            cache[name] = np.cumprod(steps, dtype=np.uint64)
    return cache["up"], cache["down"]


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of documents holding about SLICE_BYTES each."""
    start, n = 0, len(offsets) - 1
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
        end = min(n, max(end, start + 1))
        yield start, end
        start = end


def word_hashes(
    texts: pa.Array | pa.ChunkedArray, table: np.ndarray = LOWER, between: np.ndarray = SPACE
) -> Iterator[Words]:
    """Hashes of the words of every text, slice by slice; a null text has no words.

    ``table`` maps each byte before hashing, ``between`` tells which bytes separate words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    for start, end in _slices(offsets):
        chunk = raw[offsets[start]:offsets[end]]
        local = offsets[start:end + 1] - offsets[start]
        inside = np.zeros(len(chunk) + 2, dtype=bool)
        inside[1:-1] = ~between[chunk]
        begins = inside[1:-1] & ~inside[:-2]
        edge = local[1:-1]
        edge = edge[edge < len(chunk)]
        begins[edge] = inside[1:-1][edge]
        starts = np.flatnonzero(begins)
        after_end = inside[1:-1] & ~inside[2:]
        last = edge[edge > 0] - 1
        after_end[last] = inside[1:-1][last]
        ends = np.flatnonzero(after_end) + 1
        up, down = _powers(len(chunk))
        codes = table[chunk].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(chunk) + 1, dtype=np.uint64)
        np.cumsum(codes * up[:len(chunk)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        yield Words(start, hashes, np.searchsorted(starts, local), starts, ends, local, sums)


def shingle_hashes(words: Words, size: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """Per document its position and the sorted distinct hashes of its runs of ``size`` words.

    A document with fewer words has its whole sequence as one shingle, one without words none.
    """
    hashes, bounds = words.hashes, words.bounds
    runs = hashes[:max(0, len(hashes) - size + 1)].copy()
    for step in range(1, size):
        runs = mix(runs * _STEP + hashes[step:step + len(runs)])
    for i in range(len(bounds) - 1):
        start, end = bounds[i], bounds[i + 1]
        if end - start >= size:
            yield words.first + i, np.unique(runs[start:end - size + 1])
        elif end > start:
            whole = np.array([end - start], dtype=np.uint64)
            for word in hashes[start:end]:
                whole = mix(whole * _STEP + word)
            yield words.first + i, whole
        else:
            yield words.first + i, np.zeros(0, dtype=np.uint64)
