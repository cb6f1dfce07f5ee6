"""Hashed words of whole Arrow text columns, computed for many texts at once with numpy.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased. Its
64-bit hash is a polynomial over its bytes, taken from one running sum over the
buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


class WordHasher:
    """Turns text columns into word hashes; keeps the powers of the polynomial between calls."""

    def __init__(self) -> None:
        self._up = _powers(_BASE, 4 * CHUNK_BYTES)
        self._down = _powers(_INVERSE, 4 * CHUNK_BYTES)

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(first_text, offsets, hashes)`` for runs of texts of about ``CHUNK_BYTES``.

        Words of text ``first_text + i`` are ``hashes[offsets[i]:offsets[i + 1]]``.
        Null and empty texts have no words.
        """
        texts = texts.cast(pa.large_string())
        n = len(texts)
        if not n:
            return
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] and ends[-1] else np.zeros(0, np.uint8)
        first = 0
        while first < n:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, "right")) - 1)
            bounds = ends[first : last + 1] - ends[first]
            yield (first, *self._chunk(data[ends[first] : ends[last]], bounds))
            first = last

    def _chunk(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(raw)
        if not size:
            return np.zeros(len(bounds), np.int64), np.zeros(0, np.uint64)
        if size >= len(self._up):
            self._up, self._down = _powers(_BASE, size + 1), _powers(_INVERSE, size + 1)
        inside = ((raw - np.uint8(9)) > 4) & (raw != 32)
        lower = raw + ((raw - np.uint8(65)) < 26).view(np.uint8) * np.uint8(32)
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = bounds[(bounds > 0) & (bounds < size)]
        begins[edges] |= inside[edges]
        starts = np.flatnonzero(begins)
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        stops[edges - 1] |= inside[edges - 1]
        total = np.zeros(size + 1, np.uint64)
        np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * self._up[:size], out=total[1:])
        hashes = (total[np.flatnonzero(stops) + 1] - total[starts]) * self._down[starts]
        return np.searchsorted(starts, bounds), mix(hashes)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that start at each position; empty when there are fewer words."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + words[i : i + count]
    return mix(out)
