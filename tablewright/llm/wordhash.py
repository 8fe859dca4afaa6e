"""Vectorised word and n-gram hashes of whole Arrow batches of texts.

A word is a run of characters other than space and the ASCII controls 9-13.
These bytes never occur inside a multi-byte UTF-8 character, so words are
found in the raw bytes of a batch, without a Python loop over texts or words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_GAP = np.zeros(256, dtype=bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True

# Texts are hashed in slices of about this many bytes, which bounds memory;
# a single longer text is one slice.
SLICE_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n, dtype=np.uint64)
    out[0] = 1
    done, factor = 1, base
    while done < n:  # doubling: the next block is the first one times base**done
        take = min(done, n - done)
        np.multiply(out[:take], np.uint64(factor), out=out[done:done + take])
        done, factor = done + take, factor * factor % (1 << 64)
    return out


class PowerTable:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return self.up, self.down


_TABLE = PowerTable()
_VALUES = _byte_values()


class Words:
    """The words of a run of texts: byte spans, hashes and text boundaries."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = False):
        """``data``: the texts' bytes, joined; ``bounds``: where each text
        starts, plus the end.  ``lower`` folds A-Z to a-z before hashing."""
        self.data, self.bounds = data, bounds
        if lower:
            data = np.where((data >= 65) & (data <= 90), data | 32, data)
        word = ~_GAP[data]
        first = word.copy()
        first[1:] &= ~word[:-1]
        last = word.copy()
        last[:-1] &= ~word[1:]
        edges = bounds[:-1][(np.diff(bounds) > 0)]
        first[edges] = word[edges]
        before = edges[edges > 0] - 1
        last[before] = word[before]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        # word number at which each text starts, plus the number of words
        self.offsets = np.searchsorted(self.starts, bounds)
        up, down = _TABLE.upto(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data] * up[:len(data)], out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * down[self.starts]
                          + (self.ends - self.starts).astype(np.uint64))

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def ngrams(self, n: int, seed: int = 0) -> np.ndarray:
        """Hash of the ``n`` words from every position of the slice on; only
        positions with ``room(n)`` lie within one text."""
        h = self.hashes
        size = len(h) - n + 1
        if size <= 0:
            return np.zeros(0, dtype=np.uint64)
        factor = (0xC2B2AE3D27D4EB4F + 2 * seed) | 1
        out = h[:size].copy()
        for k in range(1, n):
            out *= np.uint64(factor)
            out += h[k:k + size]
        return mix(out)

    def room(self, n: int) -> np.ndarray:
        """Positions from which ``n`` words of the same text follow."""
        text_end = np.repeat(self.offsets[1:], self.counts())
        at = np.arange(len(self.hashes))
        return at[at + n <= text_end]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of about ``most`` bytes.

    Yields (first row, end row, bytes, bounds); NULL counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
