"""Columnar text helpers: words and their hashes for many documents at once.

Texts arrive in Arrow record batches. Their UTF-8 bytes lie in one buffer, so
numpy can find words and hash them for a whole block without a Python object
per word. Blocks are cut between documents and bounded in bytes, which bounds
a worker's memory; one very long text makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20250101)
_BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[ord("A") : ord("Z") + 1] += 32


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = _powers(_BASE, 1)
        self.down = _powers(_BASE_INVERSE, 1)

    def upto(self, count: int) -> _PowerTable:
        if len(self.up) < count:
            self.up = _powers(_BASE, count)
            self.down = _powers(_BASE_INVERSE, count)
        return self


_POWERS = _PowerTable()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


@dataclass
class Block:
    """Texts of consecutive rows: ``data[bounds[i]:bounds[i + 1]]`` is row i's UTF-8."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> Block:
        """The block with A-Z in lower case and every other byte as it was."""
        return Block(self.first_row, _ASCII_LOWER[self.data], self.bounds)


def blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``limit`` bytes; null counts as empty."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        if not len(chunk):
            continue
        chunk = chunk.cast(pa.large_string())
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
        if chunk.null_count:
            lengths = np.where(np.asarray(chunk.is_valid()), np.diff(offsets), 0)
            if lengths.sum() != offsets[-1] - offsets[0]:
                yield from blocks(chunk.fill_null(""), limit)
                continue
        row = 0
        while row < len(chunk):
            end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
            end = min(max(end, row + 1), len(chunk))
            yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
            row = end


class SpanHasher:
    """64-bit hashes of any spans of a block's bytes, or of a row of hashes; equal for equal content."""

    def __init__(self, data: np.ndarray) -> None:
        self._powers = _POWERS.upto(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        values = _BYTE_VALUES[data] if data.dtype == np.uint8 else data
        np.cumsum(values * self._powers.up[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._powers.down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Maximal runs of non-space bytes: their spans, and the first word of each row."""

    starts: np.ndarray
    ends: np.ndarray
    row_bounds: np.ndarray


def words(block: Block, outside: np.ndarray = SPACES) -> Words:
    """Words of every row: runs of bytes that are not ``outside``; a row's end ends its word.

    By default only U+0020 and U+0009 to U+000D lie outside of words.
    """
    solid = np.zeros(len(block.data) + 2, dtype=np.int8)
    solid[1:-1] = ~outside[block.data]
    edges = np.diff(solid)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    # a row may begin in the middle of a run of non-space bytes
    inner = block.bounds[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < len(block.data))])
    glued = inner[(solid[inner] == 1) & (solid[inner + 1] == 1)]
    if len(glued):
        starts = np.sort(np.concatenate([starts, glued]))
        ends = np.sort(np.concatenate([ends, glued]))
    return Words(starts, ends, np.searchsorted(starts, block.bounds))


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, with the bounds of each row's run of hashes.

    A row of fewer words gives one hash, of all its words; a row of none gives none.
    """
    found = words(block)
    hashed = SpanHasher(block.data)(found.starts, found.ends)
    counts = np.diff(found.row_bounds)
    rolled = np.zeros(max(len(hashed) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        rolled = mix(rolled + np.uint64(k + 1)) + hashed[k : k + len(rolled)]
    per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(per_row)])
    rows = np.repeat(np.arange(len(counts)), per_row)
    source = found.row_bounds[rows] + np.arange(bounds[-1]) - bounds[rows]
    out = np.empty(bounds[-1], dtype=np.uint64)
    whole = counts[rows] >= size
    out[whole] = rolled[source[whole]]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.zeros(1, dtype=np.uint64)
        for k, word in enumerate(hashed[found.row_bounds[row] : found.row_bounds[row + 1]]):
            value = mix(value + np.uint64(k + 1)) + word
        out[bounds[row]] = value[0] ^ np.uint64(counts[row])
    return mix(out), bounds


def distinct_sorted(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, with new row bounds."""
    pieces = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
    return (np.concatenate(pieces) if pieces else values[:0]), np.concatenate([[0], np.cumsum(sizes)])
