"""Vectorised splitting and hashing of words over whole Arrow batches of texts.

Every word gets a 64-bit hash of its bytes (a polynomial over a table of random byte values,
then mixed), so that later steps compare words as integers. Upper- and lower-case ASCII letters
hash alike. Work is done on blocks of documents of bounded size; a document longer than a block
forms one of its own and is walked in slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 1 << 20
#: Hashing walks its bytes in steps of this length, so that the tables of powers stay small.
STEP_BYTES = 1 << 16

_BYTE_VALUES = np.random.default_rng(7).integers(1 << 62, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE_VALUES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Runs of anything but blanks, tabs and line ends.
SPACED = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Runs of ASCII letters, ASCII digits and all non-ASCII characters.
ALNUM = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2^64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, STEP_BYTES), _powers(_INVERSE, STEP_BYTES)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hashes of the byte ranges [start, end), all within ``data``."""
    values, steps = _FOLDED if fold else _BYTE_VALUES, len(data) // STEP_BYTES + 1
    up, down = (_powers(pow(base, STEP_BYTES, 1 << 64), steps) for base in (_BASE, _INVERSE))
    sums = np.zeros(len(data) + 1, np.uint64)
    for step, at in enumerate(range(0, len(data), STEP_BYTES)):
        own = values[data[at:at + STEP_BYTES]]
        own *= _UP[:len(own)]
        own *= up[step]
        own[:1] += sums[at]
        np.cumsum(own, out=sums[at + 1:at + 1 + len(own)])
    return mix((sums[ends] - sums[starts]) * _DOWN[starts % STEP_BYTES] * down[starts // STEP_BYTES])


def text_blocks(batch: pa.RecordBatch, column: str, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row bounds within the bytes) per block of rows; nulls are empty."""
    texts = batch.column(column)
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield first, end, data[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end


def split_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word; a row bound always ends a word."""
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes, done = np.empty(len(starts), np.uint64), 0
    while done < len(starts):
        base = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, base + SLICE_BYTES, "right")))
        hashes[done:upto] = span_hashes(data[base:ends[upto - 1]], starts[done:upto] - base, ends[done:upto] - base, fold)
        done = upto
    return starts, ends, hashes


def row_starts(bounds: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Index of each row's first word, and the number of words at the end: rows r own words [out[r], out[r + 1])."""
    return np.searchsorted(starts, bounds)
