"""Word-shingle sets and their MinHash signatures, computed per document from Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from devpulse.llm.words import SPACED, mix, row_starts, split_words, text_blocks

_ORDER = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def shingle_sets(batch: pa.RecordBatch, column: str, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every row.

    A text of fewer words than a shingle has one shingle, the whole sequence; a text without words
    has none.
    """
    for first, end, data, bounds in text_blocks(batch, column):
        starts, _, hashes = split_words(data, bounds, SPACED)
        rows = row_starts(bounds, starts)
        full = max(len(hashes) - words + 1, 0)
        whole = hashes[:full].copy()
        for k in range(1, words):
            whole = mix(whole * _ORDER[0] + _ORDER[1]) + hashes[k:k + full]
        whole = mix(whole)
        for row in range(end - first):
            a, b = rows[row], rows[row + 1]
            if b - a >= words:
                own = np.sort(whole[a:b - words + 1])
                yield first + row, own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                short = _ORDER[2:] * np.uint64(b - a)
                for k in range(a, b):
                    short = mix(short * _ORDER[0] + _ORDER[1]) + hashes[k]
                yield first + row, mix(short)
            else:
                yield first + row, hashes[:0]


class MinHash:
    """Minima of ``bands * rows`` universal hash functions over a shingle set, and their bands."""

    def __init__(self, bands: int, rows: int, seed: int = 11) -> None:
        draw = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.factors = draw.integers(1 << 31, size=(bands * rows, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.shifts = draw.integers(1 << 32, size=(bands * rows, 1), dtype=np.uint32)

    def signature(self, shingles: np.ndarray, step: int = 1024) -> np.ndarray:
        folded = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(folded), step):
            np.minimum(least, (folded[at:at + step] * self.factors + self.shifts).min(axis=1), out=least)
        return least

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        """One 64-bit key per band: equal where all rows of the band agree."""
        key = np.arange(self.bands, dtype=np.uint64) + np.uint64(1)
        for column in signature.reshape(self.bands, self.rows).T:
            key = mix(key * _ORDER[0] + column)
        return key.view(np.int64)
