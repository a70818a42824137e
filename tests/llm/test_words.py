"""Hashes of byte ranges: their values against plain arithmetic, and the memory they take."""

import tracemalloc

import numpy as np
import pyarrow as pa

from devpulse.llm import words
from devpulse.llm.toxicity import _features


def test_hashes_of_ranges_within_and_across_steps():
    data = np.random.default_rng(1).integers(0, 256, 3 * words.STEP_BYTES, dtype=np.uint8)
    starts = np.array([0, 5, words.STEP_BYTES - 3, words.STEP_BYTES, 2 * words.STEP_BYTES - 1, 100, len(data)])
    ends = np.array([4, 5, words.STEP_BYTES + 9, words.STEP_BYTES + 1, 2 * words.STEP_BYTES, len(data), len(data)])
    for fold, values in ((True, words._FOLDED), (False, words._BYTE_VALUES)):
        sums = []
        for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
            total, power = 0, 1
            for byte in data[a:b].tolist():
                total, power = (total + int(values[byte]) * power) % 2**64, power * words._BASE % 2**64
            sums.append(total)
        assert words.span_hashes(data, starts, ends, fold).tolist() == words.mix(np.array(sums, np.uint64)).tolist()


def test_memory_does_not_grow_with_a_batch_and_is_given_back():
    text = " ".join(f"word{n}" for n in range(200))
    batch = pa.RecordBatch.from_pydict({"text": [text] * 10_000})
    tracemalloc.start()
    try:
        for _ in _features(batch, np.zeros(1 << 20, bool)):
            pass
        held, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert held < 1 << 20
    assert peak < 64 << 20
