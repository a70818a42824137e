"""Near-duplicate documents by SimHash fingerprints, searched through distances to reference fingerprints.

1. Every document's word shingles vote on the 64 bits of its fingerprint.
2. Each distinct fingerprint gets its Hamming distances to many references. Distances to one reference differ
   by no more than the fingerprints themselves do, so a pair with a greater difference anywhere is discarded.
3. Some references differ from a base only inside one segment of the bits: what their distance adds to that of
   the base tells of this segment alone. Close fingerprints leave at least two segments untouched, so only those
   that agree on the distances of two segments meet at all. No close pair is missed.
4. Pairs that no reference tells apart are verified bit by bit. Only links that join something new leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.components import connected_components
from devpulse.llm.storage import Stored
from devpulse.llm.words import mix

HASH_SEED = 42
#: Fingerprints that meet in one place are compared in blocks of about so many.
BLOCK = 1024


def fingerprint(text: bytes | None, words: int = 4) -> int:
    """The bits set in over half of the text's shingle hashes; 0 without words."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(word) + 1 for word in found))
    spans = zip([0, *ends], ends[words - 1:]) if len(found) >= words else [(0, len(joined) + 1)]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], HASH_SEED) for a, b in spans], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        votes += np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


class References:
    """Reference fingerprints for finding all pairs that differ in at most ``distance`` bits."""

    def __init__(self, distance: int, per_segment: int = 10, spread: int = 16, seed: int = 5) -> None:
        draw = np.random.default_rng(seed)
        self.distance = distance
        self.segments = np.array_split(np.arange(64, dtype=np.uint64), distance + 2)
        self.spread = draw.integers(1 << 64, size=spread, dtype=np.uint64)
        self.near_base = [self.spread[0] ^ self._patterns(bits, per_segment, draw) for bits in self.segments]

    @staticmethod
    def _patterns(bits: np.ndarray, n: int, draw: np.random.Generator) -> np.ndarray:
        chosen = draw.integers(2, size=(n, len(bits)), dtype=np.uint64)
        return (chosen << bits).sum(1, dtype=np.uint64)

    def distances(self, prints: np.ndarray) -> np.ndarray:
        """Hamming distances to the widely spread references, one row per fingerprint."""
        return np.bitwise_count(prints[:, None] ^ self.spread).view(np.int8)

    def keys(self, prints: np.ndarray) -> np.ndarray:
        """One key per two segments: equal for fingerprints that agree on both."""
        base = np.bitwise_count(prints ^ self.spread[0]).astype(np.int64)
        codes = []
        for references in self.near_base:
            code = np.zeros(len(prints), np.uint64)
            for reference in references:
                code = code * np.uint64(64) + (np.bitwise_count(prints ^ reference) - base).view(np.uint64)
                code = mix(code)
            codes.append(code)
        pairs = [mix(a * np.uint64(2 * k + 3) + b) + np.uint64(k) for k, (a, b) in enumerate(combinations(codes, 2))]
        return np.stack(pairs, axis=1).view(np.int64)

    def links(self, prints: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs within each group (between two bounds) that join its close fingerprints into components."""
        table = self.distances(prints)
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(prints))
        root = np.arange(len(prints))
        found = []
        for step in range(1, int(np.diff(bounds).max(initial=0))):
            one = np.flatnonzero(left > step)
            for column in range(table.shape[1]):
                one = one[np.abs(table[one, column] - table[one + step, column]) <= self.distance]
            one = one[np.bitwise_count(prints[one] ^ prints[one + step]) <= self.distance]
            one = one[root[one] != root[one + step]]
            if len(one):
                found.append((one, one + step))
                a, b = root[one], root[one + step]
                np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                while (higher := root[root] != root).any():
                    root[higher] = root[root[higher]]
        if not found:
            return prints[:0], prints[:0]
        one, other = (np.concatenate(side) for side in zip(*found, strict=True))
        return prints[one], prints[other]


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint's 64 bits as a signed number) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "print"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, print long")


def close_pairs(prints: DataFrame, distance: int = 4, block: int = BLOCK) -> DataFrame:
    """Links (``one``, ``other``) that join the distinct fingerprints of column ``print`` into components.

    Fingerprints are linked if they differ in at most ``distance`` bits; a link between two that other
    links join already may be left out. Places where many fingerprints meet are cut into blocks, and every
    two blocks are compared in a group of their own.
    """
    references = References(distance)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("print").to_numpy()
            keys = references.keys(own.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(own, keys.shape[1]))], ["key", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column("prints")
            bounds, members = groups.offsets.to_numpy(), groups.values.to_numpy().view(np.uint64)
            one, other = references.links(members[:bounds[-1]], bounds)
            yield pa.RecordBatch.from_arrays([pa.array(one.view(np.int64)), pa.array(other.view(np.int64))], ["one", "other"])

    placed = prints.select("print").mapInArrow(place, "key long, print long")
    shared = placed.groupBy("key").agg(F.ceil(F.count("*") / block).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    placed = placed.join(shared.drop("n"), "key").withColumn("own", F.pmod(F.xxhash64("print"), "blocks"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.col("own")))
    placed = placed.select("key", "print", "own", F.explode(others).alias("other"))
    groups = placed.groupBy("key", F.least("own", "other"), F.greatest("own", "other")).agg(F.collect_list("print").alias("prints"))
    return groups.select("prints").mapInArrow(compare, "one long, other long")


def simhash_groups(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``distance`` bits.

    Reads ``doc_id`` and ``text``; further columns are ignored. Returns per row ``doc_id``, ``fingerprint``
    (16 hexadecimal digits) and ``component_id``, the smallest id reachable over links. Upper- and lower-case
    ASCII letters are equal, words are split at white space, and repeated shingles count every time. A text of
    fewer words than a shingle is one shingle; null, empty and blank texts have fingerprint 0, linked like any
    other. Repeated rows stay. Rows that share an id but not a text are judged each by its own text. A null id
    stays null and names no group while another id is there. An empty table gives an empty result.
    """
    rows = Stored(fingerprints(docs, words), "fingerprints").rows
    distinct = Stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "prints").rows
    joined = connected_components(Stored(close_pairs(distinct, distance), "links").rows)
    groups = distinct.join(joined.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(names, "component").select("print", "component_id")
    return rows.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
