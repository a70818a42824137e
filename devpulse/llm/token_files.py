"""Token-id files: tokenise documents and store their ids compactly, in ascending document order.

A file is Parquet; each row is a block of consecutive documents:

- ``doc_ids`` and ``lengths``: the documents and how many ids each has, the end id included;
- ``ranking``: the block's distinct ids as little-endian 32-bit integers, most frequent first;
- ``control`` and ``data``: every id's place in that ranking, coded in one to four bytes. A control
  byte holds the byte lengths, less one, of four values in two bits each; the value bytes stand
  apart in ``data``. Frequent ids thus take one byte, and decoding is a table lookup per control byte;
- ``part``, ``number`` and ``start_in_part``: where the block stands among the written files.

Blocks are self-contained: a reader needs no other file, and a lost task rewrites only its own.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.llm.words import byte_class, span_hashes, text_blocks

BLOCK_IDS = 2_000_000
BLOCK_SCHEMA = "part int, number int, start_in_part long, n_ids long, doc_ids array<long>, lengths array<long>, ranking binary, control binary, data binary"

#: Byte lengths of the four values under each control byte.
LENGTHS = np.array([[(c >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for c in range(256)], np.uint8)


def encode_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and value bytes of non-negative integers below 2^32."""
    sizes = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = sizes - 1
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    raw = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control, raw[np.arange(4) < sizes[:, None]]


def decode_ranks(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` integers that ``encode_ranks`` stored."""
    sizes = LENGTHS[control].reshape(-1)[:n]
    raw = np.zeros((n, 4), np.uint8)
    raw[np.arange(4) < sizes[:, None]] = data
    return raw.view("<u4").reshape(-1)


class CachedTokenizer:
    """A byte-level BPE tokenizer that encodes each distinct piece of text once.

    Texts are cut where the vocabulary's split pattern always cuts: before a blank that precedes a
    visible character, around a single line end between visible characters, and between an ASCII
    letter and a following sentence mark. Pieces are told apart by 64-bit hashes of their bytes.
    The cache is emptied when it has grown over ``most`` pieces, which changes only the speed.
    """

    VISIBLE = byte_class((0x21, 0x7E), (0xC3, 0xDF))
    LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))
    MARK = np.isin(np.arange(256), np.frombuffer(b".,;:!?", np.uint8))

    def __init__(self, path: str, most: int = 2_000_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where pieces start, then the end of the data."""
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 2:
            seen = self.VISIBLE[data]
            cut[1:-2] = (data[1:-1] == 0x20) & seen[2:]
            lone = (data[1:-1] == 0x0A) & (seen[:-2] & (data[:-2] < 0x7F)) & seen[2:]
            cut[1:-2] |= lone
            cut[2:-1] |= lone
            cut[1:-1] |= self.LETTER[data[:-1]] & self.MARK[data[1:]]
        cut[bounds] = True
        cut[-1] = True
        return np.flatnonzero(cut)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in ``data``, and how many each text has."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds) - 1, np.int64)
        cuts = self._cuts(data, bounds)
        starts, ends = cuts[:-1], cuts[1:]
        hashes = span_hashes(data, starts, ends, fold=False)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > self.most:
            self._clear()
        at = np.searchsorted(self.hashes, distinct)
        missing = np.ones(len(distinct), bool)
        inside = at < len(self.hashes)
        missing[inside] = self.hashes[at[inside]] != distinct[inside]
        if missing.any():
            self._learn(data, distinct[missing], starts[first[missing]], ends[first[missing]])
            at = np.searchsorted(self.hashes, distinct)
        place = at[which]
        sizes = self.sizes[place]
        before = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(self.starts[place] - before[:-1], sizes) + np.arange(before[-1])]
        return ids, np.diff(before[np.searchsorted(starts, bounds)])

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        pieces = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        sizes, ids = [], []
        for at in range(0, len(pieces), 10_000):
            for piece in self.tokenizer.encode_batch_fast(pieces[at:at + 10_000], add_special_tokens=False):
                own = piece.ids
                sizes.append(len(own))
                ids.extend(own)
        sizes = np.array(sizes, np.int64)
        begin = len(self.ids) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.starts, self.sizes = (np.insert(old, at, new) for old, new in ((self.hashes, hashes), (self.starts, begin), (self.sizes, sizes)))
        self.ids = np.concatenate((self.ids, np.array(ids, np.uint32)))


_tokenizers: dict[str, CachedTokenizer] = {}


def _tokenizer(path: str) -> CachedTokenizer:
    """One tokenizer per worker process, so that later tasks find its cache filled.

    It keeps to the task's own core: more threads would each hold memory of their own.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _tokenizers:
        _tokenizers[path] = CachedTokenizer(path)
    return _tokenizers[path]


def _block(part: int, number: int, start: int, doc_ids: list, lengths: list[int], ids: np.ndarray) -> pa.RecordBatch:
    counts = np.bincount(ids)
    ranking = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype("<u4")
    rank = np.zeros(len(counts), np.uint32)
    rank[ranking] = np.arange(len(ranking), dtype=np.uint32)
    control, data = encode_ranks(rank[ids])
    return pa.RecordBatch.from_pydict({
        "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()), "start_in_part": [start], "n_ids": [len(ids)],
        "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())), "lengths": pa.array([lengths], pa.list_(pa.int64())),
        "ranking": [ranking.tobytes()], "control": [control.tobytes()], "data": [data.tobytes()],
    })


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, block_ids: int = BLOCK_IDS) -> None:
    """Tokenise ``docs`` (``doc_id``, ``text``) and write their ids under the new folder ``path``.

    ``tokenizer`` is the path of a byte-level BPE vocabulary that every executor can read. Each
    document ends with ``end_id``; null and empty texts hold only that. Documents lie in ascending
    ``doc_id`` order within and across files, null ids first; repeated ids keep all their rows. A text
    longer than a block forms a block of its own. An empty table gives no blocks. Further columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _tokenizer(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], np.uint32)
        doc_ids, lengths, ids, held, number, start = [], [], [], 0, 0, 0
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for first, last, data, bounds in text_blocks(batch, "text"):
                block, sizes = encoder.encode(data, bounds)
                upto = np.cumsum(sizes)
                for row, size, stop in zip(range(first, last), sizes.tolist(), upto.tolist(), strict=True):
                    if held and held + size + 1 > block_ids:
                        yield _block(part, number, start, doc_ids, lengths, np.concatenate(ids))
                        doc_ids, lengths, ids, held, number, start = [], [], [], 0, number + 1, start + held
                    doc_ids.append(names[row])
                    lengths.append(size + 1)
                    ids += [block[stop - size:stop], end]
                    held += size + 1
        if doc_ids:
            yield _block(part, number, start, doc_ids, lengths, np.concatenate(ids))

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def decode_block(ranking: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """A block's ids as 32-bit integers."""
    ranks = decode_ranks(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), n)
    return np.frombuffer(ranking, "<u4")[ranks]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files under ``path``: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens``, ``ids_crc32`` (of the ids as little-endian 32-bit integers) and ``ids``, those
    bytes themselves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, n, doc_ids, lengths, ranking, control, data = (batch.column(c)[row] for c in ("part", "start_in_part", "n_ids", "doc_ids", "lengths", "ranking", "control", "data"))
                raw = decode_block(ranking.as_py(), control.as_py(), data.as_py(), n.as_py()).tobytes()
                sizes = lengths.values.to_numpy()
                stops = np.cumsum(sizes)
                own = [raw[4 * (b - a):4 * b] for a, b in zip(sizes.tolist(), stops.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(own), pa.int32()), doc_ids.values, pa.array(start.as_py() + stops - sizes), pa.array(sizes), pa.array([zlib.crc32(x) for x in own], pa.int64()), pa.array(own, pa.binary())],
                    ["part", "doc_id", "start_in_part", "n_tokens", "ids_crc32", "ids"],
                )

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    documents = blocks.mapInArrow(run, "part int, doc_id long, start_in_part long, n_tokens long, ids_crc32 long, ids binary")
    return documents.join(offsets, "part").select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32", "ids")
