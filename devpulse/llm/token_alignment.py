"""Alignment of two tokenizers' tokens over the same texts, and how often their tokens meet.

1. Texts are encoded by both vocabularies. In a batch, documents lie one after another on one axis of bytes,
   so a token's start names its document and its place. ``merge_asof`` finds the token of the other side that
   covers each start; both directions together give every overlap once. Ends that both sides share cut the
   tokens into groups.
2. How often two ids meet is counted over all documents.
3. Documents look their own pairs up in the frequent part of those counts, which every task holds; its size is
   bounded. The rare rest is joined, so no join key is common to many documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.storage import Stored
from devpulse.llm.token_files import CachedTokenizer
from devpulse.llm.words import text_blocks

#: Stands for a piece of text that its tokens do not spell.
LOST = 0xFFFFFFFF
#: Bytes of text that are aligned at a time; a longer document is aligned on its own.
BLOCK_BYTES = 1 << 20
#: Pairs of ids whose counts every task holds.
FREQUENT_PAIRS = 1_000_000

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"


class _Spelling:
    """Encodes pieces of text for a cache and checks that their tokens spell them."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], spelled: list[bytes]) -> None:
        self.encode, self.spelled = encode, spelled

    def encode_batch_fast(self, pieces: list[str], add_special_tokens: bool) -> Iterator[SimpleNamespace]:
        for piece, ids in zip(pieces, self.encode(pieces), strict=True):
            right = b"".join([self.spelled[i] for i in ids]) == piece.encode()
            yield SimpleNamespace(ids=ids if right else [LOST])


class BytePieces(CachedTokenizer):
    """A byte-level BPE vocabulary; names of special tokens inside texts are plain text."""

    def __init__(self, path: str, most: int = 500_000) -> None:
        super().__init__(path, most)
        own = self.tokenizer
        own.encode_special_tokens = True
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        tokens = [own.id_to_token(i) for i in range(own.get_vocab_size())]
        self.spelled = [bytes(byte[c] for c in token) for token in tokens]
        self.tokenizer = _Spelling(lambda pieces: [e.ids for e in own.encode_batch_fast(pieces, add_special_tokens=False)], self.spelled)


class SpacedPieces(CachedTokenizer):
    """A sentencepiece vocabulary, which puts a blank before every text.

    Texts come with that blank. They are cut before every run of blanks, as no token spans what
    precedes one.
    """

    def __init__(self, path: str, most: int = 500_000) -> None:
        from sentencepiece import SentencePieceProcessor

        own = SentencePieceProcessor(model_file=path)
        names = [own.id_to_piece(i) for i in range(own.get_piece_size())]
        self.spelled = [bytes([int(n[3:5], 16)]) if own.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        if any(b" " in spelled.lstrip(b" ") for spelled in self.spelled):
            raise ValueError("a token of this vocabulary holds a blank behind a character")
        blank = [own.piece_to_id("▁")]
        self.tokenizer = _Spelling(lambda pieces: [ids or blank for ids in own.encode([p[1:] for p in pieces], num_threads=1)], self.spelled)
        self.most = most
        self._clear()

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        cut[bounds] = True
        cut[-1] = True
        return np.flatnonzero(cut)


class Side:
    """One vocabulary's tokens over the bytes of a block of texts."""

    def __init__(self, tokenizer: CachedTokenizer) -> None:
        self.tokenizer = tokenizer
        self.bytes = np.array([len(s) for s in tokenizer.spelled])
        width = len(str(len(self.bytes)))
        self.digits = np.frombuffer("".join(str(i).rjust(width, "\0") for i in range(len(self.bytes))).encode(), np.uint8).reshape(-1, width)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Encode the texts; returns which of them have tokens that spell them."""
        self.ids, self.sizes = self.tokenizer.encode(data, bounds)
        whole = self.sizes > 0
        whole[np.repeat(np.arange(len(self.sizes)), self.sizes)[self.ids == LOST]] = False
        return whole

    def place(self, whole: np.ndarray) -> None:
        """Drop the other texts' tokens and lay the rest out on one axis of bytes."""
        self.ids = self.ids[np.repeat(whole, self.sizes)].astype(np.int64)
        self.sizes = np.where(whole, self.sizes, 0)
        self.ends = np.cumsum(self.bytes[self.ids])
        self.starts = self.ends - self.bytes[self.ids]

    def starts_frame(self, name: str) -> pd.DataFrame:
        return pd.DataFrame({"at": self.starts, name: np.arange(len(self.ids))})


def overlaps(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of tokens of both sides that share a byte, as places among their side's tokens."""
    left, right = a.starts_frame("a"), b.starts_frame("b")
    under, over = pd.merge_asof(left, right, on="at"), pd.merge_asof(right, left, on="at")
    over = over[over["at"].to_numpy() != a.starts[over["a"].to_numpy()]]
    return np.concatenate((under["a"], over["a"])), np.concatenate((under["b"], over["b"]))


def _groups(a: Side, b: Side) -> tuple[np.ndarray, list[str]]:
    """Groups per text, and the hash of how they are written: ``a1,a2|b1;a3|b2,b3``."""
    last = [np.isin(a.ends, b.ends, assume_unique=True), np.isin(b.ends, a.ends, assume_unique=True)]
    group = [np.cumsum(x) - x for x in last]
    upto = [np.concatenate(([0], np.flatnonzero(x) + 1)) for x in last]
    place = [np.arange(len(a.ids)) + upto[1][group[0]], np.arange(len(b.ids)) + upto[0][group[1] + 1]]
    width = max(a.digits.shape[1], b.digits.shape[1])
    text = np.zeros((len(a.ids) + len(b.ids), width + 1), np.uint8)
    for side, where, ends, mark in zip((a, b), place, last, b"|;", strict=True):
        text[where, :side.digits.shape[1]] = side.digits[side.ids]
        text[where, width] = np.where(ends, mark, ord(","))
    stops = np.cumsum(a.sizes + b.sizes)
    held = a.sizes > 0
    text[stops[held] - 1, width] = 0
    used = text != 0
    written, chars = text[used].tobytes(), np.concatenate(([0], np.cumsum(used.sum(1))))
    bounds = chars[np.concatenate(([0], stops))].tolist()
    hashes = [hashlib.sha256(written[x:y]).hexdigest() if y > x else "" for x, y in zip(bounds, bounds[1:])]
    return np.diff(np.concatenate(([0], np.cumsum(last[0])))[np.concatenate(([0], np.cumsum(a.sizes)))]), hashes


_sides: dict[tuple[str, str], tuple[Side, Side]] = {}


def _both_sides(a_path: str, b_path: str) -> tuple[Side, Side]:
    """One pair of tokenizers per worker process, so that later tasks find their caches filled."""
    if (a_path, b_path) not in _sides:
        _sides[a_path, b_path] = Side(BytePieces(a_path)), Side(SpacedPieces(b_path))
    return _sides[a_path, b_path]


def _aligned(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _both_sides(a_path, b_path)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, end, data, bounds in text_blocks(batch, "text", BLOCK_BYTES):
                whole = a.encode(data, bounds) & b.encode(data, bounds)
                a.place(whole)
                b.place(whole)
                n_groups, hashes = _groups(a, b)
                one, other = overlaps(a, b)
                text = np.repeat(np.arange(end - first), a.sizes)[one]
                space = len(a.bytes) * len(b.bytes)
                met, times = np.unique(text * space + a.ids[one] * len(b.bytes) + b.ids[other], return_counts=True)
                cut = np.searchsorted(met, np.arange(end - first + 1) * space).tolist()
                pairs, times = (met % space).astype("<i8"), times.astype("<i4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + end - first)), batch.column("doc_id").slice(first, end - first), pa.array(a.sizes), pa.array(b.sizes), pa.array(n_groups),
                     pa.array(np.bincount(text, minlength=end - first)), pa.array(hashes), *(pa.array([x[i:j].tobytes() for i, j in zip(cut, cut[1:])], pa.binary()) for x in (pairs, times))],
                    ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
                )
                row += end - first

    return docs.mapInArrow(run, ALIGNED)


def _joined(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _pair_counts(aligned: DataFrame, most: int = 2_000_000) -> DataFrame:
    """How many links hold each pair of ids; tasks add up their own pairs first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            both = np.concatenate((pairs, _joined(batch.column("pairs"), "<i8")))
            added = np.concatenate((times, _joined(batch.column("times"), "<i4")))
            pairs, which = np.unique(both, return_inverse=True)
            times = np.zeros(len(pairs), np.int64)
            np.add.at(times, which, added)
            if len(pairs) > most:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "n"])
                pairs, times = pairs[:0], times[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "n"])

    return aligned.select("pairs", "times").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs, counts and marks of the best, for the most frequent pairs: whole powers of two of counts, ``most`` pairs at most."""
    power = F.floor(F.log2("n"))
    held, least = 0, 64
    for found, n in sorted(counts.groupBy(power).count().collect(), reverse=True):
        held += n
        if held > most:
            break
        least = found
    table = counts.where(power >= least).toArrow().sort_by("pair")
    return tuple(table[c].to_numpy() for c in ("pair", "n", "best"))


def align_tokens(docs: DataFrame, a_path: str, b_path: str, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Align the tokens of a byte-level BPE vocabulary (A) with those of a sentencepiece vocabulary (B).

    Reads ``doc_id`` and ``text``; further columns are ignored. A sees each text behind a blank, which B adds by
    itself. Returns per row ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups``, the smallest stretches that both
    sides cut out; ``n_links``, pairs of tokens that overlap; ``n_best``, links whose two ids meet as often as B's
    id meets any; ``count_sum``, over the links, how often their ids meet in all documents; and ``groups_sha256``
    of the groups written as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that one side's tokens do not
    spell, have no tokens: all counts are 0 and the hash is empty. Repeated rows and ids all stay and all count.
    An empty table gives an empty result. A text is aligned in memory as a whole.
    """
    text = F.when(F.length("text") > 0, F.concat(F.lit(" "), F.col("text").cast("string"))).otherwise("")
    aligned = Stored(_aligned(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")), a_path, b_path), "aligned").rows
    b_ids = len(_both_sides(a_path, b_path)[1].bytes)
    totals = Stored(_pair_counts(aligned).withColumn("b", F.col("pair") % b_ids), "pair-totals").rows
    counts = Stored(totals.join(totals.groupBy("b").agg(F.max("n").alias("top")), "b").select("pair", "n", (F.col("n") == F.col("top")).alias("best")), "pair-counts").rows
    known = docs.sparkSession.sparkContext.broadcast(_frequent(counts, frequent_pairs))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = known.value
        for batch in batches:
            own, times = _joined(batch.column("pairs"), "<i8"), _joined(batch.column("times"), "<i4").astype(np.int64)
            bounds = np.concatenate(([0], np.cumsum([len(x.as_buffer()) // 8 for x in batch.column("pairs")]))).astype(np.int64)
            at = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
            found = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
            sums = []
            for value in (best, n):
                parts = np.zeros(len(own) + 1, np.int64)
                parts[1:][found] = times[found] * value[at[found]]
                sums.append(pa.array(np.diff(np.cumsum(parts)[bounds])))
            rare = np.concatenate(([0], np.cumsum(~found)))[bounds].astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(rare), pa.array(x[~found])) for x in (own, times)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *sums, *lists], [*kept, "n_best", "count_sum", "rare", "rare_times"])

    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    schema = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long, rare array<long>, rare_times array<long>"
    scored = Stored(aligned.mapInArrow(look_up, schema), "scored").rows
    rare = scored.where(F.size("rare") > 0).select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("x")).select("row", F.col("x.rare").alias("pair"), F.col("x.rare_times").alias("times"))
    more = rare.join(counts, "pair").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    total = [(F.col(c) + F.coalesce(more_c, F.lit(0))).alias(c) for c, more_c in (("n_best", "more_best"), ("count_sum", "more_sum"))]
    return scored.join(more, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *total, "groups_sha256")
