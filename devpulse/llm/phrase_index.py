"""A positional inverted index of a corpus, phrase search over it, and contamination reports.

The index is split by documents: each stored row covers a block of them and holds, for every term in
the block, the sorted word positions where it occurs. All words of a phrase thus lie in one row, so a
search moves no postings between machines. Terms are 64-bit hashes of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.llm.storage import Stored
from devpulse.llm.words import ALNUM, row_starts, split_words, text_blocks

INDEX_SCHEMA = "rows array<long>, doc_ids array<long>, n_words array<long>, terms binary, firsts binary, positions binary"
BLOCK_BYTES = 8 << 20
#: Postings that are looked at together in one step of a search.
STEP = 1 << 20


def build_index(docs: DataFrame) -> Stored:
    """Store the postings of every word of ``docs`` (``doc_id``, ``text``).

    ASCII letters are lower-cased; words are runs of ASCII letters, digits and non-ASCII characters.
    Null and empty texts are indexed without words; rows that repeat a ``doc_id`` stay apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, end, data, bounds in text_blocks(batch, "text", BLOCK_BYTES):
                starts, _, hashes = split_words(data, bounds, ALNUM)
                order = np.argsort(hashes, kind="stable").astype(np.uint32)
                ranked = hashes[order]
                firsts = np.flatnonzero(np.concatenate((np.ones(min(1, len(ranked)), bool), ranked[1:] != ranked[:-1])))
                n = end - first
                yield pa.RecordBatch.from_pydict({
                    "rows": pa.array([range(row, row + n)], pa.list_(pa.int64())),
                    "doc_ids": pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), batch.column("doc_id").slice(first, n)),
                    "n_words": pa.array([np.diff(row_starts(bounds, starts))], pa.list_(pa.int64())),
                    "terms": [ranked[firsts].tobytes()], "firsts": [firsts.astype(np.uint32).tobytes()], "positions": [order.tobytes()],
                })
                row += n

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return Stored(docs.mapInArrow(run, INDEX_SCHEMA), "phrase-index")


@dataclass
class Phrases:
    """Windows of ``size`` words over the items of a query set; a shorter item is one window."""

    items: list[str]
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[str, str]], size: int) -> Phrases:
        batch = pa.RecordBatch.from_pydict({"text": pa.array([t for _, t in items], pa.string())})
        words, starts, sizes, owners, before = [], [], [], [], 0
        for first, _, data, bounds in text_blocks(batch, "text"):
            at, _, hashes = split_words(data, bounds, ALNUM)
            rows = row_starts(bounds, at)
            for item, (a, b) in enumerate(zip(rows[:-1], rows[1:], strict=True), first):
                own = np.arange(a, max(b - size, a) + 1) if b > a else np.zeros(0, np.int64)
                starts.append(before + own)
                sizes.append(np.full(len(own), min(size, b - a)))
                owners.append(np.full(len(own), item))
            words.append(hashes)
            before += len(hashes)
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
        return cls([i for i, _ in items], join(words, np.uint64), join(starts, np.int64), join(sizes, np.int64), join(owners, np.int64))

    def find(self, terms: np.ndarray, firsts: np.ndarray, positions: np.ndarray, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(window, start position) of every occurrence in a block's postings, rarest terms first.

        With ``slack``, each further word may stand that many places off its own.
        """
        none = np.zeros(0, np.int64)
        if not len(terms) or not len(self.starts):
            return none, none
        counts = np.diff(np.append(firsts, len(positions)))
        term = np.minimum(np.searchsorted(terms, self.words), len(terms) - 1)
        common = np.where(terms[term] == self.words, counts[term], 0)
        span = np.arange(self.sizes.max())
        inside = span < self.sizes[:, None]
        place = np.where(inside, self.starts[:, None] + span, self.starts[:, None])
        seen = np.where(inside, common[place], np.iinfo(np.int64).max)
        live = np.flatnonzero(seen.min(axis=1) > 0)
        order = np.argsort(seen[live], axis=1, kind="stable")
        n = np.int64(len(positions) + len(span) + slack + 1)
        keys = np.repeat(np.arange(len(terms), dtype=np.int64), counts) * n + positions
        load = np.cumsum(seen[live, order[:, 0]]) if len(live) else none
        found, at = [], 0
        while at < len(live):
            upto = max(at + 1, int(np.searchsorted(load, (load[at - 1] if at else 0) + STEP, "right")))
            some, offset = live[at:upto], order[at:upto]
            anchor = term[place[some, offset[:, 0]]]
            many = counts[anchor]
            which = np.repeat(np.arange(len(some)), many)
            nth = np.arange(len(which)) - np.repeat(np.cumsum(many) - many, many)
            start = positions[firsts[anchor][which] + nth].astype(np.int64) - offset[which, 0]
            for step in range(1, len(span)):
                next_word = offset[which, step]
                needed = step < self.sizes[some[which]]
                wanted = term[place[some[which], next_word]] * n + start + next_word
                hit = np.minimum(np.searchsorted(keys, wanted - slack), len(keys) - 1)
                good = ~needed | (keys[hit] >= wanted - slack) & (keys[hit] <= wanted + slack)
                which, start = which[good], start[good]
                if not len(which):
                    break
            good = start >= 0
            found.append((some[which[good]], start[good]))
            at = upto
        return tuple(np.concatenate([none, *(f[k] for f in found)]) for k in (0, 1))


def _packs(items: DataFrame, size: int, most_chars: int) -> Iterator[Phrases]:
    """The query set in packs of bounded size, held by the driver one at a time."""
    pack, held = [], 0
    for item, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id is not null and text is not null").toLocalIterator():
        if pack and held + len(text) > most_chars:
            yield Phrases.of(pack, size)
            pack, held = [], 0
        pack.append((item, text))
        held += len(text)
    if pack:
        yield Phrases.of(pack, size)


def search(index: DataFrame, items: DataFrame, size: int = 13, slack: int = 0, pack_chars: int = 1_000_000) -> DataFrame:
    """Where windows of ``size`` words of ``items`` (``item_id``, ``text``) occur in indexed documents.

    ``slack`` 0 finds exact phrases; above 0, words may stand that many places off (proximity). Returns
    ``row``, ``item_id``, ``first_word`` and ``end_word``; overlapping windows of an item are one span.
    Items go through the index in packs of ``pack_chars`` characters, so their number is not limited.
    """

    def matcher(phrases: Phrases):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    value = lambda name, kind: np.frombuffer(batch.column(name)[k].as_buffer(), kind)
                    window, start = phrases.find(value("terms", np.uint64), value("firsts", np.uint32), value("positions", np.uint32), slack)
                    bounds = np.concatenate(([0], np.cumsum(batch.column("n_words")[k].values.to_numpy())))
                    end = start + phrases.sizes[window]
                    doc = np.searchsorted(bounds, start, "right") - 1
                    whole = end <= bounds[doc + 1]
                    doc, item, start, end = doc[whole], phrases.owners[window[whole]], start[whole], end[whole]
                    order = np.lexsort((start, item, doc))
                    doc, item, start, end = doc[order], item[order], start[order], end[order]
                    new = np.ones(len(doc), bool)
                    new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])
                    opens = np.flatnonzero(new)
                    closes = np.append(opens[1:], len(doc))[:len(opens)] - 1
                    rows = batch.column("rows")[k].values.to_numpy()
                    yield pa.RecordBatch.from_pydict({
                        "row": pa.array(rows[doc[opens]], pa.int64()), "item_id": pa.array([phrases.items[i] for i in item[opens]], pa.string()),
                        "first_word": pa.array(start[opens] - bounds[doc[opens]], pa.int64()), "end_word": pa.array(end[closes] - bounds[doc[opens]], pa.int64()),
                    })

        return run

    schema = "row long, item_id string, first_word long, end_word long"
    found = [index.mapInArrow(matcher(p), schema) for p in _packs(items, size, pack_chars)]
    return reduce(DataFrame.union, found) if found else index.sparkSession.createDataFrame([], schema)


def contamination(docs: DataFrame, items: DataFrame, size: int = 13, least_percent: int = 5) -> DataFrame:
    """Per row of ``docs``, how much of it consists of passages of ``items``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of a window), ``n_items``,
    ``items_sha256`` (of the items' ids, sorted as text and joined by commas) and ``contaminated``: at
    least ``least_percent`` of the words are hit. Texts without words are never contaminated; empty
    tables of documents give an empty result, and without items nothing is hit.
    """
    index = build_index(docs).rows
    rows = index.select(F.inline(F.arrays_zip(F.col("rows").alias("row"), F.col("doc_ids").alias("doc_id"), F.col("n_words").alias("n_words")))).toDF("row", "doc_id", "n_words")
    earlier = Window.partitionBy("row").orderBy("first_word", "end_word").rowsBetween(Window.unboundedPreceding, -1)
    spans = search(index, items, size).withColumn("covered", F.coalesce(F.max("end_word").over(earlier), F.lit(0)))
    spans = spans.withColumn("new", F.greatest(F.lit(0), F.col("end_word") - F.greatest("first_word", "covered")))
    hits = spans.groupBy("row").agg(F.sum("new").alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return rows.join(hits, "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (100 * n_hit >= least_percent * F.col("n_words"))).alias("contaminated"),
    )
