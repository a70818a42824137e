"""Near-duplicate documents: MinHash banding, confirmed links and connected components.

1. Every document's set of word shingles gives a signature of many universal hash minima, cut into
   bands. Documents with equal sets are one representative from here on.
2. Documents that agree in a band share a bucket. A bucket never emits its pairs: each member is
   compared with one hub, the member that shares most buckets with others. Signatures decide which
   comparisons may be links; the full sets confirm them.
3. Two similar texts may share buckets of which neither is the hub. Documents whose buckets still span
   several components are therefore joined exactly: similar sets share one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.components import connected_components
from devpulse.llm.shingles import MinHash, shingle_sets
from devpulse.llm.storage import Stored
from devpulse.llm.words import mix

#: Signatures differ from the true similarity by a standard error of about 0.03; this is over five of them.
SIGNATURE_SLACK = 0.17
#: Shingles are counted in so many slots; those that share a slot only make each other look more common.
SLOTS = 1 << 20
#: Sets are held for so many documents at a time, however many rows a batch has.
SOME_ROWS = 1_000


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SOME_ROWS):
            yield batch.slice(at, SOME_ROWS)


def _binary(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def _sketches(docs: DataFrame, words: int, minhash: MinHash) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sizes, tops, signatures, keys = [], [], [], []
            for _, shingles in shingle_sets(batch, "text", words):
                signature = minhash.signature(shingles)
                sizes.append(len(shingles))
                places = np.arange(1, len(shingles) + 1, dtype=np.uint64)
                tops.append((int(mix(shingles * places).sum()) << 64 | int(shingles.sum())).to_bytes(16, "big"))
                signatures.append(signature)
                keys.append(minhash.band_keys(signature).tolist() if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tops, pa.binary()), _binary(signatures), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_hash", "signature", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_hash binary, signature binary, bands array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sets = [s for _, s in shingle_sets(batch, "text", words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _binary(sets)], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles binary")


def _links(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (``hub``, ``doc_id``) whose shingle sets are similar."""
    slack = percent / 100 - SIGNATURE_SLACK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            linked = []
            for s, t, a, b in zip(*(batch.column(c) for c in ("hub_signature", "signature", "hub_shingles", "shingles")), strict=True):
                s, t = (np.frombuffer(x.as_buffer(), np.uint32) for x in (s, t))
                similar = (s == t).mean() >= slack
                if similar:
                    a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                    common = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
                    similar = 100 * common >= percent * (len(a) + len(b) - common)
                linked.append(bool(similar))
            yield batch.select(["hub", "doc_id"]).filter(pa.array(linked, pa.bool_()))

    sides = pairs.join(members.select("doc_id", "signature", "shingles"), "doc_id")
    sides = sides.join(members.select(F.col("doc_id").alias("hub"), F.col("signature").alias("hub_signature"), F.col("shingles").alias("hub_shingles")), "hub")
    return Stored(sides.mapInArrow(run, "hub long, doc_id long"), "links").rows


def _frequencies(members: DataFrame) -> np.ndarray:
    """About how many sets hold the shingles of each slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for shingles in batch.column("shingles"):
                np.add.at(counts, np.frombuffer(shingles.as_buffer(), np.uint64) % np.uint64(SLOTS), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())], ["slot", "n"])

    found = members.select("shingles").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def _rare_pairs(members: DataFrame, frequencies: np.ndarray, percent: int) -> DataFrame:
    """All pairs of similar sets in different components, and few others, from ``doc_id``, ``component`` and ``shingles``.

    Put all shingles in one order. Sets of a and b shingles with c in common then share one of the first
    a - c + 1 and b - c + 1, and c follows from a and b for similar sets: ``percent`` of the larger one at
    least. Any order finds them; rare shingles first give fewest others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sizes, keys, left = [], [], []
            for shingles in batch.column("shingles"):
                own = np.frombuffer(shingles.as_buffer(), np.uint64)
                n = len(own)
                first = own[np.lexsort((own, frequencies[own % np.uint64(SLOTS)]))[:n - -(-n * percent // 100) + 1]]
                sizes.append(n)
                keys.append(first.view(np.int64))
                left.append(np.arange(n, n - len(first), -1))
            rows = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.int64), *keys])), batch.column("doc_id").take(pa.array(rows, pa.int64())), batch.column("component").take(pa.array(rows, pa.int64())),
                 pa.array(np.array(sizes, np.int64)[rows]), pa.array(np.concatenate([np.zeros(0, np.int64), *left]))],
                ["key", "doc_id", "component", "size", "left"],
            )

    marks = Stored(members.select("doc_id", "component", "shingles").mapInArrow(run, "key long, doc_id long, component long, size long, left long"), "marks").rows
    larger = marks.select("key", *(F.col(c).alias(f"hub_{c}") for c in ("doc_id", "component", "size", "left")))
    smaller = marks.where(F.col("left") * (100 + percent) >= F.col("size") * 2 * percent)
    pairs = smaller.join(larger, "key").where("component != hub_component and (size < hub_size or size = hub_size and doc_id < hub_doc_id)")
    enough = F.least("left", "hub_left") * (100 + percent) >= (F.col("size") + F.col("hub_size")) * percent
    return pairs.where(enough).select(F.col("hub_doc_id").alias("hub"), "doc_id").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 25, rows: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Reads ``doc_id`` and ``text``; further columns are ignored. Returns per document ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept`` (it is that
    document). Upper- and lower-case ASCII letters are equal; words are split at white space. A text
    of fewer words than a shingle is one shingle; null, empty and blank texts have none and stay
    alone. Rows with a null ``doc_id`` are left out; an id that occurs twice keeps one row. An empty
    table gives an empty result. With 25 bands of 5 minima, a pair at 0.85 shares no bucket with a
    probability of 4 in 10 million, at 0.8 of 5 in a million.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    sketches = Stored(_sketches(docs, words, MinHash(bands, rows)), "sketches").rows
    same = Stored(sketches.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("first_id")), "sets").rows
    first = same.select(F.col("first_id").alias("doc_id")).distinct()
    single = sketches.join(first, "doc_id", "left_semi")
    placed = single.select("doc_id", F.explode("bands").alias("key"))
    shared = placed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = Stored(placed.join(shared, "key").select("key", "doc_id", "n"), "buckets")
    weight = buckets.rows.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    known = single.select("doc_id", "signature").join(weight, "doc_id")
    members = Stored(known.join(_sets(docs.join(weight, "doc_id", "left_semi"), words), "doc_id").dropDuplicates(["doc_id"]), "members").rows
    placed = buckets.rows.select("key", "doc_id").join(members.select("doc_id", "weight"), "doc_id")
    hubs = placed.groupBy("key").agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("id"))).alias("top")).select("key", (-F.col("top.id")).alias("hub"))
    links = _links(placed.join(hubs, "key").where("doc_id != hub").select("hub", "doc_id").distinct(), members, percent)
    component = connected_components(links)
    known = component.withColumnRenamed("node", "doc_id")
    placed = buckets.rows.select("key", "doc_id").join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    spanning = placed.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    unsettled = Stored(placed.join(spanning, "key", "left_semi").select("doc_id", "component").distinct(), "unsettled").rows
    rest = members.join(unsettled, "doc_id")
    component = connected_components(component.union(_links(_rare_pairs(rest, _frequencies(rest), percent), members, percent)))
    whole = sketches.dropDuplicates(["doc_id"]).join(same, "set_hash", "left")
    whole = whole.join(component.withColumnRenamed("node", "first_id"), "first_id", "left")
    of = F.coalesce("component", "first_id", "doc_id")
    return whole.select("doc_id", "n_shingles", of.alias("component_id"), (of == F.col("doc_id")).alias("kept"))
