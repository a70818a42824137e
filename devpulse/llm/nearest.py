"""Approximate nearest neighbours by learned partitions.

On a bounded sample, a neighbour graph is cut into balanced parts with few edges between them, and a
small classifier learns which part a vector belongs to. It then places every vector of the table, and
sends each query to its most probable parts, whose vectors are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.llm.storage import Stored

#: Vectors of a part that one task compares at a time.
GROUP_ROWS = 4096


def neighbour_graph(unit: np.ndarray, k: int, step: int = 64) -> np.ndarray:
    """The ``k`` nearest other rows of each row of a sample of unit vectors, ``step`` rows at a time."""
    near = []
    for at in range(0, len(unit), step):
        scores = unit[at:at + step] @ unit.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -2
        near.append(np.argpartition(scores, len(unit) - k, axis=1)[:, -k:].copy())
    return np.concatenate(near)


def balanced_parts(unit: np.ndarray, near: np.ndarray, parts: int, slack: float = 0.1) -> np.ndarray:
    """Cut a neighbour graph into parts of nearly equal size.

    Halving along the widest direction gives a start. Rows then move to the part that holds most of
    their neighbours while it has room, as long as that leaves fewer neighbours apart.
    """
    part = np.zeros(len(unit), np.int64)
    count = 1
    while count < parts:
        for p in range(count):
            own = np.flatnonzero(part == p)
            if len(own) > 1:
                centred = unit[own] - unit[own].mean(axis=0)
                along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
                part[own[np.argsort(along, kind="stable")[len(own) // 2:]]] = p + count
        count *= 2
    room = int(np.ceil((1 + slack) * len(unit) / count))
    rows = np.repeat(np.arange(len(unit)), near.shape[1])
    apart = len(rows) + 1
    while (now := int((part[near] != part[:, None]).sum())) < apart:
        apart, kept = now, part.copy()
        votes = np.bincount(rows * count + part[near.ravel()], minlength=len(unit) * count).reshape(-1, count)
        votes += np.bincount(near.ravel() * count + part[rows], minlength=len(unit) * count).reshape(-1, count)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(len(unit)), best] - votes[np.arange(len(unit)), part]
        sizes = np.bincount(part, minlength=count)
        for row in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            if sizes[best[row]] < room:
                sizes[part[row]] -= 1
                sizes[best[row]] += 1
                part[row] = best[row]
    return kept


@dataclass
class Router:
    """A softmax classifier from unit vectors to parts."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, unit: np.ndarray, near: np.ndarray, part: np.ndarray, parts: int, tolerance: float = 1e-4) -> Router:
        """Learn the parts of each row and its neighbours, by gradient steps until the loss settles."""
        wanted = np.zeros((len(unit), parts))
        np.add.at(wanted, (np.repeat(np.arange(len(unit)), near.shape[1] + 1), np.column_stack((part, part[near])).ravel()), 1 / (near.shape[1] + 1))
        x = np.column_stack((unit, np.ones(len(unit))))
        w, speed, last, loss = np.zeros((x.shape[1], parts)), 0.0, np.inf, 1e9
        while last - loss > tolerance:
            last = loss
            for _ in range(20):
                scores = x @ w
                scores -= scores.max(axis=1, keepdims=True)
                log_chance = scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))
                speed = 0.9 * speed + x.T @ (np.exp(log_chance) - wanted) / len(x)
                w = w - 4.0 * speed
            loss = -float((wanted * log_chance).sum() / len(x))
        return cls(w[:-1], w[-1])

    def order(self, unit: np.ndarray) -> np.ndarray:
        """Parts from most to least probable."""
        return np.argsort(-(unit @ self.weights + self.bias), axis=1, kind="stable")


def _rows(column: pa.Array) -> np.ndarray:
    """A matrix from an Arrow column of equally long lists, without a Python object per number."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column]) if len(column) else np.zeros((0, 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def train_router(vectors: DataFrame, parts: int, most_rows: int = 8_000, neighbours: int = 10) -> Router | None:
    """Fit on at most ``most_rows`` distinct vectors, chosen by a hash of their id; None if too few."""
    sample = vectors.orderBy(F.xxhash64("first_id"), "first_id").limit(most_rows).select("embedding").toArrow().column("embedding").combine_chunks()
    if len(sample) <= 2 * parts:
        return None
    unit = _unit(_rows(sample))
    near = neighbour_graph(unit, min(neighbours, len(unit) - 1))
    return Router.fit(unit, near, balanced_parts(unit, near, parts), parts)


def _routed(vectors: DataFrame, router: Router | None, probes: int) -> DataFrame:
    """One row per vector and part, for its ``probes`` most probable parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            routes = router.order(_unit(_rows(batch.column("embedding"))))[:, :probes] if router and n else np.zeros((n, 1), np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(routes.tolist(), pa.list_(pa.int32()))], [*batch.schema.names, "routes"])

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema), "routes array<int>"])
    return vectors.mapInArrow(run, schema).withColumn("part", F.explode("routes")).drop("routes")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, parts: int = 32, probes: int = 22) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, but itself.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` has ``query_id``, ids of that table. Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score``, ties to the smaller id. Vectors that are null, zero
    or hold null or non-finite components take no part. Equal vectors are compared once: of each such
    group only the ``k`` + 1 smallest ids can be among the nearest. More ``parts`` (a power of two) suit
    larger tables, more ``probes`` find more. Vectors must have one length.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(values, lambda v: v != 0)
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding")).where(F.col("vec_id").isNotNull() & finite)
    usable = usable.withColumn("embedding", F.transform("embedding", lambda v: v + F.lit(0.0))).withColumn("digest", F.xxhash64("embedding"))
    first = Window.partitionBy("digest", "embedding").orderBy("vec_id")
    few = usable.distinct().withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    groups = Stored(few.groupBy("digest", "embedding").agg(F.min("vec_id").alias("first_id"), F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors").rows
    asked = usable.join(queries.select(F.col("query_id").alias("vec_id")).distinct(), "vec_id", "left_semi")
    asked = Stored(asked.join(groups.select("digest", "embedding", "first_id"), ["digest", "embedding"]).select(F.col("vec_id").alias("query_id"), "first_id").distinct(), "queries").rows
    router = train_router(groups, parts)
    placed = Stored(_routed(groups.select("first_id", "embedding", "ids"), router, 1), "placed").rows
    sizes = placed.groupBy("part").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("pieces"))
    placed = placed.join(sizes, "part").withColumn("piece", F.pmod(F.xxhash64("first_id"), F.col("pieces")).cast("int")).select("part", "piece", "first_id", "embedding", "ids")
    sought = _routed(groups.join(asked.select("first_id").distinct(), "first_id", "left_semi").select("first_id", "embedding"), router, probes)
    sought = sought.join(sizes.toDF("part", "last"), "part").select("part", F.explode(F.sequence(F.lit(0), F.col("last") - 1)).alias("piece"), "first_id", "embedding")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            ours, theirs = _matrix(left.embedding), _matrix(right.embedding)
            lengths, width = np.linalg.norm(theirs, axis=1), min(k + 1, len(right))
            firsts, ids = right.first_id.to_numpy(), right.ids.to_numpy()
            for query, vector in zip(left.first_id, ours, strict=True):
                scores = np.einsum("ij,j->i", theirs, vector) / (lengths * np.linalg.norm(vector))
                least = np.partition(scores, len(scores) - width)[len(scores) - width]
                close = np.flatnonzero(scores >= least)
                close = close[np.lexsort((firsts[close], -scores[close]))]
                best = sorted((-scores[c], int(i)) for c in close for i in ids[c])[:k + 1]
                found += [(query, i, -s) for s, i in best]
        return pd.DataFrame(found, columns=["first_id", "vec_id", "score"])

    pairs = sought.groupBy("part", "piece").cogroup(placed.groupBy("part", "piece")).applyInPandas(compare, "first_id long, vec_id long, score double")
    best = Window.partitionBy("first_id").orderBy(F.desc("score"), "vec_id")
    pairs = pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    answers = asked.join(pairs, "first_id").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
