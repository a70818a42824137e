"""The trie of conversations' beginnings, with totals over every subtree.

1. Each conversation's turns, in order, give one node per prefix, named by a running hash. Nodes are grouped
   over all conversations.
2. Few nodes can have many members: at most ``TOP_NODES`` hold more than one part in so many of all prefixes.
   With the root they are the top of the trie; the subtrees below them are small and are dealt out as shards.
3. A shard reads its nodes sorted by depth, deepest first. Every node sends its totals forward to its parent
   through a priority queue that spills to disk, so a parent finds them all when its turn comes.
4. Totals of the shards' roots are added up per parent, and the top of the trie is processed in the same way.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.storage import Stored

TOP_NODES = 10_000
ROOT = hashlib.md5(b"").digest()

PREFIX = "conv_id long, depth long, node binary, parent binary, size long, last boolean"
TOTALS = "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"


class SpillingQueue:
    """A priority queue that keeps ``most`` items in memory and the others in sorted temporary files."""

    def __init__(self, most: int = 100_000) -> None:
        self.most, self.heap, self.runs, self.files = most, [], [], 0

    def push(self, item: tuple) -> None:
        if len(self.heap) >= self.most:
            file = tempfile.TemporaryFile()
            for kept in sorted(self.heap):
                pickle.dump(kept, file)
            file.seek(0)
            self.heap = []
            self.files += 1
            self._next(self.files, file)
        heapq.heappush(self.heap, item)

    def _next(self, number: int, file) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(file), number, file))
        except EOFError:
            file.close()

    def first(self) -> tuple | None:
        """The least item, which stays."""
        tops = [heap[0] for heap in (self.heap, self.runs and [self.runs[0][0]]) if heap]
        return min(tops, default=None)

    def pop(self) -> tuple:
        if self.runs and (not self.heap or self.runs[0][0] < self.heap[0]):
            item, number, file = heapq.heappop(self.runs)
            self._next(number, file)
            return item
        return heapq.heappop(self.heap)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and prefix, the empty one included."""

    def walk(rows: Iterator[tuple]) -> Iterator[tuple]:
        held = conversation = None
        for conv_id, content, size in rows:
            if held is None or conv_id != conversation:
                if held:
                    yield *held, True
                conversation, depth, node, path = conv_id, 0, ROOT, hashlib.md5()
                held = conv_id, 0, ROOT, None, 0
            yield *held, False
            path.update(content)
            depth, parent, node = depth + 1, node, path.digest()
            held = conv_id, depth, node, parent, size
        if held:
            yield *held, True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(walk(_rows(batches)), _schema(PREFIX))

    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", content.alias("content"), F.octet_length(text).cast("long").alias("size"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "content")
    return rows.select("conv_id", "content", "size").mapInArrow(run, PREFIX)


def forward_totals(nodes: Iterator[tuple], queue: SpillingQueue) -> Iterator[tuple]:
    """Totals of a forest whose nodes come deepest first, and by name within a depth.

    A node is (depth, node, parent, is_root, conv_id, n_convs, size, children, leaves, saved), the last three
    from subtrees elsewhere. A node's row leaves once its parent is reached, which tells ``parent_conv_id``;
    for roots that stays empty.
    """
    for depth, node, parent, is_root, conv_id, n_convs, size, children, leaves, saved in nodes:
        saved += (n_convs - 1) * size
        while (first := queue.first()) and first[:2] == (-depth, node):
            child = queue.pop()[2]
            children, leaves, saved = children + 1, leaves + child[-2], saved + child[-1]
            yield *child[:4], conv_id, *child[4:]
        row = node, parent, conv_id, depth, n_convs, children, leaves or 1, saved
        if is_root:
            yield *row[:4], None, *row[4:]
        else:
            queue.push((1 - depth, parent, row))


def _forward(nodes: DataFrame, in_memory: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(forward_totals(_rows(batches), SpillingQueue(in_memory)), _schema(TOTALS))

    ordered = nodes.sortWithinPartitions(F.desc("depth"), "node")
    return ordered.select("depth", "node", "parent", "is_root", "conv_id", "n_convs", "size", "children", "leaves", "saved").mapInArrow(run, TOTALS)


def _ends_hashes(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of its ``conv_id``s in ascending order, comma-joined.

    Ids are sorted and joined in blocks by many tasks, so that one node's task reads few rows.
    """

    def blocks(rows: Iterator[tuple], most: int = 10_000) -> Iterator[tuple]:
        name, ids = None, []
        for node, conv_id in rows:
            if ids and (node != name or len(ids) == most):
                yield name, ids[0], ",".join(map(str, ids))
                ids = []
            name = node
            ids.append(conv_id)
        if ids:
            yield name, ids[0], ",".join(map(str, ids))

    def hashes(rows: Iterator[tuple]) -> Iterator[tuple]:
        name = digest = None
        for node, ids in rows:
            if node == name:
                digest.update(b",")
            else:
                if digest:
                    yield name, digest.hexdigest()
                name, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        if digest:
            yield name, digest.hexdigest()

    ordered = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined = ordered.mapInArrow(lambda b: _batches(blocks(_rows(b)), _schema("node binary, first long, ids string"), 100), "node binary, first long, ids string")
    joined = joined.repartition("node").sortWithinPartitions("node", "first").select("node", "ids")
    return joined.mapInArrow(lambda b: _batches(hashes(_rows(b)), _schema("node binary, ends_sha256 string")), "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, turnless: DataFrame | None = None, top_nodes: int = TOP_NODES, in_memory: int = 100_000) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node of depth d is a distinct sequence of d first turns, compared by role and text; conversations that
    start with it are its members. ``turnless`` names further conversations (``conv_id``) that have no rows.
    Returns per node ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of its subtree), ``saved_bytes`` (text that storing
    each turn once saves in its subtree) and ``ends_sha256`` (of the comma-joined ids of members that end here).

    Turns are ordered by ``turn``, null first; rows that share a turn all stay, in an order that depends on their
    content alone. A null role or text is empty. Rows with a null ``conv_id`` are left out. Without conversations
    there is no node. Further columns are ignored. One task reads a conversation's turns, a batch at a time.
    """
    prefixes = Stored(_prefixes(turns), "prefixes").rows
    if turnless is not None:
        rest = turnless.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        prefixes = prefixes.union(Stored(rest, "turnless").rows.select("conv_id", F.lit(0), F.lit(ROOT), F.lit(None), F.lit(0), F.lit(True)))
    members = prefixes.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.first(c).alias(c) for c in ("depth", "parent", "size")))
    nodes = Stored(members.withColumns({c: F.lit(0).cast("long") for c in ("children", "leaves", "saved")}), "nodes").rows
    many = (nodes.agg(F.sum("n_convs")).first()[0] or 0) / top_nodes
    in_top = F.col("parent").isNull() | (F.col("n_convs") > many)
    top = nodes.where(in_top)
    names = F.broadcast(top.select("node"))
    shards = prefixes.join(names, "node", "left_anti").groupBy("conv_id").agg(F.min_by("node", "depth").alias("shard"))
    below = nodes.where(~in_top).join(shards, "conv_id").withColumn("is_root", F.col("node") == F.col("shard"))
    done = Stored(_forward(below.repartition("shard"), in_memory), "subtrees").rows
    roots = done.where("parent_conv_id is null")
    sums = roots.groupBy("parent").agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_bytes").alias("saved"))
    added = [F.coalesce(c, F.lit(0)).alias(c) for c in ("children", "leaves", "saved")]
    top_sums = top.drop("children", "leaves", "saved").join(sums.withColumnRenamed("parent", "node"), "node", "left").select("*", F.col("parent").isNull().alias("is_root"))
    upper = _forward(top_sums.select(*(c for c in top_sums.columns if c not in ("children", "leaves", "saved")), *added).repartition(1), in_memory)
    above = F.broadcast(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    roots = roots.join(above, "parent").withColumn("parent_conv_id", F.col("above")).select(*done.columns)
    whole = done.where("parent_conv_id is not null").union(roots).union(upper)
    ends = _ends_hashes(prefixes.where("last").select("node", "conv_id"))
    ends_here = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    return whole.join(ends, "node", "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", ends_here)
