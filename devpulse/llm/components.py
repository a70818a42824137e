"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.storage import Stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node around it."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")).select("high", "low"))
    around = both.toDF("node", "other")
    least = around.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return around.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node links its smaller neighbours, and itself, to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.toDF("high", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (two columns of ids) that has a smaller node in its component to the smallest.

    Returns ``node``, ``component``. Self-links, repeated links and links with a null end change
    nothing; no links give no rows. Steps repeat until every component is a star around its smallest
    node, which takes a number of rounds logarithmic in the longest path. Each round is stored, so a
    lost executor costs one round at most.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    state = Stored(edges, "edges")
    while True:
        before = _fingerprint(state.rows)
        after = Stored(_small_star(_large_star(state.rows)), "edges")
        state.remove()
        state = after
        if _fingerprint(state.rows) == before:
            return state.rows.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.bit_xor(F.xxhash64("low", "high"))).first())
