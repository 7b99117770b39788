"""Steps that several corpus operators share: bounded broadcasts and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promosight.session import materialize

#: A side of a join is sent to every executor only if it is known to have no more rows than this.
BROADCAST_ROWS = 1_000_000


def keep_listed(rows: DataFrame, listed: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is in ``listed``, a saved table with that one column.

    A short list is sent to all executors, so that ``rows`` need not be
    shuffled; a longer one is joined by shuffling both sides.
    """
    return rows.join(broadcast_bounded(listed), column, "left_semi")


def drop_listed(rows: DataFrame, listed: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is null or not in ``listed``, joined as in :func:`keep_listed`."""
    return rows.join(broadcast_bounded(listed), column, "left_anti")


def broadcast_bounded(listed: DataFrame) -> DataFrame:
    """A saved table, to be sent to every executor if it is short.

    A longer one is joined by two plain shuffles. As neither side is then aggregated in the
    join's own stage, adaptive execution can split the rows of a frequent key.
    """
    return F.broadcast(listed) if listed.count() <= BROADCAST_ROWS else listed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that ``links`` (columns ``a`` and ``b``) lead to.

    Only nodes that have a link to another node are listed. Each round ties
    every node to the smallest one near it, first from larger to smaller
    neighbours and then among the smaller ones, so that chains shrink fast.
    Every round is saved to the checkpoint folder.
    """
    tree = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(tree)
    while True:
        both = tree.union(tree.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        tree = materialize(small.union(lowest.select("a", F.col("low").alias("b"))).distinct())
        new = _state(tree)
        if new == state:
            return tree.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                tree.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = new


def _state(tree: DataFrame) -> tuple:
    """A fingerprint that tells whether a round changed anything."""
    return tuple(tree.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
