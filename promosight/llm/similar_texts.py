"""Exact similarity join of texts on their sets of word shingles.

Two texts are linked when their sets' Jaccard similarity reaches a threshold.
Such texts must share a token among the first few of each under *any* order of
all shingles. Several random orders are used:

1. The more first shingles are taken, the more of them partners must share. A text
   that shares fewer with all other texts together has no partner, and drops out
   before anything is compared.
2. The texts left meet in cells: every shingle among the first under one order
   leads to the smallest key that has it, so a group of near copies gathers in a
   few cells instead of one for each shingle.
3. In a cell only pairs that also share a first shingle under the other orders
   are compared in full. Large cells are split into blocks, and each block
   returns a spanning forest of its links, never all pairs.

Texts with equal sets count as one until the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promosight.llm.shared import broadcast_bounded, connected_components, keep_listed
from promosight.llm.words import gram_hashes, mix, split_words
from promosight.session import materialize

#: Odd factors; each gives another order of all shingles.
ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Share of its shingles that a set may leave out of the first ones, so as to skip its least common cells.
SKIP_PERCENT = 3
#: Texts of a cell that are compared at a time.
BLOCK = 1000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct shingle hashes of each text that has words."""
    for piece in split_words(texts, fold_case=True):
        grams = gram_hashes(piece.hashes, size)
        for i in range(len(piece)):
            start, stop = piece.offsets[i], piece.offsets[i + 1]
            if stop - start >= size:
                yield piece.first + i, np.unique(grams[start:stop - size + 1])
            elif stop > start:
                yield piece.first + i, gram_hashes(piece.hashes[start:stop], int(stop - start)) ^ np.uint64(stop - start)


def set_key(shingles: np.ndarray) -> int:
    """A key that equal sets share."""
    return int(mix(mix(shingles + np.uint64(len(shingles))).sum(keepdims=True)).view(np.int64)[0])


def may_differ(n: int, percent: int) -> int:
    """How many of ``n`` shingles may be missing from a partner."""
    return n - -(-percent * n // 100)


def may_skip(n: int) -> int:
    """How many of its first shingles a set of ``n`` may leave out when it is sent to cells."""
    return SKIP_PERCENT * n // 100


def first_shingles(shingles: np.ndarray, order: int, percent: int, spare: int = 0) -> np.ndarray:
    """The first shingles under an order; partners share at least ``spare`` and one more of them."""
    count = min(may_differ(len(shingles), percent) + 1 + spare, len(shingles))
    return shingles[np.argpartition(mix(shingles * np.uint64(order)), count - 1)[:count]]


def _profiles(documents: DataFrame, size: int, id_column: str) -> DataFrame:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for row, shingles in shingle_sets(batch.column(1), size):
                counts[row], keys[row] = len(shingles), set_key(shingles)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), pa.array(keys, mask=counts == 0)],
                                             names=[id_column, "n_shingles", "set"])

    return documents.select(id_column, "text").mapInArrow(
        profile, f"`{id_column}` {documents.schema[id_column].dataType.simpleString()}, n_shingles long, set long")


def _without_partner(documents: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Sets that share too few of their first shingles with others to have a partner.

    With ``may_differ(n)`` more first shingles than needed, partners share one more
    than the smaller of them has spare; it has ``percent`` hundredths of ``n`` at least.
    """
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, keys = [], []
            for _, own in shingle_sets(batch.column(0), size):
                shingles.append(first_shingles(own, ORDERS[0], percent, may_differ(len(own), percent)))
                keys.append(np.full(len(shingles[-1]), set_key(own)))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingles).view(np.int64)), pa.array(np.concatenate(keys))],
                                                 names=["shingle", "set"])

    owned = (documents.select("text").mapInArrow(first, "shingle long, set long")
             .groupBy("shingle").agg(F.min("set").alias("set"), F.max("set").alias("last")).where("set = last")
             .groupBy("set").agg(F.count("*").alias("own")))
    n, least = F.col("n_shingles"), F.ceil(F.col("n_shingles") * percent / 100)
    used = F.least(2 * (n - least) + 1, n)
    return owned.join(sets, "set").where(used - F.col("own") <= least - F.ceil(least * percent / 100)).select("set")


def _set_rows(documents: DataFrame, size: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [(set_key(s), s.tobytes()) for _, s in shingle_sets(batch.column(0), size)]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in own], pa.int64()), pa.array([s for _, s in own], pa.binary())],
                                             names=["set", "shingles"])

    return documents.select("text").mapInArrow(rows, "set long, shingles binary")


def _cells(rows: DataFrame, percent: int) -> DataFrame:
    """The cells (smallest set with a first shingle in common) that each set belongs to, if others do too.

    A set skips the cells that only a few of its first shingles lead to. To lose
    no pair, more first shingles are used: as many as both partners may skip, the
    other one being larger by no more than the threshold allows.
    """
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            sets = [np.frombuffer(s.as_py(), np.uint64) for s in batch.column(1)]
            found = [first_shingles(s, ORDERS[0], percent, may_skip(len(s)) + SKIP_PERCENT * len(s) // percent) for s in sets]
            if found:
                sizes = [len(f) for f in found]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(keys, sizes)),
                                                  pa.array(np.repeat([may_skip(len(s)) for s in sets], sizes))],
                                                 names=["shingle", "set", "skip"])

    pairs = materialize(rows.mapInArrow(first, "shingle long, set long, skip long"))
    smallest = pairs.groupBy("shingle").agg(F.min("set").alias("cell"), F.max("set").alias("last")).where("cell < last")
    uses = pairs.join(smallest.drop("last"), "shingle").groupBy("set", "cell").agg(F.count("*").alias("uses"), F.first("skip").alias("skip"))
    upto = F.sum("uses").over(Window.partitionBy("set").orderBy("uses", "cell"))
    return materialize(uses.withColumn("upto", upto).where("upto > skip").select("cell", "set"))


def linked_in_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets reach the threshold, as a square table.

    Only rows with a partner under every order are compared in full.
    """
    meet = np.ones((len(sets), len(sets)), dtype=bool)
    for order in ORDERS[1:]:
        meet &= shared_counts([first_shingles(s, order, percent) for s in sets]) > 0
    np.fill_diagonal(meet, False)
    rows = np.flatnonzero(meet.any(axis=1))
    linked = np.zeros_like(meet)
    if len(rows):
        both = shared_counts([sets[i] for i in rows])
        sizes = np.array([len(sets[i]) for i in rows])
        either = sizes[:, None] + sizes[None, :] - both
        linked[np.ix_(rows, rows)] = (100 * both >= percent * either) & meet[np.ix_(rows, rows)]
    return linked


def shared_counts(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Size of the intersection of every two sets, by products of slices of their membership table."""
    values, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = uses > 1
    place = np.cumsum(common) - 1
    use = common[column]
    row, column = row[use], place[column[use]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(common.sum()), width):
        lo, hi = np.searchsorted(column, [start, start + width])
        table = np.zeros((len(sets), min(width, int(common.sum()) - start)), dtype=np.float32)
        table[row[lo:hi], column[lo:hi] - start] = 1
        out += table @ table.T
    out = out.astype(np.int64)
    np.fill_diagonal(out, [len(s) for s in sets])
    return out


def spanning_forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """For every row but the first of its connected group, a pair with that first row."""
    left, forest = np.ones(len(linked), dtype=bool), []
    for root in range(len(linked)):
        if not left[root]:
            continue
        left[root] = False
        edge = np.array([root])
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & left)
            left[edge] = False
            forest += [(int(i), root) for i in edge]
    return forest


def _links(cells: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Links between sets of one cell, block by block."""
    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (cells.join(sizes, "cell").withColumn("own", own).withColumn("other", other)
             .select("set", "cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    dealt = dealt.join(rows, "set").repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(group: dict) -> pa.RecordBatch:
            keys = list(group)
            forest = spanning_forest(linked_in_block(list(group.values()), percent)) if len(keys) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([keys[a] for a, _ in forest], pa.int64()),
                                               pa.array([keys[b] for _, b in forest], pa.int64())], names=["a", "b"])

        now, group = None, {}
        for batch in batches:
            for cell, i, j, key, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (cell, i, j) != now:
                    yield links(group)
                    now, group = (cell, i, j), {}
                group[key] = np.frombuffer(shingles, np.uint64)
        yield links(group)

    return dealt.select("cell", "i", "j", "set", "shingles").mapInArrow(compare, "a long, b long")


def similar_groups(documents: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of at least ``percent`` hundredths.

    A text's set holds its distinct runs of ``size`` words, with A-Z lower-cased;
    a shorter text's whole word sequence is its only member. Returns the id,
    ``n_shingles`` and ``component_id``, the smallest id that links lead to.
    Texts without words, null texts among them, have 0 shingles and no links. Rows
    with a null id are linked with nothing and have a null ``component_id``.
    Repeated rows are returned as often as they come.
    """
    profile = materialize(_profiles(documents, size, id_column))
    sets = (profile.where(F.col("set").isNotNull() & F.col(id_column).isNotNull())
            .groupBy("set").agg(F.min(id_column).alias("first"), F.max(id_column).alias("last"), F.first("n_shingles").alias("n_shingles")))
    left = materialize(sets.join(_without_partner(documents, sets, size, percent), "set", "left_anti"))
    texts = keep_listed(documents.select(F.col(id_column).alias("first"), "text"), left.select("first").distinct(), "first")
    rows = materialize(_set_rows(texts, size).dropDuplicates(["set"]))
    groups = connected_components(_links(_cells(rows, percent), rows, percent))
    named = sets.join(groups, sets["set"] == groups["node"]).select("set", "first", "component")
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(lowest, "component").select("set", "component_id")
    shared = (sets.join(named, "set", "left").where("component_id is not null or first <> last")
              .select("set", F.coalesce("component_id", "first").alias("component_id")))
    return (profile.join(broadcast_bounded(materialize(shared)), "set", "left")
            .select(id_column, "n_shingles", F.when(F.col(id_column).isNotNull(), F.coalesce("component_id", id_column)).alias("component_id")))
