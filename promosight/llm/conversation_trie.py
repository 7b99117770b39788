"""The prefix trie of a conversation corpus: what do conversations share, and what would caching it save?

A node stands for a sequence of first turns, and every conversation that starts with
it is a member. Conversations are sorted by the digests of their turns, so that each
task holds a stretch of the trie in depth-first order. It cuts the stretch into shards of
bounded size and writes each shard's trie as balanced parentheses. A node's closing
parenthesis, found through the least excess of blocks, delimits its subtree;
the pairs ``()`` in between are its leaves, and running sums over the nodes
give members and savings. Where two shards meet, the turns that both sides have in
common (their shared spine) appear in both, and these few nodes are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promosight.llm.shared import BROADCAST_ROWS
from promosight.session import materialize, work_path

#: Bytes of a turn's digest.
DIGEST = 16
#: A shard is closed once it holds so many turns.
SHARD_TURNS = 400_000

SUMS = ("n_convs", "n_children", "n_leaves", "saved_chars")
ROWS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), *((c, pa.int64()) for c in SUMS),
                  ("ends_sha256", pa.string()), ("spine", pa.binary()), ("parent_spine", pa.binary()), ("ends", pa.string())])
ROW_TYPES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, "
             "ends_sha256 string, spine binary, parent_spine binary, ends string")


class Parentheses:
    """Balanced parentheses (1 opens, 0 closes) with the least excess of each block, of blocks of blocks and so on."""

    WIDTH = 16

    def __init__(self, bits: np.ndarray):
        self.opens = np.flatnonzero(bits)
        self.levels = [np.cumsum(np.where(bits, 1, -1))]
        while len(self.levels[-1]) > self.WIDTH:
            blocks = np.append(self.levels[-1], np.full(-len(self.levels[-1]) % self.WIDTH, len(bits)))
            self.levels.append(blocks.reshape(-1, self.WIDTH).min(axis=1))

    def find_close(self) -> np.ndarray:
        """Where each opening parenthesis, in order, is closed: the first later place with less excess."""
        excess, found = self.levels[0][self.opens], []
        query, at = np.arange(len(self.opens)), self.opens + 1
        for least in self.levels:  # up: search the rest of the block, then the blocks after it
            here, above = [], []
            while len(query):
                hit = least[at] < excess[query]
                here.append((query[hit], at[hit]))
                query, at = query[~hit], at[~hit] + 1
                ended = at % self.WIDTH == 0
                above.append((query[ended], at[ended] // self.WIDTH))
                query, at = query[~ended], at[~ended]
            found.append(here)
            query, at = _joined(above)
        for least, here in zip(reversed(self.levels), reversed(found), strict=True):  # down: to the first place in a block
            at = at * self.WIDTH
            while (more := least[at] >= excess[query]).any():
                at += more
            query, at = _joined([(query, at), *here])
        return at[np.argsort(query)]


def _joined(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if not pairs:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(map(np.concatenate, zip(*pairs, strict=True)))


def common_turns(a: bytes, b: bytes) -> int:
    """How many first turns two conversations, given as joined digests, have in common."""
    n = min(len(a), len(b)) // DIGEST
    x, y = (np.frombuffer(v, np.uint8, n * DIGEST).reshape(n, DIGEST) for v in (a, b))
    unlike = (x != y).any(axis=1)
    return int(unlike.argmax()) if unlike.any() else n


@dataclass
class Shard:
    """Consecutive conversations in sorted order.

    ``turns`` has the digest of every turn, as rows of two numbers, and ``chars`` its
    characters; conversation ``i`` owns turns ``offsets[i]`` to ``offsets[i + 1]``. ``before`` and
    ``after`` are the turns in common with the conversation before and after the shard, -1 if there is none.
    """

    conv: np.ndarray
    offsets: np.ndarray
    turns: np.ndarray
    chars: np.ndarray
    before: int
    after: int

    def shared_with_last(self, lengths: np.ndarray) -> np.ndarray:
        """The turns that each conversation has in common with the one before it in the shard."""
        both = np.minimum(lengths[1:], lengths[:-1])
        owner = np.repeat(np.arange(len(both)), both)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(both) - both, both)
        same = (self.turns[self.offsets[owner] + place] == self.turns[self.offsets[owner + 1] + place]).all(axis=1)
        out = both.copy()
        np.minimum.at(out, owner[~same], place[~same])
        return out

    def nodes(self) -> pa.RecordBatch:
        """A row for each node that lies in the shard, complete unless it is on a shared spine."""
        lengths = np.diff(self.offsets)
        shared = self.shared_with_last(lengths)
        opened = np.append(lengths[0] + 1, lengths[1:] - shared)
        closed = np.append(lengths[:-1] - shared, lengths[-1] + 1)
        bits = np.repeat(np.tile([1, 0], len(lengths)), np.column_stack([opened, closed]).ravel())
        trie = Parentheses(bits)
        close, n = trie.find_close(), len(trie.opens)
        depth, stop = trie.levels[0][trie.opens] - 1, np.arange(n) + (close - trie.opens + 1) // 2
        first = np.repeat(np.arange(len(lengths)), opened)
        chars = np.where(depth > 0, np.append(self.chars, 0)[self.offsets[first] + depth - 1], 0)

        end_node = np.cumsum(opened) - 1
        members = _summed(np.bincount(end_node, minlength=n), stop)
        least = np.minimum.reduceat(np.append(self.conv, np.iinfo(np.int64).max), np.column_stack([first, first + members]).ravel())[::2]
        new = ~((first == 0) & (depth <= self.before))
        leaf = close == trie.opens + 1
        leaf[end_node[-1]] &= lengths[-1] != self.after
        parent = self._parents(depth)
        sums = [members, np.bincount(parent[1:], new[1:], n).astype(np.int64), _summed(leaf, stop), _summed((members - new) * chars, stop)]

        spine = np.flatnonzero(~new | ((close >= len(bits) - lengths[-1] - 1) & (depth <= self.after)))
        keys, on_spine = np.full(n, None, dtype=object), np.zeros(n, dtype=bool)
        on_spine[spine] = True
        keys[spine] = self._spine_keys(first[spine], depth[spine])
        ends, digests = np.full(n, None, dtype=object), np.full(n, hashlib.sha256().hexdigest(), dtype=object)
        starts = np.flatnonzero(np.diff(end_node, prepend=-1))
        for a, b in zip(starts, np.append(starts[1:], len(lengths)), strict=True):
            ids, node = ",".join(map(str, self.conv[a:b].tolist())), end_node[a]
            if keys[node] is None:
                digests[node] = hashlib.sha256(ids.encode()).hexdigest()
            else:
                ends[node] = ids
        above = keys[parent]
        above[depth == 0] = None
        return pa.RecordBatch.from_arrays(
            [pa.array(least), pa.array(depth), pa.array(least[parent], mask=(depth == 0) | on_spine[parent]), *map(pa.array, sums),
             pa.array(digests, pa.string()), pa.array(keys, pa.binary()), pa.array(above, pa.binary()), pa.array(ends, pa.string())], schema=ROWS)

    @staticmethod
    def _parents(depth: np.ndarray) -> np.ndarray:
        """For each node in depth-first order the last one before it that is one level higher; the root is its own."""
        n = len(depth)
        places = np.sort(depth * n + np.arange(n))
        return np.maximum(places[np.searchsorted(places, (depth - 1) * n + np.arange(n)) - 1] % n, 0) * (depth > 0)

    def _spine_keys(self, conversation: np.ndarray, depth: np.ndarray) -> list[bytes]:
        """A digest of all turns up to each spine node, given in depth-first order."""
        out, states = [], {}
        for i, d in zip(conversation.tolist(), depth.tolist(), strict=True):
            state = states[d - 1].copy() if d else hashlib.sha256()
            if d:
                state.update(self.turns[self.offsets[i] + d - 1].tobytes())
            states[d] = state
            out.append(state.digest())
        return out


def _summed(values: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each node's subtree, which ends before node ``stop``."""
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    return total[stop] - total[:-1]


def sort_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (the digests of all turns, joined) and the turns' ``chars``, sorted by path and id over all tasks.

    Texts are digested where they are read and not shuffled.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 2 * DIGEST)
    one = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("chars")).alias("t"))
    if conversations is not None:
        one = one.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    paths = one.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t")).select(
        F.col("conv_id").cast("long"), F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.chars").alias("chars"))
    return materialize(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))


def _borders(paths: DataFrame) -> dict[int, tuple[int, int]]:
    """For each task's stretch, the turns in common with the stretches before and after it."""
    ends = paths.groupBy(F.spark_partition_id().alias("task")).agg(F.min("path").alias("first"), F.max("path").alias("last"))
    ends = sorted(ends.collect(), key=lambda r: r.task)
    common = [-1, *(common_turns(a.last, b.first) for a, b in zip(ends, ends[1:], strict=False)), -1]
    return {r.task: (common[i], common[i + 1]) for i, r in enumerate(ends)}


def _shards(batches: Iterator[pa.RecordBatch], before: int, after: int, size: int) -> Iterator[Shard]:
    """Cut a task's conversations into shards of about ``size`` turns."""
    held: list[pa.RecordBatch] = []

    def shard(before: int, after: int) -> Shard:
        paths = [path for batch in held for path in batch.column(1).to_pylist()]
        turns = np.frombuffer(b"".join(paths) or bytes(DIGEST), np.uint64).reshape(-1, 2)
        return Shard(np.concatenate([b.column(0).to_numpy() for b in held]), np.append(0, np.cumsum([len(p) // DIGEST for p in paths])),
                     turns, np.concatenate([b.column(2).flatten().to_numpy().astype(np.int64) for b in held]), before, after)

    for batch in batches:
        if batch.num_rows and sum(len(b.column(2).flatten()) + b.num_rows for b in held) >= size:
            common = common_turns(held[-1].column(1)[-1].as_py(), batch.column(1)[0].as_py())
            yield shard(before, common)
            before, held = common, []
        if batch.num_rows:
            held.append(batch)
    if held:
        yield shard(before, after)


def _digest_ends(pieces: DataFrame) -> DataFrame:
    """``spine`` and the digest of all ids that end there; a spine's pieces are read one after another."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if own != key:
                    if key is not None:
                        yield pa.RecordBatch.from_pylist([{"spine": key, "ends_sha256": state.hexdigest()}])
                    key, state = own, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
        if key is not None:
            yield pa.RecordBatch.from_pylist([{"spine": key, "ends_sha256": state.hexdigest()}])

    first = F.substring_index("ends", ",", 1).cast("long")
    return (pieces.where("ends is not null").select("spine", "ends", first.alias("first")).repartition("spine").sortWithinPartitions("spine", "first")
            .select("spine", "ends").mapInArrow(digest, "spine binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root (``depth`` 0) on.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; ``conversations`` may list
    further ``conv_id`` that have no turns. ``conv_id`` and ``depth`` name a node: its smallest member and its number of turns.
    ``parent_conv_id`` is its parent's smallest member, ``n_convs`` its members, ``n_children`` its children and
    ``n_leaves`` the nodes without children in its subtree, itself included. ``saved_chars`` are the characters that the
    subtree's turns take up again in every member but the first. ``ends_sha256`` digests the ids, in order and joined by
    commas, of the conversations that end at the node.

    Turns are ordered by number, null first, and those with one number by their digest. A null role or
    text is an empty one. Repeated rows are turns of their own. Rows without ``conv_id`` are
    left out, other columns ignored; an empty table gives no rows. A conversation is held as 20 bytes a turn.
    """
    paths = sort_conversations(turns, conversations)
    borders = _borders(paths)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after = borders.get(TaskContext.get().partitionId(), (-1, -1))
        for shard in _shards(batches, before, after, shard_turns):
            nodes = shard.nodes()
            yield from (nodes.slice(at, 10_000) for at in range(0, nodes.num_rows, 10_000))

    folder = work_path(paths.sparkSession, "trie", fresh=True)
    paths.mapInArrow(encode, ROW_TYPES).write.parquet(folder)
    nodes = paths.sparkSession.read.parquet(folder)
    pieces = nodes.where("spine is not null")
    merged = pieces.groupBy("spine").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *(F.sum(c).alias(c) for c in SUMS),
                                         F.first("ends_sha256").alias("none"), F.first("parent_spine").alias("parent_spine"))
    spines = materialize(merged.join(_digest_ends(pieces), "spine", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", "none")))

    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    parents = spines.select(F.col("spine").alias("parent_spine"), F.col("conv_id").alias("parent_conv_id"))
    if parents.count() <= BROADCAST_ROWS:
        parents = F.broadcast(parents)
    below = nodes.where("spine is null and parent_spine is not null").drop("parent_conv_id").unionByName(spines, allowMissingColumns=True)
    return nodes.where("spine is null and parent_spine is null").select(columns).union(
        below.join(parents, "parent_spine", "left").select(columns))
