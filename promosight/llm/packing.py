"""Packing of examples into training sequences under several limits at once.

A sequence may hold so many tokens, so many segments and so many tokens that
bear loss. Each task keeps a pool of waiting examples and fills one sequence
after another: of the waiting examples that fit, it takes the one whose demands
have the largest dot product with what the sequence has left, every dimension
counted as a share of its limit. Where examples may be cut, the rest of a
sequence is filled with the start of a waiting one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from promosight.llm.token_counts import PieceMemory, load_rules, text_slices


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


@dataclass(frozen=True)
class Placed:
    """A piece of an example in a sequence: ``length`` tokens from its token ``start``, at ``offset``."""

    example: object
    start: int
    length: int
    sequence: int
    offset: int


class DotProductPacker:
    """Fills sequences from a bounded pool of waiting examples.

    With ``cut`` an example may be spread over sequences; its loss-bearing
    tokens are then taken to be all of its tokens. Without it, an example beyond
    a limit gets a sequence of its own, so that none is lost.
    """

    def __init__(self, limits: Limits, cut: bool, pool: int = 512):
        self.limits, self.cut, self.size = limits, cut, pool
        self.scale = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
        self.demand = np.zeros((pool, 3))  # tokens, segments, loss-bearing tokens; a free place has no segment
        self.waiting: list = [None] * pool
        self.start = np.zeros(pool, dtype=np.int64)
        self.free = list(range(pool))
        self.sequences = 0

    def add(self, example: object, tokens: int, loss_tokens: int) -> Iterator[Placed]:
        """Let an example wait; yields what had to be placed to make room."""
        if tokens <= 0:
            return
        start, largest = 0, min(self.limits.tokens, self.limits.loss_tokens)
        if self.cut:
            while tokens - start >= largest:
                yield Placed(example, start, largest, self._next(), 0)
                start += largest
            if start == tokens:
                return
            loss_tokens = tokens - start
        elif tokens > self.limits.tokens or loss_tokens > self.limits.loss_tokens:
            yield Placed(example, 0, tokens, self._next(), 0)
            return
        if not self.free:
            yield from self._fill(self.limits.tokens)
        place = self.free.pop()
        self.waiting[place], self.start[place] = example, start
        self.demand[place] = tokens - start, 1, loss_tokens

    def finish(self) -> Iterator[Placed]:
        """Place all that still waits.

        Where cuts are allowed, what is left is shared out over sequences whose
        lengths are powers of two, which need no padding.
        """
        while len(self.free) < self.size:
            left = int(self.demand[:, 0].sum())
            room = self.limits.tokens
            if self.cut and left < room:
                room = 1 << (left.bit_length() - 1)
            yield from self._fill(room)

    def _next(self) -> int:
        self.sequences += 1
        return self.sequences - 1

    def _fill(self, room: int) -> Iterator[Placed]:
        sequence, offset = self._next(), 0
        left = np.array([room, self.limits.segments, self.limits.loss_tokens], dtype=float)
        while left[0] > 0 and left[1] > 0:
            there = self.demand[:, 1] > 0
            fits = there & (self.demand <= left).all(axis=1)
            if fits.any():
                gain = np.where(fits, self.demand @ (left / self.scale ** 2), -1.0)
                place = int(gain.argmax())
                length = int(self.demand[place, 0])
            elif self.cut and there.any() and left[2] > 0:
                place = int(self.demand[:, 0].argmax())
                length = int(min(left[0], left[2]))
            else:
                return
            yield Placed(self.waiting[place], int(self.start[place]), length, sequence, offset)
            offset += length
            left -= length, 1, min(length, self.demand[place, 2]) if self.cut else self.demand[place, 2]
            if length < self.demand[place, 0]:
                self.start[place] += length
                self.demand[place] -= length, 0, length
            else:
                self.demand[place], self.waiting[place] = 0, None
                self.free.append(place)


def _first_sequence() -> int:
    """Sequence numbers of a task start where no other task's can be."""
    return TaskContext.get().partitionId() << 33


def pack_examples(examples: DataFrame, limits: Limits = Limits(), id_column: str = "example_id") -> DataFrame:
    """Place whole examples, given as ``n_tokens`` and ``n_loss_tokens``, into sequences.

    Returns ``id_column``, ``sequence_id`` and ``offset``. An example beyond a
    limit gets a sequence of its own. Null counts are 0; an example without
    tokens gets null for both places.
    """
    schema = f"`{id_column}` {examples.schema[id_column].dataType.simpleString()}, sequence_id long, offset long"

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, packer = _first_sequence(), DotProductPacker(limits, cut=False)

        def rows(placed):
            frame = pd.DataFrame([(p.example, first + p.sequence, p.offset) for p in placed],
                                 columns=[id_column, "sequence_id", "offset"])
            return frame.astype({"sequence_id": "Int64", "offset": "Int64"})

        for frame in frames:
            placed, none = [], []
            for example, tokens, loss in frame.itertuples(index=False, name=None):
                tokens = 0 if pd.isna(tokens) else int(tokens)
                placed += packer.add(example, tokens, 0 if pd.isna(loss) else int(loss))
                if tokens <= 0:
                    none.append(example)
            yield rows(placed)
            if none:
                yield pd.DataFrame({id_column: none, "sequence_id": pd.array([None] * len(none), "Int64"),
                                    "offset": pd.array([None] * len(none), "Int64")})
        yield rows(packer.finish())

    return examples.select(id_column, "n_tokens", "n_loss_tokens").mapInPandas(pack, schema)


def pack_documents(documents: DataFrame, vocabulary: str, limits: Limits = Limits(), end_id: int = 1,
                   id_column: str = "doc_id") -> DataFrame:
    """Tokenise every row's whole ``text``, append ``end_id`` and pack all ids, cutting texts freely.

    Returns one row per piece: the id column, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Every id lies in exactly one piece. A null or
    empty text is packed as ``end_id`` alone. Tasks pack their own rows, so
    nothing is shuffled; each ends with sequences of power-of-two lengths.
    """
    schema = (f"`{id_column}` {documents.schema[id_column].dataType.simpleString()}, start long, length long, "
              "ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, packer = _first_sequence(), DotProductPacker(limits, cut=True)
        split, merger = load_rules(vocabulary)
        memory, id_type = PieceMemory(split, merger.ids), None

        def rows(placed: list[Placed]) -> pa.RecordBatch:
            columns = [pa.array([p.example[0] for p in placed], id_type)]
            columns += [pa.array(values, pa.int64()) for values in (
                [p.start for p in placed], [p.length for p in placed],
                [zlib.crc32(p.example[1][4 * p.start:4 * (p.start + p.length)]) for p in placed],
                [len(p.example[1]) // 4 for p in placed], [first + p.sequence for p in placed], [p.offset for p in placed])]
            return pa.RecordBatch.from_arrays(columns, names=[id_column, "start", "length", "ids_crc32", "doc_tokens",
                                                              "sequence_id", "offset"])

        for batch in batches:
            id_type = batch.column(0).type
            for row, texts in text_slices(batch.column(1)):
                placed = []
                for i, ids in enumerate(memory.of_texts(texts)):
                    ids = b"".join(ids) + end
                    placed += packer.add((batch.column(0)[row + i].as_py(), ids), len(ids) // 4, len(ids) // 4)
                yield rows(placed)
        if id_type is not None:
            yield rows(list(packer.finish()))

    return documents.select(id_column, "text").mapInArrow(pack, schema)
