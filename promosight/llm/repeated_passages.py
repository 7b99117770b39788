"""Removal of word passages that occur more than once in a corpus.

A window is a fixed number of consecutive words. Every window picks an anchor:
the shorter run of words in it with the smallest hash, so equal windows pick
equal anchors at equal places. Consecutive windows with one anchor form a
stretch, the anchor extended both ways.

1. Stretches are counted. One that occurs twice is repeated as a whole; this
   settles long copies with a row for each anchor instead of one for each word.
2. A stretch that occurs once, but whose anchor also lies in other stretches, may
   match them in part. Only for those, single windows are counted.
3. What was found to occur only once is listed by text, and every text drops the
   words that some other window covers.

Texts are told apart by a 64-bit hash; equal texts are thus handled as one, and
each copy counts as an occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promosight.llm.shared import BROADCAST_ROWS
from promosight.llm.words import Words, gram_hashes, mix, split_words, within_text
from promosight.session import materialize


class Stretches:
    """The windows of some texts, grouped into stretches.

    ``windows`` has the start of each window and ``codes`` its hash. Stretch ``i``
    owns windows ``first[i]`` to ``first[i + 1]``; ``number`` counts it within its text.
    """

    def __init__(self, piece: Words, window: int, anchor: int):
        n = len(piece.hashes)
        good = within_text(piece.offsets, window, n)
        self.windows = np.flatnonzero(good)
        if not len(self.windows):
            self.codes = self.anchors = self.hashes = np.empty(0, np.uint64)
            self.text = self.number = np.empty(0, np.int64)
            self.first = np.zeros(1, np.int64)
            return
        grams = gram_hashes(piece.hashes, anchor)
        choice = np.lib.stride_tricks.sliding_window_view(grams, window - anchor + 1)[self.windows].argmin(axis=1) + self.windows
        self.codes = gram_hashes(piece.hashes, window)[self.windows]
        starts = np.flatnonzero(np.r_[True, (np.diff(choice) != 0) | (np.diff(self.windows) != 1)])
        self.first = np.r_[starts, len(self.windows)]
        length = np.diff(self.first).astype(np.uint64)
        self.anchors = grams[choice[starts]]
        self.hashes = mix(self.codes[starts] * np.uint64(3) + mix(self.codes[self.first[1:] - 1] + length))
        self.text = np.searchsorted(piece.offsets, self.windows[starts], side="right") - 1
        self.number = np.arange(len(starts)) - np.searchsorted(self.text, self.text)


def _count_stretches(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Every distinct stretch with its number of occurrences and the place of one of them."""
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for piece in split_words(batch.column(1)):
                s = Stretches(piece, window, anchor)
                hashes, at, count = np.unique(s.hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(s.anchors[at].view(np.int64)), pa.array(hashes.view(np.int64)), pa.array(keys[piece.first + s.text[at]]),
                     pa.array(s.number[at].astype(np.int32)), pa.array(count)], names=["anchor", "stretch", "key", "number", "n"])

    found = texts.mapInArrow(stretches, "anchor long, stretch long, key long, number int, n long").repartition("anchor")
    return found.groupBy("anchor", "stretch").agg(F.first("key").alias("key"), F.first("number").alias("number"), F.sum("n").alias("n"))


def _count_windows(texts: DataFrame, partial: DataFrame, window: int, anchor: int) -> DataFrame:
    """Windows of the listed stretches that occur once: the text's ``key`` and their ``start``."""
    listed = materialize(partial.groupBy("key").agg(F.collect_list(F.struct("number", "n")).alias("listed")))
    size = listed.agg(F.count("*"), F.sum(F.size("listed"))).first()
    few = size[0] + (size[1] or 0) <= BROADCAST_ROWS
    chosen = texts.join(F.broadcast(listed) if few else listed, "key").select(
        "key", "text", F.col("listed.number").alias("number"), F.col("listed.n").alias("n"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for piece in split_words(batch.column(1)):
                s = Stretches(piece, window, anchor)
                begin = np.searchsorted(s.text, np.arange(len(piece)))
                for i in range(len(piece)):
                    numbers = np.array(batch.column(2)[piece.first + i].as_py())
                    weights = np.array(batch.column(3)[piece.first + i].as_py())
                    own = begin[i] + numbers
                    sizes = s.first[own + 1] - s.first[own]
                    at = np.repeat(s.first[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(s.codes[at].view(np.int64)), pa.array(np.full(len(at), keys[piece.first + i])),
                         pa.array((s.windows[at] - piece.offsets[i]).astype(np.int32)), pa.array(np.repeat(weights, sizes))],
                        names=["code", "key", "start", "n"])

    return (chosen.dropDuplicates(["key"]).mapInArrow(windows, "code long, key long, start int, n long")
            .groupBy("code").agg(F.sum("n").alias("n"), F.min("key").alias("key"), F.min("start").alias("start"))
            .where("n = 1").select("key", "start"))


def remove_repeated(documents: DataFrame, window: int = 50, anchor: int | None = None, id_column: str = "doc_id") -> DataFrame:
    """Drop every word that lies in ``window`` words which also start anywhere else.

    All occurrences go, the first one included; windows are judged on the given
    texts. Words are kept as they are. Returns the id, ``n_words``, ``n_removed``
    and ``kept_text``, the words left joined by one space. Null texts and texts
    without words give 0, 0 and an empty text; a text shorter than the window
    keeps all its words. Each row is a document of its own, whatever its id, so
    repeated rows remove each other.
    """
    anchor = anchor or max(window // 2 - 1, 1)
    texts = documents.select(F.xxhash64("text").alias("key"), "text").where("text is not null")
    spread = _count_stretches(texts, window, anchor)
    spread = spread.withColumn("partial", F.expr("count(*) over (partition by anchor) > 1"))
    spread = materialize(spread.where("n = 1 or partial").select("key", "number", "n", "partial"))
    single = _count_windows(texts, spread.where("partial"), window, anchor)
    alone = (spread.where("n = 1 and not partial").select("key", (-F.col("number") - 1).alias("place"))
             .union(single.select("key", F.col("start").alias("place")))
             .groupBy("key").agg(F.collect_list("place").alias("alone")))
    joined = documents.select(id_column, "text", F.xxhash64("text").alias("key")).join(alone, "key", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in split_words(batch.column(1)):
                rows = slice(piece.first, piece.first + len(piece))
                covered = repeated_words(piece, [a.as_py() or () for a in batch.column(2)[rows]], window, anchor)
                raw, removed, kept = piece.data.tobytes(), [], []
                for i in range(len(piece)):
                    own = slice(piece.offsets[i], piece.offsets[i + 1])
                    stay = ~covered[own]
                    removed.append(int(len(stay) - stay.sum()))
                    kept.append(b" ".join([raw[a:b] for a, b in zip(piece.begin[own][stay].tolist(), piece.end[own][stay].tolist(), strict=True)]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array(np.diff(piece.offsets)), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], names=[id_column, "n_words", "n_removed", "kept_text"])

    schema = f"`{id_column}` {documents.schema[id_column].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    return joined.select(id_column, "text", "alone").mapInArrow(cut, schema)


def repeated_words(piece: Words, alone: list, window: int, anchor: int) -> np.ndarray:
    """Which words some repeated window covers, given each text's single stretches (below 0) and windows."""
    s = Stretches(piece, window, anchor)
    repeated = np.ones(len(s.windows), dtype=bool)
    begin = np.searchsorted(s.text, np.arange(len(piece)))
    for i, places in enumerate(alone):
        if not len(places):
            continue
        places = np.array(places)
        own = begin[i] - 1 - places[places < 0]
        edge = np.zeros(len(s.windows) + 1, dtype=np.int64) if len(own) > 64 else None
        if edge is None:
            for k in own:
                repeated[s.first[k]:s.first[k + 1]] = False
        else:
            edge[s.first[own]] += 1
            np.subtract.at(edge, s.first[own + 1], 1)
            repeated &= np.cumsum(edge[:-1]) == 0
        repeated[np.searchsorted(s.windows, piece.offsets[i] + places[places >= 0])] = False
    edge = np.zeros(len(piece.hashes) + 1, dtype=np.int64)
    edge[s.windows[repeated]] += 1
    np.subtract.at(edge, s.windows[repeated] + window, 1)
    return np.cumsum(edge[:-1]) > 0
