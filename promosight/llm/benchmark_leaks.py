"""Search for benchmark items in a corpus, with a bounded share of edited words.

Texts are compared as word sequences. A random walk reads a sequence and, at each
step, moves on or stays by a random bit of the word it stands on (the CGK
embedding); two sequences a few edits apart soon walk in step again, so edit
distance becomes Hamming distance between the words read. Each repetition uses
another walk and samples a few of its steps as a key. A text's windows start at
rare words of the items' first half, since every key samples step 0.
Windows that share a key with an item are aligned with it exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promosight.llm.words import mix, split_words

#: Steps of a walk, by what is left of an item; each sequence uses the longest that it can fill.
WALKS = (1, 4, 8, 16, 32)


@dataclass(frozen=True)
class Search:
    """Parameters: allowed edits as hundredths of an item's words, and the size of the index.

    Every item is indexed from ``starts`` of its words, half of them so far in that
    all allowed edits can come before them, under ``repetitions`` walks of
    which ``samples`` steps and the first are read.
    """

    edits: int = 20
    starts: int = 6
    repetitions: int = 16
    samples: int = 3
    items_per_pass: int = 5000


def walk_keys(words: np.ndarray, starts: np.ndarray, repetition: int, samples: int) -> dict[int, np.ndarray]:
    """For each length of walk, a key of every window that starts at ``starts``.

    ``words`` must be padded so that the longest walk cannot leave it.
    """
    coins = words * np.uint64(((repetition + 1) * 0x9E3779B97F4A7C15 | 1) & (1 << 64) - 1)
    chance = np.random.default_rng(repetition)
    sampled = {steps: set(chance.choice(steps, min(samples, steps), replace=False)) | {0} for steps in WALKS}
    keys = {steps: np.full(len(starts), steps + 64 * repetition, np.uint64) for steps in WALKS}
    at = starts.copy()
    for step in range(WALKS[-1]):
        for steps in WALKS:
            if step in sampled[steps]:
                keys[steps] = mix(keys[steps] * np.uint64(31) + words[at])
        at += ((coins[at] >> np.uint64(63 - step)) & np.uint64(1)).astype(np.int64)
    return keys


def align(item: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some part of ``region``, and where that part ends."""
    across = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, dtype=np.int64)
    for i, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = i
        new[1:] = np.minimum(row[:-1] + (region != word), row[1:] + 1)
        row = np.minimum.accumulate(new - across) + across
    end = int(row.argmin())
    return int(row[end]), end


@dataclass
class Index:
    """Keys of some items' windows; small enough to be sent to every task."""

    search: Search
    ids: list = field(default_factory=list)
    items: list[np.ndarray] = field(default_factory=list)
    lengths: list[np.ndarray] = field(default_factory=list)
    keys: dict[int, set[tuple[int, int]]] = field(default_factory=lambda: defaultdict(set))
    starts: np.ndarray | None = None
    known: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def build(cls, ids: list, texts: list[str], search: Search) -> Index:
        index = cls(search)
        for piece in split_words(pa.array(texts, pa.string()), fold_case=True):
            for i in range(len(piece)):
                if piece.offsets[i + 1] > piece.offsets[i]:
                    index.ids.append(ids[piece.first + i])
                    index.items.append(piece.hashes[piece.offsets[i]:piece.offsets[i + 1]])
                    index.lengths.append((piece.end - piece.begin)[piece.offsets[i]:piece.offsets[i + 1]])
        uses = Counter(int(w) for item in index.items for w in item)
        chosen, known = set(), defaultdict(set)
        for number, item in enumerate(index.items):
            third, allowed = max(1, len(item) // 3), search.edits * len(item) // 100

            def rarity(i: int, item=item, number=number) -> tuple:
                return uses[int(item[i])], -index.lengths[number][i], i

            rare = sorted(range(allowed, min(allowed + third, len(item))), key=rarity)[:search.starts // 2]
            rare = np.array(rare + sorted(set(range(third)) - set(rare), key=rarity)[:search.starts - len(rare)])
            chosen.update(item[rare].tolist())
            padded = np.concatenate([item, np.zeros(WALKS[-1], np.uint64)])
            for repetition in range(search.repetitions):
                keys = walk_keys(padded, rare, repetition, search.samples)
                for place, start in enumerate(rare):
                    steps = max(s for s in WALKS if s <= len(item) - start)
                    index.keys[int(keys[steps][place])].add((number, int(start)))
                    known[repetition, steps].add(int(keys[steps][place]))
        index.starts = np.array(sorted(chosen), np.uint64)
        index.known = {k: np.array(sorted(v), np.uint64) for k, v in known.items()}
        return index

    def find(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, item, edits, first word and number of words of each item found; the best place in each text."""
        at = np.minimum(np.searchsorted(self.starts, words), len(self.starts) - 1)
        starts = np.flatnonzero(self.starts[at] == words)
        if not len(starts):
            return
        padded = np.concatenate([words, np.zeros(WALKS[-1], np.uint64)])
        text = np.searchsorted(offsets, starts, side="right") - 1
        candidates = set()
        for repetition in range(self.search.repetitions):
            for steps, keys in walk_keys(padded, starts, repetition, self.search.samples).items():
                known = self.known.get((repetition, steps))
                if known is None:
                    continue
                for hit in np.flatnonzero(known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys):
                    candidates |= {(int(text[hit]), item, int(starts[hit]) - start) for item, start in self.keys[int(keys[hit])]}
        best = {}
        for row, number, begin in candidates:
            item = self.items[number]
            allowed = self.search.edits * len(item) // 100
            low = max(int(offsets[row]), begin - allowed)
            region = words[low:min(int(offsets[row + 1]), begin + len(item) + 2 * allowed + 1)]
            there = set(region.tolist())
            if sum(word in there for word in item.tolist()) < len(item) - allowed:  # the words that aren't edited must be there
                continue
            edits, end = align(item, region)
            if edits <= allowed:
                back, length = align(item[::-1], region[:end][::-1])
                best[row, number] = min(best.get((row, number), (edits + 1,)), (edits, low + end - length - int(offsets[row]), length))
        for (row, number), (edits, first, length) in sorted(best.items()):
            yield row, number, edits, first, length


def find_leaks(documents: DataFrame, benchmark: DataFrame, search: Search = Search(), id_column: str = "doc_id") -> DataFrame:
    """One row for each document and benchmark item that it contains.

    ``benchmark`` has ``item_id`` and ``text``. A match may differ from the item
    in ``search.edits`` hundredths of its words (inserted, dropped or replaced);
    A-Z count as a-z. Returns both ids, ``edits``, ``item_words``, and the match's
    ``first_word`` and ``n_words`` in the document. Texts and items that are null
    or have no words match nothing; repeated rows are reported each. Items are
    indexed ``search.items_per_pass`` at a time, with one pass over the documents
    for each such block, so no task holds more than that.
    """
    kinds = {c: frame.schema[c].dataType.simpleString() for frame, c in ((documents, id_column), (benchmark, "item_id"))}
    schema = (f"`{id_column}` {kinds[id_column]}, item_id {kinds['item_id']}, "
              "edits long, item_words long, first_word long, n_words long")
    blocks = max(1, -(-benchmark.count() // search.items_per_pass))
    found = None
    for block in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").toPandas()
        index = Index.build(own["item_id"].tolist(), own["text"].tolist(), search)
        matches = documents.select(id_column, "text").mapInArrow(_finder(index, id_column, schema), schema)
        found = matches if found is None else found.union(matches)
    return found


def _finder(index: Index, id_column: str, schema: str):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not index.items:
            return
        item_type = pa.int64() if "item_id bigint" in schema else None
        for batch in batches:
            for piece in split_words(batch.column(1), fold_case=True):
                rows = list(index.find(piece.hashes, piece.offsets)) if len(piece.hashes) else []
                if rows:
                    row, number, edits, first, length = map(list, zip(*rows, strict=True))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([piece.first + r for r in row])), pa.array([index.ids[n] for n in number], item_type),
                         pa.array(edits), pa.array([len(index.items[n]) for n in number]), pa.array(first), pa.array(length)],
                        names=[id_column, "item_id", "edits", "item_words", "first_word", "n_words"])

    return find
