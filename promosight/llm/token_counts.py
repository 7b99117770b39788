"""Token counts of texts under a byte-pair vocabulary with word ends.

The pre-tokens of a batch that were not seen before are held as one ragged array
of symbol ids and merged together: in every step each
pre-token applies its own lowest-ranked pair at all places at once. Only the
number of surviving symbols is kept. Merging all places of a pair at once equals
merging them one by one because a pair that contains a merged symbol always has
a later rank than the pair that made the symbol.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Pre-tokens whose values one task remembers before it starts afresh.
REMEMBERED = 600_000

_NO_RANK = np.iinfo(np.int64).max
#: Letters whose class is the same in every Unicode version the libraries may carry.
_SETTLED = regex.compile("[\x00-ɏΑ-ωА-яḀ-ỿ‐-‧€]*")


def _lowered(text: str) -> str:
    """Composed and lower-cased letter by letter: a sigma at a word's end is no exception."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def _members(kind: str) -> str:
    """All characters of a class that settled letters or their lower-case forms can be, for use in brackets."""
    return "".join(f"\\u{ord(c):04x}" for c in regex.findall(kind, "".join(map(chr, range(0x3000)))))


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in plain}
    letters.update({b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in letters)})
    return letters


class RankMerger:
    """Counts the tokens of pre-tokens by merging whole arrays of them.

    ``definition`` is the parsed JSON of a vocabulary, which holds its merge list
    and its mark of a word's end.
    """

    def __init__(self, definition: dict):
        model = definition["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        letters = _byte_letters()
        self.inner = np.array([vocab[letters[b]] for b in range(256)], dtype=np.int64)
        self.final = np.array([vocab[letters[b] + end] for b in range(256)], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int64), made
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}

    def _pair_ranks(self, symbols: np.ndarray, owner: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The rank of the pair that starts at each of ``places``."""
        after = np.minimum(places + 1, len(symbols) - 1)
        pair = symbols[places] * self.width + symbols[after]
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        joined = (self.keys[at] == pair) & (owner[places] == owner[after]) & (after > places)
        return np.where(joined, self.ranks[at], _NO_RANK)

    def merge(self, pretokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all non-empty pre-tokens in order, and how many each has."""
        lengths = np.fromiter(map(len, pretokens), dtype=np.int64, count=len(pretokens))
        raw = np.frombuffer(b"".join(pretokens), dtype=np.uint8)
        symbols, ends = self.inner[raw], np.cumsum(lengths)
        symbols[ends - 1] = self.final[raw[ends - 1]]
        owner = np.repeat(np.arange(len(pretokens)), lengths)
        done, rank = [], self._pair_ranks(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(symbols)])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            alive = lowest < _NO_RANK
            done.append((symbols[~alive], owner[~alive]))
            hit = _every_other((rank == lowest) & alive, rank)
            symbols[hit] = self.made[rank[hit]]
            alive[1:] &= ~hit[:-1]
            symbols, owner, rank, changed = symbols[alive], owner[alive], rank[alive], hit[alive]
            changed[:-1] |= changed[1:]  # a merged symbol makes new pairs with both neighbours
            places = np.flatnonzero(changed)
            rank[places] = self._pair_ranks(symbols, owner, places)
        if not done:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        symbols, owner = map(np.concatenate, zip(*done, strict=True))
        return symbols[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(pretokens))

    def ids(self, pretokens: list[str]) -> list[bytes]:
        """The ids of each distinct pre-token or special token, as little-endian 32-bit numbers."""
        plain = [p for p in pretokens if p not in self.special]
        symbols, counts = self.merge([p.encode() for p in plain])
        raw, stops = symbols.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
        found = {p: raw[a:b] for p, a, b in zip(plain, [0, *stops], stops, strict=False)}
        return [found[p] if p in found else self.special[p].to_bytes(4, "little") for p in pretokens]

    def count_pretokens(self, pretokens: list[str]) -> list[int]:
        """Number of tokens of each distinct pre-token; a special token is one."""
        return np.where([p in self.special for p in pretokens], 1, self.merge([p.encode() for p in pretokens])[1]).tolist()


class PreTokens:
    """Splits texts into pre-tokens and special tokens by a vocabulary's own rules.

    ``definition`` is its parsed JSON and ``path`` the file.
    """

    def __init__(self, definition: dict, path: str):
        self.path = path
        pattern = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.simple = re.compile(pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"), re.ASCII)  # the same on lower-case ASCII
        self.settled = re.compile(functools.reduce(lambda p, kind: p.replace(kind, _members(kind)), (r"\p{L}", r"\p{N}", r"\s"), pattern))
        self.special = {t["content"] for t in definition["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.byte_of = {letter: b for b, letter in _byte_letters().items()}

    def __call__(self, text: str) -> list[str]:
        if "<" in text and self.special:
            parts = self.cut.split(text)
            if len(parts) > 1:
                return [p for part in parts for p in ([part] if part in self.special else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        if text.isascii():
            return self.simple.findall(text.lower())
        if _SETTLED.fullmatch(text):
            return self.settled.findall(_lowered(text))
        plain = self.library.normalizer.normalize_str(text)
        return [bytes(self.byte_of[c] for c in p).decode() for p, _ in self.library.pre_tokenizer.pre_tokenize_str(plain)]

    @functools.cached_property
    def library(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)


def _every_other(hit: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Of overlapping places (``aaa`` holds the pair ``aa`` twice) keep every other one, from the left."""
    first = hit.copy()
    first[1:] &= ~(hit[:-1] & (rank[1:] == rank[:-1]))
    if (first == hit).all():
        return hit
    at = np.arange(len(hit))
    run_start = np.maximum.accumulate(np.where(first, at, 0))
    return hit & ((at - run_start) % 2 == 0)


@functools.lru_cache(maxsize=2)
def load_rules(path: str) -> tuple[PreTokens, RankMerger]:
    """The splitting and merging rules of the vocabulary file at ``path``."""
    with open(path, encoding="utf-8") as file:
        definition = json.load(file)
    return PreTokens(definition, path), RankMerger(definition)


class PieceMemory(dict):
    """A value per pre-token, found for all unknown ones of some texts at once.

    ``split`` cuts a text into pre-tokens and ``find`` maps a list of distinct
    ones to their values. At most about ``REMEMBERED`` of them stay between calls.
    """

    def __init__(self, split: Callable[[str], list[str]], find: Callable[[list[str]], Iterable]):
        super().__init__()
        self.split, self.find = split, find

    def of_texts(self, texts: list[str]) -> Iterator[Iterable]:
        """The values of each text's pre-tokens, in order."""
        pieces = [self.split(text) for text in texts]
        if len(self) > REMEMBERED:
            self.clear()
        new = list(set().union(*pieces) - self.keys())
        if new:
            self.update(zip(new, self.find(new), strict=True))
        for own in pieces:
            yield map(self.__getitem__, own)


def text_slices(column: pa.Array, size: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``size`` characters together, with the first one's row; null becomes empty."""
    texts, held, first = [], 0, 0
    for row, value in enumerate(column):
        texts.append(value.as_py() or "")
        held += len(texts[-1])
        if held >= size:
            yield first, texts
            texts, held, first = [], 0, row + 1
    if texts:
        yield first, texts


def count_tokens(documents: DataFrame, vocabulary: str, limit: int = 2048, id_column: str = "doc_id") -> DataFrame:
    """``n_bytes``, ``n_tokens`` and ``over_limit`` of every row's whole ``text``.

    ``vocabulary`` is the path of a tokenizer definition that every worker can
    read. Special tokens written out in a text count as one token each; none is
    added. A null text counts as empty (0 bytes, 0 tokens). Rows map one to one:
    repeated rows and null ids are returned as they are, extra columns dropped.
    """
    schema = f"`{id_column}` {documents.schema[id_column].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, merger = load_rules(vocabulary)
        counts = PieceMemory(split, merger.count_pretokens)
        for batch in batches:
            n_bytes, n_tokens = [], []
            for _, texts in text_slices(batch.column(1)):
                n_bytes += [len(text.encode()) for text in texts]
                n_tokens += map(sum, counts.of_texts(texts))
            total = pa.array(n_tokens, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), total, pa.array([n > limit for n in n_tokens], pa.bool_())],
                names=[id_column, "n_bytes", "n_tokens", "over_limit"])

    return documents.select(id_column, "text").mapInArrow(count, schema)
