"""Word splitting and word hashing over whole Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are read straight from the Arrow buffers and
hashed with numpy, a few megabytes at a time, so no Python object is made per
word and memory stays bounded however long a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: For ``split_words``: only letters, digits and all beyond ASCII belong to words.
TERM_BREAKS = np.array([not (chr(b).isalnum() or b > 127) for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BYTE_BASE = 0xD6E8FEB86659FD93 | 1
_WORD_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        while len(self.up) < n:
            have = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(self.base, have, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(self.inverse, have, 1 << 64))])


_POWERS = _Powers(_BYTE_BASE)


@dataclass
class Words:
    """The words of some consecutive texts.

    ``hashes`` has one 64-bit value per word; text ``i`` (row ``first + i`` of the
    batch) owns words ``offsets[i]`` to ``offsets[i + 1]``. ``begin`` and ``end``
    are byte positions in ``data``, the texts' joined UTF-8 bytes.
    """

    first: int
    hashes: np.ndarray
    offsets: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Joined UTF-8 bytes and the offsets of each text; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offs, data = texts.buffers()
    offsets = np.frombuffer(offs, dtype=np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw, offsets.astype(np.int64)


def split_words(texts: pa.Array, fold_case: bool = False, breaks: np.ndarray = _SPACE,
                piece_bytes: int = PIECE_BYTES) -> Iterator[Words]:
    """Yield the words of all texts, in pieces of about ``piece_bytes`` of whole texts.

    ``fold_case`` hashes the letters A-Z as a-z. ``breaks`` marks the bytes that part words. Empty and
    null texts have no words.
    """
    if len(texts) == 0:
        return
    raw, offsets = text_buffers(texts)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + piece_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield _hash_piece(raw[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row], row, fold_case, breaks)
        row = stop


def _hash_piece(data: np.ndarray, offsets: np.ndarray, first: int, fold_case: bool, breaks: np.ndarray) -> Words:
    n = len(data)
    if n == 0:
        none = np.empty(0, np.int64)
        return Words(first, np.empty(0, np.uint64), np.zeros(len(offsets), np.int64), none, none, data)
    inside = ~breaks[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    _POWERS.reach(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[_LOWER[data] if fold_case else data] * _POWERS.up[:n], out=total[1:])
    hashes = mix((total[end] - total[begin]) * _POWERS.down[begin])
    return Words(first, hashes, np.searchsorted(begin, offsets), begin, end, data)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each ``size`` consecutive words, by its first word's position."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _WORD_BASE
        out += hashes[k:k + n]
    return mix(out)


def within_text(offsets: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Whether the ``size`` words from each position all lie in one text."""
    n = max(n_words - size + 1, 0)
    good = np.ones(n, dtype=bool)
    if size > 1:
        for back in range(1, size):
            at = offsets[1:-1] - back
            at = at[(at >= 0) & (at < n)]
            good[at] = False
    return good
