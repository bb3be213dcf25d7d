"""Hashes of words and word runs for a whole Arrow batch at once, with NumPy.

A batch's texts already lie end to end in one buffer.  One pass over its bytes gives
running polynomial sums, from which the 64-bit hash of any byte range follows by a
subtraction and a multiplication.  Words of over 256 bytes are hashed one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_CHUNK = 4 << 20  # bytes of text worked on at once; a longer text makes a chunk of its own
_LONG = 256  # bytes; polynomial hashes of much longer words could be made to collide


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, np.uint64(base & (2**64 - 1)), np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread polynomial hashes over all bits, so that their order is random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """``sums[i]``: the polynomial sum of ``data[:i]``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:], dtype=np.uint64)
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]``, equal for equal contents wherever they lie."""
    return (sums[end] - sums[start]) * _powers(pow(_BASE, -1, 1 << 64), len(sums))[start]


def _word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the words at ``start`` to ``end``; sums are held for one piece of the text at a time."""
    out = np.zeros(len(start), np.uint64)
    first = 0
    while first < len(start):
        low = start[first]
        last = int(np.searchsorted(start, low + _CHUNK))
        high = min(start[last - 1] + _LONG, len(data))
        out[first:last] = range_hashes(prefix_sums(data[low:high]), start[first:last] - low, np.minimum(end[first:last], high) - low)
        first = last
    out = mixed(out)
    for i in np.flatnonzero(end - start > _LONG):
        out[i] = xxh64_intdigest(data[start[i] : end[i]])
    return out


@dataclass
class Words:
    """The words of some texts: hash, text number and byte range of each, and the words of each text."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # by text: its first word; one more entry closes the last text

    def grams(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each word on; runs that leave the text are meaningless."""
        count = len(self.hashes) - n + 1
        out = np.zeros(max(count, 0), np.uint64)
        for k in range(n if count > 0 else 0):
            out = out * np.uint64(0xD6E8FEB86659FD93) + self.hashes[k : k + count]
        return mixed(out + np.uint64(n))

    def inside(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each word on lie in one text."""
        count = max(len(self.hashes) - n + 1, 0)
        return self.text[:count] == self.text[n - 1 : n - 1 + count] if count else np.zeros(0, bool)


def _lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    return table


LOWER = _lower_table()
#: Letters, digits and every byte of a non-ASCII character make words, after lower-casing A-Z.
ALNUM = np.array([b >= 0x80 or chr(b).isdigit() or "a" <= chr(b) <= "z" for b in range(256)])


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``, A-Z lower-cased."""
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ALNUM[data]
    opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A word that touches the next text ends at the border and starts anew there.
    borders = offsets[1:-1]
    borders = borders[inside[borders] & inside[borders + 1]]
    opens[borders] = closes[borders] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(_word_hashes(data, start, end), text, start, end, np.searchsorted(text, np.arange(len(offsets))))


def chunks(texts: pa.Array, size: int = _CHUNK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, bytes, offsets)`` for runs of about ``size`` bytes of texts; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        own = offsets[first : last + 1]
        yield first, last, data[own[0] : own[-1]], own - own[0]
        first = last
