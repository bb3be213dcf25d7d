"""Token ids of many texts at once, for byte-pair tokenizers of the tokenizers library.

Such a tokenizer first splits a text into pieces that no token crosses.  Texts are cut
at some of these borders into short chunks: before the white space ahead of a word, and
between an ASCII letter and a punctuation mark.  Chunks repeat, so each different one is
encoded once, and the ids of a text are gathered from theirs with NumPy.
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pyarrow as pa

_CHUNKS_AT_ONCE = 1 << 20
_TEXTS_AT_ONCE = 4096  # the tokenizer's own results take far more room than the ids
_REMEMBERED = 400_000  # chunks after which a worker forgets those it has not met for as long
_LONGEST = 64  # bytes of a chunk that is worth remembering


def _table(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


_SPACE = _table(b" \t\n\x0b\x0c\r")
_LETTER = _table(bytes(range(65, 91)) + bytes(range(97, 123)))
_MARK = _table(bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))) & ~_table(b"'")
#: Special tokens are written ``<|...|>``, and white space beyond ASCII joins runs of spaces: such texts stay whole.
_LEADS = _table(b"<\xc2\xe1\xe2\xe3")
_WHOLE = re.compile(rb"<\||\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


class TokenIds:
    """Encodes texts under one tokenizer file.

    Set ``drops_space`` if the tokenizer forms no token from white space; if it also
    lower-cases, chunks are compared in lower case.
    """

    def __init__(self, path: str, drops_space: bool = False):
        # A Spark task has one core; threads of the tokenizer's own only get in each other's way.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.fold = np.arange(256, dtype=np.uint8)
        if drops_space:
            self.fold[_SPACE] = ord(" ")
            upper = bytes(range(ord("A"), ord("Z") + 1))
            if self._encode([upper]) == self._encode([upper.lower()]):
                self.fold[list(upper)] += 32

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        packed: list[bytes] = []
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            some = [t.decode() for t in texts[at : at + _TEXTS_AT_ONCE]]
            found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            packed += [np.array(e.ids, "<u4").tobytes() for e in found]
        return packed

    def _ids_of(self, chunks: list[bytes]) -> list[bytes]:
        """Packed ids of different chunks; those met lately are looked up."""
        found = [self.recent.get(c) for c in chunks]
        missing = [i for i, ids in enumerate(found) if ids is None]
        unknown = []
        for i in missing:
            found[i] = self.older.get(chunks[i])
            if found[i] is None:
                unknown.append(i)
        for i, ids in zip(unknown, self._encode([chunks[i] for i in unknown])):
            found[i] = ids
        self.recent.update((chunks[i], found[i]) for i in missing if len(chunks[i]) <= _LONGEST)
        if len(self.recent) > _REMEMBERED:
            self.recent, self.older = {}, self.recent
        return found

    def _starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where chunks start; every text that is not empty starts one."""
        space = _SPACE[data]
        starts = np.zeros(len(data), bool)
        # The last white space of a run belongs to the word behind it, the others stay together.
        starts[1:] = ~space[:-1]
        followed = np.zeros(len(data), bool)
        followed[:-1] = ~space[1:]
        followed[offsets[1:][offsets[1:] > 0] - 1] = False
        starts = space & (starts | followed)
        starts[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
        leads = np.flatnonzero(_LEADS[data])
        for text in np.unique(np.searchsorted(offsets, leads, side="right") - 1).tolist():
            if _WHOLE.search(data[offsets[text] : offsets[text + 1]]):
                starts[offsets[text] : offsets[text + 1]] = False
        starts[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(starts)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts ``data[offsets[i]:offsets[i + 1]]`` end to end, and where each text's ids start."""
        starts = self._starts(data, offsets)
        first = np.searchsorted(starts, offsets)  # by text: its first chunk
        ends, folded = np.append(starts, len(data)), None
        out, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(starts), _CHUNKS_AT_ONCE):
            edges = ends[at : at + _CHUNKS_AT_ONCE + 1]
            folded = self.fold[data[edges[0] : edges[-1]]]
            chunks = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges - edges[0]), pa.py_buffer(folded)]).dictionary_encode()
            ids = self._ids_of(chunks.dictionary.to_pylist())
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            which = chunks.indices.to_numpy(zero_copy_only=False)
            taken = sizes[which]
            shift = (np.cumsum(sizes) - sizes)[which] - (np.cumsum(taken) - taken)
            out.append(np.frombuffer(b"".join(ids), "<u4")[np.repeat(shift, taken) + np.arange(taken.sum())])
            counts.append(taken)
        total = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        return np.concatenate(out), total[first]


@cache
def token_ids(path: str, drops_space: bool = False) -> TokenIds:
    """One encoder per worker process, kept from task to task."""
    return TokenIds(path, drops_space)
