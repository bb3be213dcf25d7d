"""Pack documents into training sequences of bounded length, in their stored order.

The token ids of a partition's documents lie end to end, and a sequence is a window of
them.  Where to cut is found by dynamic programming over all places at which a cut is
allowed: behind a document, behind a sentence, and every few tokens inside a stretch
without either.  The cheapest way to end a sequence at a place costs

- the padding that the sequence needs: up to the full window, none if its length is a
  power of two, which costs a fixed amount instead, so that short sequences stay rare;
- a penalty if the cut truncates a document, and a higher one inside a sentence.

Padding falls by one with every token, so the best start of a window is the smallest
``cost + place`` among the places it can reach back to.  A monotone queue keeps that
minimum at hand, and every place is looked at once.

Each task packs the documents it reads, so nothing is shuffled.  It works through blocks
of about a million tokens and carries what follows the last cut into the next block, so
neither a long document nor a large partition has to fit into memory as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.token_ids import TokenIds, token_ids
from starloom.llm.words import chunks

#: Costs in tokens of padding.
SENTENCE_CUT, WORD_CUT, SHORT_SEQUENCE = 4, 12, 512
_STEP = 16  # tokens between cuts inside a stretch without a sentence end
_BLOCK = 1 << 20
_CLOSERS = "\"')]}»”’"


class Sentences:
    """Tells from the ids alone where sentences end."""

    def __init__(self, encoder: TokenIds):
        tokenizer = encoder.tokenizer
        texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
        self.always = np.array([t.endswith(("\n", "。", "！", "？")) for t in texts])
        self.before_space = np.array([t.rstrip(_CLOSERS).endswith((".", "!", "?", "…")) for t in texts])
        self.space = np.array([t[:1].isspace() for t in texts])

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Places right behind a sentence, the end of ``ids`` left out."""
        here, behind = ids[:-1], ids[1:]
        return np.flatnonzero(self.always[here] | (self.before_space[here] & self.space[behind])) + 1


def allowed_cuts(size: int, doc_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(places, penalties)`` from 0 to ``size``; neighbours are at most a few tokens apart."""
    penalty = np.full(size + 1, -1, np.int8)  # by place; -1 where no cut is allowed
    penalty[size] = WORD_CUT
    penalty[sentence_ends] = SENTENCE_CUT
    penalty[doc_ends] = 0
    penalty[0] = 0
    known = np.flatnonzero(penalty >= 0)
    extra = np.maximum(np.diff(known) - 1, 0) // _STEP
    number = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    penalty[np.repeat(known[:-1], extra) + number * _STEP] = WORD_CUT
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places].astype(np.int64)


def _short_windows(places: np.ndarray, window: int) -> tuple[list[int], list[int]]:
    """Pairs of places a power of two apart, shorter than a window; by ascending second place."""
    index = np.full(places[-1] + 1, -1)  # by place; -1 where no cut is allowed
    index[places] = np.arange(len(places))
    later, earlier = [], []
    for length in (1 << k for k in range((window - 1).bit_length())):
        first = int(np.searchsorted(places, length))
        at = index[places[first:] - length]
        hit = np.flatnonzero(at >= 0)
        later.append(hit + first)
        earlier.append(at[hit])
    later, earlier = np.concatenate(later), np.concatenate(earlier)
    order = np.argsort(later, kind="stable")
    return later[order].tolist(), earlier[order].tolist()


def best_cuts(places: np.ndarray, penalties: np.ndarray, window: int, to_end: bool) -> tuple[list[int], int]:
    """The places at which the cheapest packing cuts, and its cost.

    With ``to_end`` the last sequence ends at the last place; otherwise the packing may
    stop at any place less than a window before it.
    """
    later, earlier = _short_windows(places, window)
    later.append(-1)
    pair, head = 0, 1
    at, extra = places.tolist(), penalties.tolist()
    cost, before = [0] * len(at), [0] * len(at)
    # Places by rising cost + place; the head is the best start in reach, and no key is below the one ahead of it.
    queue, keys = [0, 0], [-math.inf, 0]
    next_pair = later[0]
    for j in range(1, len(at)):
        place = at[j]
        while at[queue[head]] < place - window:
            keys[head] = -math.inf
            head += 1
        start = queue[head]
        best = keys[head] + window - place
        while next_pair == j:
            i = earlier[pair]
            pair += 1
            next_pair = later[pair]
            if cost[i] + SHORT_SEQUENCE < best:
                start, best = i, cost[i] + SHORT_SEQUENCE
        best += extra[j]
        cost[j], before[j] = best, start
        key = best + place
        while keys[-1] >= key:
            queue.pop()
            keys.pop()
        queue.append(j)
        keys.append(key)
    last = len(at) - 1
    if not to_end:
        near = int(np.searchsorted(places, at[-1] - window, side="right"))
        last = min(range(max(near, 1), len(at)), key=lambda j: (cost[j], -j))
    cuts, j = [at[last]], last
    while j:
        j = before[j]
        cuts.append(at[j])
    return cuts[::-1], cost[last]


class Packer:
    """Takes documents in order and gives back their pieces as Arrow batches."""

    def __init__(self, window: int, sentences: Sentences, first_sequence: int, schema: pa.Schema):
        self.window, self.sentences, self.sequence, self.schema = window, sentences, first_sequence, schema
        self.ids = np.zeros(0, np.uint32)
        self.starts = self.sizes = np.zeros(0, np.int64)  # by document; a start is negative if the document began earlier
        self.keys = pa.array([], schema.field(0).type)

    def add(self, ids: np.ndarray, sizes: np.ndarray, keys: pa.Array) -> Iterator[pa.RecordBatch]:
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.keys = pa.concat_arrays([self.keys, keys])
        self.ids = np.concatenate([self.ids, ids])
        return self._take(final=False)

    def finish(self) -> Iterator[pa.RecordBatch]:
        return self._take(final=True)

    def _take(self, final: bool) -> Iterator[pa.RecordBatch]:
        at, block = 0, max(_BLOCK, 4 * self.window)
        while len(self.ids) - at >= (1 if final else block):
            size = min(len(self.ids) - at, block)
            ids = self.ids[at : at + size]
            ends = self.starts + self.sizes - at
            places, penalties = allowed_cuts(size, ends[(ends > 0) & (ends <= size)], self.sentences.ends(ids))
            cuts, _ = best_cuts(places, penalties, self.window, to_end=final and at + size == len(self.ids))
            yield self._pieces(at, np.array(cuts))
            at += cuts[-1]
        left = self.starts + self.sizes > at
        self.ids, self.starts, self.sizes, self.keys = self.ids[at:].copy(), self.starts[left] - at, self.sizes[left], self.keys.filter(pa.array(left))

    def _pieces(self, at: int, cuts: np.ndarray) -> pa.RecordBatch:
        starts = self.starts - at
        edges = np.unique(np.concatenate([cuts, starts[(starts > 0) & (starts < cuts[-1])]]))
        first = edges[:-1]
        doc, sequence = np.searchsorted(starts, first, side="right") - 1, np.searchsorted(cuts, first, side="right") - 1
        packed = self.ids[at : at + cuts[-1]].astype("<u4")
        ids = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(packed)])
        columns = [self.keys.take(pa.array(doc)), first - starts[doc], np.diff(edges), self.sizes[doc], sequence + self.sequence, first - cuts[sequence]]
        self.sequence += len(cuts) - 1
        return pa.RecordBatch.from_arrays([*[pa.array(c) for c in columns], ids], schema=self.schema)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, drops_space: bool = False, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """One row per piece: ``key, start, length, doc_tokens, sequence_id, offset, ids``.

    Every document becomes its ids under the ``tokenizer`` file and ``end_id``, which a null
    or empty text has alone.  ``start`` is the piece's place in its document of ``doc_tokens``
    ids, ``offset`` its place in its sequence, and ``ids`` holds little-endian unsigned 32-bit
    integers.  Sequences hold at most ``window`` ids without gaps.  Rows are packed as they
    lie in storage, so rows with the same key, or none, are documents of their own, and a
    rerun over the same files gives the same sequences.  An empty table gives no rows;
    other columns are not read.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    names = ("key", "start", "length", "doc_tokens", "sequence_id", "offset")
    schema = pa.schema([*[(n, pa.int64()) for n in names], ("ids", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer, drops_space)
        packer = Packer(window, _sentences(encode), TaskContext.get().partitionId() << 32, schema)
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column("body")):
                ids, begins = encode(data, offsets)
                keys = batch.column("key").slice(first, last - first)
                yield from packer.add(np.insert(ids, begins[1:], end_id), np.diff(begins) + 1, keys)
        yield from packer.finish()

    return rows.mapInArrow(pack, ", ".join(f"{n} bigint" for n in names) + ", ids binary").withColumnRenamed("key", key)


_SENTENCES: dict[int, Sentences] = {}


def _sentences(encoder: TokenIds) -> Sentences:
    """One table of sentence ends per worker process and tokenizer."""
    if id(encoder) not in _SENTENCES:
        _SENTENCES[id(encoder)] = Sentences(encoder)
    return _SENTENCES[id(encoder)]
