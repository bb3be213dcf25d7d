"""Remove text that an earlier document already holds, found by difference-cover sampling.

Two suffixes need to be told apart only up to ``length`` bytes, so instead of ordering
whole suffixes the corpus is sorted level by level.

1. Positions in a difference cover modulo 31 (six of every 31) are named by the bytes
   that follow, and the names are sorted.  Whatever two positions hold the same string,
   one shift below 31 brings both into the cover, so a string that occurs twice has a
   name that occurs twice.  This leaves few of the suffixes.
2. The positions so marked are named again by a longer run of bytes.  Where a smaller
   key has the same long name, the whole run is covered and its suffixes are settled;
   the first text to hold them still takes part, and stands for all.
3. The suffixes that are left are sorted by their first ``length`` bytes, and neighbours
   with an equal prefix are compared: all but those of the smallest key are covered.

Whole texts are compared first in the same way, so exact copies take no further part.

Texts are packed once into chunks of a few megabytes, which stay where they are.  A chunk
sends its distinct names, split by value, and gets back one bit for each.  A passage that
every document shares thus costs one name per chunk.  Names are 64-bit hashes of at most a
hundred bytes; among n compared suffixes about n * n / 2**65 unequal ones may be taken for
equal.  Whole texts are compared by 128 bits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starloom.llm.words import mixed, prefix_sums, range_hashes
from starloom.operators.numbering import freeze
from starloom.session import scratch_path

#: Every difference modulo 31 is a difference of two of these.
COVER, MODULUS = (0, 1, 3, 8, 12, 18), 31
CHUNK_BYTES, CHUNK_DOCS = 1 << 20, 60_000
_BUCKET_BYTES, _LEAST_BUCKETS = 8 << 20, 64
_LAST = np.iinfo(np.int64).max
_SAMPLED = np.isin(np.arange(MODULUS), COVER)


class Chunk:
    """Some documents, by ascending key, with their texts end to end."""

    def __init__(self, row: dict):
        self.number = row["chunk"]
        self.keys = np.frombuffer(row["keys"], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(np.frombuffer(row["sizes"], np.int64))])
        self.data = np.frombuffer(row["data"], np.uint8)
        self.sums = prefix_sums(self.data)

    def names(self, places: np.ndarray, length: int) -> np.ndarray:
        return mixed(range_hashes(self.sums, places, places + length))

    def docs(self, places: np.ndarray) -> np.ndarray:
        """The document of each of some ascending places."""
        return np.repeat(np.arange(len(self.keys)), np.diff(np.searchsorted(places, self.offsets)))

    def whole_texts(self, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Long texts can be made to share a polynomial hash, so whole ones are hashed properly."""
        edges = self.offsets.tolist()
        values = (xxh3_64_intdigest(self.data[a:b], seed) for a, b in zip(edges, edges[1:]))
        return np.fromiter(values, np.uint64, len(self.keys)), np.arange(len(self.keys))

    def room(self, fresh: np.ndarray, length: int, pattern: np.ndarray = np.ones(1, bool)) -> np.ndarray:
        """By position: whether ``length`` bytes follow in a text that is no copy, and the pattern, repeated in each text, holds."""
        out = np.zeros(len(self.data), bool)
        starts = np.diff(self.offsets) - length + 1
        pattern = np.resize(pattern, max(int(starts.max(initial=0)), 0))
        for doc in np.flatnonzero(fresh & (starts > 0)).tolist():
            out[self.offsets[doc] : self.offsets[doc] + starts[doc]] = pattern[: starts[doc]]
        return out


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """One chunk at a time; a batch may hold many."""
    for batch in batches:
        for at in range(batch.num_rows):
            yield Chunk(batch.slice(at, 1).to_pylist()[0])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def chunk(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        rows.sort(key=lambda r: r[0])
        keys, sizes = np.array([r[0] for r in rows], np.int64), np.array([len(r[1]) for r in rows], np.int64)
        name = (TaskContext.get().partitionId() << 32) + count
        return pa.RecordBatch.from_pylist([{"chunk": name, "keys": keys.tobytes(), "sizes": sizes.tobytes(), "data": b"".join(r[1] for r in rows)}])

    rows, size, count = [], 0, 0
    for batch in batches:
        for key, body in zip(batch.column("key"), batch.column("body")):
            rows.append((key.as_py(), body.as_py()))
            size += len(rows[-1][1])
            if size >= CHUNK_BYTES or len(rows) == CHUNK_DOCS:
                yield chunk(rows)
                rows, size, count = [], 0, count + 1
    if rows:
        yield chunk(rows)


def _buckets(values: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each value; larger values never lie in an earlier bucket."""
    return (values >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)


def _answers(folder: str, chunk: int) -> np.ndarray:
    """The bits sent back to a chunk, in the order of its distinct names."""
    system, path = pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", f"{folder}/chunk={chunk}"))
    files = system.get_file_info(pyarrow.fs.FileSelector(path, allow_not_found=True))
    rows = [r for f in files if f.path.endswith(".parquet") for r in pyarrow.parquet.ParquetFile(system.open_input_file(f.path)).read().to_pylist()]
    rows.sort(key=lambda r: r["bucket"])
    return np.concatenate([np.zeros(0, bool), *[np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=r["n"]).astype(bool) for r in rows]])


def _answered(chunk: Chunk, asked: tuple[np.ndarray, np.ndarray], folder: str, earlier: bool) -> np.ndarray:
    """By asked value: whether it occurs under a smaller key (``earlier``) or in another document."""
    values, docs = asked
    _, first, back = np.unique(values, return_index=True, return_inverse=True)
    keys = chunk.keys[docs]
    least = keys[first]
    here = keys > least[back]
    if not earlier:
        several = np.zeros(len(first), bool)
        several[back[docs != docs[first][back]]] = True
        here = several[back]
    return here | _answers(folder, chunk.number)[back]


def _ask(chunks: DataFrame, question: Callable[[Chunk], tuple[np.ndarray, np.ndarray]], buckets: int, earlier: bool) -> str:
    """Send every chunk's distinct values, sort them, and store the answers by chunk; the folder's path."""
    short = not earlier  # a coarser name only leaves a few more candidates

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            values, docs = question(chunk)
            values, first = np.unique(values, return_index=True)
            least = chunk.keys[docs[first]] if earlier else None
            bucket = _buckets(values, buckets)
            edges = np.flatnonzero(np.diff(bucket)) + 1
            parts = []
            for a, b in zip([0, *edges], [*edges, len(values)] if len(values) else []):
                sent = (values[a:b] >> np.uint64(16)).astype(np.uint32) if short else values[a:b]
                seen, which = np.unique(least[a:b], return_inverse=True) if earlier else (np.zeros(0, np.int64), np.zeros(0, np.uint16))
                parts.append({"bucket": int(bucket[a]), "chunk": chunk.number, "sent": sent.tobytes(), "keys": seen.tobytes(), "which": which.astype(np.uint16).tobytes()})
            if parts:
                yield pa.RecordBatch.from_pylist(parts)

    def compare(group: pa.Table) -> pa.Table:
        kind = np.uint32 if short else np.uint64
        sent = [np.frombuffer(v.as_py(), kind) for v in group.column("sent")]
        values = np.concatenate(sent)
        order = np.argsort(values, kind="stable")
        starts = np.flatnonzero(np.concatenate([[True], values[order][1:] != values[order][:-1]]))
        sizes = np.diff(np.append(starts, len(values)))
        found = np.empty(len(values), bool)
        if earlier:
            keys = np.concatenate([np.frombuffer(k.as_py(), np.int64)[np.frombuffer(w.as_py(), np.uint16)] for k, w in zip(group.column("keys"), group.column("which"))])
            found[order] = keys[order] > np.repeat(np.minimum.reduceat(keys[order], starts), sizes)
        else:
            found[order] = np.repeat(sizes > 1, sizes)
        bits = np.split(found, np.cumsum([len(s) for s in sent])[:-1])
        return pa.table({
            "chunk": group.column("chunk"), "bucket": group.column("bucket"),
            "n": pa.array([len(b) for b in bits], pa.int64()), "bits": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary()),
        })

    folder = scratch_path(chunks.sparkSession, "suffix-answers")
    asked = chunks.mapInArrow(send, "bucket bigint, chunk bigint, sent binary, keys binary, which binary")
    answers = asked.groupBy("bucket").applyInArrow(compare, "chunk bigint, bucket bigint, n bigint, bits binary")
    answers.repartition("chunk").write.partitionBy("chunk").parquet(folder)
    return folder


def _spread(marks: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Positions from ``before`` ahead of a mark to ``after`` behind it."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, np.maximum(marks - before, 0), 1)
    np.add.at(edges, np.minimum(marks + after, size), -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame, length: int = 50, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, n_bytes, n_removed, n_spans, kept)`` per document.

    Every byte that lies in a ``length``-byte string which also starts in a document with a
    smaller key is removed; matches stay inside documents and are judged on the input.
    ``kept`` has the other bytes, which need not be valid UTF-8.  ``key`` is an integer; rows
    without one come after all others, and rows sharing one never remove from each other.
    Null, empty and short texts are kept as they are.  An empty table gives no rows.
    """
    if not MODULUS + 8 <= length <= 500:
        raise ValueError(f"repeats must be {MODULUS + 8} to 500 bytes long to be told by their hashes")
    rows = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(int(_LAST))).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("body"))
    chunks = freeze(rows.mapInArrow(_pack, "chunk bigint, keys binary, sizes binary, data binary"), "suffix-chunks")
    total = chunks.agg(F.coalesce(F.sum(F.length("data")), F.lit(0))).first()[0]
    buckets = max(_LEAST_BUCKETS, -(-total // _BUCKET_BYTES))
    name_length, long = length - MODULUS + 1, length + MODULUS - 1

    # Two hashes must both say that an earlier text is equal.
    copies = [_ask(chunks, partial(Chunk.whole_texts, seed=seed), buckets, earlier=True) for seed in (0, 1)]

    def fresh(chunk: Chunk) -> np.ndarray:
        return ~np.logical_and(*[_answered(chunk, chunk.whole_texts(seed), folder, earlier=True) for seed, folder in enumerate(copies)])

    def sampled(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        chunk.places = np.flatnonzero(chunk.room(fresh(chunk), name_length, _SAMPLED))
        # Part of the hash is enough here; keep the bits that are compared.
        return chunk.names(chunk.places, name_length) >> np.uint64(16) << np.uint64(16), chunk.docs(chunk.places)

    repeated = _ask(chunks, sampled, buckets, earlier=False)

    def long_names(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        asked = sampled(chunk)
        chunk.marks = chunk.places[_answered(chunk, asked, repeated, earlier=False)]
        fits = chunk.marks + long <= chunk.offsets[1:][chunk.docs(chunk.marks)]
        chunk.places = chunk.marks[fits]
        return chunk.names(chunk.places, long), chunk.docs(chunk.places)

    settled = _ask(chunks, long_names, buckets, earlier=True)

    def suffixes(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        asked = long_names(chunk)
        chunk.runs = chunk.places[_answered(chunk, asked, settled, earlier=True)]
        near = _spread(chunk.marks, MODULUS - 1, 1, len(chunk.data)) & ~_spread(chunk.runs, 0, long - length + 1, len(chunk.data))
        chunk.places = np.flatnonzero(near & chunk.room(fresh(chunk), length))
        return chunk.names(chunk.places, length), chunk.docs(chunk.places)

    covered = _ask(chunks, suffixes, buckets, earlier=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            asked = suffixes(chunk)
            gone = _spread(chunk.places[_answered(chunk, asked, covered, earlier=True)], 0, length, len(chunk.data))
            gone |= _spread(chunk.runs, 0, long, len(chunk.data))
            new, out = fresh(chunk), []
            for doc, name in enumerate(chunk.keys.tolist()):
                body, removed = (a[chunk.offsets[doc] : chunk.offsets[doc + 1]] for a in (chunk.data, gone))
                if not new[doc] and len(body) >= length:
                    removed = np.ones(len(body), bool)
                out.append({
                    "key": None if name == _LAST else name, "n_bytes": len(body), "n_removed": int(removed.sum()),
                    "n_spans": int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1)), "kept": body[~removed].tobytes(),
                })
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("key", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    return chunks.mapInArrow(cut, "key bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumnRenamed("key", key)
