"""Token ids in seekable Zstandard files.

Documents are range-sorted by key and every sort task writes one file.  A file holds

- one Zstandard frame per document: its token ids as little-endian unsigned 32-bit
  integers, with the frame's own content checksum;
- one frame with the documents' keys, as JSON;
- a skippable frame, the seek table: for every frame its compressed size, its plain
  size and the low half of the XXH64 of its content, then the number of frames.

The table follows the public seekable Zstandard format, so a reader fetches the end of
a file, then only the frames it wants.

A task names its file afresh on every attempt and reports it in the row it returns.
Only the rows that Spark commits count, so a lost or repeated task leaves at most an
unlisted file behind.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.token_ids import token_ids
from starloom.llm.words import chunks

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_CHECKSUMS = 1 << 7
_ENTRY, _FOOTER = struct.Struct("<III"), struct.Struct("<IBI")
_ROWS = 10_000  # rows in a batch that is read back


def _file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


class Writer:
    """Writes frames to a stream and closes with the keys and the seek table."""

    def __init__(self, stream):
        self.stream, self.entries = stream, []
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def frame(self, content: bytes) -> None:
        packed = self.compressor.compress(content)
        self.stream.write(packed)
        self.entries.append(_ENTRY.pack(len(packed), len(content), xxh64_intdigest(content) & 0xFFFFFFFF))

    def close(self, keys: list) -> None:
        self.frame(json.dumps(keys).encode())
        table = b"".join(self.entries) + _FOOTER.pack(len(self.entries), _CHECKSUMS, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.stream.close()


class Reader:
    """Random access to one file: ``keys``, and ``ids(i)`` of the i-th document as packed bytes."""

    def __init__(self, uri: str):
        system, path = _file_system(uri)
        self.uri, self.file = uri, system.open_input_file(path)
        size = self.file.size()
        count, _, magic = _FOOTER.unpack(self.file.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != _SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        table = self.file.read_at(count * _ENTRY.size, size - _FOOTER.size - count * _ENTRY.size)
        self.frames, at = [], 0
        for packed, plain, check in _ENTRY.iter_unpack(table):
            self.frames.append((at, packed, plain, check))
            at += packed
        self.keys = json.loads(self.frame(count - 1))

    def frame(self, number: int) -> bytes:
        at, packed, plain, check = self.frames[number]
        content = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=max(plain, 1))
        if len(content) != plain or xxh64_intdigest(content) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {number} of {self.uri} is damaged")
        return content

    ids = frame


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, drops_space: bool = False, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Write every document's ids and ``end_id`` below ``path``; ``(part, file, docs, tokens)`` per file.

    ``tokenizer`` is a file for the tokenizers library; set ``drops_space`` if it never
    forms a token across white space.  Files follow each other in ``part`` order, and so
    do the keys in them: ascending, nulls first, ties by the text's hash.  Null and empty
    texts have the end id only.  Other columns are not read.  An empty table gives no
    file.  Evaluate the result once and store it: each evaluation writes new files.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    ordered = rows.withColumn("arrival", F.monotonically_increasing_id()).orderBy("key", F.xxhash64("body"), "arrival").drop("arrival")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = token_ids(tokenizer, drops_space), struct.pack("<I", end_id)
        writer, keys, tokens, part = None, [], 0, TaskContext.get().partitionId()
        for batch in batches:
            if writer is None and batch.num_rows:
                uri = f"{path}/part-{part:05d}-{uuid.uuid4().hex}.zst"
                system, name = _file_system(uri)
                system.create_dir(name.rpartition("/")[0], recursive=True)
                writer = Writer(system.open_output_stream(name, compression=None))
            for _, _, data, offsets in chunks(batch.column("body")):
                ids, first = encode(data, offsets)
                for start, stop in zip(first[:-1].tolist(), first[1:].tolist()):
                    writer.frame(ids[start:stop].tobytes() + end)
                tokens += len(ids) + len(offsets) - 1
            keys += batch.column("key").to_pylist()
        if writer:
            writer.close(keys)
            yield pa.RecordBatch.from_pylist([{"part": part, "file": uri, "docs": len(keys), "tokens": tokens}])

    return ordered.mapInArrow(write, "part bigint, file string, docs bigint, tokens bigint")


def read_tokens(files: DataFrame, key: str = "doc_id", key_type: str = "bigint") -> DataFrame:
    """Every document of the files: its key, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    ``files`` is the stored result of :func:`write_tokens`, one row per file.
    """
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("tokens").over(ahead), F.lit(0)))
    spread = placed.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            reader, start, out = Reader(row["file"]), row["before"], []
            for number, name in enumerate(reader.keys):
                ids = reader.ids(number)
                out.append({"key": name, "start": start, "n_tokens": len(ids) // 4, "ids_crc32": zlib.crc32(ids)})
                start += len(ids) // 4
                if len(out) == _ROWS or number == len(reader.keys) - 1:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []

    kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[key_type]
    schema = pa.schema([("key", kind), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])
    return spread.mapInArrow(read, f"key {key_type}, start bigint, n_tokens bigint, ids_crc32 bigint").withColumnRenamed("key", key)
