"""Find benchmark items inside training documents by winnowing.

Of every seven consecutive runs of seven words, the one with the smallest hash is a
fingerprint.  Thirteen shared words hold seven such runs, so any shared span that long
shares a fingerprint, whichever text it lies in.  Documents and benchmark meet on
fingerprints, each hit is extended to the spans of thirteen words around it, and those
are joined with the benchmark's spans.  Items shorter than that count as one span of
their own length.

The benchmark's hashes stay a table, whatever its size.  Only a bit filter of them, of
at most ``2 ** FILTER_WIDTH`` bits, reaches the driver and the workers.  Documents that
the filter clears are never shuffled; for the others the join decides, so a filter that
is too small for a huge benchmark costs time but changes no result.  A hit is confirmed
on 64-bit hashes of the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from starloom.llm.columns import carried
from starloom.llm.words import Words, chunks, words_of
from starloom.operators.numbering import freeze

SPAN = 13
GRAM = 7
ADDED = ("n_words", "n_hit", "items", "spans")
#: Base-2 logarithm of the most bits in the filter: 32 MB.
FILTER_WIDTH = 28
_HITS = "array<struct<mark:bigint,length:int,place:int>>"
_SPANS = ArrayType(StructType().add("start", "integer").add("end", "integer"))


def winnowed(grams: np.ndarray, text: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest gram in each ``window`` consecutive grams of one text."""
    count = len(grams) - window + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    least, place = grams[:count].copy(), np.arange(count)
    for k in range(1, window):
        smaller = grams[k : k + count] < least
        np.copyto(least, grams[k : k + count], where=smaller)
        np.copyto(place, np.arange(k, k + count), where=smaller)
    return np.unique(place[text[:count] == text[window - 1 : window - 1 + count]])


def _fingerprints(words: Words) -> np.ndarray:
    inside = words.inside(GRAM)
    places = np.flatnonzero(inside)
    return places[winnowed(words.grams(GRAM)[places], words.text[places], SPAN - GRAM + 1)]


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The items' fingerprints, with length 0, and their spans with length and item."""
    for batch in batches:
        items = batch.column("item")
        for first, _, data, offsets in chunks(batch.column("body")):
            words = words_of(data, offsets)
            sizes = np.diff(words.first)
            prints = words.grams(GRAM)[_fingerprints(words)].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(prints), pa.array(np.zeros(len(prints), np.int32)), pa.nulls(len(prints), pa.string())], ["mark", "length", "item"])
            for n in np.unique(np.minimum(sizes[sizes > 0], SPAN)).tolist():
                places = np.flatnonzero(words.inside(n))
                places = places[(sizes[words.text[places]] == n) | (n == SPAN)]
                owners = items.take(pa.array(words.text[places] + first))
                yield pa.RecordBatch.from_arrays([pa.array(words.grams(n)[places].view(np.int64)), pa.array(np.full(len(places), n, np.int32)), owners], ["mark", "length", "item"])


def _bit_filter(index: DataFrame) -> np.ndarray:
    """Two bits for every mark, about 32 bits of room each while the width allows it."""
    width = min(max((32 * index.count()).bit_length(), 6), FILTER_WIDTH)
    low = lambda mark: mark.bitwiseAND(F.lit((1 << width) - 1))
    bit = index.select(F.explode(F.array(low(F.col("mark")), low(F.shiftrightunsigned("mark", 32)))).alias("bit"))
    filled = bit.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("bits")).toArrow()
    out = np.zeros(1 << (width - 6), np.int64)
    out[filled["word"].to_numpy()] = filled["bits"].to_numpy()
    return out.view(np.uint64)


def _passes(marks: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether the filter holds both bits of each mark."""
    mask = np.uint64(64 * len(bits) - 1)
    held = lambda bit: (bits[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
    return held(marks & mask) & held(marks >> np.uint64(32) & mask)


def _hits(words: Words, length: int, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and marks of the spans of this length that pass the filter."""
    if length == SPAN:
        prints = _fingerprints(words)
        prints = prints[_passes(words.grams(GRAM)[prints], bits)]
        # Extend each shared fingerprint to every span that can hold it.
        places = np.unique((prints[:, None] - np.arange(SPAN - GRAM + 1)).ravel())
        places = places[(places >= 0) & (places <= len(words.hashes) - SPAN)]
        places = places[words.text[places] == words.text[places + SPAN - 1]]
    else:
        places = np.flatnonzero(words.inside(length))
    marks = words.grams(length)[places]
    passed = _passes(marks, bits)
    return places[passed], marks[passed]


def _scanner(bits, lengths: list[int], schema: pa.Schema):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in chunks(batch.column("body")):
                words = words_of(data, offsets)
                found = [_hits(words, n, bits.value) for n in lengths]
                places = np.concatenate([p for p, _ in found] or [np.zeros(0, np.int64)])
                marks = np.concatenate([m for _, m in found] or [np.zeros(0, np.uint64)])
                sizes = np.repeat(np.array(lengths, np.int32), [len(p) for p, _ in found])
                text = words.text[places]
                order = np.argsort(text, kind="stable")
                within = (places - words.first[text])[order].astype(np.int32)
                hits = pa.StructArray.from_arrays([marks[order].view(np.int64), sizes[order], within], ["mark", "length", "place"])
                bounds = np.searchsorted(text[order], np.arange(last - first + 1)).astype(np.int32)
                made = {"n_words": pa.array(np.diff(words.first).astype(np.int64)), "hits": pa.ListArray.from_arrays(bounds, hits)}
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([made[f.name].cast(f.type) if f.name in made else rows.column(f.name) for f in schema], schema=schema)

    return scan


@F.pandas_udf(_SPANS)
def _runs(places: pd.Series, lengths: pd.Series) -> pd.Series:
    """The longest runs of words that spans of these places and lengths cover."""
    out = []
    for start, length in zip(places, lengths):
        order = np.argsort(start)
        start, end = start[order], np.maximum.accumulate((start + length)[order])
        opens = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
        closes = np.append(opens[1:], len(start)) - 1
        out.append([{"start": int(a), "end": int(b)} for a, b in zip(start[opens], end[closes])])
    return pd.Series(out)


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text", item_key: str = "item_id", keep_text: bool = True
) -> DataFrame:
    """The documents with ``n_words``, ``n_hit``, ``items`` and ``spans``; without their text if ``keep_text`` is false.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
    ``spans`` are the longest runs of words, counted from 0 with the end outside, that
    lie in thirteen-word spans of items (or whole shorter items); ``n_hit`` is their
    total length; ``items`` has the ids of the items met, as sorted distinct strings.
    Null, empty and wordless texts have no words and no hits, on either side.  Items
    without an id go by the empty string.  Repeated rows stay, each with the same
    finds; an empty table gives no rows, and an empty benchmark no hits.  Input columns
    named like an added one are replaced.

    With ``keep_text``, ``docs`` is read twice rather than stored again.
    """
    items = benchmark.select(F.coalesce(F.col(item_key).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("body"))
    index = freeze(items.mapInArrow(_marks, "mark bigint, length int, item string").distinct(), "benchmark-marks")
    lengths = sorted(r[0] for r in index.where("length > 0").select("length").distinct().collect())

    keep = [c for c in carried(docs, ADDED) if c != text]
    narrow = docs.select(*[F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(keep)], F.col(f"`{text}`").alias("body"))
    schema = StructType([f for f in narrow.schema if keep_text or f.name != "body"]).add("n_words", "long")
    schema = StructType([*schema, *narrow.select(F.array().cast(_HITS).alias("hits")).schema])
    for field in schema:
        field.nullable = True
    bits = docs.sparkSession.sparkContext.broadcast(_bit_filter(index))
    scanned = narrow.mapInArrow(_scanner(bits, lengths, to_arrow_schema(schema)), schema)
    if not keep_text:
        scanned = freeze(scanned, "benchmark-scan")

    met = freeze(scanned.where(F.size("hits") > 0).withColumn("tag", F.monotonically_increasing_id()), "benchmark-hits")
    found = (
        met.select("tag", F.inline("hits")).join(index.where("length > 0"), ["mark", "length"])
        .groupBy("tag").agg(F.sort_array(F.collect_set("item")).alias("items"), F.collect_set(F.struct("place", "length")).alias("hit"))
        .select("tag", "items", _runs("hit.place", "hit.length").alias("spans"))
    )
    clear = scanned.where(F.size("hits") == 0).select("*", F.lit(None).cast("array<string>").alias("items"), F.lit(None).cast(_SPANS).alias("spans"))
    out = clear.drop("hits").unionByName(met.drop("hits").join(found, "tag", "left").drop("tag"))
    if keep_text:
        keep.append(text)
    names = [F.col("body" if c == text else f"in_{i}").alias(c) for i, c in enumerate(keep)]
    spans = F.coalesce("spans", F.array().cast(_SPANS))
    n_hit = F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return out.select(*names, "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), spans.alias("spans"))


def contaminated() -> Column:
    """At least a twentieth of the document's words come from benchmark items."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))
