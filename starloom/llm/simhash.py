"""SimHash near-duplicates: fingerprints, bit-sliced comparison, connected groups.

Every fingerprint within ``radius`` bits of another is found, without comparing all
pairs.  The 64 bits are cut into blocks; two fingerprints that differ in at most
``radius`` bits agree on at least ``blocks - radius`` blocks, so both appear in one
bucket for some choice of that many blocks.  More fingerprints call for longer bucket
keys, hence more blocks; every choice of blocks is exact.

A bucket is compared bit-sliced: bit plane ``p`` holds bit ``p`` of 64 fingerprints per
word, a query's bits are compared plane by plane, and carry-save counters add up 64
distances at a time.  Words whose distances have all passed the radius are abandoned.
A large bucket is dealt into tiles, and each pair of tiles is a task of its own.  Tasks
return a spanning forest of the links they find, never the links themselves, so a group
of near copies costs its members, not their square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.operators.components import connected_components
from starloom.operators.numbering import freeze

SEED = 42
BUCKET = 2048  # fingerprints that a bucket has on average, at most
TILE = 8192  # fingerprints of a bucket that are compared as one tile
_QUERIES = 256
_ALL = np.uint64(2**64 - 1)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of the word shingles of a UTF-8 text, repeats counted; 0 without words.

    A-Z are lower-cased.  A text of fewer words is one shingle.  A bit is set if it is
    set in more than half of the shingles' XXH64 hashes.
    """
    joined = b" ".join((text or b"").lower().split())
    if not joined:
        return 0
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(ends + 1).tolist()]
    stops = [*ends[shingle - 1 :].tolist(), len(joined)]
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, len(stops))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``(key, fingerprint)`` per document, the fingerprint as a signed 64-bit number."""
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("body"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("body").cast(pa.large_binary())], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(prints)], ["key", "fingerprint"])

    return narrow.mapInArrow(hashed, f"key {narrow.schema['key'].dataType.simpleString()}, fingerprint bigint")


def bucket_keys(n: int, radius: int) -> list[list[tuple[int, int]]]:
    """Bucket keys as lists of ``(shift, bits)`` parts, for ``n`` fingerprints.

    The fewest keys whose length gives ``BUCKET`` fingerprints a bucket on average.
    """
    wanted = max(-(-n // BUCKET) - 1, 0).bit_length()
    if not wanted:
        return [[]]
    blocks = next((b for b in range(radius + 1, 2 * radius + 3) if (b - radius) * (64 // b) >= wanted), 2 * radius + 2)
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [(a, b - a) for a, b in zip(edges, edges[1:])]
    agreed = blocks - radius
    # No more bits than needed: shorter keys mean fewer, fuller buckets.
    share = [-(-(wanted - i) // agreed) for i in range(agreed)]
    return [[(shift, min(bits, max(take, 0))) for (shift, bits), take in zip(chosen, share)] for chosen in combinations(parts, agreed)]


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit ``p`` of every fingerprint, 64 to a word; the last word is filled up."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def near_pairs(queries: np.ndarray, planes: np.ndarray, count: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """``(query, fingerprint)`` places of all pairs within ``radius`` bits."""
    words = planes.shape[1]
    query = np.repeat(np.arange(len(queries)), words)
    word = np.tile(np.arange(words), len(queries))
    depth = (radius + 1).bit_length()
    # Counters start so that they overflow at radius + 1.
    start = (1 << depth) - radius - 1
    digits = [np.full(len(query), _ALL if start >> k & 1 else 0, np.uint64) for k in range(depth)]
    over = np.zeros(len(query), np.uint64)
    for plane in range(64):
        flip = (np.uint64(0) - (queries >> np.uint64(plane) & np.uint64(1)))[query]
        carry = planes[plane][word] ^ flip
        for k in range(depth):
            digits[k], carry = digits[k] ^ carry, digits[k] & carry
        over |= carry
        if plane % 8 == 7 and plane > 8:
            alive = over != _ALL
            if alive.sum() < 0.8 * len(alive):
                query, word, over = query[alive], word[alive], over[alive]
                digits = [d[alive] for d in digits]
        if not len(query):
            break
    near = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, lane = np.nonzero(near)
    other = word[row] * 64 + lane
    real = other < count
    return query[row][real], other[real]


def forest(prints: np.ndarray, left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Group label (a place in ``prints``) of each fingerprint, linking ``left`` to ``right`` places."""
    label = np.arange(len(prints))
    planes = _planes(prints[right])
    for at in range(0, len(left), _QUERIES):
        rows = left[at : at + _QUERIES]
        a, b = near_pairs(prints[rows], planes, len(right), radius)
        a, b = rows[a], right[b]
        while True:
            low = np.minimum(label[a], label[b])
            roots = np.concatenate([label[a], label[b]])
            before = label[roots]
            np.minimum.at(label, roots, np.concatenate([low, low]))
            if (label[roots] == before).all():
                break
            while (label[label] != label).any():
                label = label[label]
    return label


def _links(group: pd.DataFrame, radius: int) -> pd.DataFrame:
    prints = group["fingerprint"].to_numpy(np.int64).view(np.uint64)
    tile = group["tile"].to_numpy()
    left, right = np.flatnonzero(tile == group["low"].iloc[0]), np.flatnonzero(tile == group["high"].iloc[0])
    label = forest(prints, left, right, radius)
    moved = np.flatnonzero(label != np.arange(len(label)))
    nodes = group["node"].to_numpy()
    return pd.DataFrame({"a": nodes[moved], "b": nodes[label[moved]]})


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect the nodes of all distinct fingerprints within ``radius`` bits.

    ``prints`` has one row ``(fingerprint, node)`` per distinct fingerprint.
    """
    keys = bucket_keys(prints.count(), radius)
    part = lambda shift, bits: F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << bits) - 1)).cast("string")
    bucket = F.explode(F.array(*[F.concat_ws("-", F.lit(str(i)), *[part(*p) for p in key if p[1]]) for i, key in enumerate(keys)]))
    buckets = prints.select("fingerprint", "node", bucket.alias("bucket"))
    # Only buckets beyond one tile are listed; stored, so the planner knows how small the list is.
    large = freeze(
        buckets.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles")).where("tiles > 1"), "simhash-tiles"
    )
    tiles = F.coalesce(F.col("tiles"), F.lit(1))
    dealt = (
        buckets.join(large, "bucket", "left")
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), tiles).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .select("fingerprint", "node", "bucket", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    )
    kind = prints.schema["node"].dataType.simpleString()
    return dealt.groupBy("bucket", "low", "high").applyInPandas(lambda g: _links(g, radius), f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, fingerprint, component_id)`` per document.

    ``component_id`` is the smallest key reachable over links of at most ``radius``
    differing bits.  Documents with equal fingerprints are compared once.  Null, empty
    and blank texts have fingerprint 0 and are linked like any other.  Rows without a
    key are fingerprinted but stay alone, with a null component.  A repeated key keeps
    its rows.  An empty table gives no rows.
    """
    prints = freeze(fingerprints(docs, key, text, shingle), "simhash")
    distinct = freeze(prints.where("key IS NOT NULL").groupBy("fingerprint").agg(F.min("key").alias("node")), "simhash-distinct")
    groups = connected_components(near_links(distinct, radius), "a", "b").withColumnRenamed("component", "smallest")
    members = freeze(distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("smallest", "node").alias("component_id")), "simhash-groups")
    out = prints.join(members, "fingerprint", "left").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("key").isNotNull(), F.col("component_id")).alias("component_id"),
    )
    return out


def one_of_each(docs: DataFrame, groups: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of each group: the one whose key names the group.

    Of rows that repeat both key and text, one stays.  Rows that share a key but not a
    text all stay if the key leads its group.  Rows without a key belong to no group;
    one of each text stays.
    """
    leaders = groups.where(F.col(key) == F.col("component_id")).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    single = docs.join(leaders.where("rows = 1").select(key), key, "left_semi")
    several = docs.join(leaders.where("rows > 1").select(key), key, "left_semi").union(docs.where(F.col(key).isNull()))
    return single.union(several.dropDuplicates([key, text]))
