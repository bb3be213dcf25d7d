"""Contiguous shards of nearly equal bytes, cut from global prefix sums.

The documents are range-sorted once and written in that order.  Each sort
partition then contributes one total; the running sum of those totals gives every
partition its place on one global byte axis, and a running sum inside the
partition places every document on it.  The axis is cut at equal distances, so a
shard's size differs from its share by less than one document at either end.

Only ``(position, size)`` pairs are summed; texts move once, in the sort.  What is
broadcast has one row per sort partition and one entry per cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.columns import packed, text_or_empty
from starloom.operators.numbering import freeze

ADDED = ("size", "shard", "slot")
_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition above this bit


def stored_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text and its one-byte separator; a null text has only the separator."""
    return F.octet_length(text_or_empty(text)).cast("bigint") + F.lit(1)


def byte_shards(docs: DataFrame, n_shards: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents with ``size``, ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... in the shard).

    Shards are contiguous in ``key`` order, null keys first.  Documents sharing a
    key are ordered by their text's hash, so a key held by many rows still spreads
    over sort tasks and shards; rows equal in both are interchangeable.  Null and
    empty texts count one byte.  With fewer documents than shards, or one document
    larger than a share, some shards stay empty.  An empty table gives no rows.
    Input columns named like an added one are replaced.
    """
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("tie"), stored_bytes(text).alias("size"), packed(docs, ADDED))
    ordered = rows.withColumn("arrival", F.monotonically_increasing_id()).orderBy("key", "tie", "arrival")
    stored = freeze(ordered.select("size", "row", F.monotonically_increasing_id().alias("pos")), "shards")
    stored = stored.withColumn("part", F.shiftright("pos", _PART_SHIFT))

    # One row per sort partition: where it begins on the global axis.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    starts = (
        stored.groupBy("part").agg(F.sum("size").alias("bytes"))
        .select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"), F.sum("bytes").over(everything).alias("total"))
    )
    inside = Window.partitionBy("part").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2
    placed = stored.select("part", "pos", "size").join(F.broadcast(starts), "part").select(
        "part", "pos", F.least(F.floor(middle / F.col("total") * n_shards), F.lit(n_shards - 1)).cast("int").alias("shard")
    )

    # A partition is cut into few pieces: at most one more than the cuts that fall into it.
    pieces = placed.groupBy("part", "shard").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("base", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    by_part = pieces.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("first", "shard", "base"))).alias("pieces"))
    piece = F.element_at(F.filter("pieces", lambda p: p["first"] <= F.col("pos")), -1)
    return (
        stored.join(F.broadcast(by_part), "part")
        .withColumn("piece", piece)
        .select("row.*", "size", F.col("piece.shard").alias("shard"), (F.col("piece.base") + F.col("pos") - F.col("piece.first")).alias("slot"))
    )


def write_shards(shards: DataFrame, path: str) -> None:
    """Write the result of :func:`byte_shards` as one Parquet folder per shard, ``shard=0`` onwards."""
    shards.write.partitionBy("shard").parquet(path)
