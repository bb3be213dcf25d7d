"""The trie of conversation prefixes, with totals for every subtree.

Conversations that start with the same turns share nodes, so the trie shows how much text
a prefix cache or shared training prefixes would save.

The trie is built by van Emde Boas recursion.  A range of depths is cut in the middle:
the turns of the upper half get one name, the name of the cut prefix, and both halves are
then worked on in the same way, side by side.  A conversation of n turns thus needs
log2(n) passes, whatever its length, and every pass is one join over all ranges at once:

1. Turns are named in pairs, pairs in fours and so on, so that every half has a name.
2. From the widest halves down, a prefix is named by the prefix where its range starts and
   the name of the half in between.  Equal names mean equal prefixes.
3. Nodes are counted, and totals go back up: at every cut, the totals of the lower trees are
   grafted onto the nodes above them in the same range.

No step gathers a conversation or the members of a node in one place, so either may hold a
large part of all turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.numbering import dense_number, freeze

_JOINED_AT_ONCE, _ROWS_AT_ONCE = 50_000, 1000


@dataclass
class Trie:
    """``nodes`` has one row per prefix, ``ends`` one row per conversation with the prefix it is (``conv_id, prefix``)."""

    nodes: DataFrame
    ends: DataFrame


def turn_positions(turns: DataFrame, tie: Column) -> DataFrame:
    """Add ``position``: 0, 1, ... by ``turn`` within ``conv_id``, null first; equal turns by ``tie``."""
    numbered = dense_number(turns, [F.col("conv_id"), F.col("turn").asc_nulls_first(), tie], "__number")
    starts = numbered.groupBy("conv_id").agg(F.min("__number").alias("__start"))
    return numbered.join(starts, "conv_id").withColumn("position", F.col("__number") - F.col("__start")).drop("__number", "__start")


def _sha(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


def _named_halves(turns: DataFrame) -> list[DataFrame]:
    """By level k: ``(conv_id, block, half, bytes)`` for every full run of 2**k turns; ``bytes`` is the last turn's text."""
    levels = [freeze(turns.select("conv_id", F.col("position").alias("block"), F.col("turn_name").alias("half"), "bytes"), "trie-turns")]
    longest = levels[0].agg(F.max("block")).first()[0]
    while longest is not None and longest + 1 >= 2 ** len(levels):
        side = F.struct("block", "half", "bytes")
        pairs = levels[-1].groupBy("conv_id", F.shiftright("block", 1).alias("pair")).agg(F.min(side).alias("a"), F.max(side).alias("b"))
        wider = pairs.where("a.block < b.block").select("conv_id", F.col("pair").alias("block"), _sha(F.concat("a.half", "b.half")).alias("half"), "b.bytes")
        levels.append(freeze(wider, "trie-halves"))
    return levels


def _named_prefixes(conversations: DataFrame, halves: list[DataFrame]) -> DataFrame:
    """``(conv_id, depth, prefix, bytes)`` for every prefix of every conversation, the empty one included."""
    named = conversations.select("conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(b"").alias("prefix"), F.lit(0).cast("bigint").alias("bytes"))
    for k in reversed(range(len(halves))):
        upper = halves[k].where(F.col("block") % 2 == 0).select("conv_id", F.shiftleft("block", k).alias("depth"), "half", F.col("bytes").alias("last"))
        same = F.struct("depth", "prefix", "bytes")
        cut = F.struct((F.col("depth") + 2**k).alias("depth"), _sha(F.concat("prefix", "half")).alias("prefix"), F.col("last").alias("bytes"))
        both = F.when(F.col("half").isNull(), F.array(same)).otherwise(F.array(same, cut))
        named = named.join(upper, ["conv_id", "depth"], "left").select("conv_id", F.explode(both).alias("p")).select("conv_id", "p.*")
    return freeze(named, "trie-prefixes")


def _with_totals(nodes: DataFrame, prefixes: DataFrame, levels: int) -> DataFrame:
    """``(depth, prefix, n_leaves, saved_tokens)`` summed over subtrees."""
    place = prefixes.select("conv_id", "depth", "prefix")
    own = F.when(F.col("n_children") == 0, 1).otherwise(0).cast("bigint")
    totals = nodes.select("conv_id", "depth", "prefix", own.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    for k in range(levels):
        # Trees whose root lies at a cut of this level count for all nodes between the cut and the start of its range.
        at_cut = F.col("depth") % 2 ** (k + 1) == 2**k
        above = F.when(at_cut, F.sequence(F.col("depth") - 2**k, F.col("depth"))).otherwise(F.array("depth"))
        grafted = totals.select("conv_id", F.explode(above).alias("depth"), "n_leaves", "saved_tokens").join(place, ["conv_id", "depth"])
        summed = grafted.groupBy("depth", "prefix").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
        )
        totals = freeze(summed, "trie-totals")
    return totals.select("depth", "prefix", "n_leaves", "saved_tokens")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie over all conversations of ``turns`` (``conv_id, turn, role, text``).

    A node is a distinct sequence of first turns, each a role and a text; conversations that
    start with it are its members.  Its row has ``prefix`` (a name for the sequence, empty for
    the root), ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (the parent's
    ``conv_id``; null for the root), ``n_convs``, ``n_children``, and over its subtree, itself
    included, ``n_leaves`` and ``saved_tokens``: the UTF-8 bytes of last texts that members
    after the first repeat.

    ``conversations`` may list every ``conv_id``, so that those without turns count as members
    of the root.  Turns are ordered by ``turn``, null first; equal ones by content, and repeated
    rows are turns of their own.  A null role or text is empty.  Turns without ``conv_id`` belong
    to no conversation and are left out.  Other columns are not read.  Empty tables give no nodes.
    """
    content = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", content.alias("c"))
    rows = rows.select("conv_id", "turn", _sha(F.concat(F.length("c.role").cast("string"), F.lit(":"), "c.role", "c.text")).alias("turn_name"), F.octet_length("c.text").cast("bigint").alias("bytes"))
    listed = turns if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    halves = _named_halves(turn_positions(rows, F.col("turn_name")))
    prefixes = _named_prefixes(listed.where("conv_id IS NOT NULL").select("conv_id").distinct(), halves)

    counted = prefixes.groupBy("depth", "prefix").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("bytes").alias("bytes"))
    upper = prefixes.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
    nodes = freeze(counted.join(upper, ["conv_id", "depth"], "left"), "trie-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("prefix")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = freeze(nodes.join(children, ["depth", "prefix"], "left").fillna(0, ["n_children"]), "trie-nodes")

    totals = _with_totals(nodes, prefixes, len(halves))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(totals, ["depth", "prefix"]).join(parents, ["depth", "parent"], "left")
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "prefix")).alias("last"))
    return Trie(
        whole.select("prefix", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
        last.select("conv_id", F.col("last.prefix").alias("prefix")),
    )


def _by_row(work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``work`` from rows to rows, as a function from batches to batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = work(row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        while some := list(islice(out, _ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)

    return run


def digests_of_members(members: DataFrame, group: str, member: str) -> DataFrame:
    """``(group, digest)``: lowercase SHA-256 of each binary group's integers in ascending order, comma-joined.

    A group may be of any size: sorted neighbours are joined to long strings first, and the
    digest then takes in one string after the other.
    """

    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, some in groupby(rows, key=itemgetter(0)):
            while part := [str(member) for _, member in islice(some, _JOINED_AT_ONCE)]:
                yield name, int(part[0]), ",".join(part)

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, some in groupby(rows, key=itemgetter(0)):
            state = hashlib.sha256(next(some)[2].encode())
            for _, _, joined in some:
                state.update(b"," + joined.encode())
            yield name, state.hexdigest()

    joined = pa.schema([("name", pa.binary()), ("first", pa.int64()), ("joined", pa.string())])
    digested = pa.schema([("name", pa.binary()), ("digest", pa.string())])
    ordered = members.select(group, member).orderBy(group, member).mapInArrow(_by_row(join, joined), "name binary, first bigint, joined string")
    return ordered.repartition("name").sortWithinPartitions("name", "first").mapInArrow(_by_row(digest, digested), "name binary, digest string").withColumnRenamed("name", group)
