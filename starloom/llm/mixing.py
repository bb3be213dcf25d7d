"""Mix sources to target weights by entropy balancing.

Among all ways to reach the sources' token targets, the mix closest to the corpus
(in relative entropy over tokens) repeats each document at a rate exp(l), where l
is the multiplier of its source's constraint.  The multipliers minimise the convex
dual ``sum(size * exp(l) - target * l)``; Newton's method finds them.  All that the
gradient and the curvature need of a source is its token total, so documents are
aggregated once, map-side first, and every Newton step runs where the source rows
lie.  Measuring the entropy over tokens keeps the mix from favouring short or long
documents.

Rates become whole copies: each document gets the whole part, and the documents
with the smallest hashes get one more, up to the point where the source meets its
target.  That point is found from a histogram of the hash, then inside one of its
4096 bins, so neither a sort of the corpus nor a window over a large source is
needed, and a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.columns import packed, word_count
from starloom.operators.numbering import freeze

ADDED = ("size", "source_size", "target", "copies")
NEWTON_STEPS = 60
_HASH_BITS, _BIN_BITS = 63, 12


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``(source, source_size)`` rows.

    Sources take the weights in turn, in code point order with null last, and split
    ``share`` times all tokens by them.  No target exceeds ``most`` times its
    source; what is over goes to the others by weight.  Sorted by how soon they
    fill up, the sources that stop at their limit come first, so one running sum
    finds them.  The windows here hold one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.select(
        "*",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"),
        (F.sum("source_size").over(everything) * share).alias("budget"),
        (F.col("source_size") * most).alias("limit"),
    )
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    ahead, onwards = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("limit").over(ahead), F.lit(0.0))) / F.sum("weight").over(onwards)
    full = ranked.withColumn("full", F.col("limit") <= level * F.col("weight"))
    spent = F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise((F.col("budget") - spent) / open_weight * F.col("weight"))
    return full.select("source", "source_size", target.alias("target"))


def tilt(size: Column, target: Column) -> Column:
    """The multiplier of a source's token constraint, by Newton's method on the dual.

    The gradient is ``size * exp(l) - target`` and the curvature ``size * exp(l)``.
    Null where the target is zero: the multiplier is then minus infinity.
    """
    step = lambda l, _: l - F.lit(1.0) + target / size * F.exp(-l)
    steps = F.sequence(F.lit(1), F.lit(NEWTON_STEPS))
    return F.when((size > 0) & (target > 0), F.aggregate(steps, F.lit(0.0), step))


def _bin() -> Column:
    return F.shiftright("hash", _HASH_BITS - _BIN_BITS)


def _extra_cuts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source, the hash up to which documents get one more copy."""
    sizes = docs.groupBy("source", _bin().alias("bin")).agg(F.sum("size").alias("tokens"))
    along = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("tokens").over(along), F.lit(0)))
    wanted = plan.select(F.col("source").alias("s"), "extra")
    bins = sizes.join(wanted, F.col("source").eqNullSafe(F.col("s"))).where(
        (F.col("before") < F.col("extra")) & (F.col("extra") <= F.col("before") + F.col("tokens"))
    )
    bins = freeze(bins.select("s", F.col("bin").alias("b"), (F.col("extra") - F.col("before")).alias("left")), "mix-bins")
    inside = (
        docs.join(bins, F.col("source").eqNullSafe(F.col("s")) & (_bin() == F.col("b")))
        .groupBy("s", "b", "left", "hash").agg(F.sum("size").alias("tokens"))
    )
    up_to = Window.partitionBy("s").orderBy("hash").rowsBetween(Window.unboundedPreceding, 0)
    taken = inside.withColumn("middle", F.sum("tokens").over(up_to) - F.col("tokens") / 2)
    last = taken.groupBy("s", "b").agg(F.max(F.when(F.col("middle") <= F.col("left"), F.col("hash"))).alias("last"))
    # Without a document of this bin, the cut lies just below it.
    below = F.shiftleft(F.col("b"), _HASH_BITS - _BIN_BITS) - 1
    return last.select("s", F.coalesce(F.col("last"), below).alias("cut"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float], share: float, most: int = 2, text: str = "text", source: str = "source", key: str = "doc_id"
) -> DataFrame:
    """The documents with ``size`` (words), ``source_size``, ``target`` and ``copies`` (0 to ``most``).

    A source's taken words miss its target by at most half the document at the cut.
    Rows equal in key and text share a hash and so a decision.  A null source is a
    source of its own.  Null, empty and blank texts have size zero: they cost
    nothing and may be taken or left.  A source without words has target zero, and
    a target of zero takes no copy.  An empty table gives no rows.  Input columns
    named like an added one are replaced.
    """
    rows = docs.select(
        F.col(source).alias("source"), F.shiftrightunsigned(F.xxhash64(key, text), 64 - _HASH_BITS).alias("hash"),
        word_count(text).alias("size"), packed(docs, ADDED),
    )
    narrow = freeze(rows.select("source", "hash", "size"), "mix-sizes")
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.least(F.coalesce(F.exp(tilt(F.col("source_size"), F.col("target"))), F.lit(0.0)), F.lit(float(most)))
    whole = F.floor(rate + 1e-9).cast("int")
    plan = source_targets(sizes, weights, share, float(most)).withColumn("whole", whole)
    # The part of a rate beyond its whole copies, in words; less than half a word is rounding.
    extra = F.col("source_size") * (rate - F.col("whole"))
    plan = freeze(plan.withColumn("extra", F.when(extra >= 0.5, extra)), "mix-plan")
    cuts = _extra_cuts(narrow, plan.where("extra IS NOT NULL"))
    # One row per source, stored, so the planner knows its size and broadcasts it only if small.
    plan = freeze(
        plan.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left")
        .select(F.col("source").alias("s"), "source_size", "target", "whole", "cut"),
        "mix-cuts",
    )
    more = F.coalesce((F.col("hash") <= F.col("cut")).cast("int"), F.lit(0))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "row.*", "size", "source_size", "target", (F.col("whole") + more).alias("copies")
    )


def repeated(mixed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The mixed corpus itself: each document as many times as it has copies."""
    return mixed.where("copies > 0").select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).drop("copy")
