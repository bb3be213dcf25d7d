"""Connected components by alternating large-star and small-star steps.

In a large-star step every node links its larger neighbours to the smallest node it
knows; in a small-star step it does so for its smaller neighbours and itself.  The
edge list shrinks towards one star per component, and the number of rounds grows
with the logarithm of the longest chain, not with its length.

Each round is two joins with partial aggregation over the edges that are left, and is
written below ``spark.checkpoint.dir`` so that the plan never grows.  No step pairs up
the members of a component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.numbering import freeze


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def _round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges ``(u, v)`` with u > v."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = (
        both.join(_smallest(both), "u").where("v > u")
        .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
    )
    low = _smallest(large)
    passed = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return passed.unionByName(low.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)``: the smallest node of its component, for every node that is not itself the smallest.

    ``edges`` links ``a`` to ``b``; direction, repeats, loops and edges with a null end
    do not matter.
    """
    ordered = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).isNotNull() & F.col(b).isNotNull())
    ordered = ordered.toDF("u", "v", "whole").where("whole AND u != v").select("u", "v")
    current, before = freeze(ordered.distinct(), "components"), None
    while True:
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if seen == before or not seen[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        current, before = freeze(_round(current), "components"), seen


def bipartite_components(
    edges: DataFrame, left_labels: DataFrame, right_labels: DataFrame, left: str = "left", right: str = "right"
) -> tuple[DataFrame, DataFrame]:
    """Final ``(node, label)`` for the left and the right nodes: the smallest label of the node's component.

    ``edges`` has columns ``left`` and ``right``; ``left_labels`` has ``left,
    label`` and ``right_labels`` has ``right, label`` covering every node that
    appears in an edge (nodes without edges keep their label).  Two nodes may start
    with the same label only if they are linked.
    """
    links = (
        edges.select(left, right).distinct()
        .join(left_labels.select(left, F.col("label").alias("a")), left)
        .join(right_labels.select(right, F.col("label").alias("b")), right)
        .select("a", "b")
    )
    groups = connected_components(links)

    def final(labels: DataFrame, node: str) -> DataFrame:
        joined = labels.join(groups, labels["label"] == groups["node"], "left")
        return joined.select(node, F.coalesce("component", "label").alias("label"))

    return final(left_labels, left), final(right_labels, right)
