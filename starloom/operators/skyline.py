"""Rows that no other row of their group beats on three measures at once.

One row beats another if it is at least as good on every measure and better on one.  Rows
that survive among their neighbours are far fewer than all rows, so every task first thins
out what it holds, and only the survivors of a group meet in one place.  Both steps read
their rows in sorted order and keep a staircase of the best pairs met so far, never the group.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Staircase:
    """Pairs of which none beats another: ``x`` rises while ``y`` falls."""

    def __init__(self):
        self.x: list[float] = []
        self.y: list[float] = []

    def add(self, x: float, y: float) -> bool:
        """Take in a pair; false if an earlier pair is at least as good on both."""
        at = bisect_left(self.x, x)
        if at < len(self.x) and self.y[at] >= y:
            return False
        last = at + (at < len(self.x) and self.x[at] == x)
        while at and self.y[at - 1] <= y:
            at -= 1
        self.x[at:last], self.y[at:last] = [x], [y]
        return True


def _thin_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the rows that none before them beats; they come by group, then from the best first measure on."""
    group, stairs = object(), Staircase()
    for batch in batches:
        kept = []
        for name, x, y in zip(*[batch.column(i).to_pylist() for i in (0, 2, 3)]):
            if name != group:
                group, stairs = name, Staircase()
            kept.append(stairs.add(x, y))
        yield batch.filter(pa.array(kept, pa.bool_()))


def unbeaten(rows: DataFrame, group: str, least: str, most: tuple[str, str]) -> DataFrame:
    """``rows`` that no row of their ``group`` beats: small in ``least``, large in both of ``most``.

    Rows with equal measures stay or go together.  Rows with a null or NaN measure are left
    out; null is a group of its own.  An empty table gives no rows.
    """
    first, second = most
    known = F.lit(True)
    for c in (least, first, second):
        known = known & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    rows = rows.where(known)
    # Of rows equal in two measures only the best third one can stay.
    best = rows.groupBy(group, least, first).agg(F.max(second).alias(second))
    schema = best.schema
    order = [F.col(group), F.col(least), F.col(first).desc()]
    near = best.sortWithinPartitions(*order).mapInArrow(_thin_out, schema)
    front = near.repartition(group).sortWithinPartitions(*order).mapInArrow(_thin_out, schema)
    front = front.select(F.col(group).alias("__group"), *[F.col(c).alias(f"__{i}") for i, c in enumerate((least, first, second))])
    same = F.col(group).eqNullSafe(F.col("__group"))
    for i, c in enumerate((least, first, second)):
        same = same & (F.col(c) == F.col(f"__{i}"))
    return rows.join(front, same, "left_semi")
