"""Per-group ranking and top-k.

A filter of ``row_number()`` or ``rank()`` against a literal plans as a
``WindowGroupLimit`` on both sides of the shuffle: each map task keeps only its k
best rows per group, so a hot group (a chain with a third of all rows) ships k
rows per task rather than all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_row_number(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], name: str) -> DataFrame:
    """Position within each group; peers get different numbers."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def group_rank(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], name: str) -> DataFrame:
    """Rank within each group; peers share a rank and a gap follows."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(name, F.rank().over(w).cast("bigint"))


def group_dense_rank(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], name: str) -> DataFrame:
    """Dense rank within each group; peers share a rank, no gaps."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(name, F.dense_rank().over(w).cast("bigint"))


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    *,
    ties: bool = False,
    rank_name: str | None = None,
) -> DataFrame:
    """At most ``k`` rows per group in ``order_by`` order.

    With ``ties`` every row whose rank is at most ``k`` stays, so peers at the cut
    can take a group past ``k`` rows.  The rank column is kept as ``rank_name``
    when given, else dropped.
    """
    tmp = rank_name or "__rank"
    w = Window.partitionBy(*keys).orderBy(*order_by)
    fn = F.rank() if ties else F.row_number()
    ranked = df.withColumn(tmp, fn.over(w)).where(F.col(tmp) <= F.lit(k))
    if rank_name:
        return ranked.withColumn(rank_name, F.col(rank_name).cast("bigint"))
    return ranked.drop(tmp)
