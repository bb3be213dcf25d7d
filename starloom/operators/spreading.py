"""Shuffles whose number of parts follows from the input.

A session has one number of shuffle partitions for all tables.  With it, the rows and
the memory of a task grow with the table; these functions add parts instead.  Tables
for which the session's number is enough are left to it, and so are streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from starloom.sources.files import stored_bytes

#: Stored bytes of the input per part; a shuffle takes about five times as much.
BYTES_PER_PART = 8 << 20


def parts_for(df: DataFrame) -> int | None:
    """The number of parts for a shuffle of ``df``, or None if the session's number is enough."""
    if df.isStreaming:
        return None
    parts = stored_bytes(df.sparkSession, df.inputFiles()) // BYTES_PER_PART
    return parts if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def spread(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` dealt by ``columns``, so that grouping by them, or by more, needs no other shuffle."""
    parts = parts_for(df)
    return df if parts is None else df.repartition(parts, *columns)


def spread_in_order(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """``df`` dealt into ranges of ``order_by``; rows that are equal in it share a part, so grouping by it needs no other shuffle."""
    parts = parts_for(df)
    return df.repartitionByRange(*order_by) if parts is None else df.repartitionByRange(parts, *order_by)


def sort_all(df: DataFrame, order_by: Sequence[Column], once: bool = False) -> DataFrame:
    """``df`` in order over all its partitions; with ``once``, of rows that are equal in every column only one is kept."""
    if once:
        return spread_in_order(df, order_by).distinct().sortWithinPartitions(*order_by)
    if parts_for(df) is None:
        return df.orderBy(*order_by)
    return spread_in_order(df, order_by).sortWithinPartitions(*order_by)
