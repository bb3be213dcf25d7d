"""Dense, ordered row numbering that never funnels all rows through one task.

``row_number()`` over a window without ``PARTITION BY`` plans as a single-partition
exchange: every row of the table lands in one task.  :func:`dense_number` gives the
same ids with a range-partitioned sort instead:

1. A global sort range-partitions the rows on the sort key (Spark samples the key to
   pick balanced boundaries) and sorts each partition.
2. ``monotonically_increasing_id`` records each row's partition (upper 31 bits)
   and its position inside that partition (lower 33 bits).
3. The result is written as Parquet below ``spark.checkpoint.dir`` and read back.
   This freezes the partition boundaries and positions, so a later re-read, a
   retried task or a lost executor cannot renumber anything.
4. Rows per partition (one row per partition, so bounded by the partition count)
   give each partition's starting offset; that small table is broadcast.
5. ``id = offset + position + 1``.

The order must be total (end it with a unique column) for ids to be
deterministic; ties are still numbered densely, in an arbitrary order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.spreading import sort_all
from starloom.session import scratch_path

_POS = "__pos"
_PART = "__part"
_START = "__start"
_SIZE = "__size"
_LOW_BITS = (1 << 33) - 1


def freeze(df: DataFrame, label: str = "frozen") -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    The returned DataFrame has no lineage to ``df``: a later action reads the
    stored rows instead of recomputing non-deterministic expressions.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def dense_number(df: DataFrame, order_by: Sequence[Column], name: str, once: bool = False) -> DataFrame:
    """Append ``name``: ids 1..N following ``order_by``, as ``bigint``.

    With ``once``, rows that are equal in every column count as one.  They meet in the
    sort, so this spares the shuffle that dropping them before would take.
    """
    return number_sorted(sort_all(df, order_by, once), name)


def number_sorted(df: DataFrame, name: str) -> DataFrame:
    """Append ``name``: ids 1..N in the order in which the partitions of ``df`` hold its rows."""
    ordered = df.withColumn(_POS, F.monotonically_increasing_id())
    frozen = freeze(ordered, "numbering").withColumn(_PART, F.shiftright(F.col(_POS), 33))
    sizes = frozen.groupBy(_PART).agg(F.count(F.lit(1)).alias(_SIZE))
    # One row per sort partition: a single-partition window over it is cheap.
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select(_PART, (F.sum(_SIZE).over(running) - F.col(_SIZE)).alias(_START))
    local = F.col(_POS).bitwiseAND(F.lit(_LOW_BITS))
    return (
        frozen.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col(_START) + local + F.lit(1)).cast("bigint"))
        .drop(_POS, _PART, _START)
    )


def dense_number_within(
    df: DataFrame, group: str, order_by: Sequence[Column], name: str
) -> DataFrame:
    """Ids 1..n inside each value of ``group``, following ``order_by``.

    One global numbering over ``(group, order_by)`` serves every group; a
    group's ids are the global ids minus the group's first global id.  The
    per-group table has one row per group, so it is small whenever the groups
    are few (such as the eight dimensions of a star).
    """
    tmp = "__global_no"
    numbered = dense_number(df, [F.col(group).asc()] + list(order_by), tmp)
    starts = numbered.groupBy(group).agg(F.min(tmp).alias(_START))
    return (
        numbered.join(F.broadcast(starts), group)
        .withColumn(name, (F.col(tmp) - F.col(_START) + F.lit(1)).cast("bigint"))
        .drop(tmp, _START)
    )


def arrival_tag(name: str = "tag") -> Column:
    """A unique, non-null 64-bit tag per row without any sort or shuffle.

    Tags encode the partition and position of the row, so they are increasing
    within a partition but neither consecutive nor stable across runs.
    """
    return F.monotonically_increasing_id().alias(name)
