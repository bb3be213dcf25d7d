"""Keeping a star consistent as files land: lookups, key drift, extension, audits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.numbering import dense_number, freeze
from starloom.plans.star import (
    DEFAULT_BROADCAST_ROWS,
    Star,
    build_dimensions,
    fits_broadcast,
    lookup_key,
    number_stacked_dimensions,
    stacked_as_text,
    stacked_dimension_values,
    value_columns,
)
from starloom.schema import FACT_KEY_ORDER


def lookup_against(
    rows: DataFrame,
    dimensions: dict[str, DataFrame],
    dimension_rows: dict[str, int],
    attributes: Sequence[str],
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    dimension_bytes: dict[str, int] | None = None,
) -> DataFrame:
    """Add ``<attribute>_id`` for each attribute, keeping the value column.

    Values absent from a dimension (built on other rows) and NULL values get a
    NULL key; every input row stays.
    """
    out = rows
    for a in attributes:
        keyed = out.withColumn("__value", F.col(a))
        dim = dimensions[a].withColumnRenamed(a, "__value")
        out = lookup_key(keyed, dim, "__value", broadcast=fits_broadcast(a, dimension_rows, dimension_bytes, broadcast_rows))
    return out


def dimension_key_changes(
    old_rows: DataFrame, new_rows: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """``(dimension, value, old_id, new_id)`` for values whose key differs.

    Both builds are keyed as usual; a full outer join on the value (NULL matches
    NULL) lines them up.  New values have a NULL ``old_id``.
    """
    _, _, old = build_dimensions(old_rows, attributes)
    _, _, new = build_dimensions(new_rows, attributes)
    o = stacked_as_text(old).withColumnRenamed("id", "old_id")
    n = stacked_as_text(new).withColumnRenamed("id", "new_id")
    cond = (o["dimension"] == n["dimension"]) & o["value"].eqNullSafe(n["value"])
    joined = o.join(n, cond, "full_outer")
    return joined.select(
        F.coalesce(o["dimension"], n["dimension"]).alias("dimension"),
        F.when(o["dimension"].isNotNull(), o["value"]).otherwise(n["value"]).alias("value"),
        "old_id",
        "new_id",
    ).where(~F.col("old_id").eqNullSafe(F.col("new_id")))


def extend_dimension(existing: DataFrame, values: DataFrame, attribute: str) -> DataFrame:
    """Rows to append to ``existing`` for values of ``values`` it lacks.

    New values are keyed after the current largest key, in value order with a
    NULL value first; existing keys are untouched.
    """
    key = f"{attribute}_id"
    # A single aggregate row: the largest key in use.
    offset = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("__offset"))
    known = existing.select(F.col(attribute).alias("__known"))
    candidates = values.select(attribute).distinct()
    missing = candidates.join(known, candidates[attribute].eqNullSafe(known["__known"]), "left_anti")
    numbered = dense_number(missing, [F.col(attribute).asc_nulls_first()], "__n")
    return numbered.crossJoin(F.broadcast(offset)).select(
        (F.col("__offset") + F.col("__n")).cast("bigint").alias(key), attribute
    )


def _stacked_dimensions(dimensions: dict[str, DataFrame]) -> DataFrame:
    """``(dimension, id, text_value, num_value)`` over all dimension tables."""
    parts = []
    for attribute, table in dimensions.items():
        text, number = value_columns(table, attribute)
        parts.append(table.select(F.lit(attribute).alias("dimension"), F.col(f"{attribute}_id").alias("id"), text.alias("text_value"), number.alias("num_value")))
    return reduce(DataFrame.unionByName, parts)


def extend_dimensions(existing: dict[str, DataFrame], rows: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """What ``existing`` dimensions lack of the values in ``rows``, as ``(dimension, text_value, num_value, id)``.

    All dimensions are extended in one pass.  New values are keyed after the largest key of
    their dimension, in value order with a NULL value first.
    """
    known = _stacked_dimensions({a: existing[a] for a in attributes})
    found = stacked_dimension_values(rows, attributes)
    held = known.select(*[F.col(c).alias(f"known_{c}") for c in ("dimension", "text_value", "num_value")])
    same = (F.col("dimension") == F.col("known_dimension")) & F.col("text_value").eqNullSafe(F.col("known_text_value")) & F.col("num_value").eqNullSafe(F.col("known_num_value"))
    numbered = number_stacked_dimensions(found.join(held, same, "left_anti"))
    # One row per dimension.
    last = known.groupBy("dimension").agg(F.max("id").alias("last"))
    after = F.coalesce("last", F.lit(0)) + F.col("id")
    return freeze(numbered.join(F.broadcast(last), "dimension", "left").withColumn("id", after).drop("last"), "new-values")


def used_dimension_rows(star: Star) -> dict[str, DataFrame]:
    """The dimensions without the rows that no fact row refers to; a NULL key refers to the NULL value."""
    entries = [F.struct(F.lit(a).alias("dimension"), F.col(f"{a}_id").alias("id")) for a in star.dimensions]
    # Distinct keys are few beside the fact, and every dimension reads its own.
    used = freeze(star.fact.select(F.explode(F.array(*entries)).alias("e")).select("e.*").distinct(), "used-keys")
    out = {}
    for a, table in star.dimensions.items():
        own = used.where(F.col("dimension") == a).select(F.col("id").alias("__used"))
        key = F.when(F.col(a).isNull(), F.lit(None)).otherwise(F.col(f"{a}_id"))
        out[a] = table.join(own, key.eqNullSafe(F.col("__used")), "left_semi")
    return out


def null_key_audit(star: Star) -> DataFrame:
    """Per fact key column: NULL keys, keys missing from the dimension, fact rows.

    The fact is scanned once: its keys are counted per ``(key_column, key)``
    with map-side partial aggregation, then the distinct keys are anti-joined
    with the stacked dimension ids.
    """
    if star.stacked is None:
        raise ValueError("the star carries no stacked dimension table")
    fact = star.fact
    entries = [F.struct(F.lit(f"{a}_id").alias("key_column"), F.lit(a).alias("dimension"), F.col(f"{a}_id").alias("key"))
               for a in FACT_KEY_ORDER]
    per_key = (
        fact.select(F.explode(F.array(*entries)).alias("e"))
        .select("e.*")
        .groupBy("key_column", "dimension", "key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ids = star.stacked.select("dimension", F.col("id").alias("key"))
    orphans = per_key.where(F.col("key").isNotNull()).join(ids, ["dimension", "key"], "left_anti")
    orphan_counts = orphans.groupBy("key_column").agg(F.sum("n").alias("orphan_keys"))
    totals = per_key.groupBy("key_column").agg(
        F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(F.lit(0))).alias("null_keys"),
        F.sum("n").alias("fact_rows"),
    )
    return totals.join(orphan_counts, "key_column", "left").select(
        "key_column",
        F.col("null_keys").cast("bigint").alias("null_keys"),
        F.coalesce(F.col("orphan_keys"), F.lit(0)).cast("bigint").alias("orphan_keys"),
        F.col("fact_rows").cast("bigint").alias("fact_rows"),
    )
