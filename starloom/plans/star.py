"""The listing star schema: dimensions with dense surrogate keys and the fact.

A dimension holds every distinct value of one attribute, NULL included, keyed
1..N with NULL first and then ascending value order (binary code point order for
text, numeric order for the stars).  The fact holds one row per staged row: eight
keys found by left equi-joins against the dimensions (a NULL value finds no key,
although its dimension has a NULL row), the three measures, and a dense
``fact_id`` ordered by ``restaurant_name_id`` (NULL first) and then by the row's
position in its source.

Scale notes:

* All eight dimensions are numbered in one job: the staged rows are scanned once,
  unpivoted to ``(dimension, value)``, de-duplicated with map-side partial
  aggregation and numbered by :func:`dense_number_within`, which never sends all
  values to one task.
* Key lookups broadcast a dimension only when its measured row count and bytes are
  below ``broadcast_rows`` and 64 MB; the restaurant names grow with the data and
  otherwise take a shuffle join, where adaptive execution splits the partition of
  a hot chain.
* ``fact_id`` is numbered on integer keys, so the final range sort compares longs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.columns import select_attributes
from starloom.operators.numbering import dense_number, dense_number_within, freeze
from starloom.schema import ATTRIBUTES, DIMENSIONS, FACT_KEY_ORDER, MEASURES

# Dimensions with at most this many rows and bytes are broadcast to key lookups.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_DIM = "dimension"
_TEXT = "text_value"
_NUM = "num_value"
_ID = "id"


@dataclass
class Star:
    """A star: dimension tables by attribute, the fact, and dimension row counts.

    A star built from staged rows also keeps them, so :meth:`keyed` can give a
    report a fact with only the keys it reads instead of all eight lookups.
    """

    dimensions: dict[str, DataFrame]
    fact: DataFrame | None
    dimension_rows: dict[str, int] = field(default_factory=dict)
    stacked: DataFrame | None = None
    staged: DataFrame | None = None
    broadcast_rows: int = 1_000_000
    dimension_bytes: dict[str, int] = field(default_factory=dict)

    def broadcastable(self, attribute: str) -> bool:
        """Whether the dimension of ``attribute`` is measured small enough to broadcast."""
        return fits_broadcast(attribute, self.dimension_rows, self.dimension_bytes, self.broadcast_rows)

    def keyed(self, attributes: Sequence[str]) -> DataFrame:
        """Fact rows with the keys of ``attributes`` and the measures, no ``fact_id``."""
        if self.staged is None:
            return self.fact.select(*[f"{a}_id" for a in attributes], *MEASURES)
        return build_fact(
            self.staged, self.dimensions, self.dimension_rows, order_within_name=(),
            broadcast_rows=self.broadcast_rows, key_order=list(attributes), number=False,
            measures=[m for m in MEASURES if m in self.staged.columns],
            dimension_bytes=self.dimension_bytes,
        )


def fits_broadcast(
    attribute: str,
    rows: dict[str, int],
    sizes_in_bytes: dict[str, int] | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> bool:
    """A dimension is broadcast only when its measured rows and bytes are both small."""
    if attribute not in rows or rows[attribute] > broadcast_rows:
        return False
    return sizes_in_bytes is None or sizes_in_bytes.get(attribute, 0) <= broadcast_bytes


class DimensionSizes(dict):
    """Rows per dimension; ``in_bytes`` holds each dimension's approximate size in memory."""

    def __init__(self, rows: dict[str, int], in_bytes: dict[str, int]):
        super().__init__(rows)
        self.in_bytes = in_bytes


def _measure(numbered: DataFrame) -> DimensionSizes:
    """Rows and bytes (value bytes plus a fixed cost per row) per dimension, in one pass.

    One row per dimension comes back to the driver.
    """
    size = F.coalesce(F.octet_length(F.col(_TEXT)), F.lit(0)) + F.lit(24)
    found = numbered.groupBy(_DIM).agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("b")).collect()
    return DimensionSizes({r[_DIM]: int(r["n"]) for r in found}, {r[_DIM]: int(r["b"]) for r in found})


def measure_dimensions(dimensions: dict[str, DataFrame]) -> DimensionSizes:
    """Rows and bytes of stored dimension tables, in one job."""
    stacked = [t.select(F.lit(a).alias(_DIM), F.col(a).cast("string").alias(_TEXT)) for a, t in dimensions.items()]
    return _measure(reduce(DataFrame.unionByName, stacked))


def _is_numeric(attribute_type: T.DataType) -> bool:
    return isinstance(attribute_type, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType))


def value_columns(df: DataFrame, attribute: str) -> tuple[Column, Column]:
    """(text, number) columns of a stacked dimension value; one of them is NULL."""
    dtype = df.schema[attribute].dataType
    if _is_numeric(dtype):
        return F.lit(None).cast("string"), F.col(attribute).cast("double")
    return F.col(attribute).cast("string"), F.lit(None).cast("double")


def stacked_dimension_values(staged: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Distinct ``(dimension, text_value, num_value)`` over all ``attributes``.

    One scan of ``staged``; the unpivot feeds a partial aggregate, so each task
    ships only its distinct values.
    """
    entries = []
    for a in attributes:
        text, num = value_columns(staged, a)
        entries.append(F.struct(F.lit(a).alias(_DIM), text.alias(_TEXT), num.alias(_NUM)))
    return (
        staged.select(F.explode(F.array(*entries)).alias("v"))
        .select("v.*")
        .distinct()
    )


def number_stacked_dimensions(stacked: DataFrame) -> DataFrame:
    """Key every stacked value 1..n within its dimension, NULL first.

    The numbering is distributed, so a dimension that grows with the data
    (restaurant names) never lands in one task.
    """
    return dense_number_within(stacked, _DIM, [F.col(_TEXT).asc_nulls_first(), F.col(_NUM).asc_nulls_first()], _ID)


def dimension_from_stacked(numbered: DataFrame, attribute: str, attribute_type: T.DataType) -> DataFrame:
    """The two-column table ``(<attribute>_id, <attribute>)`` of one dimension."""
    source = _NUM if _is_numeric(attribute_type) else _TEXT
    return numbered.where(F.col(_DIM) == attribute).select(
        F.col(_ID).alias(f"{attribute}_id"), F.col(source).cast(attribute_type).alias(attribute)
    )


def build_dimensions(
    staged: DataFrame, attributes: Sequence[str] = DIMENSIONS
) -> tuple[dict[str, DataFrame], dict[str, int], DataFrame]:
    """All dimensions of ``attributes`` in one job.

    Returns the tables by attribute, their exact row counts (with their sizes in
    bytes as ``in_bytes``), and the numbered stacked form ``(dimension,
    text_value, num_value, id)``.
    """
    numbered = freeze(number_stacked_dimensions(stacked_dimension_values(staged, attributes)), "dimensions")
    # One row per dimension: a bounded collect that sizes the key lookups.
    measured = _measure(numbered)
    types = {a: staged.schema[a].dataType for a in attributes}
    tables = {a: dimension_from_stacked(numbered, a, types[a]) for a in attributes}
    sizes = DimensionSizes(
        {a: measured.get(a, 0) for a in attributes}, {a: measured.in_bytes.get(a, 0) for a in attributes}
    )
    return tables, sizes, numbered


def build_dimension(staged: DataFrame, attribute: str) -> DataFrame:
    """One dimension: distinct values of ``attribute`` keyed 1..N, NULL first."""
    tables, _, _ = build_dimensions(staged, [attribute])
    return tables[attribute]


def lookup_key(
    df: DataFrame, dimension: DataFrame, attribute: str, *, broadcast: bool
) -> DataFrame:
    """Swap ``attribute`` for ``<attribute>_id`` by a left equi-join.

    Rows whose value is NULL or absent from the dimension keep a NULL key.  The
    join is on the value's own type, so doubles match by exact equality.
    """
    dim = F.broadcast(dimension) if broadcast else dimension
    return df.join(dim, on=attribute, how="left").drop(attribute)


def build_fact(
    staged: DataFrame,
    dimensions: dict[str, DataFrame],
    dimension_rows: dict[str, int],
    *,
    order_within_name: Sequence[str] = ("source_file", "line_no"),
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    key_order: Sequence[str] = FACT_KEY_ORDER,
    measures: Sequence[str] = MEASURES,
    number: bool = True,
    dimension_bytes: dict[str, int] | None = None,
    keep: Sequence[str] = (),
    once: bool = False,
) -> DataFrame:
    """The fact: ``fact_id``, one key per dimension in ``key_order``, the measures.

    ``order_within_name`` are staged columns that order rows sharing a
    restaurant name; they must make the order total.  With ``number`` false the
    fact has no ``fact_id`` and needs no global sort, which is all that reports
    over the keys require.  Columns of ``order_within_name`` named in ``keep`` stay, last.
    With ``once``, ``staged`` may hold reloaded copies of rows; the numbering drops them.
    """
    needed = list(key_order) + list(measures) + list(order_within_name)
    fact = staged.select(*needed)
    # Small dimensions first, so their broadcast joins pipeline in one stage
    # before the rows are shuffled for any large one.
    for attribute in sorted(key_order, key=lambda a: dimension_rows.get(a, 0)):
        small = fits_broadcast(attribute, dimension_rows, dimension_bytes, broadcast_rows)
        fact = lookup_key(fact, dimensions[attribute], attribute, broadcast=small)
    columns = [f"{a}_id" for a in key_order] + list(measures)
    if not number:
        return fact.select(*columns)
    order = [F.col("restaurant_name_id").asc_nulls_first()] + [F.col(c).asc() for c in order_within_name]
    return dense_number(fact, order, "fact_id", once).select("fact_id", *columns, *keep)


def dimension_columns(staged: DataFrame, position: Sequence[str] = ("id", "source_file", "line_no", "file")) -> list[str]:
    """The dimension attributes of a staged table, chosen from its schema.

    Every column except the row-position columns and the measures, in schema
    order.
    """
    return select_attributes(staged, 0, None, exclude=list(position) + list(MEASURES))


def build_star(
    staged: DataFrame,
    *,
    order_within_name: Sequence[str] = ("source_file", "line_no"),
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    number_fact: bool = True,
    values: DataFrame | None = None,
) -> Star:
    """Dimensions and fact from the same staged rows, always together.

    ``values`` may supply the rows of ``staged`` more cheaply, before reloaded copies of
    lines are dropped; the dimensions and the numbered fact are then built from it.
    """
    attributes = dimension_columns(staged, position=("id", *order_within_name))
    if sorted(attributes) != sorted(DIMENSIONS):
        raise ValueError(f"staged columns give dimensions {attributes}, expected {DIMENSIONS}")
    dims, rows, stacked = build_dimensions(staged if values is None else values, attributes)
    sizes = rows.in_bytes
    copies = values is not None and number_fact
    fact = build_fact(
        values if copies else staged, dims, rows, order_within_name=order_within_name, broadcast_rows=broadcast_rows,
        number=number_fact, dimension_bytes=sizes, once=copies,
    )
    return Star(dimensions=dims, fact=fact, dimension_rows=rows, stacked=stacked, staged=staged,
                broadcast_rows=broadcast_rows, dimension_bytes=sizes)


def build_report_star(staged: DataFrame, attributes: Sequence[str], values: DataFrame) -> Star:
    """A star with the dimensions of ``attributes`` only; its fact is built as a report asks for keys."""
    dims, rows, stacked = build_dimensions(values, attributes)
    return Star(dimensions=dims, fact=None, dimension_rows=rows, stacked=stacked, staged=staged, dimension_bytes=rows.in_bytes)


def star_join(star: Star, attributes: Sequence[str], fact: DataFrame | None = None,
              broadcast_rows: int | None = None) -> DataFrame:
    """Inner-join the fact to the dimensions of ``attributes`` on their keys.

    Fact rows with a NULL or orphan key in any of them drop out.
    """
    out = star.fact if fact is None else fact
    for a in attributes:
        dim = star.dimensions[a]
        limit = star.broadcast_rows if broadcast_rows is None else broadcast_rows
        if fits_broadcast(a, star.dimension_rows, star.dimension_bytes, limit):
            dim = F.broadcast(dim)
        out = out.join(dim, on=f"{a}_id", how="inner")
    return out


def clustered_by_city(fact: DataFrame) -> DataFrame:
    """``fact`` laid out for storage so that a city's rows lie in few files, whose statistics rule out the others.

    The range partitioning goes on with ``fact_id``, so a large city fills several files.
    """
    return fact.repartitionByRange(F.col("city_id"), F.col("fact_id")).sortWithinPartitions("city_id", "fact_id")


def of_city(star: Star, city: str) -> Star:
    """The star with the fact rows of one city only, for any of the reports.

    The city's key is looked up first, so that the filter on it reaches the scan of the fact.
    """
    found = star.dimensions["city"].where(F.col("city") == city).select("city_id").first()
    key = F.lit(None if found is None else found[0]).cast("bigint")
    return replace(star, fact=star.fact.where(F.col("city_id") == key), staged=None)


def decode_fact(star: Star, broadcast_rows: int | None = None) -> DataFrame:
    """Flat listing rows recovered from the fact through all eight dimensions."""
    joined = star_join(star, FACT_KEY_ORDER, broadcast_rows=broadcast_rows)
    return joined.select(*ATTRIBUTES)


def stacked_as_text(numbered: DataFrame) -> DataFrame:
    """``(dimension, id, value)`` with every value as text; stars keep a fraction digit."""
    value = F.when(F.col(_NUM).isNotNull(), F.col(_NUM).cast("string")).otherwise(F.col(_TEXT))
    return numbered.select(F.col(_DIM).alias("dimension"), F.col(_ID).alias("id"), value.alias("value"))

