"""The listing data model: source schema, normalised names and star roles."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven columns of a landed listing file, in file order, under their source
# header names and declared types.
SOURCE_COLUMNS = [
    ("Restaurant Name", T.StringType()),
    ("City", T.StringType()),
    ("Locality", T.StringType()),
    ("Cuisines", T.StringType()),
    ("Average Cost for Two", T.IntegerType()),
    ("Has Table booking", T.StringType()),
    ("Has Online delivery", T.StringType()),
    ("Rating Stars out of 5", T.DoubleType()),
    ("Rating in text", T.StringType()),
    ("Price range", T.IntegerType()),
    ("Votes", T.IntegerType()),
]

# The header line a well-formed landed file starts with.
SOURCE_HEADER = ",".join(name for name, _ in SOURCE_COLUMNS)

SOURCE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SOURCE_COLUMNS])


def normalize_name(name: str) -> str:
    """Column name as published: each space becomes an underscore, then lower case."""
    return name.replace(" ", "_").lower()


ATTRIBUTES = [normalize_name(n) for n, _ in SOURCE_COLUMNS]
ATTRIBUTE_TYPES = {normalize_name(n): t for n, t in SOURCE_COLUMNS}

LISTING_SCHEMA = T.StructType([T.StructField(a, ATTRIBUTE_TYPES[a], True) for a in ATTRIBUTES])

MEASURES = ["average_cost_for_two", "price_range", "votes"]

# Dimension attributes in staged (source) order.
DIMENSIONS = [a for a in ATTRIBUTES if a not in MEASURES]

# Key columns of the fact in published order: delivery precedes booking and the
# text rating precedes the stars.
FACT_KEY_ORDER = [
    "restaurant_name",
    "city",
    "locality",
    "cuisines",
    "has_online_delivery",
    "has_table_booking",
    "rating_in_text",
    "rating_stars_out_of_5",
]

TEXT_COLUMNS = [a for a in ATTRIBUTES if isinstance(ATTRIBUTE_TYPES[a], T.StringType)]

OUTLET_KEY = ["restaurant_name", "city", "locality"]

ROW_KEY = ["source_file", "line_no"]

FLAG_VALUES = ("Yes", "No")
