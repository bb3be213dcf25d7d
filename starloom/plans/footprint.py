"""Chain footprints across cities.

Counting names shared by every pair of cities would naively join each name's
cities with themselves.  Instead, names are first grouped by the exact set of
cities they appear in (the city vocabulary is small and fixed, so a set is
bounded), every distinct set is expanded to its city pairs once, and each pair is
weighted by how many names have that set.  The hot chain is a single name, so it
contributes one set, not one row per listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_names_between_cities(rows: DataFrame) -> DataFrame:
    """``(city_a, city_b, shared_names)`` with ``city_a < city_b`` in code point order."""
    present = (
        rows.where(F.col("city").isNotNull() & F.col("restaurant_name").isNotNull())
        .select("restaurant_name", "city")
        .distinct()
    )
    city_sets = present.groupBy("restaurant_name").agg(F.array_sort(F.collect_set("city")).alias("cities"))
    weighted = city_sets.where(F.size("cities") >= 2).groupBy("cities").agg(F.count(F.lit(1)).alias("names"))
    pairs = weighted.select(
        "names",
        F.explode(
            F.flatten(
                F.transform(
                    "cities",
                    lambda a, i: F.transform(
                        F.slice("cities", i + 2, F.size("cities")), lambda b: F.struct(a.alias("a"), b.alias("b"))
                    ),
                )
            )
        ).alias("pair"),
    )
    return pairs.groupBy(F.col("pair.a").alias("city_a"), F.col("pair.b").alias("city_b")).agg(
        F.sum("names").cast("bigint").alias("shared_names")
    )


SHARED_CHAINS_BETWEEN_CITIES_SQL = """
WITH listing AS (SELECT DISTINCT * FROM outlet_listings),
p AS (SELECT DISTINCT restaurant_name, city FROM listing WHERE city IS NOT NULL AND restaurant_name IS NOT NULL)
SELECT a.city AS city_a, b.city AS city_b, COUNT(*) AS shared_names
FROM p a JOIN p b ON a.restaurant_name = b.restaurant_name AND a.city < b.city
GROUP BY a.city, b.city
"""
