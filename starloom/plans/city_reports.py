"""The six city reports, answered through the star schema.

Each report reads a fact with only the keys it shows (:meth:`Star.keyed`), first
aggregates or ranks on those integer keys and only then joins the (small) result
to the dimensions.  Keys follow value order, so
ordering by ``restaurant_name_id`` or ``rating_stars_out_of_5_id`` is ordering by
the name or the stars; a NULL value has a NULL key and drops out, as in an inner
star join.  The large name dimension is therefore joined to at most ``k`` rows per
city instead of to every fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ranking import top_k_per_group
from starloom.plans.star import Star, star_join

TOP_K = 10


def _present(*keys: str):
    cond = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        cond = cond & F.col(k).isNotNull()
    return cond


def restaurant_count_by_city(star: Star) -> DataFrame:
    """Listing rows (outlets, not distinct names) per city; unsorted."""
    counts = (
        star.keyed(["city"]).where(_present("city_id"))
        .groupBy("city_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return star_join(star, ["city"], fact=counts).select("city", "count")


def avg_cost_by_city_cuisine(star: Star) -> DataFrame:
    """Mean cost for two per city and cuisine, rounded half away from zero."""
    name = "average_cost_of_2_based_on_cuisines"
    means = (
        star.keyed(["city", "cuisines"]).where(_present("city_id", "cuisines_id"))
        .groupBy("city_id", "cuisines_id")
        .agg(F.round(F.avg("average_cost_for_two"), 0).alias(name))
    )
    return (
        star_join(star, ["city", "cuisines"], fact=means)
        .select("city", "cuisines", name)
        .orderBy(F.col("city").asc(), F.col(name).desc_nulls_last(), F.col("cuisines").asc())
    )


def min_rating_by_city_delivery(star: Star) -> DataFrame:
    """Lowest stars per city and delivery flag (as stored); Yes sorts before No."""
    keys = ["city", "has_online_delivery", "rating_stars_out_of_5"]
    lows = (
        star.keyed(keys).where(_present("city_id", "has_online_delivery_id", "rating_stars_out_of_5_id"))
        .groupBy("city_id", "has_online_delivery_id")
        .agg(F.min("rating_stars_out_of_5_id").alias("rating_stars_out_of_5_id"))
    )
    return (
        star_join(star, ["city", "has_online_delivery", "rating_stars_out_of_5"], fact=lows)
        .select("city", "has_online_delivery", F.col("rating_stars_out_of_5").alias("rating"))
        .orderBy(F.col("city").asc(), F.col("has_online_delivery").desc())
    )


def top_rated_by_city(star: Star, k: int = TOP_K) -> DataFrame:
    """The k best-rated outlets per city by stars descending, then name."""
    best = top_k_per_group(
        star.keyed(["city", "restaurant_name", "rating_stars_out_of_5"]).where(
            _present("city_id", "restaurant_name_id", "rating_stars_out_of_5_id")
        ),
        ["city_id"],
        [F.col("rating_stars_out_of_5_id").desc(), F.col("restaurant_name_id").asc()],
        k,
    )
    return star_join(star, ["city", "restaurant_name", "rating_stars_out_of_5"], fact=best).select(
        "city", "restaurant_name", "rating_stars_out_of_5"
    )


def top_voted_by_city(star: Star, k: int = TOP_K) -> DataFrame:
    """The k most-voted outlets per city by raw votes (NULL last), then name."""
    best = top_k_per_group(
        star.keyed(["city", "restaurant_name"]).where(_present("city_id", "restaurant_name_id")),
        ["city_id"],
        [F.col("votes").desc_nulls_last(), F.col("restaurant_name_id").asc()],
        k,
    )
    return star_join(star, ["city", "restaurant_name"], fact=best).select("city", "restaurant_name", "votes")


def top_cost_by_city(star: Star, k: int = TOP_K) -> DataFrame:
    """The k dearest outlets per city, keeping rows tied in cost and name at the cut."""
    best = top_k_per_group(
        star.keyed(["city", "restaurant_name"]).where(_present("city_id", "restaurant_name_id")),
        ["city_id"],
        [F.col("average_cost_for_two").desc_nulls_last(), F.col("restaurant_name_id").asc()],
        k,
        ties=True,
    )
    return star_join(star, ["city", "restaurant_name"], fact=best).select(
        "city", "restaurant_name", "average_cost_for_two"
    )


def city_summary(star: Star) -> DataFrame:
    """The overview row per city; rows without a name, rating or flag still count elsewhere.

    Counting by city and name first keeps the distinct names of a large city off one task.
    """
    stars, delivery = "rating_stars_out_of_5", "has_online_delivery"
    fact = star.keyed(["city", "restaurant_name", delivery, stars]).where(_present("city_id"))
    offered = star.dimensions[delivery].where(F.col(delivery) == "Yes").select(f"{delivery}_id", F.lit(1).alias("offered"))
    by_name = fact.join(F.broadcast(offered), f"{delivery}_id", "left").groupBy("city_id", "restaurant_name_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("offered").alias("offered"),
        F.sum("average_cost_for_two").alias("cost"), F.count("average_cost_for_two").alias("priced"),
        F.min(f"{stars}_id").alias("least"), F.max(f"{stars}_id").alias("most"),
    )
    by_city = by_name.groupBy("city_id").agg(
        F.sum("rows").alias("rows"), F.count("restaurant_name_id").alias("names"),
        F.try_divide(F.sum("cost"), F.sum("priced")).alias("avg_cost"),
        F.min("least").alias("least"), F.max("most").alias("most"),
        (F.sum("offered") / F.sum("rows")).alias("delivery_share"),
    )
    for key, name in (("least", "min_stars"), ("most", "max_stars")):
        values = star.dimensions[stars].select(F.col(f"{stars}_id").alias(key), F.col(stars).alias(name))
        by_city = by_city.join(values, key, "left")
    return star_join(star, ["city"], fact=by_city).select(
        "city", "rows", "names", "avg_cost", "min_stars", "max_stars", "delivery_share"
    )


def stacked(name: str, report: DataFrame) -> DataFrame:
    """A report as ``(report, city, item, value)``; the item is what it lists in a city, if anything."""
    _, *item, value = report.columns
    return report.select(
        F.lit(name).alias("report"), "city", (F.col(item[0]) if item else F.lit(None).cast("string")).alias("item"),
        F.col(value).cast("double").alias("value"),
    )


#: The attributes and the measures that each report reads.
REPORT_COLUMNS = {
    "restaurant_count_by_city": (["city"], []),
    "avg_cost_by_city_cuisine": (["city", "cuisines"], ["average_cost_for_two"]),
    "min_rating_by_city_delivery": (["city", "has_online_delivery", "rating_stars_out_of_5"], []),
    "top_rated_by_city": (["city", "restaurant_name", "rating_stars_out_of_5"], []),
    "top_voted_by_city": (["city", "restaurant_name"], ["votes"]),
    "top_cost_by_city": (["city", "restaurant_name"], ["average_cost_for_two"]),
}

CITY_REPORTS = {
    "restaurant_count_by_city": restaurant_count_by_city,
    "avg_cost_by_city_cuisine": avg_cost_by_city_cuisine,
    "min_rating_by_city_delivery": min_rating_by_city_delivery,
    "top_rated_by_city": top_rated_by_city,
    "top_voted_by_city": top_voted_by_city,
    "top_cost_by_city": top_cost_by_city,
}

def report_order(name: str) -> list | None:
    """Sort order a stored report is read back in; None for unordered reports."""
    if name == "avg_cost_by_city_cuisine":
        return [
            F.col("city").asc(),
            F.col("average_cost_of_2_based_on_cuisines").desc_nulls_last(),
            F.col("cuisines").asc(),
        ]
    if name == "min_rating_by_city_delivery":
        return [F.col("city").asc(), F.col("has_online_delivery").desc()]
    return None


# Flat-table statements of what each report returns, for DuckDB over a view
# ``outlet_listings``.  Each file line counts once.
_LISTING = "listing AS (SELECT DISTINCT * FROM outlet_listings)"

RESTAURANT_COUNT_BY_CITY_SQL = f"""
WITH {_LISTING}
SELECT city, COUNT(*) AS count FROM listing WHERE city IS NOT NULL GROUP BY city
"""

AVG_COST_BY_CITY_CUISINE_SQL = f"""
WITH {_LISTING}
SELECT city, cuisines, ROUND(AVG(average_cost_for_two), 0) AS average_cost_of_2_based_on_cuisines
FROM listing WHERE city IS NOT NULL AND cuisines IS NOT NULL
GROUP BY city, cuisines
ORDER BY city, average_cost_of_2_based_on_cuisines DESC NULLS LAST, cuisines
"""

MIN_RATING_BY_CITY_DELIVERY_SQL = f"""
WITH {_LISTING}
SELECT city, has_online_delivery, MIN(rating_stars_out_of_5) AS rating
FROM listing
WHERE city IS NOT NULL AND has_online_delivery IS NOT NULL AND rating_stars_out_of_5 IS NOT NULL
GROUP BY city, has_online_delivery
ORDER BY city, has_online_delivery DESC
"""

TOP_RATED_BY_CITY_SQL = f"""
WITH {_LISTING}
SELECT city, restaurant_name, rating_stars_out_of_5 FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY city ORDER BY rating_stars_out_of_5 DESC, restaurant_name) AS pos
  FROM listing
  WHERE city IS NOT NULL AND restaurant_name IS NOT NULL AND rating_stars_out_of_5 IS NOT NULL
) t WHERE pos <= 10
"""

TOP_VOTED_BY_CITY_SQL = f"""
WITH {_LISTING}
SELECT city, restaurant_name, votes FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY city ORDER BY votes DESC NULLS LAST, restaurant_name) AS pos
  FROM listing WHERE city IS NOT NULL AND restaurant_name IS NOT NULL
) t WHERE pos <= 10
"""

TOP_COST_BY_CITY_SQL = f"""
WITH {_LISTING}
SELECT city, restaurant_name, average_cost_for_two FROM (
  SELECT *, RANK() OVER (PARTITION BY city ORDER BY average_cost_for_two DESC NULLS LAST, restaurant_name) AS pos
  FROM listing WHERE city IS NOT NULL AND restaurant_name IS NOT NULL
) t WHERE pos <= 10
"""

_LARGEST_CITY = "(SELECT city FROM listing WHERE city IS NOT NULL GROUP BY city ORDER BY COUNT(*) DESC, city LIMIT 1)"

REPORTS_OF_LARGEST_CITY_SQL = f"""
WITH {_LISTING}, one AS (SELECT * FROM listing WHERE city = {_LARGEST_CITY}),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY rating_stars_out_of_5 IS NULL, rating_stars_out_of_5 DESC, restaurant_name) AS by_stars,
         ROW_NUMBER() OVER (ORDER BY votes DESC NULLS LAST, restaurant_name) AS by_votes,
         RANK() OVER (ORDER BY average_cost_for_two DESC NULLS LAST, restaurant_name) AS by_cost
  FROM one WHERE restaurant_name IS NOT NULL
)
SELECT 'restaurant_count_by_city' AS report, city, NULL AS item, CAST(COUNT(*) AS DOUBLE) AS value FROM one GROUP BY city
UNION ALL
SELECT 'avg_cost_by_city_cuisine', city, cuisines, ROUND(AVG(average_cost_for_two), 0)
FROM one WHERE cuisines IS NOT NULL GROUP BY city, cuisines
UNION ALL
SELECT 'min_rating_by_city_delivery', city, has_online_delivery, MIN(rating_stars_out_of_5)
FROM one WHERE has_online_delivery IS NOT NULL AND rating_stars_out_of_5 IS NOT NULL GROUP BY city, has_online_delivery
UNION ALL
SELECT 'top_rated_by_city', city, restaurant_name, rating_stars_out_of_5 FROM ranked WHERE by_stars <= 10 AND rating_stars_out_of_5 IS NOT NULL
UNION ALL
SELECT 'top_voted_by_city', city, restaurant_name, votes FROM ranked WHERE by_votes <= 10
UNION ALL
SELECT 'top_cost_by_city', city, restaurant_name, average_cost_for_two FROM ranked WHERE by_cost <= 10
"""
