"""Attributes of outlets across their captures: filling gaps, and comparing like with like."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.spreading import spread_in_order
from starloom.plans.history import LATEST_OUTLET_SNAPSHOT_SQL
from starloom.schema import ATTRIBUTES, OUTLET_KEY, ROW_KEY
from starloom.sources.listings import distinct_lines

#: Attributes that an outlet always has, so that a missing one can be taken from another capture.
FILLED = ["cuisines", "average_cost_for_two", "has_table_booking", "has_online_delivery", "price_range"]


def fill_missing_attributes(rows: DataFrame) -> DataFrame:
    """Listing rows with gaps in ``FILLED`` columns closed from the same outlet's other captures.

    A value comes from the latest capture up to the row's own that has one, else from the
    earliest later one; captures of the same time are settled by the greatest file, then line.
    Every outlet is read once up and once down the time, each row taking the best value met so
    far.  ``rows`` may hold reloaded copies, which are dropped where an outlet's rows meet.
    """
    identified = reduce(and_, [F.col(c).isNotNull() for c in OUTLET_KEY])
    outlets = spread_in_order(rows.where(identified), [F.col(c).asc() for c in OUTLET_KEY]).distinct()
    own = Window.partitionBy(*OUTLET_KEY)
    time = F.unix_micros("scraped_at")

    def nearest(column: str, closeness: Column, order: Column) -> Column:
        known = F.when(F.col(column).isNotNull(), F.struct(closeness.alias("closeness"), *ROW_KEY, column))
        return F.max(known).over(own.orderBy(order))[column]

    filled = {c: F.coalesce(c, nearest(c, time, F.col("scraped_at").asc()), nearest(c, -time, F.col("scraped_at").desc())) for c in FILLED}
    others = distinct_lines(rows.where(~identified))
    return outlets.withColumns(filled).unionByName(others).select(*ROW_KEY, *ATTRIBUTES)


def delivery_rating_gap_by_city(outlets: DataFrame) -> DataFrame:
    """Mean stars of outlets with delivery beside those of comparable outlets without it, per city.

    Outlets are comparable if they share city, cuisine and price range.  Each such group counts
    by its outlets with delivery, and only if it has outlets of both kinds.
    """
    stars = F.col("rating_stars_out_of_5")
    usable = outlets.dropna(subset=["city", "cuisines", "price_range"]).where(stars.isNotNull() & ~F.isnan(stars))
    delivers = F.col("has_online_delivery") == "Yes"
    groups = usable.where("has_online_delivery IN ('Yes', 'No')").groupBy("city", "cuisines", "price_range").agg(
        F.count_if(delivers).alias("n"), F.sum(F.when(delivers, stars)).alias("total"), F.avg(F.when(~delivers, stars)).alias("others")
    )
    counted = groups.where("n > 0 AND others IS NOT NULL").groupBy("city")
    return counted.agg(
        F.sum("n").alias("delivery_outlets"),
        (F.sum("total") / F.sum("n")).alias("delivery_stars"),
        (F.sum(F.col("n") * F.col("others")) / F.sum("n")).alias("comparable_stars"),
    )


def _filled_sql(column: str) -> str:
    return f"""COALESCE(l.{column}, (
    SELECT c.{column} FROM listing c
    WHERE c.restaurant_name = l.restaurant_name AND c.city = l.city AND c.locality = l.locality AND c.{column} IS NOT NULL
    ORDER BY c.scraped_at > l.scraped_at, abs(epoch_us(c.scraped_at) - epoch_us(l.scraped_at)), c.source_file DESC, c.line_no DESC
    LIMIT 1)) AS {column}"""


FILL_MISSING_ATTRIBUTES_SQL = f"""
WITH listing AS (SELECT DISTINCT * FROM outlet_listings)
SELECT source_file, line_no, {", ".join(_filled_sql(a) if a in FILLED else f"l.{a}" for a in ATTRIBUTES)}
FROM listing l
"""

DELIVERY_RATING_GAP_BY_CITY_SQL = f"""
WITH o AS (
  SELECT * FROM ({LATEST_OUTLET_SNAPSHOT_SQL})
  WHERE cuisines IS NOT NULL AND price_range IS NOT NULL AND rating_stars_out_of_5 IS NOT NULL AND NOT isnan(rating_stars_out_of_5)
),
no AS (
  SELECT city, cuisines, price_range, AVG(rating_stars_out_of_5) AS stars FROM o
  WHERE has_online_delivery = 'No' GROUP BY ALL
)
SELECT o.city, COUNT(*) AS delivery_outlets, AVG(o.rating_stars_out_of_5) AS delivery_stars, AVG(no.stars) AS comparable_stars
FROM o JOIN no USING (city, cuisines, price_range) WHERE o.has_online_delivery = 'Yes' GROUP BY o.city
"""
