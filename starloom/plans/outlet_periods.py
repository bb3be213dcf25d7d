"""How outlets stood over time: weekly standings, versions, and what was known at a landing.

An outlet is one ``(restaurant_name, city, locality)``, compared exactly; rows missing any
of the three are left out.  Windows run over the rows of one outlet at a time, for most
questions reduced to one per week, capture or landing before; a task holds all of an outlet's.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.numbering import dense_number, number_sorted
from starloom.operators.spreading import spread, spread_in_order
from starloom.plans.listing_reports import utc_date, week_start
from starloom.schema import OUTLET_KEY, ROW_KEY

#: A change in one of these opens a new version of an outlet.
VERSIONED = ["cuisines", "has_table_booking", "has_online_delivery", "rating_stars_out_of_5", "rating_in_text"]


def _identified(rows: DataFrame) -> DataFrame:
    return rows.dropna("any", subset=OUTLET_KEY)


def _latest(*columns: str) -> Column:
    """The latest capture of a group: by time, then file, then line."""
    return F.max(F.struct("scraped_at", "source_file", "line_no", *columns)).alias("state")


def weekly_city_standing(rows: DataFrame) -> DataFrame:
    """Each city's outlets at the end of every week, each in its last known state.

    A state holds from its week to the one before the outlet's next capture.  States are
    summed per city and span of weeks first, and only these sums are repeated by week.
    """
    rows = _identified(rows).withColumn("week_start", week_start(utc_date(F.col("scraped_at"))))
    weekly = rows.groupBy(*OUTLET_KEY, "week_start").agg(_latest("rating_stars_out_of_5", "average_cost_for_two", "votes"))
    following = F.lead("week_start").over(Window.partitionBy(*OUTLET_KEY).orderBy("week_start"))
    spans = weekly.withColumn("until", F.date_sub(following, 7)).groupBy("city", "week_start", "until").agg(
        F.count(F.lit(1)).alias("outlets"),
        F.sum("state.rating_stars_out_of_5").alias("stars"), F.count("state.rating_stars_out_of_5").alias("rated"),
        F.sum("state.average_cost_for_two").alias("cost"), F.count("state.average_cost_for_two").alias("priced"),
        F.sum("state.votes").alias("votes"),
    )
    last = rows.agg(F.max("week_start").alias("last"))  # one row
    weeks = F.sequence("week_start", F.coalesce("until", "last"), F.expr("INTERVAL 7 DAYS"))
    held = spans.crossJoin(F.broadcast(last)).withColumn("week_start", F.explode(weeks))
    return held.groupBy("city", "week_start").agg(
        F.sum("outlets").alias("outlets"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_stars"),
        F.try_divide(F.sum("cost"), F.sum("priced")).alias("avg_cost"),
        F.sum("votes").alias("total_votes"),
    )


def outlet_versions(rows: DataFrame) -> DataFrame:
    """One row per period in which an outlet's listed attributes stayed the same.

    Outlets are dealt in order, each with all its captures in one part.  One shuffle thus
    serves the latest row per capture time, the changes between neighbours and the numbering.
    """
    captures = spread_in_order(_identified(rows), [F.col(c).asc() for c in OUTLET_KEY]).groupBy(*OUTLET_KEY, "scraped_at").agg(
        F.max(F.struct("source_file", "line_no", *VERSIONED)).alias("state")
    ).select(*OUTLET_KEY, "scraped_at", F.struct(*[f"state.{c}" for c in VERSIONED]).alias("state"))
    by_time = Window.partitionBy(*OUTLET_KEY).orderBy("scraped_at")
    opening = captures.withColumn("earlier", F.lag("state").over(by_time)).where(~F.col("earlier").eqNullSafe(F.col("state")))
    periods = opening.select(*OUTLET_KEY, "state.*", F.col("scraped_at").alias("valid_from"), F.lead("scraped_at").over(by_time).alias("valid_to"))
    in_order = periods.sortWithinPartitions(*OUTLET_KEY, "valid_from")
    return number_sorted(in_order, "outlet_version_id").select("outlet_version_id", *periods.columns)


def fact_with_versions(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """One fact row per listing row, with the version of its outlet at the time of capture.

    ``fact_id`` is the one that the star's fact gives the row, since name keys follow name
    order.  Rows and versions of an outlet are read in order of time, and each row takes the
    last version that began by then.  ``rows`` may hold reloaded copies; the numbering drops them.
    """
    columns = ["restaurant_name", *ROW_KEY, "scraped_at", "average_cost_for_two", "price_range", "votes"]
    began = versions.select(*OUTLET_KEY, F.col("valid_from").alias("scraped_at"), "outlet_version_id")
    both = _identified(rows).select("city", "locality", *columns).unionByName(began, allowMissingColumns=True)
    held = F.last("outlet_version_id", True).over(Window.partitionBy(*OUTLET_KEY).orderBy("scraped_at"))
    known = spread(both, OUTLET_KEY).withColumn("outlet_version_id", held).where("source_file IS NOT NULL")
    others = rows.where(reduce(or_, [F.col(c).isNull() for c in OUTLET_KEY]))
    facts = known.select(*columns, "outlet_version_id").unionByName(others.select(*columns), allowMissingColumns=True)
    order = [F.col("restaurant_name").asc_nulls_first(), *[F.col(c).asc() for c in ROW_KEY]]
    return dense_number(facts, order, "fact_id", once=True).select("fact_id", "outlet_version_id", *columns[3:])


def beside_known_state(feed_rows: DataFrame, rows: DataFrame) -> DataFrame:
    """Every feed row beside its outlet's latest capture among the rows landed by then."""
    values = {"cost": "average_cost_for_two", "stars": "rating_stars_out_of_5", "votes": "votes"}
    new = _identified(feed_rows)
    landed = _identified(rows).groupBy(*OUTLET_KEY, "landed_at").agg(_latest(*values.values()))
    asked = new.select(*OUTLET_KEY, "landed_at").distinct()
    both = landed.unionByName(asked, allowMissingColumns=True).groupBy(*OUTLET_KEY, "landed_at").agg(F.max("state").alias("state"))
    so_far = Window.partitionBy(*OUTLET_KEY).orderBy("landed_at")
    known = both.withColumn("state", F.max("state").over(so_far))
    pairs = [c for k, v in values.items() for c in (F.col(f"state.{v}").alias(f"known_{k}"), F.col(v).alias(f"new_{k}"))]
    return new.join(known, [*OUTLET_KEY, "landed_at"], "left").select(
        "file_name", "line_no", *OUTLET_KEY, "landed_at", F.col("state.scraped_at").alias("known_at"), *pairs
    )


_LISTING = """listing AS (
  SELECT DISTINCT * FROM outlet_listings
  WHERE restaurant_name IS NOT NULL AND city IS NOT NULL AND locality IS NOT NULL
)"""

WEEKLY_CITY_STANDING_SQL = f"""
WITH {_LISTING}, d AS (SELECT *, CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS day FROM listing),
w AS (SELECT *, CAST(day - CAST(isodow(day) - 1 AS INTEGER) AS DATE) AS week FROM d),
weeks AS (SELECT CAST(UNNEST(generate_series(MIN(week), MAX(week), INTERVAL 7 DAY)) AS DATE) AS week_start FROM w),
held AS (
  SELECT w.*, week_start, ROW_NUMBER() OVER (PARTITION BY week_start, restaurant_name, city, locality
                                             ORDER BY scraped_at DESC, source_file DESC, line_no DESC) AS pos
  FROM w JOIN weeks ON week <= week_start
)
SELECT city, week_start, COUNT(*) AS outlets, AVG(rating_stars_out_of_5) AS avg_stars,
       AVG(average_cost_for_two) AS avg_cost, CAST(SUM(votes) AS BIGINT) AS total_votes
FROM held WHERE pos = 1 GROUP BY ALL
"""

OUTLET_VERSIONS_SQL = f"""
WITH {_LISTING}, c AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY restaurant_name, city, locality, scraped_at
                               ORDER BY source_file DESC, line_no DESC) AS pos,
         ({", ".join(VERSIONED)}) AS state
  FROM listing
), p AS (
  SELECT *, LAG(CAST(state AS VARCHAR)) OVER (PARTITION BY restaurant_name, city, locality ORDER BY scraped_at) AS earlier
  FROM c WHERE pos = 1
), v AS (SELECT * FROM p WHERE earlier IS NULL OR earlier <> CAST(state AS VARCHAR))
SELECT ROW_NUMBER() OVER (ORDER BY restaurant_name, city, locality, scraped_at) AS outlet_version_id,
       restaurant_name, city, locality, {", ".join(VERSIONED)}, scraped_at AS valid_from,
       LEAD(scraped_at) OVER (PARTITION BY restaurant_name, city, locality ORDER BY scraped_at) AS valid_to
FROM v
"""

FACT_WITH_VERSIONS_SQL = f"""
WITH versions AS ({OUTLET_VERSIONS_SQL}),
fact AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY restaurant_name NULLS FIRST, source_file, line_no) AS fact_id
  FROM (SELECT DISTINCT * FROM outlet_listings)
)
SELECT fact_id, outlet_version_id, f.scraped_at, f.average_cost_for_two, f.price_range, f.votes
FROM fact f LEFT JOIN versions v
  ON v.restaurant_name = f.restaurant_name AND v.city = f.city AND v.locality = f.locality
  AND v.valid_from <= f.scraped_at AND (v.valid_to IS NULL OR f.scraped_at < v.valid_to)
"""
