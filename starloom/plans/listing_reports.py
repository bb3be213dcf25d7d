"""Grouped reports over flat listing rows.

Every function takes listing rows (each file line once; see
:func:`starloom.sources.listings.listing_rows`) and returns a DataFrame.  All are
built-in aggregates with map-side partial aggregation, so a hot chain or city
costs one partial row per task, never a single overloaded task.  Windows run only
over already aggregated, bounded groups (cuisines or localities of one city).

Time columns are instants; dates are taken in UTC from epoch microseconds so the
session time zone never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.ranking import group_dense_rank, top_k_per_group

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def week_start(day: Column) -> Column:
    """The Monday of the Monday-to-Sunday week holding ``day``."""
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def _count(name: str = "rows") -> Column:
    return F.count(F.lit(1)).alias(name)


def _yes_share(flag: str) -> Column:
    return F.sum(F.when(F.col(flag) == F.lit("Yes"), F.lit(1)).otherwise(F.lit(0)))


def outlets_by_chain(rows: DataFrame) -> DataFrame:
    """Per restaurant name: listing rows, distinct cities, distinct (city, locality)."""
    return (
        rows.where(F.col("restaurant_name").isNotNull())
        # The distinct counts repeat every row they read, so they read one row per place.
        .groupBy("restaurant_name", "city", "locality")
        .agg(_count())
        .groupBy("restaurant_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.countDistinct("city").alias("cities"),
            F.countDistinct("city", "locality").alias("localities"),
        )
    )


def delivery_share_by_cuisine(rows: DataFrame) -> DataFrame:
    """Per cuisine: rows with a flag, rows flagged exactly ``Yes``, and the share."""
    agg = (
        rows.where(F.col("cuisines").isNotNull() & F.col("has_online_delivery").isNotNull())
        .groupBy("cuisines")
        .agg(_count(), _yes_share("has_online_delivery").cast("bigint").alias("delivery_rows"))
    )
    return agg.withColumn("delivery_share", F.col("delivery_rows") / F.col("rows"))


def _city_counts(rows: DataFrame, column: str) -> DataFrame:
    return (
        rows.where(F.col("city").isNotNull() & F.col(column).isNotNull())
        .groupBy("city", column)
        .agg(_count())
    )


def top_localities_by_city(rows: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest localities of each city, keeping ties at the cut."""
    counts = _city_counts(rows, "locality")
    return top_k_per_group(counts, ["city"], [F.col("rows").desc()], k, ties=True, rank_name="locality_rank")


def cuisine_share_by_city(rows: DataFrame) -> DataFrame:
    """Rows per (city, cuisine) and their share of the city's rows."""
    counts = _city_counts(rows, "cuisines")
    city_total = F.sum("rows").over(Window.partitionBy("city"))
    return counts.withColumn("share", F.col("rows") / city_total)


def cuisine_rank_by_city(rows: DataFrame) -> DataFrame:
    """Dense rank of cuisines within each city by listing rows."""
    return group_dense_rank(_city_counts(rows, "cuisines"), ["city"], [F.col("rows").desc()], "cuisine_rank")


def _per_city(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.where(F.col("city").isNotNull()).groupBy("city", *columns).agg(_count())


def price_range_mix_by_city(rows: DataFrame) -> DataFrame:
    """Rows per city and price range; a missing price range is its own group."""
    return _per_city(rows, "price_range")


def delivery_booking_matrix(rows: DataFrame) -> DataFrame:
    """Rows per city by delivery and booking flags as stored."""
    return _per_city(rows, "has_online_delivery", "has_table_booking")


def rating_distribution_by_city(rows: DataFrame) -> DataFrame:
    """Rows per city and star value; unrated rows form their own group."""
    return _per_city(rows, "rating_stars_out_of_5")


def vote_weighted_rating_by_city(rows: DataFrame) -> DataFrame:
    """Per city: votes of rated rows and their vote-weighted mean stars."""
    rated = F.col("rating_stars_out_of_5").isNotNull() & F.col("votes").isNotNull()
    agg = (
        rows.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            F.sum(F.when(rated, F.col("votes").cast("bigint"))).alias("total_votes"),
            F.sum(F.when(rated, F.col("rating_stars_out_of_5") * F.col("votes"))).alias("__weighted"),
        )
    )
    return agg.select(
        "city",
        "total_votes",
        F.when(F.col("total_votes") != 0, F.col("__weighted") / F.col("total_votes")).alias("weighted_rating"),
    )


def avg_votes_by_city(rows: DataFrame) -> DataFrame:
    """Mean votes per city, rounded half away from zero."""
    return (
        rows.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.round(F.avg("votes"), 0).alias("avg_votes"))
    )


def city_summary(rows: DataFrame) -> DataFrame:
    """One overview row per city."""
    return (
        rows.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            _count(),
            F.countDistinct("restaurant_name").alias("names"),
            F.avg("average_cost_for_two").alias("avg_cost"),
            F.min("rating_stars_out_of_5").alias("min_stars"),
            F.max("rating_stars_out_of_5").alias("max_stars"),
            (_yes_share("has_online_delivery") / F.count(F.lit(1))).alias("delivery_share"),
        )
    )


def avg_rating_by_city_delivery(rows: DataFrame) -> DataFrame:
    """Rated rows and mean stars per city and delivery flag; Yes before No."""
    present = (
        F.col("city").isNotNull()
        & F.col("has_online_delivery").isNotNull()
        & F.col("rating_stars_out_of_5").isNotNull()
    )
    return (
        rows.where(present)
        .groupBy("city", "has_online_delivery")
        .agg(_count("rating_count"), F.avg("rating_stars_out_of_5").alias("avg_rating"))
        .orderBy(F.col("city").asc(), F.col("has_online_delivery").desc())
    )


def median_cost_by_city(rows: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of cost per city (nearest rank).

    The value at position ``ceil(q n)`` of the sorted costs is found from counts
    per distinct ``(city, cost)``: a running total over a city's distinct costs
    (a bounded window) locates the position without sorting any raw rows.
    """
    city_rows = rows.where(F.col("city").isNotNull())
    counts = (
        city_rows.where(F.col("average_cost_for_two").isNotNull())
        .groupBy("city", "average_cost_for_two")
        .agg(_count("n"))
    )
    w_run = Window.partitionBy("city").orderBy("average_cost_for_two").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    w_all = Window.partitionBy("city")
    ranked = counts.withColumn("cum", F.sum("n").over(w_run)).withColumn("total", F.sum("n").over(w_all))
    median_pos = F.floor((F.col("total") + F.lit(1)) / F.lit(2))
    p90_pos = F.floor((F.col("total") * F.lit(9) + F.lit(9)) / F.lit(10))
    picked = ranked.groupBy("city").agg(
        F.max("total").alias("cost_values"),
        F.min(F.when(F.col("cum") >= median_pos, F.col("average_cost_for_two"))).alias("median_cost"),
        F.min(F.when(F.col("cum") >= p90_pos, F.col("average_cost_for_two"))).alias("p90_cost"),
    )
    cities = city_rows.select("city").distinct()
    return cities.join(picked, "city", "left").select(
        "city",
        F.coalesce(F.col("cost_values"), F.lit(0)).cast("bigint").alias("cost_values"),
        F.col("median_cost").cast("int"),
        F.col("p90_cost").cast("int"),
    )


def outlet_count_rollup(rows: DataFrame) -> DataFrame:
    """Rows at three levels: (city, locality), city, and overall."""
    agg = rows.rollup("city", "locality").agg(_count(), F.grouping_id().alias("__level"))
    level = (
        F.when(F.col("__level") == 0, F.lit("city_locality"))
        .when(F.col("__level") == 1, F.lit("city"))
        .otherwise(F.lit("all"))
    )
    return agg.select(level.alias("level"), "city", "locality", "rows")


def top_chains_by_city_votes(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k names with the most total votes in each city, then by name."""
    totals = (
        rows.where(F.col("city").isNotNull() & F.col("restaurant_name").isNotNull())
        .groupBy("city", "restaurant_name")
        .agg(F.coalesce(F.sum(F.col("votes").cast("bigint")), F.lit(0)).alias("total_votes"))
    )
    return top_k_per_group(
        totals, ["city"], [F.col("total_votes").desc(), F.col("restaurant_name").asc()], k
    )


def cost_band_counts(rows: DataFrame, width: int = 500) -> DataFrame:
    """Rows per city in cost bands ``width`` wide."""
    band = (F.floor(F.col("average_cost_for_two") / F.lit(width)) * F.lit(width)).cast("int")
    return (
        rows.where(F.col("city").isNotNull() & F.col("average_cost_for_two").isNotNull())
        .groupBy("city", band.alias("band_lower"))
        .agg(_count())
    )


def new_outlets_by_landing_day(rows: DataFrame) -> DataFrame:
    """Outlets counted on the UTC landing day they were first seen."""
    key = ["restaurant_name", "city", "locality"]
    present = F.col(key[0]).isNotNull() & F.col(key[1]).isNotNull() & F.col(key[2]).isNotNull()
    firsts = rows.where(present).groupBy(*key).agg(F.min("landed_at").alias("first_landed"))
    return firsts.groupBy(utc_date(F.col("first_landed")).alias("landing_date")).agg(_count("new_outlets"))


def scrape_freshness_by_city(rows: DataFrame) -> DataFrame:
    """First and last capture, last landing and captures in the final week per city."""
    latest = rows.agg(F.max("landed_at").alias("__latest"))
    since = F.col("__latest") - F.expr("INTERVAL 168 HOURS")
    recent = (F.col("scraped_at") >= since) & (F.col("scraped_at") <= F.col("__latest"))
    return (
        rows.where(F.col("city").isNotNull())
        .crossJoin(F.broadcast(latest))
        .groupBy("city")
        .agg(
            F.min("scraped_at").alias("first_scraped_at"),
            F.max("scraped_at").alias("last_scraped_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.sum(F.when(recent, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("recent_rows"),
        )
    )


def weekly_rating_trend_by_city(rows: DataFrame) -> DataFrame:
    """Rows, rated rows and mean stars per city and capture week (Monday start)."""
    week = week_start(utc_date(F.col("scraped_at")))
    return (
        rows.where(F.col("city").isNotNull())
        .groupBy("city", week.alias("week_start"))
        .agg(
            _count(),
            F.count("rating_stars_out_of_5").alias("rated_rows"),
            F.avg("rating_stars_out_of_5").alias("avg_stars"),
        )
    )


def late_row_report(rows: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per UTC landing day: rows, rows captured over ``late_hours`` early, largest lag."""
    lag_micros = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("scraped_at"))
    return (
        rows.groupBy(utc_date(F.col("landed_at")).alias("landing_date"))
        .agg(
            _count(),
            F.sum(F.when(lag_micros > F.lit(late_hours * _MICROS_PER_HOUR), 1).otherwise(0))
            .cast("bigint")
            .alias("late_rows"),
            (F.max(lag_micros) / F.lit(float(_MICROS_PER_HOUR))).alias("max_lag_hours"),
        )
    )


# DuckDB statements of the same reports over a view ``outlet_listings``.
_LISTING = "listing AS (SELECT DISTINCT * FROM outlet_listings)"

OUTLETS_BY_CHAIN_SQL = f"""
WITH {_LISTING}
SELECT restaurant_name, COUNT(*) AS rows, COUNT(DISTINCT city) AS cities,
       COUNT(DISTINCT CASE WHEN city IS NOT NULL AND locality IS NOT NULL THEN (city, locality) END) AS localities
FROM listing WHERE restaurant_name IS NOT NULL GROUP BY restaurant_name
"""

DELIVERY_SHARE_BY_CUISINE_SQL = f"""
WITH {_LISTING}
SELECT cuisines, COUNT(*) AS rows,
       SUM(CASE WHEN has_online_delivery = 'Yes' THEN 1 ELSE 0 END) AS delivery_rows,
       SUM(CASE WHEN has_online_delivery = 'Yes' THEN 1 ELSE 0 END) / COUNT(*) AS delivery_share
FROM listing WHERE cuisines IS NOT NULL AND has_online_delivery IS NOT NULL GROUP BY cuisines
"""

TOP_LOCALITIES_BY_CITY_SQL = f"""
WITH {_LISTING}, c AS (
  SELECT city, locality, COUNT(*) AS rows FROM listing
  WHERE city IS NOT NULL AND locality IS NOT NULL GROUP BY city, locality
)
SELECT * FROM (SELECT city, locality, rows, RANK() OVER (PARTITION BY city ORDER BY rows DESC) AS locality_rank FROM c)
WHERE locality_rank <= 5
"""

CUISINE_SHARE_BY_CITY_SQL = f"""
WITH {_LISTING}, c AS (
  SELECT city, cuisines, COUNT(*) AS rows FROM listing
  WHERE city IS NOT NULL AND cuisines IS NOT NULL GROUP BY city, cuisines
)
SELECT city, cuisines, rows, rows / SUM(rows) OVER (PARTITION BY city) AS share FROM c
"""

CUISINE_RANK_BY_CITY_SQL = f"""
WITH {_LISTING}, c AS (
  SELECT city, cuisines, COUNT(*) AS rows FROM listing
  WHERE city IS NOT NULL AND cuisines IS NOT NULL GROUP BY city, cuisines
)
SELECT city, cuisines, rows, DENSE_RANK() OVER (PARTITION BY city ORDER BY rows DESC) AS cuisine_rank FROM c
"""

PRICE_RANGE_MIX_BY_CITY_SQL = f"""
WITH {_LISTING}
SELECT city, price_range, COUNT(*) AS rows FROM listing WHERE city IS NOT NULL GROUP BY city, price_range
"""

DELIVERY_BOOKING_MATRIX_SQL = f"""
WITH {_LISTING}
SELECT city, has_online_delivery, has_table_booking, COUNT(*) AS rows FROM listing
WHERE city IS NOT NULL GROUP BY city, has_online_delivery, has_table_booking
"""

RATING_DISTRIBUTION_BY_CITY_SQL = f"""
WITH {_LISTING}
SELECT city, rating_stars_out_of_5, COUNT(*) AS rows FROM listing
WHERE city IS NOT NULL GROUP BY city, rating_stars_out_of_5
"""

VOTE_WEIGHTED_RATING_BY_CITY_SQL = f"""
WITH {_LISTING}
SELECT city,
       SUM(CASE WHEN rating_stars_out_of_5 IS NOT NULL AND votes IS NOT NULL THEN votes END) AS total_votes,
       CASE WHEN SUM(CASE WHEN rating_stars_out_of_5 IS NOT NULL AND votes IS NOT NULL THEN votes END) <> 0
            THEN SUM(CASE WHEN votes IS NOT NULL THEN rating_stars_out_of_5 * votes END)
                 / SUM(CASE WHEN rating_stars_out_of_5 IS NOT NULL AND votes IS NOT NULL THEN votes END)
       END AS weighted_rating
FROM listing WHERE city IS NOT NULL GROUP BY city
"""

AVG_VOTES_BY_CITY_SQL = f"""
WITH {_LISTING}
SELECT city, ROUND(AVG(votes), 0) AS avg_votes FROM listing WHERE city IS NOT NULL GROUP BY city
"""

CITY_SUMMARY_SQL = f"""
WITH {_LISTING}
SELECT city, COUNT(*) AS rows, COUNT(DISTINCT restaurant_name) AS names,
       AVG(average_cost_for_two) AS avg_cost,
       MIN(rating_stars_out_of_5) AS min_stars, MAX(rating_stars_out_of_5) AS max_stars,
       SUM(CASE WHEN has_online_delivery = 'Yes' THEN 1 ELSE 0 END) / COUNT(*) AS delivery_share
FROM listing WHERE city IS NOT NULL GROUP BY city
"""

AVG_RATING_BY_CITY_DELIVERY_SQL = f"""
WITH {_LISTING}
SELECT city, has_online_delivery, COUNT(*) AS rating_count, AVG(rating_stars_out_of_5) AS avg_rating
FROM listing
WHERE city IS NOT NULL AND has_online_delivery IS NOT NULL AND rating_stars_out_of_5 IS NOT NULL
GROUP BY city, has_online_delivery ORDER BY city, has_online_delivery DESC
"""

MEDIAN_COST_BY_CITY_SQL = f"""
WITH {_LISTING}, r AS (
  SELECT city, average_cost_for_two AS cost,
         ROW_NUMBER() OVER (PARTITION BY city ORDER BY average_cost_for_two) AS pos,
         COUNT(*) OVER (PARTITION BY city) AS n
  FROM listing WHERE city IS NOT NULL AND average_cost_for_two IS NOT NULL
), cities AS (SELECT DISTINCT city FROM listing WHERE city IS NOT NULL)
SELECT cities.city, COALESCE(MAX(n), 0) AS cost_values,
       MIN(CASE WHEN pos = CEIL(0.5 * n) THEN cost END) AS median_cost,
       MIN(CASE WHEN pos = CEIL(0.9 * n) THEN cost END) AS p90_cost
FROM cities LEFT JOIN r ON cities.city = r.city GROUP BY cities.city
"""

OUTLET_COUNT_ROLLUP_SQL = f"""
WITH {_LISTING}
SELECT 'city_locality' AS level, city, locality, COUNT(*) AS rows FROM listing GROUP BY city, locality
UNION ALL
SELECT 'city', city, NULL, COUNT(*) FROM listing GROUP BY city
UNION ALL
SELECT 'all', NULL, NULL, COUNT(*) FROM listing
"""

TOP_CHAINS_BY_CITY_VOTES_SQL = f"""
WITH {_LISTING}, t AS (
  SELECT city, restaurant_name, COALESCE(SUM(votes), 0) AS total_votes FROM listing
  WHERE city IS NOT NULL AND restaurant_name IS NOT NULL GROUP BY city, restaurant_name
)
SELECT city, restaurant_name, total_votes FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY city ORDER BY total_votes DESC, restaurant_name) AS pos FROM t
) WHERE pos <= 10
"""

COST_BAND_COUNTS_SQL = f"""
WITH {_LISTING}
SELECT city, CAST(500 * FLOOR(average_cost_for_two / 500) AS INTEGER) AS band_lower, COUNT(*) AS rows
FROM listing WHERE city IS NOT NULL AND average_cost_for_two IS NOT NULL GROUP BY ALL
"""

NEW_OUTLETS_BY_LANDING_DAY_SQL = f"""
WITH {_LISTING}, f AS (
  SELECT restaurant_name, city, locality, MIN(CAST(landed_at AT TIME ZONE 'UTC' AS DATE)) AS landing_date
  FROM listing WHERE restaurant_name IS NOT NULL AND city IS NOT NULL AND locality IS NOT NULL
  GROUP BY restaurant_name, city, locality
)
SELECT landing_date, COUNT(*) AS new_outlets FROM f GROUP BY landing_date
"""

SCRAPE_FRESHNESS_BY_CITY_SQL = f"""
WITH {_LISTING}, m AS (SELECT MAX(landed_at) AS latest FROM listing)
SELECT city, MIN(scraped_at) AS first_scraped_at, MAX(scraped_at) AS last_scraped_at,
       MAX(landed_at) AS last_landed_at,
       SUM(CASE WHEN scraped_at >= latest - INTERVAL 168 HOURS AND scraped_at <= latest THEN 1 ELSE 0 END) AS recent_rows
FROM listing, m WHERE city IS NOT NULL GROUP BY city
"""

WEEKLY_RATING_TREND_BY_CITY_SQL = f"""
WITH {_LISTING}, d AS (SELECT *, CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS day FROM listing)
SELECT city, CAST(day - CAST(isodow(day) - 1 AS INTEGER) AS DATE) AS week_start, COUNT(*) AS rows,
       COUNT(rating_stars_out_of_5) AS rated_rows, AVG(rating_stars_out_of_5) AS avg_stars
FROM d WHERE city IS NOT NULL GROUP BY ALL
"""

LATE_ROW_REPORT_SQL = f"""
WITH {_LISTING}, l AS (
  SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_date,
         epoch_us(landed_at) - epoch_us(scraped_at) AS lag FROM listing
)
SELECT landing_date, COUNT(*) AS rows, SUM(CASE WHEN lag > 48 * 3600000000 THEN 1 ELSE 0 END) AS late_rows,
       MAX(lag) / 3600000000.0 AS max_lag_hours
FROM l GROUP BY landing_date
"""

TOP_VOTED_BY_CUISINE_SQL = f"""
WITH {_LISTING}
SELECT cuisines, restaurant_name, votes FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY cuisines
                               ORDER BY votes DESC NULLS LAST, restaurant_name ASC NULLS FIRST) AS pos
  FROM listing WHERE cuisines IS NOT NULL
) WHERE pos <= 3
"""

TOP_COST_BY_CUISINE_WITH_TIES_SQL = f"""
WITH {_LISTING}
SELECT cuisines, restaurant_name, average_cost_for_two FROM (
  SELECT *, RANK() OVER (PARTITION BY cuisines
                         ORDER BY average_cost_for_two DESC NULLS LAST, restaurant_name ASC NULLS FIRST) AS pos
  FROM listing WHERE cuisines IS NOT NULL
) WHERE pos <= 3
"""

TOP_RATED_BY_LOCALITY_SQL = f"""
WITH {_LISTING}
SELECT city, locality, restaurant_name, rating_stars_out_of_5 FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY city, locality
                               ORDER BY rating_stars_out_of_5 DESC, restaurant_name) AS pos
  FROM listing
  WHERE city IS NOT NULL AND locality IS NOT NULL AND restaurant_name IS NOT NULL
    AND rating_stars_out_of_5 IS NOT NULL
) WHERE pos <= 3
"""
