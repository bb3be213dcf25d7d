"""City reports as they stood after each landing day, from stored partial results.

Counts, sums and minimums of separate files can be added up later.  Every run sums up only
the files that no earlier run has seen and stores the result beside a list of these files,
both under one folder that appears in one step.  The reports are made from the sums alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.schema import ROW_KEY
from starloom.sources.files import move, names_in
from starloom.sources.listings import distinct_lines

_RUN = "run-"
COLUMNS = [*ROW_KEY, "landed_at", "city", "cuisines", "has_online_delivery", "average_cost_for_two", "rating_stars_out_of_5"]


def _stored(spark: SparkSession, folder: str, part: str) -> DataFrame | None:
    paths = [f"{folder}/{name}/{part}" for name in names_in(spark, folder) if name.startswith(_RUN)]
    return spark.read.parquet(*paths) if paths else None


def _sums(rows: DataFrame) -> DataFrame:
    """``(landing_date, report, city, item, rows, total, priced, least)`` over ``rows``."""
    cost, stars = F.col("average_cost_for_two").cast("bigint"), F.col("rating_stars_out_of_5")
    entry = lambda report, item, cost, stars: F.struct(F.lit(report).alias("report"), item.alias("item"), cost.alias("cost"), stars.alias("stars"))
    no_text, no_cost, no_stars = (F.lit(None).cast(t) for t in ("string", "bigint", "double"))
    entries = F.array(
        entry("restaurant_count_by_city", no_text, no_cost, no_stars),
        F.when(F.col("cuisines").isNotNull(), entry("avg_cost_by_city_cuisine", F.col("cuisines"), cost, no_stars)),
        F.when(F.col("has_online_delivery").isNotNull() & stars.isNotNull(), entry("min_rating_by_city_delivery", F.col("has_online_delivery"), no_cost, stars)),
    )
    each = rows.where("city IS NOT NULL").select(F.to_date("landed_at").alias("landing_date"), "city", F.explode(entries).alias("e")).where("e IS NOT NULL")
    return each.groupBy("landing_date", "e.report", "city", "e.item").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("e.cost").alias("total"), F.count("e.cost").alias("priced"), F.min("e.stars").alias("least")
    )


def add_landed_files(listings: DataFrame, folder: str) -> int:
    """Sum up the files of ``listings`` that no run stored below ``folder`` has seen; their number.

    File names come from a scan of two columns.  The rows are then read from the first
    landing time of a new file on, which skips older parts of a table that grows by landing.
    """
    spark = listings.sparkSession
    files = listings.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    seen = _stored(spark, folder, "files")
    new = files if seen is None else files.join(seen.select("source_file"), "source_file", "left_anti")
    count, since = new.agg(F.count(F.lit(1)), F.min("landed_at")).first()
    if count:
        token = uuid.uuid4().hex
        rows = listings.select(*COLUMNS).where(F.col("landed_at") >= F.lit(since))
        rows = distinct_lines(rows if seen is None else rows.join(seen.select("source_file"), "source_file", "left_anti"))
        written = f"{folder}/_new-{token}"
        _sums(rows).write.parquet(f"{written}/sums")
        new.write.parquet(f"{written}/files")
        move(spark, written, f"{folder}/{_RUN}{token}")
    return count


def reports_by_landing_day(spark: SparkSession, folder: str) -> DataFrame:
    """``(landing_date, report, city, item, value)`` from the sums stored below ``folder``.

    A group appears on every landing date from its first row on.
    """
    sums, key = _stored(spark, folder, "sums"), ["report", "city", "item"]
    if sums is None:
        return spark.createDataFrame([], "landing_date date, report string, city string, item string, value double")
    daily = sums.groupBy("landing_date", *key).agg(
        F.sum("rows").alias("rows"), F.sum("total").alias("total"), F.sum("priced").alias("priced"), F.min("least").alias("least")
    )
    so_far = Window.partitionBy(*key).orderBy("landing_date")
    value = (
        F.when(F.col("report") == "restaurant_count_by_city", F.sum("rows").over(so_far).cast("double"))
        .when(F.col("report") == "avg_cost_by_city_cuisine", F.round(F.try_divide(F.sum("total").over(so_far), F.sum("priced").over(so_far)), 0))
        .otherwise(F.min("least").over(so_far))
    )
    standing = daily.select("landing_date", *key, value.alias("value"), F.lead("landing_date").over(so_far).alias("until"))
    # One value per landing day: as many as days have passed.
    days = F.array(*[F.lit(r[0]) for r in _landing_dates(spark, folder)])
    holds = F.filter(days, lambda day: (day >= F.col("landing_date")) & (F.col("until").isNull() | (day < F.col("until"))))
    return standing.select(F.explode(holds).alias("landing_date"), *key, "value")


def _landing_dates(spark: SparkSession, folder: str) -> list:
    return _stored(spark, folder, "files").select(F.to_date("landed_at")).distinct().collect()


CITY_REPORTS_BY_LANDING_DAY_SQL = """
WITH listing AS (SELECT DISTINCT * FROM outlet_listings),
days AS (SELECT DISTINCT CAST(landed_at AS DATE) AS landing_date FROM listing),
so_far AS (SELECT d.landing_date, l.* FROM days d JOIN listing l ON CAST(l.landed_at AS DATE) <= d.landing_date WHERE city IS NOT NULL)
SELECT landing_date, 'restaurant_count_by_city' AS report, city, NULL AS item, CAST(COUNT(*) AS DOUBLE) AS value
FROM so_far GROUP BY landing_date, city
UNION ALL
SELECT landing_date, 'avg_cost_by_city_cuisine', city, cuisines, ROUND(AVG(average_cost_for_two), 0)
FROM so_far WHERE cuisines IS NOT NULL GROUP BY landing_date, city, cuisines
UNION ALL
SELECT landing_date, 'min_rating_by_city_delivery', city, has_online_delivery, MIN(rating_stars_out_of_5)
FROM so_far WHERE has_online_delivery IS NOT NULL AND rating_stars_out_of_5 IS NOT NULL
GROUP BY landing_date, city, has_online_delivery
"""
