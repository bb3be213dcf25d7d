"""Stars that are published, refreshed and widened, and feed rows beside what was known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.jobs import listing_jobs as L
from starloom.jobs import star_jobs as S
from starloom.jobs import warehouse_jobs as W
from starloom.plans import city_reports
from starloom.plans.outlet_periods import beside_known_state
from starloom.sources.csv_files import EXACT_READ, read_listing_csv, write_listing_csv
from starloom.sources.listings import listing_rows, raw_listings
from tests.helpers import assert_same_rows


def _databases(spark):
    return {r[0] for r in spark.sql("SHOW DATABASES").collect()}


def test_reports_over_a_refreshed_star_equal_the_flat_rows(spark, small_dir, scratch_dir):
    got = W.star_report_after_feed_refresh(spark, small_dir, scratch_dir).collect()
    databases = _databases(spark)
    again = W.star_report_after_feed_refresh(spark, small_dir, scratch_dir).collect()
    assert_same_rows(again, got)
    assert _databases(spark) == databases
    parsed = spark.read.parquet(f"{scratch_dir}/staged_feed")
    names = ["city", "restaurant_name", "votes", "average_cost_for_two", "rating_stars_out_of_5"]
    flat = listing_rows(spark, small_dir).select(*names).unionByName(parsed.select(*names)).where("city IS NOT NULL")
    counts = {r["city"]: float(r["count"]) for r in flat.groupBy("city").count().collect()}
    assert {r["city"]: r["value"] for r in got if r["report"] == "restaurant_count_by_city"} == counts
    by_city = {}
    for r in flat.where("restaurant_name IS NOT NULL").collect():
        by_city.setdefault(r["city"], []).append((-(r["votes"] if r["votes"] is not None else -(10**12)), r["restaurant_name"]))
    top = {(c, name, None if v == 10**12 else float(-v)) for c, rows in by_city.items() for v, name in sorted(rows)[:10]}
    assert {(r["city"], r["item"], r["value"]) for r in got if r["report"] == "top_voted_by_city"} == top
    assert {r["report"] for r in got} == set(city_reports.CITY_REPORTS)


def test_an_added_column_becomes_a_dimension(spark, small_dir, scratch_dir):
    before = S.build_star_from_schema(spark, small_dir, f"{scratch_dir}/before")
    wider = raw_listings(spark, small_dir).withColumn("area", F.upper("city"))
    wider.write.parquet(f"{scratch_dir}/tables/outlet_listings.parquet")
    after = S.build_star_from_schema(spark, f"{scratch_dir}/tables", f"{scratch_dir}/after", "wide_dim", "wide_fact")
    assert [c for c in after.columns if c not in before.columns] == ["area_id"]
    assert_same_rows(after.drop("area_id").collect(), before.collect())
    areas = raw_listings(spark, small_dir).select(F.upper("city")).distinct().count()
    assert spark.table("wide_dim.area").count() == areas


def test_csv_export_keeps_empty_text_and_line_breaks(spark, scratch_dir):
    texts = ["", None, "two\nlines", "a\r\nb", 'say "x", then', " edge ", "\\", '"', "\n"]
    rows = spark.createDataFrame(
        [(t, "C", t, None, None, "No", "", 4.5, t, 2, None) for t in texts],
        "restaurant_name string, city string, locality string, cuisines string, average_cost_for_two int, has_table_booking string,"
        " has_online_delivery string, rating_stars_out_of_5 double, rating_in_text string, price_range int, votes int",
    )
    write_listing_csv(rows, f"{scratch_dir}/csv")
    assert_same_rows(read_listing_csv(spark, f"{scratch_dir}/csv", **EXACT_READ).collect(), rows.collect())


def test_feed_rows_see_only_what_had_landed(spark):
    day = lambda n: dt.datetime(2026, 1, n, tzinfo=dt.timezone.utc)
    listings = spark.createDataFrame(
        [("a", 1, "R", "C", "L", day(2), day(3), 100, 4.0, 5), ("b", 1, "R", "C", "L", day(1), day(5), 200, None, 6),
         ("c", 1, "R", "C", "L", day(7), day(8), 300, 3.0, 7), ("c", 2, None, "C", "L", day(7), day(8), 1, 1.0, 1)],
        "source_file string, line_no bigint, restaurant_name string, city string, locality string, scraped_at timestamp,"
        " landed_at timestamp, average_cost_for_two int, rating_stars_out_of_5 double, votes int",
    )
    feed = spark.createDataFrame(
        [("f", n, name, "C", "L", day(landed), 9, None, 9) for n, name, landed in
         [(1, "R", 2), (2, "R", 3), (3, "R", 6), (4, "R", 8), (5, "New", 8), (6, None, 8), (7, "R", 8)]],
        "file_name string, line_no bigint, restaurant_name string, city string, locality string, landed_at timestamp,"
        " average_cost_for_two int, rating_stars_out_of_5 double, votes int",
    )
    got = {r["line_no"]: r["known_cost"] for r in beside_known_state(feed, listings).collect()}
    assert got == {1: None, 2: 100, 3: 100, 4: 300, 5: None, 7: 300}


def test_every_identified_feed_row_is_compared_once(spark, small_dir):
    compared = L.compare_feed_with_known_outlets(spark, small_dir)
    assert compared.count() == compared.select("file_name", "line_no").distinct().count() > 0
