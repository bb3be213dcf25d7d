"""Shuffles of large tables get more parts than the session's default, with the same results."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from starloom.jobs import listing_jobs as L
from starloom.jobs import star_jobs as S
from starloom.jobs import warehouse_jobs as W
from starloom.operators import numbering, spreading
from starloom.operators.numbering import dense_number
from starloom.plans.outlet_periods import outlet_versions
from starloom.sources import csv_files
from starloom.sources import tables as upserts
from starloom.sources.csv_files import ingest_csv_files
from starloom.sources.listings import listing_rows


@pytest.fixture()
def listings(spark, scratch_dir):
    """A table of 600 listing lines, 100 of them loaded twice."""
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    columns = (
        "source_file string, line_no bigint, restaurant_name string, city string, locality string, cuisines string, "
        "average_cost_for_two int, has_table_booking string, has_online_delivery string, rating_stars_out_of_5 double, "
        "rating_in_text string, price_range int, votes int, scraped_at timestamp, landed_at timestamp"
    )
    # Names with a character that could not be decoded, made up for the test.
    line = lambda i: (f"{i % 3}.csv", i, f"Caf� {i % 50}", "Delhi", "Park", "Cafe", 100, "No", "Yes", 4.0, "Good", 1, i,
                      at + dt.timedelta(hours=i), at)
    rows = [line(i) for i in range(600)] + [line(i) for i in range(100)]
    spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{scratch_dir}/outlet_listings.parquet")
    return scratch_dir


@pytest.fixture()
def tables(listings, monkeypatch):
    """The same table, counting as a large one."""
    monkeypatch.setattr(spreading, "BYTES_PER_PART", 200)
    return listings


def _parts(spark, df) -> bool:
    return df.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_distinct_lines_of_a_large_table(spark, tables):
    rows = listing_rows(spark, tables)
    assert _parts(spark, rows)
    assert sorted(r.line_no for r in rows.collect()) == list(range(600))


def test_audit_of_a_large_table(spark, tables):
    found = L.replacement_char_audit(spark, tables).collect()
    assert sorted((r.source_file, r.rows) for r in found) == [(f"{i}.csv", 200) for i in range(3)]


def test_numbers_of_a_large_table_follow_the_order(spark, tables):
    rows = listing_rows(spark, tables, ["votes"])
    numbered = dense_number(rows, [F.col("votes").desc()], "id")
    assert sorted((r.id, r.votes) for r in numbered.collect()) == [(i + 1, 599 - i) for i in range(600)]
    assert _parts(spark, spreading.sort_all(rows, [F.col("votes").desc()]))
    assert sorted(r.id for r in S.stage_listings(spark, tables).collect()) == list(range(1, 601))


def test_numbers_of_large_csv_files_follow_the_lines(spark, tables):
    listing_rows(spark, tables).select("restaurant_name", "city").coalesce(1).write.option("header", "true").csv(f"{tables}/csv")
    assert sorted(r.id for r in ingest_csv_files(spark, f"{tables}/csv", f"{tables}/staged").collect()) == list(range(1, 601))


def test_latest_captures_of_a_large_table(spark, tables):
    got = L.latest_outlet_snapshot(spark, tables).collect()
    assert sorted(r.votes for r in got) == list(range(550, 600))


def test_upserts_into_a_large_table_are_merged_in_many_parts(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(spreading, "BYTES_PER_PART", 200)
    merged, freeze = {}, upserts.freeze

    def counting(df, label="frozen"):
        merged[label] = _parts(spark, df)
        return freeze(df, label)

    monkeypatch.setattr(upserts, "freeze", counting)
    rows = spark.range(60).selectExpr("id AS k", "1 AS t")
    upserts.upsert_latest(rows, f"{scratch_dir}/t", ["k"], F.col("t"))
    upserts.upsert_latest(rows.where("k < 20").withColumn("t", F.col("k").cast("int") % 3), f"{scratch_dir}/t", ["k"], F.col("t"))
    assert merged["upsert"]
    got = {r.k: r.t for r in upserts.read_upserted(spark, f"{scratch_dir}/t").collect()}
    assert got == {k: 2 if k < 20 and k % 3 == 2 else 1 for k in range(60)}


def _shuffles(df) -> int:
    return len(re.findall(r"(?<!Broadcast)Exchange (?:hash|range|Single)", df._jdf.queryExecution().executedPlan().toString()))


@pytest.fixture()
def stored(monkeypatch):
    """The number of shuffles before each storing of numbered rows."""
    found, freeze = [], numbering.freeze

    def counting(df, label="frozen"):
        found.append(_shuffles(df))
        return freeze(df, label)

    monkeypatch.setattr(numbering, "freeze", counting)
    monkeypatch.setattr(csv_files, "freeze", counting)
    return found


def test_outlet_history_takes_one_shuffle(spark, listings, stored):
    # All captures of an outlet are alike, so each has one version.
    assert sorted(r.outlet_version_id for r in L.build_outlet_history(spark, listings).collect()) == list(range(1, 51))
    assert stored == [1]


def test_versioned_fact_moves_its_rows_twice(spark, listings, stored):
    got = L.build_fact_with_outlet_versions(spark, listings).collect()
    assert sorted(r.fact_id for r in got) == list(range(1, 601))
    # Two of the four carry one row per part, for the numbers of the versions.
    assert stored == [1, 4]


def test_fact_drops_reloaded_lines_as_it_is_numbered(spark, listings, stored):
    assert sorted(r.fact_id for r in S.build_fact(spark, listings).collect()) == list(range(1, 601))
    assert stored[-1] == 1


def test_refreshed_fact_drops_reloaded_lines_as_it_is_numbered(spark, listings, stored):
    # A landed file with the name of a listed one; its line equals a listing line and still counts.
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    line = "Caf\ufffd 3,Delhi,Park,Cafe,100,No,Yes,4.0,Good,1,3"
    feed = spark.createDataFrame([("0.csv", 3, line, at)] * 2, "file_name string, line_no bigint, line string, landed_at timestamp")
    feed.write.parquet(f"{listings}/feed_lines.parquet")
    assert sorted(r.fact_id for r in W.refresh_star_with_feed(spark, listings).collect()) == list(range(1, 602))
    assert stored[-1] == 1


def test_csv_rows_are_numbered_without_a_shuffle(spark, listings, stored):
    for i in (2, 0, 1):
        spark.range(5).selectExpr(f"concat('{i}-', id) AS name").coalesce(1).write.option("header", "true").csv(f"{listings}/csv/{i}")
    rows = ingest_csv_files(spark, f"{listings}/csv/*", f"{listings}/staged").orderBy("id").collect()
    assert [(r.id, r.restaurant_name) for r in rows] == [(5 * i + j + 1, f"{i}-{j}") for i in range(3) for j in range(5)]
    assert stored == [0]


def test_filling_attributes_moves_every_row_once(spark, listings):
    filled = L.fill_missing_attributes(spark, listings)
    assert _shuffles(filled) == 2  # rows with an outlet, and the others
    assert sorted(r.line_no for r in filled.collect()) == list(range(600))


def test_versions_begin_where_an_attribute_appears_or_goes(spark):
    at = lambda day: dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)
    row = lambda i, name, day, stars: ("a.csv", i, name, "Delhi", "Park", at(day), "Cafe", "No", "Yes", stars, None)
    rows = [row(1, "A", 1, None), row(2, "A", 2, None), row(3, "A", 3, 4.0), row(4, "A", 4, 4.0), row(5, "A", 5, None), row(6, "B", 5, None)]
    columns = (
        "source_file string, line_no bigint, restaurant_name string, city string, locality string, scraped_at timestamp, cuisines string, "
        "has_table_booking string, has_online_delivery string, rating_stars_out_of_5 double, rating_in_text string"
    )
    got = outlet_versions(spark.createDataFrame(rows, columns)).orderBy("outlet_version_id")
    days = got.selectExpr("outlet_version_id", "restaurant_name", "day(valid_from)", "day(valid_to)").collect()
    assert [tuple(r) for r in days] == [(1, "A", 1, 3), (2, "A", 3, 5), (3, "A", 5, None), (4, "B", 5, None)]
