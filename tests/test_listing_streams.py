"""Streaming jobs when many landed files share a micro-batch."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from starloom.schema import ATTRIBUTES
from starloom.streaming import listing_streams as ST

UTC = dt.timezone.utc
LISTING = (
    "source_file string, line_no bigint, restaurant_name string, city string, locality string, cuisines string, "
    "average_cost_for_two int, has_table_booking string, has_online_delivery string, rating_stars_out_of_5 double, "
    "rating_in_text string, price_range int, votes int, scraped_at timestamp, landed_at timestamp"
)


def _row(file, line, name, day, landed, votes=1):
    at = lambda d: dt.datetime(2026, 3, 1, 12, tzinfo=UTC) + dt.timedelta(days=d)
    return (file, line, name, "Delhi", "Park", "Cafe", 100, "No", "Yes", 4.0, "Good", 1, votes, at(day), at(landed))


#: By file: outlet A is captured anew, B's capture comes twice, and C was captured long before its file landed.
FILES = [
    [_row("a.csv", 2, "A", 0, 0), _row("a.csv", 3, "B", 0, 0)],
    [_row("b.csv", 2, "A", 10, 10, votes=5), _row("b.csv", 3, "B", 0, 10), _row("b.csv", 4, "C", 1, 10)],
    [_row("c.csv", 2, "C", 2, 11), _row("c.csv", 3, "A", 9, 11)],
]


def _land(spark, folder, files, schema):
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{i}")
        for name in os.listdir(f"{folder}/{i}"):
            os.utime(f"{folder}/{i}/{name}", (1_700_000_000 + i,) * 2)


def _batches(query) -> int:
    query.awaitTermination()
    return sum(p.numInputRows > 0 for p in query.recentProgress)


@pytest.fixture()
def listings(spark, scratch_dir):
    _land(spark, f"{scratch_dir}/landed", FILES, LISTING)
    schema = spark.read.parquet(f"{scratch_dir}/landed/0").schema
    return lambda **limit: ST.file_stream(spark, f"{scratch_dir}/landed/*", schema, **limit)


def test_city_counts_take_all_landed_files_at_once(spark, listings, scratch_dir):
    settings = {k: spark.conf.get(k, None) for k in ST._STATE_STORE}
    assert _batches(ST.city_counts(listings(), f"{scratch_dir}/ck", f"{scratch_dir}/t")) == 1
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/t").collect()] == [("Delhi", 7)]
    assert settings == {k: spark.conf.get(k, None) for k in ST._STATE_STORE}


@pytest.mark.parametrize("limit, batches", [({}, 1), ({"max_files": 2}, 2), ({"max_files": 1}, 3)])
def test_the_watermark_moves_with_files_not_batches(spark, listings, scratch_dir, limit, batches):
    assert _batches(ST.daily_city_counts(listings(**limit), f"{scratch_dir}/ck", f"{scratch_dir}/t")) == batches
    got = {(r.scrape_day - dt.date(2026, 3, 1)).days: r.rows for r in ST.daily_counts_table(spark, f"{scratch_dir}/t").collect()}
    # Day 2 is late in the last file, as the second one moved the watermark to day 7.
    assert got == {0: 3, 1: 1, 9: 1, 10: 1}


def test_captures_of_one_batch_come_from_their_first_file(spark, listings, scratch_dir):
    query = ST.dedupe_captures(listings(), f"{scratch_dir}/ck", f"{scratch_dir}/t")
    assert _batches(query) == 1
    # Counting the stored keys would cost a lookup for each.
    assert all(s.numRowsTotal == 0 for p in query.recentProgress for s in p.stateOperators)
    got = {(r.source_file, r.line_no) for r in spark.read.parquet(f"{scratch_dir}/t").collect()}
    assert got == {(r[0], r[1]) for rows in FILES for r in rows} - {("b.csv", 3)}


def _stores(query) -> set[int]:
    query.awaitTermination()
    return {s.numStateStoreInstances for p in query.recentProgress for s in p.stateOperators}


@pytest.fixture()
def two_parts(spark, monkeypatch):
    """A full micro-batch fills two parts of a shuffle."""
    monkeypatch.setattr(ST, "BATCH_BYTES", 2 * ST.BYTES_PER_PART)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_dedupe_keeps_no_more_stores_than_a_batch_fills(listings, scratch_dir, two_parts):
    assert _stores(ST.dedupe_captures(listings(), f"{scratch_dir}/ck", f"{scratch_dir}/t")) == {2}


def test_ingest_takes_all_landed_files_at_once(spark, scratch_dir):
    landed = dt.datetime(2026, 3, 1, tzinfo=UTC)
    files = [[(f"{i}.csv", 1, "header", landed), (f"{i}.csv", 2, f"Name {i},Delhi", landed)] for i in range(3)]
    schema = "file_name string, line_no bigint, line string, landed_at timestamp"
    _land(spark, f"{scratch_dir}/landed", files, schema)
    stream = ST.file_stream(spark, f"{scratch_dir}/landed/*", spark.read.parquet(f"{scratch_dir}/landed/0").schema)
    assert _batches(ST.ingest_files(stream, f"{scratch_dir}/ck", f"{scratch_dir}/t")) == 1
    got = spark.read.parquet(f"{scratch_dir}/t")
    assert got.columns == ["file_name", "line_no", *ATTRIBUTES]
    assert sorted(r[:4] for r in got.collect()) == [(f"{i}.csv", 2, f"Name {i}", "Delhi") for i in range(3)]


def test_latest_state_takes_all_landed_files_at_once(spark, listings, scratch_dir):
    assert _batches(ST.latest_outlet_state(listings(), f"{scratch_dir}/ck", f"{scratch_dir}/t")) == 1
    got = {r.restaurant_name: (r.source_file, r.line_no) for r in ST.latest_state_table(spark, f"{scratch_dir}/t").collect()}
    assert got == {"A": ("b.csv", 2), "B": ("b.csv", 3), "C": ("c.csv", 2)}


def test_latest_state_keeps_no_more_stores_than_a_batch_fills(listings, scratch_dir, two_parts):
    assert _stores(ST.latest_outlet_state(listings(), f"{scratch_dir}/ck", f"{scratch_dir}/t")) == {2}


@pytest.fixture()
def many_parts(spark):
    """The session shuffles into far more parts than it can run tasks at once."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_latest_state_keeps_a_store_for_every_task_that_runs_at_once(spark, listings, scratch_dir, many_parts):
    expected = max(4, spark.sparkContext.defaultParallelism)
    assert _stores(ST.latest_outlet_state(listings(), f"{scratch_dir}/ck", f"{scratch_dir}/t")) == {expected}


def test_ingest_remembers_line_keys_in_a_store_for_every_task(spark, scratch_dir, many_parts):
    landed = dt.datetime(2026, 3, 1, tzinfo=UTC)
    long_line = ("a.csv", 2, "Name," + "x" * 100_000, landed)
    _land(spark, f"{scratch_dir}/landed", [[long_line, long_line]], "file_name string, line_no bigint, line string, landed_at timestamp")
    stream = ST.file_stream(spark, f"{scratch_dir}/landed/*", spark.read.parquet(f"{scratch_dir}/landed/0").schema)
    query = ST.ingest_files(stream, f"{scratch_dir}/ck", f"{scratch_dir}/t")
    assert _stores(query) == {max(4, spark.sparkContext.defaultParallelism)}
    assert sum(s.customMetrics["rocksdbTotalBytesWritten"] for p in query.recentProgress for s in p.stateOperators) < 10_000
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 1


def test_ingest_keeps_no_more_stores_than_a_batch_fills(spark, scratch_dir, two_parts):
    line = ("a.csv", 2, "Name,Delhi", dt.datetime(2026, 3, 1, tzinfo=UTC))
    _land(spark, f"{scratch_dir}/landed", [[line]], "file_name string, line_no bigint, line string, landed_at timestamp")
    stream = ST.file_stream(spark, f"{scratch_dir}/landed/*", spark.read.parquet(f"{scratch_dir}/landed/0").schema)
    assert _stores(ST.ingest_files(stream, f"{scratch_dir}/ck", f"{scratch_dir}/t")) == {2}
