"""Runnable star-schema jobs over a folder of listing tables.

Each job takes a session and the folder holding ``outlet_listings.parquet`` (and
its sibling tables), runs one plan and returns its result as a DataFrame.  Jobs
that publish write below ``output_root`` (default: a fresh folder in the session's
warehouse) and return what they wrote, read back.  Their databases can be named; unnamed
ones are named after the output root, so a rerun replaces its tables and adds no database.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.numbering import arrival_tag, dense_number
from starloom.plans import city_reports
from starloom.plans.star import (
    Star,
    build_dimensions,
    build_report_star,
    build_star,
    clustered_by_city,
    decode_fact,
    of_city,
    dimension_columns,
    stacked_as_text,
)
from starloom.plans.star import build_fact as build_fact_table
from starloom.plans.star_maintenance import (
    dimension_key_changes,
    extend_dimension,
    lookup_against,
    null_key_audit,
)
from starloom.schema import ATTRIBUTES, DIMENSIONS, FACT_KEY_ORDER, MEASURES, ROW_KEY
from starloom.session import output_root as _new_root
from starloom.session import database_name
from starloom.sources.listings import listing_columns, listing_rows, raw_listings
from starloom.sources.tables import publish_table, publish_tables, publish_together, write_parquet
from starloom.sources.versions import Buckets

UTC = dt.timezone.utc


def _root(spark: SparkSession, label: str, output_root: str | None) -> str:
    return output_root.rstrip("/") if output_root else _new_root(spark, label)


def _stage_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows with their position columns, each file line once."""
    return listing_rows(spark, tables_dir)


def _star(spark: SparkSession, tables_dir: str, number_fact: bool = True) -> Star:
    # Distinct attribute values do not depend on reloaded copies of lines, and the fact's
    # numbering drops them, so both read the table without the de-duplicating shuffle.
    values = listing_columns(spark, tables_dir, ATTRIBUTES)
    return build_star(_stage_rows(spark, tables_dir), number_fact=number_fact, values=values)


# ---------------------------------------------------------------- staging


def stage(listings: DataFrame) -> DataFrame:
    """``id`` 1..N by ``(source_file, line_no)`` followed by the 11 attributes."""
    numbered = dense_number(listings, [F.col("source_file").asc(), F.col("line_no").asc()], "id")
    return numbered.select("id", *ATTRIBUTES)


def stage_listings(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Stage typed listing rows with a dense id in source order and store them."""
    path = f"{_root(spark, 'stage', output_root)}/staged"
    write_parquet(stage(_stage_rows(spark, tables_dir)), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- dimensions


def publish(dimensions: dict[str, DataFrame], fact: DataFrame, root: str, dimension_database: str | None, fact_database: str | None,
            by_city: bool = False, name_buckets: int | None = None) -> tuple[str, str]:
    """Replace dimensions and fact together below ``root``; returns the names of their databases.

    With ``by_city`` the fact is laid out for reports on single cities, at the cost of a shuffle.
    With ``name_buckets`` fact and name dimension are dealt into as many buckets by the name's
    key, so that looking names up for the whole fact shuffles neither side.
    """
    if by_city and name_buckets:
        raise ValueError("a fact is laid out either by city or by name")
    fact = clustered_by_city(fact) if by_city else fact
    buckets = {table: Buckets("restaurant_name_id", name_buckets) for table in ("restaurant_name", "fact_table") if name_buckets}
    dim_db, fact_db = databases(root, dimension_database, fact_database)
    publish_together([(dim_db, f"{root}/dimension", dimensions), (fact_db, f"{root}/fact", {"fact_table": fact})], root, buckets=buckets)
    return dim_db, fact_db


def databases(root: str, dimension_database: str | None, fact_database: str | None) -> tuple[str, str]:
    """The given names, or names that belong to the output root."""
    return dimension_database or database_name("listing_dim", root), fact_database or database_name("listing_fact", root)


def build_locality_dimension(
    spark: SparkSession, tables_dir: str, output_root: str | None = None, dimension_database: str | None = None
) -> DataFrame:
    """The locality dimension, published as table ``locality``."""
    root = _root(spark, "locality-dim", output_root)
    dims, _, _ = build_dimensions(listing_columns(spark, tables_dir, ["locality"]), ["locality"])
    database = dimension_database or database_name("listing_dim", root)
    publish_table(dims["locality"], database, "locality", f"{root}/dimension")
    return spark.table(f"`{database}`.`locality`")


def build_rating_stars_dimension(
    spark: SparkSession, tables_dir: str, output_root: str | None = None, dimension_database: str | None = None
) -> DataFrame:
    """The star-rating dimension keyed by exact double value, published."""
    root = _root(spark, "stars-dim", output_root)
    dims, _, _ = build_dimensions(listing_columns(spark, tables_dir, ["rating_stars_out_of_5"]), ["rating_stars_out_of_5"])
    database = dimension_database or database_name("listing_dim", root)
    publish_table(dims["rating_stars_out_of_5"], database, "rating_stars_out_of_5", f"{root}/dimension")
    return spark.table(f"`{database}`.`rating_stars_out_of_5`")


def build_all_dimensions(
    spark: SparkSession, tables_dir: str, output_root: str | None = None, dimension_database: str | None = None
) -> DataFrame:
    """All eight dimensions, each published; returns them stacked as text."""
    root = _root(spark, "dimensions", output_root)
    listings = raw_listings(spark, tables_dir)
    attributes = dimension_columns(listings, position=(*ROW_KEY, "scraped_at", "landed_at"))
    dims, _, stacked = build_dimensions(listings, attributes)
    publish_tables(dims, dimension_database or database_name("listing_dim", root), f"{root}/dimension")
    return stacked_as_text(stacked)


def build_fact(
    spark: SparkSession,
    tables_dir: str,
    output_root: str | None = None,
    dimension_database: str | None = None,
    fact_database: str | None = None,
) -> DataFrame:
    """Dimensions and fact rebuilt together; the fact is published as ``fact_table``."""
    root = _root(spark, "fact", output_root)
    star = _star(spark, tables_dir)
    _, fact_db = publish(star.dimensions, star.fact, root, dimension_database, fact_database)
    return spark.table(f"`{fact_db}`.`fact_table`")


def decode_fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat listing rows recovered from the fact through all eight dimensions."""
    return decode_fact(_star(spark, tables_dir, number_fact=False))


def null_key_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and orphan surrogate keys per fact key column."""
    return null_key_audit(_star(spark, tables_dir, number_fact=False))


def publish_star(
    spark: SparkSession,
    tables_dir: str,
    output_root: str | None = None,
    dimension_database: str | None = None,
    fact_database: str | None = None,
) -> DataFrame:
    """Publish the eight dimensions and the fact in two located databases.

    Returns ``(table_name, row_count)`` for each table, counted by reading it
    back by name.
    """
    root = _root(spark, "star", output_root)
    star = _star(spark, tables_dir)
    dim_db, fact_db = publish(star.dimensions, star.fact, root, dimension_database, fact_database)
    names = [(dim_db, a) for a in DIMENSIONS] + [(fact_db, "fact_table")]
    parts = [
        spark.table(f"`{db}`.`{t}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for db, t in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_star_from_schema(
    spark: SparkSession,
    tables_dir: str,
    output_root: str | None = None,
    dimension_database: str | None = None,
    fact_database: str | None = None,
) -> DataFrame:
    """The star with one dimension for every column that is no measure, position or time.

    A column added to the listing table becomes a dimension and a key by itself.
    """
    root = _root(spark, "schema-star", output_root)
    listings = raw_listings(spark, tables_dir)
    found = dimension_columns(listings, position=("line_no", "scraped_at", "landed_at"))
    usual = ["source_file", *FACT_KEY_ORDER]
    attributes = [a for a in usual if a in found] + [a for a in found if a not in usual]
    dims, sizes, _ = build_dimensions(listings, attributes)
    # The file name is swapped for its key, so the order within a name needs its own copy.
    staged = listing_rows(spark, tables_dir, [*attributes, *MEASURES]).withColumn("__file", F.col("source_file"))
    fact = build_fact_table(
        staged, dims, sizes, order_within_name=("__file", "line_no"), key_order=attributes, dimension_bytes=sizes.in_bytes
    )
    _, fact_db = publish(dims, fact, root, dimension_database, fact_database)
    return spark.table(f"`{fact_db}`.`fact_table`")


# ---------------------------------------------------------------- maintenance


def _before(cutoff: dt.datetime):
    return F.col("landed_at") < F.lit(cutoff)


def lookup_keys_against_earlier_dimension(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2026, 2, 15, tzinfo=UTC)
) -> DataFrame:
    """City and star keys from dimensions built on files landed before ``cutoff``."""
    rows = listing_rows(spark, tables_dir, ["city", "rating_stars_out_of_5", "landed_at"])
    earlier = listing_columns(spark, tables_dir, ["city", "rating_stars_out_of_5", "landed_at"]).where(_before(cutoff))
    dims, sizes, _ = build_dimensions(earlier, ["city", "rating_stars_out_of_5"])
    out = lookup_against(rows, dims, sizes, ["city", "rating_stars_out_of_5"], dimension_bytes=sizes.in_bytes)
    return out.select("source_file", "line_no", "city", "city_id", "rating_stars_out_of_5", "rating_stars_out_of_5_id")


def dimension_key_changes_job(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2026, 3, 1, tzinfo=UTC)
) -> DataFrame:
    """Values whose surrogate key differs between a build before ``cutoff`` and a full build."""
    rows = listing_columns(spark, tables_dir, DIMENSIONS + ["landed_at"])
    return dimension_key_changes(rows.where(_before(cutoff)), rows, DIMENSIONS)


def extend_locality_dimension(
    spark: SparkSession,
    tables_dir: str,
    cutoff: dt.datetime = dt.datetime(2026, 3, 1, tzinfo=UTC),
    output_root: str | None = None,
    dimension_database: str | None = None,
) -> DataFrame:
    """Publish the locality dimension of earlier files, then append later values.

    Existing keys never change; new values take the next ids in value order.
    """
    root = _root(spark, "locality-ext", output_root)
    rows = listing_columns(spark, tables_dir, ["locality", "landed_at"])
    old, _, _ = build_dimensions(rows.where(_before(cutoff)), ["locality"])
    database = dimension_database or database_name("listing_dim", root)
    location = f"{root}/dimension"
    publish_table(old["locality"], database, "locality", location)
    table = f"`{database}`.`locality`"
    published = spark.table(table)
    # The largest key before the append (one aggregate value): keys above it are new.
    old_max = published.agg(F.coalesce(F.max("locality_id"), F.lit(0)).alias("m")).collect()[0]["m"]
    added = extend_dimension(published, rows.select("locality"), "locality")
    # Append only: rows already in the table are never rewritten.
    added.select("locality_id", "locality").write.format("parquet").mode("append").option(
        "path", f"{location}/locality"
    ).saveAsTable(table)
    spark.catalog.refreshTable(table)
    return spark.table(table).select(
        "locality_id", "locality", (F.col("locality_id") > F.lit(old_max)).alias("is_new")
    )


# ---------------------------------------------------------------- ordering


def number_listings_globally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 1..N ids by restaurant name (NULL first), file and line."""
    rows = listing_rows(spark, tables_dir, ["restaurant_name"])
    order = [F.col("restaurant_name").asc_nulls_first(), F.col("source_file").asc(), F.col("line_no").asc()]
    return dense_number(rows, order, "row_no").select("source_file", "line_no", "restaurant_name", "row_no")


def sort_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All listing rows by city (NULL first), votes descending (NULL last), file, line."""
    return listing_rows(spark, tables_dir, ["city", "votes"]).orderBy(
        F.col("city").asc_nulls_first(),
        F.col("votes").desc_nulls_last(),
        F.col("source_file").asc(),
        F.col("line_no").asc(),
    )


def tag_rows_uniquely(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A unique non-null 64-bit tag per listing row, without a global sort."""
    return listing_rows(spark, tables_dir, []).select("source_file", "line_no", arrival_tag("tag"))


# ---------------------------------------------------------------- reports


def reports_of_largest_city(
    spark: SparkSession,
    tables_dir: str,
    output_root: str | None = None,
    dimension_database: str | None = None,
    fact_database: str | None = None,
) -> DataFrame:
    """Publish the star by city, then run all six reports on the city with most rows; stacked.

    Only the files with that city's rows are read from the fact.
    """
    root = _root(spark, "city-star", output_root)
    star = _star(spark, tables_dir)
    _, fact_db = publish(star.dimensions, star.fact, root, dimension_database, fact_database, by_city=True)
    star = replace(star, fact=spark.table(f"`{fact_db}`.`fact_table`"), staged=None)
    largest = city_reports.restaurant_count_by_city(star).orderBy(F.col("count").desc(), "city").first()
    one = of_city(star, None if largest is None else largest["city"])
    return reduce(DataFrame.unionByName, [city_reports.stacked(name, report(one)) for name, report in city_reports.CITY_REPORTS.items()])


def _report(spark: SparkSession, tables_dir: str, name: str, output_root: str | None) -> DataFrame:
    # Only the dimensions and measures that the report reads are scanned and keyed.
    attributes, measures = city_reports.REPORT_COLUMNS[name]
    staged = listing_rows(spark, tables_dir, [*attributes, *measures])
    star = build_report_star(staged, attributes, listing_columns(spark, tables_dir, attributes))
    path = f"{_root(spark, 'reports', output_root)}/{name}"
    write_parquet(city_reports.CITY_REPORTS[name](star), path)
    stored = spark.read.parquet(path)
    order = city_reports.report_order(name)
    return stored.orderBy(*order) if order else stored


def restaurant_count_by_city(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Listing rows per city through the star, stored as a Parquet report."""
    return _report(spark, tables_dir, "restaurant_count_by_city", output_root)


def avg_cost_by_city_cuisine(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Rounded mean cost per city and cuisine through the star, stored and sorted."""
    return _report(spark, tables_dir, "avg_cost_by_city_cuisine", output_root)


def min_rating_by_city_delivery(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Lowest stars per city and delivery flag through the star, stored and sorted."""
    return _report(spark, tables_dir, "min_rating_by_city_delivery", output_root)


def top_rated_by_city(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Ten best-rated outlets per city through the star, stored."""
    return _report(spark, tables_dir, "top_rated_by_city", output_root)


def top_voted_by_city(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Ten most-voted outlets per city through the star, stored."""
    return _report(spark, tables_dir, "top_voted_by_city", output_root)


def top_cost_by_city(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Ten dearest outlets per city with ties at the cut, through the star, stored."""
    return _report(spark, tables_dir, "top_cost_by_city", output_root)

