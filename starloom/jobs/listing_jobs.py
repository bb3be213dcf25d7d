"""Runnable jobs over listing rows: reports, quality checks, history and estimates.

Each job takes a session and the folder holding the listing tables and returns a
DataFrame.  Jobs read only the columns they use; the de-duplication of reloaded
file lines happens on those narrow rows.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.ranking import top_k_per_group
from starloom.operators.skyline import unbeaten
from starloom.plans import history, landed_totals, listing_reports, outlet_attributes, outlet_names, outlet_periods, quality
from starloom.plans.footprint import shared_names_between_cities
from starloom.schema import ATTRIBUTES, OUTLET_KEY, TEXT_COLUMNS
from starloom.session import database_name
from starloom.session import output_root as _new_root
from starloom.sources import feed
from starloom.sources.listings import distinct_lines, feed_lines, listing_columns, listing_rows, rating_bands, raw_listings
from starloom.sources.tables import publish_table, publish_together, read_upserted, upsert_latest, write_parquet


def _root(spark: SparkSession, label: str, output_root: str | None) -> str:
    return output_root.rstrip("/") if output_root else _new_root(spark, label)


def _rows(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return listing_rows(spark, tables_dir, list(columns))


# ---------------------------------------------------------------- grouped reports


def outlets_by_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Footprint per restaurant name: rows, cities, (city, locality) pairs."""
    return listing_reports.outlets_by_chain(_rows(spark, tables_dir, "restaurant_name", "city", "locality"))


def delivery_share_by_cuisine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows offering online delivery per cuisine."""
    return listing_reports.delivery_share_by_cuisine(_rows(spark, tables_dir, "cuisines", "has_online_delivery"))


def top_localities_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five busiest localities per city, with ties."""
    return listing_reports.top_localities_by_city(_rows(spark, tables_dir, "city", "locality"))


def cuisine_share_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per cuisine and share of the city."""
    return listing_reports.cuisine_share_by_city(_rows(spark, tables_dir, "city", "cuisines"))


def cuisine_rank_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of cuisines within each city by rows."""
    return listing_reports.cuisine_rank_by_city(_rows(spark, tables_dir, "city", "cuisines"))


def price_range_mix_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per city and price range."""
    return listing_reports.price_range_mix_by_city(_rows(spark, tables_dir, "city", "price_range"))


def delivery_booking_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per city by delivery and booking flags."""
    return listing_reports.delivery_booking_matrix(
        _rows(spark, tables_dir, "city", "has_online_delivery", "has_table_booking")
    )


def rating_distribution_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per city and star value."""
    return listing_reports.rating_distribution_by_city(_rows(spark, tables_dir, "city", "rating_stars_out_of_5"))


def vote_weighted_rating_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote-weighted mean stars per city."""
    return listing_reports.vote_weighted_rating_by_city(
        _rows(spark, tables_dir, "city", "rating_stars_out_of_5", "votes")
    )


def avg_votes_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded mean votes per city."""
    return listing_reports.avg_votes_by_city(_rows(spark, tables_dir, "city", "votes"))


def city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per city."""
    return listing_reports.city_summary(
        _rows(
            spark, tables_dir, "city", "restaurant_name", "average_cost_for_two", "rating_stars_out_of_5",
            "has_online_delivery",
        )
    )


def avg_rating_by_city_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stars per city and delivery flag."""
    return listing_reports.avg_rating_by_city_delivery(
        _rows(spark, tables_dir, "city", "has_online_delivery", "rating_stars_out_of_5")
    )


def median_cost_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile cost per city."""
    return listing_reports.median_cost_by_city(_rows(spark, tables_dir, "city", "average_cost_for_two"))


def outlet_count_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows by (city, locality), by city and overall."""
    return listing_reports.outlet_count_rollup(_rows(spark, tables_dir, "city", "locality"))


def top_chains_by_city_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten names with the most total votes per city."""
    return listing_reports.top_chains_by_city_votes(_rows(spark, tables_dir, "city", "restaurant_name", "votes"))


def cost_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per city in 500-wide cost bands."""
    return listing_reports.cost_band_counts(_rows(spark, tables_dir, "city", "average_cost_for_two"))


def new_outlets_by_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlets first seen per landing day."""
    # A first landing is a minimum: reloaded copies of lines cannot change it.
    return listing_reports.new_outlets_by_landing_day(listing_columns(spark, tables_dir, [*OUTLET_KEY, "landed_at"]))


def scrape_freshness_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture and landing freshness per city."""
    return listing_reports.scrape_freshness_by_city(_rows(spark, tables_dir, "city", "scraped_at", "landed_at"))


def weekly_rating_trend_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean stars per city and capture week."""
    return listing_reports.weekly_rating_trend_by_city(
        _rows(spark, tables_dir, "city", "scraped_at", "rating_stars_out_of_5")
    )


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and late captures per landing day."""
    return listing_reports.late_row_report(_rows(spark, tables_dir, "scraped_at", "landed_at"))


def top_voted_by_cuisine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three most-voted rows per cuisine (flat top-k)."""
    rows = _rows(spark, tables_dir, "cuisines", "restaurant_name", "votes").where(F.col("cuisines").isNotNull())
    order = [F.col("votes").desc_nulls_last(), F.col("restaurant_name").asc_nulls_first()]
    return top_k_per_group(rows, ["cuisines"], order, 3).select("cuisines", "restaurant_name", "votes")


def top_cost_by_cuisine_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three dearest rows per cuisine, with every row tied at the cut."""
    rows = _rows(spark, tables_dir, "cuisines", "restaurant_name", "average_cost_for_two").where(
        F.col("cuisines").isNotNull()
    )
    order = [F.col("average_cost_for_two").desc_nulls_last(), F.col("restaurant_name").asc_nulls_first()]
    return top_k_per_group(rows, ["cuisines"], order, 3, ties=True).select(
        "cuisines", "restaurant_name", "average_cost_for_two"
    )


def top_rated_by_locality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three best-rated rows per (city, locality)."""
    rows = _rows(spark, tables_dir, "city", "locality", "restaurant_name", "rating_stars_out_of_5").where(
        F.col("city").isNotNull()
        & F.col("locality").isNotNull()
        & F.col("restaurant_name").isNotNull()
        & F.col("rating_stars_out_of_5").isNotNull()
    )
    order = [F.col("rating_stars_out_of_5").desc(), F.col("restaurant_name").asc()]
    return top_k_per_group(rows, ["city", "locality"], order, 3).select(
        "city", "locality", "restaurant_name", "rating_stars_out_of_5"
    )


def shared_chains_between_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names present in both cities, for every pair of cities sharing one."""
    return shared_names_between_cities(_rows(spark, tables_dir, "city", "restaurant_name"))


# ---------------------------------------------------------------- quality


def validate_listings(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Split rows by the schema rules into a staged and a quarantine table.

    Returns one ``(source_file, line_no, reason)`` per failed rule.
    """
    root = _root(spark, "validate", output_root)
    rows = listing_rows(spark, tables_dir)
    passing, failing, _ = quality.validate_listings(rows)
    write_parquet(passing, f"{root}/staged")
    write_parquet(failing, f"{root}/quarantine")
    stored = spark.read.parquet(f"{root}/quarantine")
    return stored.select("source_file", "line_no", F.explode("reasons").alias("reason"))


def rating_text_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose text rating is not the band of their stars."""
    rows = _rows(spark, tables_dir, "rating_stars_out_of_5", "rating_in_text")
    return quality.rating_text_consistency(rows, rating_bands(spark, tables_dir))


def duplicate_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures that arrived on more than one file line."""
    return quality.duplicate_listing_rows(_rows(spark, tables_dir, *ATTRIBUTES, "scraped_at"))


def dedupe_listings(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Keep one row per capture and store the de-duplicated table."""
    path = f"{_root(spark, 'dedupe', output_root)}/listings"
    # The kept copy is a minimum over file lines, so reloaded lines need no extra pass.
    write_parquet(quality.dedupe_listings(listing_columns(spark, tables_dir, [*ATTRIBUTES, "scraped_at"])), path)
    return spark.read.parquet(path)


def replacement_char_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows holding U+FFFD per file and text column."""
    return quality.replacement_char_audit(listing_rows(spark, tables_dir, TEXT_COLUMNS))


def text_whitespace_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge and doubled spaces per text column."""
    return quality.text_whitespace_audit(listing_rows(spark, tables_dir, TEXT_COLUMNS))


def chain_counts_folded_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and spellings per folded restaurant name."""
    return quality.chain_counts_folded_names(_rows(spark, tables_dir, "restaurant_name"))


# ---------------------------------------------------------------- history


def latest_outlet_snapshot(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Each outlet's latest capture, stored as the snapshot table."""
    path = f"{_root(spark, 'snapshot', output_root)}/snapshot"
    # The latest capture is a maximum, so reloaded lines need no extra pass.
    write_parquet(history.latest_outlet_snapshot(listing_columns(spark, tables_dir, [*ATTRIBUTES, "scraped_at"])), path)
    return spark.read.parquet(path)


def merge_feed_into_current_outlets(
    spark: SparkSession, tables_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert parsed feed rows into the current-outlet table in place.

    The current table starts as the listing snapshot.  The merged state is
    first frozen below the checkpoint folder, then replaces the table's files,
    so the overwrite never reads what it replaces.
    """
    path = f"{_root(spark, 'current', output_root)}/current_outlets"
    snapshot = history.latest_outlet_snapshot(listing_columns(spark, tables_dir, [*ATTRIBUTES, "scraped_at"]))
    upsert_latest(history.snapshot_as_state(snapshot), path, OUTLET_KEY, history.observation_order())
    upsert_feed(spark, path, feed.parse_lines(feed_lines(spark, tables_dir)))
    return read_upserted(spark, path)


def upsert_feed(spark: SparkSession, current_path: str, feed_rows: DataFrame) -> None:
    """Upsert parsed ``feed_rows`` into the current-outlet table at ``current_path``.

    Only the key buckets the feed touches are rewritten; merging the same feed
    again changes nothing.
    """
    upsert_latest(history.feed_observations(feed_rows), current_path, OUTLET_KEY, history.observation_order())


def best_value_outlets_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's outlets that no other one beats on price, stars and votes together."""
    measures = ["average_cost_for_two", "rating_stars_out_of_5", "votes"]
    rows = listing_columns(spark, tables_dir, [*ATTRIBUTES, "scraped_at"])
    outlets = history.latest_outlet_snapshot(rows).select(*OUTLET_KEY, *measures)
    return unbeaten(outlets, "city", measures[0], (measures[1], measures[2]))


def fill_missing_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows with missing attributes taken from other captures of the same outlet."""
    return outlet_attributes.fill_missing_attributes(listing_columns(spark, tables_dir, [*ATTRIBUTES, "scraped_at"]))


def delivery_rating_gap_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stars of outlets with online delivery beside those of comparable outlets without it."""
    rows = listing_columns(spark, tables_dir, [*ATTRIBUTES, "scraped_at"])
    return outlet_attributes.delivery_rating_gap_by_city(history.latest_outlet_snapshot(rows))


def repair_outlet_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The true spelling of names with undecodable bytes, from intact names at the same place."""
    return outlet_names.repair_outlet_names(listing_columns(spark, tables_dir, OUTLET_KEY))


def restaurant_names_one_typo_apart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of restaurant names that differ by one typing error, with their rows and shared places."""
    return outlet_names.one_typo_apart(listing_rows(spark, tables_dir, OUTLET_KEY))


def city_reports_by_landing_day(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Counts, mean costs and minimum ratings per city after each landing day, from stored sums."""
    folder = f"{_root(spark, 'landed-totals', output_root)}/landed_totals"
    landed_totals.add_landed_files(raw_listings(spark, tables_dir), folder)
    return landed_totals.reports_by_landing_day(spark, folder)


def votes_change_by_outlet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes change between first and last capture with known votes."""
    return history.votes_change_by_outlet(_rows(spark, tables_dir, *OUTLET_KEY, "votes", "scraped_at"))


def rating_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star changes between consecutive rated captures of an outlet."""
    return history.rating_change_events(
        _rows(spark, tables_dir, *OUTLET_KEY, "rating_stars_out_of_5", "scraped_at")
    )


def resolve_outlet_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group rows of one outlet across spelling variants."""
    return history.resolve_outlet_identities(
        _rows(spark, tables_dir, "restaurant_name", "city", "locality", "cuisines", "average_cost_for_two")
    )


def weekly_city_standing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's outlets at the end of every week, in their last known state."""
    # The latest capture is a maximum, so reloaded lines need no extra pass.
    columns = [*OUTLET_KEY, "scraped_at", "rating_stars_out_of_5", "average_cost_for_two", "votes"]
    return outlet_periods.weekly_city_standing(listing_columns(spark, tables_dir, columns))


def build_outlet_history(
    spark: SparkSession, tables_dir: str, output_root: str | None = None, dimension_database: str | None = None
) -> DataFrame:
    """The outlet dimension with history, published as table ``outlet_history``."""
    root = _root(spark, "outlet-history", output_root)
    rows = listing_columns(spark, tables_dir, [*OUTLET_KEY, "scraped_at", *outlet_periods.VERSIONED])
    database = dimension_database or database_name("listing_dim", root)
    publish_table(outlet_periods.outlet_versions(rows), database, "outlet_history", f"{root}/dimension")
    return spark.table(f"`{database}`.`outlet_history`")


def build_fact_with_outlet_versions(
    spark: SparkSession,
    tables_dir: str,
    output_root: str | None = None,
    dimension_database: str | None = None,
    fact_database: str | None = None,
) -> DataFrame:
    """The fact with each row's outlet version, published together with the outlet history."""
    root = _root(spark, "versioned-fact", output_root)
    measures = ["average_cost_for_two", "price_range", "votes"]
    # Reloaded lines change no version, and the fact's numbering drops them.
    rows = listing_columns(spark, tables_dir, [*OUTLET_KEY, "scraped_at", *outlet_periods.VERSIONED, *measures])
    versions = outlet_periods.outlet_versions(rows)
    dim_db, fact_db = dimension_database or database_name("listing_dim", root), fact_database or database_name("listing_fact", root)
    fact = outlet_periods.fact_with_versions(rows, versions)
    publish_together([(dim_db, f"{root}/dimension", {"outlet_history": versions}), (fact_db, f"{root}/fact", {"versioned_fact": fact})], root)
    return spark.table(f"`{fact_db}`.`versioned_fact`")


def compare_feed_with_known_outlets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed feed row beside what was known of its outlet at that time."""
    columns = [*OUTLET_KEY, "scraped_at", "landed_at", "average_cost_for_two", "rating_stars_out_of_5", "votes"]
    return outlet_periods.beside_known_state(
        feed.parse_lines(feed_lines(spark, tables_dir)), listing_columns(spark, tables_dir, columns)
    )


# ---------------------------------------------------------------- landed files


def ingest_listing_files(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Parse landed lines into the staged table with a dense id; store it."""
    path = f"{_root(spark, 'ingest', output_root)}/staged"
    write_parquet(feed.ingest_lines(feed_lines(spark, tables_dir)), path)
    return spark.read.parquet(path)


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Malformed data lines with their reason, stored in a quarantine folder."""
    path = f"{_root(spark, 'quarantine', output_root)}/malformed"
    write_parquet(feed.malformed_lines(feed_lines(spark, tables_dir)), path)
    return spark.read.parquet(path)


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, empty lines, malformed lines, staged rows."""
    return feed.reconcile(feed_lines(spark, tables_dir))


def file_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file's header and whether it is the expected one."""
    return feed.header_audit(feed_lines(spark, tables_dir))


# ---------------------------------------------------------------- estimates


def approx_distinct_chains_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct names per city (1 % standard error)."""
    # Reloaded lines cannot change a distinct count.
    rows = listing_columns(spark, tables_dir, ["city", "restaurant_name"]).where(F.col("city").isNotNull())
    return rows.groupBy("city").agg(
        F.approx_count_distinct("restaurant_name", rsd=0.01).cast("double").alias("distinct_names")
    )


def approx_cost_quantiles_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greenwald-Khanna quantiles of cost per city, rank error at most 1/10000."""
    rows = _rows(spark, tables_dir, "city", "average_cost_for_two").where(F.col("city").isNotNull())
    q = F.percentile_approx("average_cost_for_two", [0.5, 0.9], 10000)
    return rows.groupBy("city").agg(q.alias("__q")).select(
        "city",
        F.get(F.col("__q"), 0).cast("int").alias("median_cost"),
        F.get(F.col("__q"), 1).cast("int").alias("p90_cost"),
    )


def approx_top_chains(spark: SparkSession, tables_dir: str, min_share: float = 0.0075) -> DataFrame:
    """Names holding at least ``min_share`` of all rows, with their shares.

    Counts per name are exact (partial aggregation keeps the shuffle to one row
    per name and task), so every name at 1 % or more is reported and none below
    0.75 %.
    """
    rows = _rows(spark, tables_dir, "restaurant_name")
    total = rows.agg(F.count(F.lit(1)).alias("__total"))
    counts = rows.where(F.col("restaurant_name").isNotNull()).groupBy("restaurant_name").agg(
        F.count(F.lit(1)).alias("__n")
    )
    shares = counts.crossJoin(F.broadcast(total)).select(
        "restaurant_name", (F.col("__n") / F.col("__total")).alias("est_share")
    )
    return shares.where(F.col("est_share") >= F.lit(min_share))


def sample_listings_by_city(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int | None = None
) -> DataFrame:
    """Bernoulli sample of rows with a city, ``fraction`` per row, drawn by a hash of the file line.

    A reloaded line is drawn with its first copy, so only the sample is de-duplicated.
    """
    draws = 1 << 30
    salt = random.randrange(draws) if seed is None else seed
    drawn = F.pmod(F.xxhash64("source_file", "line_no", F.lit(salt)), F.lit(draws)) < int(fraction * draws)
    rows = listing_columns(spark, tables_dir, ["city"]).where(F.col("city").isNotNull() & drawn)
    return distinct_lines(rows).select("source_file", "line_no", "city")
