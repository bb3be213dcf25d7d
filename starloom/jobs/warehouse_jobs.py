"""Full-refresh jobs: CSV export round trip, refresh with newly landed files, rebuild.

A rebuild writes everything below one output root:

* ``staged/`` the parsed landed rows with their dense id,
* ``dimension/<attribute>`` and ``fact/fact_table`` published in two located
  catalog databases,
* ``reports/<name>`` the six city reports,
* ``_steps/`` a mark for every finished step of a build,
* ``_complete`` a mark naming the build.

The mark is set to *building* before the first write and to *complete* after the
last, so a reader never mistakes a half-written root for a finished one.  A run after a
stop goes on with the first unfinished step, as long as the landed files are the same.
Dimensions and fact are one step, so keys of two builds never mix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.builds import Build
from starloom.jobs.star_jobs import databases, publish
from starloom.plans import city_reports
from starloom.plans.star import Star, build_dimensions, build_fact, build_star, measure_dimensions
from starloom.schema import ATTRIBUTES, DIMENSIONS
from starloom.session import output_root as _new_root
from starloom.sources import feed
from starloom.sources.csv_files import EXACT_READ, ingest_csv_files, read_listing_csv, write_listing_csv
from starloom.sources.listings import feed_lines, listing_columns, listing_rows
from starloom.sources.tables import completed_build, publish_together, register_together, write_parquet
from starloom.sources.versions import finish_switches, replace_tables


def _root(spark: SparkSession, label: str, output_root: str | None) -> str:
    return output_root.rstrip("/") if output_root else _new_root(spark, label)


def export_listings_csv(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Write listing rows as CSV and return them read back under the declared schema."""
    path = f"{_root(spark, 'export', output_root)}/listings_csv"
    write_listing_csv(listing_rows(spark, tables_dir), path)
    return read_listing_csv(spark, path, **EXACT_READ)


def refreshed_star(
    spark: SparkSession, tables_dir: str, root: str, dimension_database: str | None = None, fact_database: str | None = None
) -> tuple[str, str]:
    """Rebuild and publish the star over the typed listings plus the parsed feed; the names of its databases.

    The parsed feed rows are staged first; the star is then built from both sources in
    one run, ordering rows of a name by file path, then line.  Reloaded copies of listing
    lines are dropped as the fact is numbered.  ``fact_source`` beside the fact says which
    file each fact row came from.
    """
    staged_feed = f"{root}/staged_feed"
    write_parquet(feed.parse_lines(feed_lines(spark, tables_dir)), staged_feed)
    # The mark keeps a parsed row apart from an equal listing row.
    listed = listing_columns(spark, tables_dir, ATTRIBUTES).select(F.col("source_file").alias("file"), "line_no", F.lit(False).alias("parsed"), *ATTRIBUTES)
    parsed = spark.read.parquet(staged_feed).select(F.col("file_name").alias("file"), "line_no", F.lit(True).alias("parsed"), *ATTRIBUTES)
    both = listed.unionByName(parsed)
    dims, sizes, _ = build_dimensions(both)
    # Its ids are stored with the numbering, so the fact can be read twice.
    fact = build_fact(both, dims, sizes, order_within_name=("file", "line_no", "parsed"), dimension_bytes=sizes.in_bytes, keep=["file"], once=True)
    dim_db, fact_db = databases(root, dimension_database, fact_database)
    facts = {"fact_table": fact.drop("file"), "fact_source": fact.select("fact_id", "file")}
    publish_together([(dim_db, f"{root}/dimension", dims), (fact_db, f"{root}/fact", facts)], root)
    return dim_db, fact_db


def refresh_star_with_feed(
    spark: SparkSession,
    tables_dir: str,
    output_root: str | None = None,
    dimension_database: str | None = None,
    fact_database: str | None = None,
) -> DataFrame:
    """The fact of the star over the typed listings and the landed files, published with its dimensions."""
    _, fact_db = refreshed_star(spark, tables_dir, _root(spark, "refresh", output_root), dimension_database, fact_database)
    return spark.table(f"`{fact_db}`.`fact_table`")


def city_summary_through_star(
    spark: SparkSession,
    tables_dir: str,
    output_root: str | None = None,
    dimension_database: str | None = None,
    fact_database: str | None = None,
) -> DataFrame:
    """Publish the star, then answer the overview row per city from its tables alone."""
    root = _root(spark, "summary-star", output_root)
    star = build_star(listing_rows(spark, tables_dir), values=listing_columns(spark, tables_dir, ATTRIBUTES))
    dim_db, fact_db = publish(star.dimensions, star.fact, root, dimension_database, fact_database)
    return city_reports.city_summary(published_star(spark, dim_db, fact_db))


def star_report_after_feed_refresh(
    spark: SparkSession,
    tables_dir: str,
    output_root: str | None = None,
    dimension_database: str | None = None,
    fact_database: str | None = None,
) -> DataFrame:
    """Load the landed files into the star, then run and store all six city reports over it.

    Returns the reports stacked as ``(report, city, item, value)``.
    """
    root = _root(spark, "refresh-reports", output_root)
    dim_db, fact_db = databases(root, dimension_database, fact_database)
    refresh_star_with_feed(spark, tables_dir, root, dim_db, fact_db)
    _write_reports(published_star(spark, dim_db, fact_db), root)
    return _stored_reports(spark, root)


def _write_reports(star: Star, root: str) -> None:
    for name, report in city_reports.CITY_REPORTS.items():
        write_parquet(report(star), f"{root}/reports/{name}")


def build_warehouse(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    dimension_database: str,
    fact_database: str,
) -> str:
    """Stage ``lines``, build and publish the star, write the six reports.

    After a stop, finished steps are not run again.  Returns the build token recorded in
    the completion mark.
    """
    build = Build(spark, root, lines)

    def publish_star() -> None:
        star = build_star(spark.read.parquet(f"{root}/staged"), order_within_name=("id",))
        publish(star.dimensions, star.fact, root, dimension_database, fact_database)

    build.step("staged", lambda: write_parquet(feed.ingest_lines(lines), f"{root}/staged"))
    build.step("star", publish_star)
    register_together(spark, [(dimension_database, f"{root}/dimension", DIMENSIONS), (fact_database, f"{root}/fact", ["fact_table"])])
    star = published_star(spark, dimension_database, fact_database)
    for name, report in city_reports.CITY_REPORTS.items():
        build.step(f"report-{name}", lambda: write_parquet(report(star), f"{root}/reports/{name}"))
    return build.complete()


def stored_star(spark: SparkSession, root: str) -> Star:
    """The star stored below ``root``, read by path; its table names need not be known to the session."""
    finish_switches(spark, root)
    dims = {a: spark.read.parquet(f"{root}/dimension/{a}") for a in DIMENSIONS}
    sizes = measure_dimensions(dims)
    return Star(dimensions=dims, fact=spark.read.parquet(f"{root}/fact/fact_table"), dimension_rows=sizes, dimension_bytes=sizes.in_bytes)


def reports_from_csv_files(spark: SparkSession, csv_folder: str, root: str, **options: str) -> DataFrame:
    """From a folder of headered CSV files to a stored star and its six city reports, stacked.

    Everything lies below ``root``: the staged rows, eight dimensions and the fact, and the
    reports, each replaced by a rerun.  No table gets a name in the catalog.  ``options`` say
    how the files are to be read.
    """
    root = root.rstrip("/")
    staged = ingest_csv_files(spark, csv_folder, f"{root}/staged", **options)
    star = build_star(staged, order_within_name=("id",))
    tables = {f"{root}/dimension/{a}": table for a, table in star.dimensions.items()}
    replace_tables({**tables, f"{root}/fact/fact_table": star.fact}, root)
    _write_reports(stored_star(spark, root), root)
    return _stored_reports(spark, root)


def _stored_reports(spark: SparkSession, root: str) -> DataFrame:
    stored = [city_reports.stacked(name, spark.read.parquet(f"{root}/reports/{name}")) for name in city_reports.CITY_REPORTS]
    return reduce(DataFrame.unionByName, stored)


def published_star(spark: SparkSession, dimension_database: str, fact_database: str) -> Star:
    """A published star, read by table name; every dimension is measured, as only small ones are broadcast."""
    dims = {a: spark.table(f"`{dimension_database}`.`{a}`") for a in DIMENSIONS}
    sizes = measure_dimensions(dims)
    fact = spark.table(f"`{fact_database}`.`fact_table`")
    return Star(dimensions=dims, fact=fact, dimension_rows=sizes, dimension_bytes=sizes.in_bytes)


def rebuild_warehouse(
    spark: SparkSession,
    tables_dir: str,
    output_root: str | None = None,
    dimension_database: str | None = None,
    fact_database: str | None = None,
) -> DataFrame:
    """Full refresh from the landed lines; returns the stored average-cost report."""
    root = _root(spark, "warehouse", output_root)
    build_warehouse(spark, feed_lines(spark, tables_dir), root, *databases(root, dimension_database, fact_database))
    if completed_build(spark, root) is None:
        raise RuntimeError(f"warehouse at {root} did not complete")
    order = city_reports.report_order("avg_cost_by_city_cuisine")
    return spark.read.parquet(f"{root}/reports/avg_cost_by_city_cuisine").orderBy(*order)
