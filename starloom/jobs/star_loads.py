"""Load landed files into a published star, and take them out again, without a rebuild.

**Appending.**  Old dimension and fact rows are never rewritten.  A load adds files to nine
tables, which must look like one step:

1. New dimension values, new fact rows and the names of the loaded files are written in
   full to a folder of their own below ``<root>/loads``.
2. A journal of the pending moves is stored.  From here on the load counts.
3. The written files are moved into the tables: dimensions first, so that the fact never
   refers to a missing key, and the file names last.

A load stopped before step 2 has changed nothing and is done anew.  One stopped later is
completed from its journal, which every load looks for first.  Files whose names are on
record are skipped, so loading them again changes nothing.  One load runs at a time.

**Withdrawing.**  The star keeps on record which file each fact row came from.  New versions
of all tables without the withdrawn files are written first and then switched together.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs import star_jobs
from starloom.jobs.star_jobs import databases
from starloom.jobs.warehouse_jobs import published_star, refreshed_star
from starloom.plans.star import Star, build_fact, dimension_from_stacked, measure_dimensions
from starloom.plans.star_maintenance import extend_dimensions, used_dimension_rows
from starloom.schema import ATTRIBUTES, DIMENSIONS
from starloom.session import output_root as _new_root
from starloom.sources import feed
from starloom.sources.files import move, names_in, path_exists, read_text, write_text
from starloom.sources.listings import feed_lines
from starloom.sources.tables import buckets_of, publish_together, write_parquet
from starloom.sources.versions import write_files

_PENDING, _DONE = ".pending", ".done"


def _loaded_files(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/loads/files"
    return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], "file_name string")


def finish_loads(spark: SparkSession, root: str) -> None:
    """Complete every load below ``root`` whose journal was written; harmless if there is none."""
    for name in names_in(spark, f"{root}/loads"):
        if not name.endswith(_PENDING):
            continue
        for written, table in json.loads(read_text(spark, f"{root}/loads/{name}")):
            for part in names_in(spark, written):
                if part.endswith(".parquet"):
                    move(spark, f"{written}/{part}", f"{table}/{part}")
        move(spark, f"{root}/loads/{name}", f"{root}/loads/{name.removesuffix(_PENDING)}{_DONE}")


def append_to_star(
    spark: SparkSession, rows: DataFrame, root: str, dimension_database: str | None = None, fact_database: str | None = None
) -> None:
    """Add ``rows`` (``file_name, line_no`` and the listing attributes) to the star published below ``root``.

    Values that a dimension lacks are keyed after its largest key, in value order with NULL
    first.  Fact rows get the next ids, by restaurant name key, file and line.
    """
    finish_loads(spark, root)
    dim_db, fact_db = databases(root, dimension_database, fact_database)
    new = rows.join(_loaded_files(spark, root), "file_name", "left_anti")
    if not new.isEmpty():
        star = published_star(spark, dim_db, fact_db)
        added = extend_dimensions(star.dimensions, new, DIMENSIONS)
        values = {a: dimension_from_stacked(added, a, new.schema[a].dataType) for a in DIMENSIONS}
        extended = {a: star.dimensions[a].unionByName(values[a]) for a in DIMENSIONS}
        sizes = measure_dimensions(extended)
        fact = build_fact(new, extended, sizes, order_within_name=("file_name", "line_no"), dimension_bytes=sizes.in_bytes)
        # One value: the greatest id in use.
        last = star.fact.agg(F.coalesce(F.max("fact_id"), F.lit(0))).first()[0]
        token = uuid.uuid4().hex
        folder = f"{root}/loads/{token}"
        tables = {
            **{f"{root}/dimension/{a}": values[a] for a in DIMENSIONS},
            f"{root}/fact/fact_table": fact.withColumn("fact_id", F.col("fact_id") + last),
            f"{root}/loads/files": new.select("file_name").distinct(),
        }
        moves = [(f"{folder}/{i}", table) for i, table in enumerate(tables)]
        # Files added to a table in buckets must be dealt in the same way.
        dealt = {f"{root}/dimension/restaurant_name": f"`{dim_db}`.`restaurant_name`", f"{root}/fact/fact_table": f"`{fact_db}`.`fact_table`"}
        for (written, table), df in zip(moves, tables.values()):
            write_files(df, written, buckets_of(spark, dealt[table]) if table in dealt else None)
        write_text(spark, f"{root}/loads/{token}{_PENDING}", json.dumps(moves))
        finish_loads(spark, root)
    for database, table in [*[(dim_db, a) for a in DIMENSIONS], (fact_db, "fact_table")]:
        spark.catalog.refreshTable(f"`{database}`.`{table}`")


def append_feed_to_star(
    spark: SparkSession,
    tables_dir: str,
    output_root: str | None = None,
    dimension_database: str | None = None,
    fact_database: str | None = None,
) -> DataFrame:
    """Publish the star of the typed listings, then load the landed files into it; the whole fact."""
    root = output_root.rstrip("/") if output_root else _new_root(spark, "append")
    dim_db, fact_db = databases(root, dimension_database, fact_database)
    star_jobs.build_fact(spark, tables_dir, root, dim_db, fact_db)
    staged = f"{root}/staged_feed"
    write_parquet(feed.parse_lines(feed_lines(spark, tables_dir)), staged)
    append_to_star(spark, spark.read.parquet(staged).select("file_name", "line_no", *ATTRIBUTES), root, dim_db, fact_db)
    return spark.table(f"`{fact_db}`.`fact_table`")


def withdraw_files(
    spark: SparkSession, files: DataFrame, root: str, dimension_database: str | None = None, fact_database: str | None = None
) -> None:
    """Take all rows of ``files`` (a column ``file``) out of the star published below ``root``.

    The other fact rows stay as they are, ids and keys included.  Dimension values, NULL
    among them, that no remaining row holds go as well; the others keep their ids.  Files
    that the star does not hold change nothing.
    """
    dim_db, fact_db = databases(root, dimension_database, fact_database)
    star, sources = published_star(spark, dim_db, fact_db), spark.table(f"`{fact_db}`.`fact_source`")
    gone = sources.join(files.select("file").distinct(), "file", "left_semi")
    if gone.isEmpty():
        return
    fact = star.fact.join(gone.select("fact_id"), "fact_id", "left_anti").select(*star.fact.columns)
    left = used_dimension_rows(Star(star.dimensions, fact))
    kept = sources.join(files.select("file").distinct(), "file", "left_anti").select(*sources.columns)
    publish_together(
        [(dim_db, f"{root}/dimension", left), (fact_db, f"{root}/fact", {"fact_table": fact, "fact_source": kept})], root, from_themselves=True,
        buckets={t: b for db, t in ((dim_db, "restaurant_name"), (fact_db, "fact_table")) if (b := buckets_of(spark, f"`{db}`.`{t}`"))},
    )


def withdraw_files_from_star(
    spark: SparkSession,
    tables_dir: str,
    output_root: str | None = None,
    dimension_database: str | None = None,
    fact_database: str | None = None,
) -> DataFrame:
    """Refresh the star with the landed files, then withdraw those that landed on the last day; the remaining fact."""
    root = output_root.rstrip("/") if output_root else _new_root(spark, "withdraw")
    dim_db, fact_db = refreshed_star(spark, tables_dir, root, dimension_database, fact_database)
    lines = feed_lines(spark, tables_dir).groupBy(F.col("file_name").alias("file")).agg(F.max(F.to_date("landed_at")).alias("day"))
    last = lines.agg(F.max("day").alias("day"))
    withdraw_files(spark, lines.join(F.broadcast(last), "day", "left_semi"), root, dim_db, fact_db)
    return spark.table(f"`{fact_db}`.`fact_table`")
