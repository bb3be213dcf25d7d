"""Sinks: Parquet folders, catalog tables in located databases, completion marks.

A table is replaced by a complete new version, so a failed write leaves the old one
readable by path and by name.  Both writers refuse a plan that reads the path it replaces:
other results derived from that path would change under their readers.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.numbering import freeze
from starloom.operators.spreading import spread
from starloom.sources.files import full_name, names_in, path_exists, read_text, write_text
from starloom.sources.versions import Buckets, replace_tables


def reads_from(df: DataFrame, path: str) -> bool:
    """Whether any file the plan of ``df`` reads lies at or below ``path``."""
    target = full_name(df.sparkSession, path)
    # Input files are listed as encoded URIs, all with their scheme.
    names = (unquote(f) for f in df.inputFiles())
    files = {re.sub(r"^file:/+", "file:/", f) for f in names}
    return any(f == target or f.startswith(target + "/") for f in files)


def _refuse_self_overwrite(df: DataFrame, path: str) -> None:
    if reads_from(df, path):
        raise ValueError(f"refusing to overwrite {path}: the plan being written reads from it")


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet folder at ``path`` in full; a rerun never appends."""
    _refuse_self_overwrite(df, path)
    replace_tables({path.rstrip("/"): df}, _folder_of(path))


def _folder_of(path: str) -> str:
    return path.rstrip("/").rpartition("/")[0]


def _quoted(text: str) -> str:
    """``text`` as a SQL string."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` if missing; an existing one must be there."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quoted(location)}")
    info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE DATABASE `{database}`").collect()}
    found = info.get("Location") or info.get("location")
    if found is not None and full_name(spark, unquote(found)) != full_name(spark, location):
        raise ValueError(f"database {database} exists at {found}, not at {location}")


def publish_table(df: DataFrame, database: str, table: str, location: str) -> str:
    """Replace ``database.table`` with ``df`` as Parquet at ``<location>/<table>``.

    The table is readable by name and by path.  Returns the table path.
    """
    path = f"{location.rstrip('/')}/{table}"
    publish_tables({table: df}, database, location)
    return path


def publish_tables(tables: dict[str, DataFrame], database: str, location: str) -> None:
    """Replace several tables of one database together, each at ``<location>/<name>``."""
    publish_together([(database, location, tables)], location)


def publish_together(databases: Sequence[tuple[str, str, dict[str, DataFrame]]], root: str, from_themselves: bool = False,
                     buckets: dict[str, Buckets] | None = None) -> None:
    """Replace tables of several databases, given as ``(database, location, tables)``, in one switch.

    All new versions are written before the first table changes.  A run stopped while
    they take their places is completed by the next one with the same ``root``.  Set
    ``from_themselves`` if the new versions are made from the tables they replace.  Tables
    named in ``buckets`` are stored in buckets, so that joins on their column need no shuffle.
    """
    placed = [(database, name, f"{location.rstrip('/')}/{name}", df) for database, location, tables in databases for name, df in tables.items()]
    if not placed:
        return
    spark = placed[0][3].sparkSession
    for database, location, _ in databases:
        ensure_database(spark, database, location)
    for database, name, path, df in placed:
        if not from_themselves:
            _refuse_self_overwrite(df, path)
        _refuse_other_table(spark, database, name, path)
    buckets = buckets or {}
    replace_tables({path: df for _, _, path, df in placed}, root.rstrip("/"), {path: buckets[name] for _, name, path, _ in placed if name in buckets})
    for database, name, path, _ in placed:
        register_table(spark, database, name, path, buckets.get(name))


def _location_of(spark: SparkSession, name: str) -> str:
    info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
    return full_name(spark, unquote(info["Location"]))  # catalogs keep encoded URIs


def _refuse_other_table(spark: SparkSession, database: str, table: str, path: str) -> None:
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(name) and _location_of(spark, name) != full_name(spark, path):
        raise ValueError(f"{name} exists at {_location_of(spark, name)}, not at {path}")


def register_together(spark: SparkSession, databases: Sequence[tuple[str, str, Sequence[str]]]) -> None:
    """Give tables stored earlier their names again, in a session whose catalog does not know them."""
    for database, location, names in databases:
        ensure_database(spark, database, location)
        for name in names:
            register_table(spark, database, name, f"{location}/{name}")


def buckets_of(spark: SparkSession, name: str) -> Buckets | None:
    """How the table ``name`` is bucketed, if it is."""
    info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
    count = int(info.get("Num Buckets", 0))
    return Buckets(info["Bucket Columns"].strip("[]`"), count) if count else None


def register_table(spark: SparkSession, database: str, table: str, path: str, buckets: Buckets | None = None) -> None:
    """Make the Parquet files at ``path`` readable as ``database.table``."""
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(name):
        _refuse_other_table(spark, database, table, path)
        spark.catalog.refreshTable(name)
        if spark.table(name).schema == spark.read.parquet(path).schema and buckets_of(spark, name) == buckets:
            return
        # The table has another form now.  It lies at a path of its own, so this drops only its entry.
        spark.sql(f"DROP TABLE {name}")
    columns = dealt = ""
    if buckets:
        columns = "(" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema) + ")"
        dealt = f"CLUSTERED BY (`{buckets.column}`) SORTED BY (`{buckets.column}`) INTO {buckets.count} BUCKETS"
    spark.sql(f"CREATE TABLE {name} {columns} USING parquet {dealt} LOCATION {_quoted(path)}")


def mark_build(spark: SparkSession, root: str, token: str, status: str) -> None:
    """Record the state (``building`` or ``complete``) of the build ``token`` of ``root``."""
    spark.createDataFrame([(token, status)], "build string, status string").coalesce(1).write.mode(
        "overwrite"
    ).json(f"{root.rstrip('/')}/_complete")


def _marked_build(spark: SparkSession, root: str, status: str) -> str | None:
    mark = f"{root.rstrip('/')}/_complete"
    if not path_exists(spark, mark):
        return None
    rows = spark.read.schema("build string, status string").json(mark).collect()
    found = [r["build"] for r in rows if r["status"] == status]
    return found[0] if found else None


def completed_build(spark: SparkSession, root: str) -> str | None:
    """The token of the build that completed ``root``, or None if none did."""
    return _marked_build(spark, root, "complete")


def unfinished_build(spark: SparkSession, root: str) -> str | None:
    """The token of the build that was last begun in ``root`` and not completed, or None."""
    return _marked_build(spark, root, "building")


BUCKET = "bucket"
_ROWS_PER_BUCKET, _FIRST_BUCKETS = 1_000_000, 16


def _stored_buckets(spark: SparkSession, table: str) -> int | None:
    """The number of buckets of an upserted table; None if there is no table yet."""
    if path_exists(spark, f"{table}/_buckets"):
        return int(read_text(spark, f"{table}/_buckets"))
    return _FIRST_BUCKETS if path_exists(spark, table) else None


def upsert_latest(
    df_updates: DataFrame, table: str, key: list[str], order, buckets: int | None = None
) -> None:
    """Upsert ``df_updates`` into the Parquet table at ``table``, keeping per key the row with the largest ``order``.

    The table is partitioned by ``bucket = pmod(xxhash64(key), buckets)``.  Only
    the buckets the updates touch are read, merged and replaced (dynamic
    partition overwrite), so a merge costs the touched buckets, not the table.
    The merged rows are written below the checkpoint folder first, so the
    overwrite never reads what it replaces.  Re-applying the same updates
    leaves the table unchanged.  The number of buckets is stored with the table:
    by default it follows from the rows of the first upsert, and a later call that
    asks for another one is refused.
    """
    spark = df_updates.sparkSession
    stored = _stored_buckets(spark, table)
    if stored is not None and buckets not in (None, stored):
        raise ValueError(f"{table} has {stored} buckets, not {buckets}")
    others = [c for c in df_updates.columns if c not in key]
    latest = F.max(F.struct(order.alias("__order"), *[F.col(c) for c in others])).alias("__best")
    best = lambda rows: rows.groupBy(*key).agg(latest).select(*key, *[F.col(f"__best.{c}").alias(c) for c in others])
    updates = freeze(best(df_updates), "updates")
    if stored is None:
        stored = buckets or max(_FIRST_BUCKETS, -(-updates.count() // _ROWS_PER_BUCKET))
        write_text(spark, f"{table}/_buckets", str(stored))
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(stored)).alias(BUCKET)
    merged = updates
    if _has_rows(spark, table):
        # At most one value per bucket: a bounded collect.
        touched = sorted(r[0] for r in updates.select(bucket).distinct().collect())
        if not touched:
            return
        current = spark.read.parquet(table).where(F.col(BUCKET).isin(touched))
        merged = freeze(best(spread(current.drop(BUCKET).unionByName(updates), key)), "upsert")
    (
        merged.select("*", bucket).hint("rebalance", BUCKET)  # a large bucket is written by several tasks
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(table)
    )


def _has_rows(spark: SparkSession, table: str) -> bool:
    return any(name.startswith(f"{BUCKET}=") for name in names_in(spark, table))


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    """A table written by :func:`upsert_latest`, without its bucket column."""
    return spark.read.parquet(table).drop(BUCKET)
