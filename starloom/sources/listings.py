"""Typed listing rows and the rating bands, read from a folder of Parquet tables.

A landed file can be loaded twice from some line on, so one ``(source_file,
line_no)`` can occur more than once; such rows are equal in every column.  Every
job therefore starts from :func:`listing_rows`, which keeps each line once while
projecting only the columns the job needs, so the de-duplicating shuffle carries
narrow rows and the Parquet scan reads only those columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.spreading import spread
from starloom.schema import ATTRIBUTES, ROW_KEY


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``outlet_listings`` rows as delivered, repeated loads included."""
    return read_table(spark, tables_dir, "outlet_listings")


def distinct_lines(df: DataFrame, key: Sequence[str] = ROW_KEY) -> DataFrame:
    """Keep one row per file line.

    Rows sharing the key (a file line loaded more than once) are equal in every
    column, so removing duplicate rows over the projected columns keeps exactly
    one row per key.  That plans as a partial and a final hash aggregate, with no
    sort and no hot values: a key holds at most the number of times a file was
    loaded.  Large tables are dealt into more parts than the session's default, so
    that a task's rows do not grow with the table.  A stream remembers the keys it has
    seen, not the rows.  ``df`` must contain the key columns.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"line key columns missing: {missing}")
    return df.dropDuplicates(list(key)) if df.isStreaming else spread(df, key).distinct()


def listing_rows(
    spark: SparkSession,
    tables_dir: str,
    columns: Sequence[str] | None = None,
    *,
    with_key: bool = True,
) -> DataFrame:
    """Listing rows, each file line once, with the requested columns.

    ``columns`` defaults to the eleven listing attributes.  The key columns
    ``source_file`` and ``line_no`` lead the output unless ``with_key`` is false.
    """
    cols = list(ATTRIBUTES if columns is None else columns)
    wanted = ROW_KEY + [c for c in cols if c not in ROW_KEY]
    rows = distinct_lines(raw_listings(spark, tables_dir).select(*wanted))
    return rows if with_key else rows.select(*cols)


def listing_columns(spark: SparkSession, tables_dir: str, columns: Sequence[str]) -> DataFrame:
    """The requested columns of every delivered row, reloaded lines included.

    Only for duplicate-insensitive questions (minimum, maximum, distinct values):
    a reloaded line is an exact copy of a row already present, so it cannot
    change their answers, and skipping :func:`listing_rows` saves a shuffle of
    every row.
    """
    wanted = ROW_KEY + [c for c in columns if c not in ROW_KEY]
    return raw_listings(spark, tables_dir).select(*wanted)


def rating_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four text-rating bands with their star bounds (fixed, four rows)."""
    return read_table(spark, tables_dir, "rating_bands")


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of newer landed CSV files, repeated loads included."""
    return read_table(spark, tables_dir, "feed_lines")
