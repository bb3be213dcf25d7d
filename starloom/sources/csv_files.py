"""Headered CSV files under the declared listing schema: reading, writing, staging.

Fields bind by position whatever the header says; bad numbers and empty fields
become NULL and short or long rows are padded or cut, so no line is lost.  Quotes
are doubled rather than backslash-escaped and outer spaces are kept, so a write
followed by a read is an exact round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.columns import normalize_columns
from starloom.operators.numbering import freeze
from starloom.schema import ATTRIBUTES, SOURCE_SCHEMA
from starloom.sources.tables import write_parquet

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

#: For files written here: an unquoted empty field is NULL, a quoted one is empty text, and
#: quoted text may hold line breaks.  The value stands for NULL and occurs in no text.
EXACT_READ = {"nullValue": "\x00null\x00", "multiLine": "true", "lineSep": "\n"}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType = SOURCE_SCHEMA, **options: str) -> DataFrame:
    """Read headered CSV files under ``schema``, binding fields by position.

    ``options`` override the defaults (for example ``encoding="ISO-8859-1"``
    for files that are not UTF-8, or ``mode``).
    """
    reader = spark.read.schema(schema).option("enforceSchema", "true").option("mode", "PERMISSIVE")
    for k, v in {**CSV_OPTIONS, **options}.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def write_listing_csv(rows: DataFrame, path: str) -> None:
    """Write the 11 attributes as headered CSV files under the source header names."""
    source_names = [f.name for f in SOURCE_SCHEMA.fields]
    out = rows.select(*[F.col(a).alias(n) for a, n in zip(ATTRIBUTES, source_names)])
    writer = out.write.mode("overwrite")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_listing_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Listing CSV files read under the declared schema, with normalised names."""
    return normalize_columns(csv_scan(spark, path, SOURCE_SCHEMA, **options))


def source_order_id(files: DataFrame, name: str = "id") -> DataFrame:
    """Number rows 1..N in the order they were read: file path, split, position.

    ``files`` must come straight from a file scan.  The file path and the start
    of the split come from the scan's hidden ``_metadata`` column.  A task reads a
    split from its first row to its last, so the arrival tags of a split have no gaps:
    its rows only move on by the rows of the splits before it, without a sort.
    """
    split = ["__file", "__block"]
    tagged = files.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__arrival"),
    )
    # Another scan could deal the splits in another way, so the tags are stored.
    tagged = freeze(tagged, "numbering")
    splits = tagged.groupBy(*split).agg(F.count(F.lit(1)).alias("__size"), F.min("__arrival").alias("__first"))
    # One row per split: a single-partition window over it is cheap.
    before = F.sum("__size").over(Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__size")
    starts = splits.select(*split, (before - F.col("__first") + F.lit(1)).alias("__shift"))
    numbered = tagged.join(F.broadcast(starts), split).withColumn(name, F.col("__arrival") + F.col("__shift"))
    return numbered.drop(*split, "__arrival", "__shift")


def ingest_csv_files(spark: SparkSession, path: str, staged: str, **options: str) -> DataFrame:
    """Landed CSV files to the staged Parquet table: ``id`` in read order, then the attributes.

    No cleaning, filtering or de-duplication; the staged table is replaced in full.
    """
    rows = source_order_id(read_listing_csv(spark, path, **options), "id")
    write_parquet(rows.select("id", *ATTRIBUTES), staged)
    return spark.read.parquet(staged)
