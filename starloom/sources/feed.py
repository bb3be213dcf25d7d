"""Landed CSV files held as a table of physical lines: parsing, quarantine, audits.

Each ``file_name`` is one CSV file; a line repeated under the same ``(file_name,
line_no)`` (a reloaded file) counts once.  Line 1 is a header and is skipped
whatever it says: fields bind by position to the declared eleven-column schema.
Bad numbers become NULL and the rest of the row stays; short rows are padded
with NULL and long rows cut, so no data line is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import normalize_columns
from starloom.functions.csv_line import (
    empty_to_null,
    is_bad_decimal,
    is_bad_int,
    parse_decimal,
    parse_int,
    split_fields,
    strip_carriage_return,
)
from starloom.operators.numbering import dense_number
from starloom.schema import SOURCE_COLUMNS, SOURCE_HEADER
from starloom.sources.listings import distinct_lines

FILE_KEY = ["file_name", "line_no"]
FIELD_COUNT = len(SOURCE_COLUMNS)
# 1-based positions of the integer fields (cost, price range, votes) and the stars.
INT_FIELDS = [5, 10, 11]
DECIMAL_FIELDS = [8]


def clean_lines(lines: DataFrame) -> DataFrame:
    """Each file line once, without its trailing carriage return."""
    return distinct_lines(lines, FILE_KEY).withColumn("line", strip_carriage_return(F.col("line")))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header, with their split fields in ``fields``."""
    cleaned = clean_lines(lines)
    return cleaned.where((F.col("line_no") > 1) & (F.col("line") != "")).withColumn(
        "fields", split_fields(F.col("line"))
    )


def _typed_field(position: int, dtype) -> F.Column:
    raw = empty_to_null(F.get(F.col("fields"), position - 1))
    if dtype.typeName() == "integer":
        return parse_int(raw)
    if dtype.typeName() == "double":
        return parse_decimal(raw)
    return raw


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed rows under the source schema, normalised names, with file position.

    Output: ``file_name, line_no, landed_at`` and the eleven listing attributes.
    """
    parsed = data_lines(lines).select(
        *FILE_KEY,
        "landed_at",
        *[_typed_field(i + 1, t).alias(name) for i, (name, t) in enumerate(SOURCE_COLUMNS)],
    )
    return normalize_columns(parsed)


def ingest_lines(lines: DataFrame) -> DataFrame:
    """The staged table: ``id`` 1..N by file name, then line, and the 11 attributes."""
    parsed = parse_lines(lines)
    numbered = dense_number(parsed, [F.col("file_name").asc(), F.col("line_no").asc()], "id")
    return numbered.select("id", *[c for c in parsed.columns if c not in FILE_KEY + ["landed_at"]])


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines that do not fit the layout: ``file_name, line_no, reason, line``.

    ``field_count`` when a line has other than eleven fields; otherwise
    ``bad_number`` when a non-empty numeric field does not parse.
    """
    d = data_lines(lines)

    def field(i: int) -> F.Column:
        return F.get(F.col("fields"), i - 1)

    bad_number = None
    for i in INT_FIELDS:
        cond = is_bad_int(field(i))
        bad_number = cond if bad_number is None else bad_number | cond
    for i in DECIMAL_FIELDS:
        bad_number = bad_number | is_bad_decimal(field(i))
    reason = F.when(F.size("fields") != FIELD_COUNT, F.lit("field_count")).when(bad_number, F.lit("bad_number"))
    return d.select(*FILE_KEY, reason.alias("reason"), "line").where(F.col("reason").isNotNull())


def header_audit(lines: DataFrame, expected: str = SOURCE_HEADER) -> DataFrame:
    """Each file's header line and whether it equals ``expected`` exactly."""
    first = clean_lines(lines.where("line_no = 1")).select("file_name", "line")
    files = lines.select("file_name", F.lit(None).cast("string").alias("line"))
    headers = first.union(files).groupBy("file_name").agg(F.max("line").alias("header"))
    return headers.withColumn("matches_expected", F.coalesce(F.col("header") == F.lit(expected), F.lit(False)))


def reconcile(lines: DataFrame) -> DataFrame:
    """Per file: lines received, empty lines, malformed lines and rows staged."""
    cleaned = clean_lines(lines)
    per_file = cleaned.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when((F.col("line_no") > 1) & (F.col("line") == ""), 1).otherwise(0)).cast("bigint").alias("empty_lines"),
        F.sum(F.when((F.col("line_no") > 1) & (F.col("line") != ""), 1).otherwise(0)).cast("bigint").alias("staged_rows"),
    )
    bad = malformed_lines(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("malformed_lines"))
    return per_file.join(bad, "file_name", "left").select(
        "file_name",
        "lines",
        "empty_lines",
        F.coalesce(F.col("malformed_lines"), F.lit(0)).cast("bigint").alias("malformed_lines"),
        "staged_rows",
    )


FILE_HEADER_AUDIT_SQL = f"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM feed_lines),
heads AS (
  SELECT file_name,
         MAX(CASE WHEN line_no = 1 THEN regexp_replace(line, '\\r$', '') END) AS header
  FROM lines GROUP BY file_name
)
SELECT file_name, header, COALESCE(header = '{SOURCE_HEADER}', false) AS matches_expected FROM heads
"""
