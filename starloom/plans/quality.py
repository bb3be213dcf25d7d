"""Data-quality checks over listing rows: validation, consistency, copies, text dirt.

Checks never repair values; they report or separate rows.  Per-row rules are
built-in column expressions, unpivoted with ``explode`` so one pass over the rows
produces every (row, finding) pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schema import ATTRIBUTES, FLAG_VALUES, ROW_KEY, TEXT_COLUMNS

REPLACEMENT_CHAR = "\ufffd"
CAPTURE_COLUMNS = ATTRIBUTES + ["scraped_at"]


def validation_reasons(flag_columns=("has_table_booking", "has_online_delivery")) -> Column:
    """Array of failed rule names for a listing row (empty when it passes)."""
    checks = [F.when(F.col(a).isNull(), F.lit(f"null_{a}")) for a in ATTRIBUTES]
    checks += [
        F.when(F.col(c).isNotNull() & ~F.col(c).isin(*FLAG_VALUES), F.lit(f"bad_{c}")) for c in flag_columns
    ]
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


def validate_listings(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split rows by the schema and flag-domain rules.

    Returns ``(passing rows, failing rows with their reasons, findings)`` where
    findings hold one ``(source_file, line_no, reason)`` per failed rule.
    """
    checked = rows.withColumn("__reasons", validation_reasons())
    passing = checked.where(F.size("__reasons") == 0).drop("__reasons")
    failing = checked.where(F.size("__reasons") > 0).withColumnRenamed("__reasons", "reasons")
    findings = failing.select(*ROW_KEY, F.explode("reasons").alias("reason"))
    return passing, failing, findings


def rating_text_consistency(rows: DataFrame, bands: DataFrame) -> DataFrame:
    """Rated rows whose text rating is not the band of their stars.

    The range condition is met once per distinct star value; listing rows then find
    their band by equality, so neither table has to be small.
    """
    rated = rows.where(F.col("rating_stars_out_of_5").isNotNull() & F.col("rating_in_text").isNotNull())
    b = bands.select(
        F.col("band").alias("expected_band"), F.col("lower_stars").alias("__lo"), F.col("upper_stars").alias("__hi")
    )
    stars = F.col("rating_stars_out_of_5")
    fits = (F.col("__lo") <= stars) & (F.col("__hi").isNull() | (stars < F.col("__hi")))
    banded = rated.select("rating_stars_out_of_5").distinct().join(b, fits, "left")
    matched = rated.join(banded, "rating_stars_out_of_5")
    return matched.where(
        F.col("expected_band").isNull() | (F.col("rating_in_text") != F.col("expected_band"))
    ).select(*ROW_KEY, "rating_stars_out_of_5", "rating_in_text", "expected_band")


def _first_position() -> Column:
    return F.min(F.struct(F.col("source_file"), F.col("line_no"))).alias("__first")


def duplicate_listing_rows(rows: DataFrame) -> DataFrame:
    """Captures (11 attributes and ``scraped_at``) held by two or more file lines."""
    groups = rows.groupBy(*CAPTURE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"), _first_position())
    return groups.where(F.col("copies") >= 2).select(
        "restaurant_name",
        "city",
        "locality",
        "scraped_at",
        "copies",
        F.col("__first.source_file").alias("first_file"),
        F.col("__first.line_no").alias("first_line"),
    )


def dedupe_listings(rows: DataFrame) -> DataFrame:
    """One row per capture: the copy with the smallest file, then line."""
    groups = rows.groupBy(*CAPTURE_COLUMNS).agg(_first_position())
    return groups.select(
        F.col("__first.source_file").alias("source_file"),
        F.col("__first.line_no").alias("line_no"),
        *CAPTURE_COLUMNS,
    )


def _unpivot_text(rows: DataFrame, keep: list[str]) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in TEXT_COLUMNS]
    return rows.select(*keep, F.explode(F.array(*entries)).alias("e")).select(*keep, "e.*")


def replacement_char_audit(rows: DataFrame) -> DataFrame:
    """Rows per (file, text column) whose value holds U+FFFD."""
    cells = _unpivot_text(rows, ["source_file"])
    return (
        cells.where(F.col("value").contains(REPLACEMENT_CHAR))
        .groupBy("source_file", "column_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _text_column_names(spark: SparkSession) -> DataFrame:
    return spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in TEXT_COLUMNS])).alias("column_name"))


def text_whitespace_audit(rows: DataFrame) -> DataFrame:
    """Distinct values with edge or doubled spaces, and rows affected, per text column."""
    cells = _unpivot_text(rows, [])
    edge = F.col("value").startswith(" ") | F.col("value").endswith(" ")
    double = F.col("value").contains("  ")
    dirty = (
        cells.where(F.col("value").isNotNull() & (edge | double))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_column = dirty.groupBy("column_name").agg(
        F.count(F.when(edge, F.lit(1))).alias("edge_space_values"),
        F.count(F.when(double, F.lit(1))).alias("double_space_values"),
        F.sum("n").alias("affected_rows"),
    )
    return _text_column_names(rows.sparkSession).join(per_column, "column_name", "left").select(
        "column_name",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("edge_space_values", "double_space_values", "affected_rows")
        ],
    )


def fold_text(c: Column) -> Column:
    """Trim outer spaces, collapse runs of spaces to one, lower-case."""
    return F.lower(F.regexp_replace(F.trim(c), " +", " "))


def chain_counts_folded_names(rows: DataFrame) -> DataFrame:
    """Rows and raw spellings per folded restaurant name."""
    return (
        rows.where(F.col("restaurant_name").isNotNull())
        .groupBy(fold_text(F.col("restaurant_name")).alias("folded_name"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("restaurant_name").alias("spellings"))
    )


_LISTING = "listing AS (SELECT DISTINCT * FROM outlet_listings)"

VALIDATE_LISTINGS_SQL = (
    f"WITH {_LISTING}\n"
    + "\nUNION ALL\n".join(
        [f"SELECT source_file, line_no, 'null_{a}' AS reason FROM listing WHERE {a} IS NULL" for a in ATTRIBUTES]
        + [
            f"SELECT source_file, line_no, 'bad_{c}' FROM listing WHERE {c} IS NOT NULL AND {c} NOT IN ('Yes', 'No')"
            for c in ("has_table_booking", "has_online_delivery")
        ]
    )
)

RATING_TEXT_CONSISTENCY_SQL = f"""
WITH {_LISTING}, r AS (
  SELECT l.source_file, l.line_no, l.rating_stars_out_of_5, l.rating_in_text, b.band AS expected_band
  FROM listing l LEFT JOIN rating_bands b
    ON b.lower_stars <= l.rating_stars_out_of_5
   AND (b.upper_stars IS NULL OR l.rating_stars_out_of_5 < b.upper_stars)
  WHERE l.rating_stars_out_of_5 IS NOT NULL AND l.rating_in_text IS NOT NULL
)
SELECT * FROM r WHERE expected_band IS NULL OR rating_in_text <> expected_band
"""

_CAPTURE = ", ".join(CAPTURE_COLUMNS)

DUPLICATE_LISTING_ROWS_SQL = f"""
WITH {_LISTING}
SELECT restaurant_name, city, locality, scraped_at, COUNT(*) AS copies,
       MIN(source_file) AS first_file,
       MIN(line_no) FILTER (WHERE source_file = first_file_of_group) AS first_line
FROM (SELECT *, MIN(source_file) OVER (PARTITION BY {_CAPTURE}) AS first_file_of_group FROM listing)
GROUP BY {_CAPTURE} HAVING COUNT(*) >= 2
"""

DEDUPE_LISTINGS_SQL = f"""
WITH {_LISTING}
SELECT source_file, line_no, {_CAPTURE} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY {_CAPTURE} ORDER BY source_file, line_no) AS pos FROM listing
) WHERE pos = 1
"""

REPLACEMENT_CHAR_AUDIT_SQL = (
    f"WITH {_LISTING}\n"
    + "\nUNION ALL\n".join(
        f"SELECT source_file, '{c}' AS column_name, COUNT(*) AS rows FROM listing "
        f"WHERE contains({c}, '{REPLACEMENT_CHAR}') GROUP BY source_file"
        for c in TEXT_COLUMNS
    )
)

CHAIN_COUNTS_FOLDED_NAMES_SQL = f"""
WITH {_LISTING}
SELECT lower(regexp_replace(trim(restaurant_name, ' '), ' +', ' ', 'g')) AS folded_name,
       COUNT(*) AS rows, COUNT(DISTINCT restaurant_name) AS spellings
FROM listing WHERE restaurant_name IS NOT NULL GROUP BY folded_name
"""

TEXT_WHITESPACE_AUDIT_SQL = (
    f"WITH {_LISTING}, cells AS (\n"
    + "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, {c} AS value FROM listing" for c in TEXT_COLUMNS)
    + "\n), names AS (\n"
    + "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name" for c in TEXT_COLUMNS)
    + """
), flagged AS (
  SELECT column_name, value,
         (starts_with(value, ' ') OR ends_with(value, ' ')) AS edge, contains(value, '  ') AS dbl
  FROM cells WHERE value IS NOT NULL
)
SELECT names.column_name,
       COUNT(DISTINCT CASE WHEN edge THEN value END) AS edge_space_values,
       COUNT(DISTINCT CASE WHEN dbl THEN value END) AS double_space_values,
       COUNT(CASE WHEN edge OR dbl THEN 1 END) AS affected_rows
FROM names LEFT JOIN flagged ON names.column_name = flagged.column_name
GROUP BY names.column_name
"""
)
