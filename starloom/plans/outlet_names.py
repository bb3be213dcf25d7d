"""Restaurant names that differ by damage or by a typing error.

Neither question compares all names with each other.  Names are looked up by parts that
must be equal, and only those found that way are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.numbering import freeze
from starloom.schema import OUTLET_KEY

#: The character that stands for bytes which could not be decoded.
DAMAGE = "�"
_PLACE = ["city", "locality", "length", "parts"]


def _parts(name: Column, parts: Column) -> Column:
    """``name`` cut into ``parts`` pieces of nearly equal length, as ``(part, piece)``."""
    edge = lambda i: F.floor(i * F.length(name) / parts).cast("int")
    piece = lambda i: F.struct(i.alias("part"), F.substring(name, edge(i) + 1, edge(i + 1) - edge(i)).alias("piece"))
    return F.transform(F.sequence(F.lit(0), parts - 1), piece)


def repair_outlet_names(rows: DataFrame) -> DataFrame:
    """Per damaged outlet: how many intact names at its place fit, and the name if only one does.

    A name with n damaged characters is cut into more than n parts, so at least one part is
    intact.  Intact names of the same length at the same place are indexed by their parts.  The
    rarest intact part of a damaged name finds its candidates, which are then compared in full.
    """
    outlets = rows.select(*OUTLET_KEY).dropna().distinct().withColumn("length", F.length("restaurant_name"))
    is_damaged = F.contains(F.col("restaurant_name"), F.lit(DAMAGE))
    harm = F.length("restaurant_name") - F.length(F.translate("restaurant_name", DAMAGE, ""))
    # Powers of two, so that few ways of cutting are needed at one place.
    damaged = outlets.where(is_damaged).withColumn("parts", F.pow(2, F.ceil(F.log2(harm + 1))).cast("int"))
    cuts = damaged.select(*_PLACE).distinct()
    indexed = (
        outlets.where(~is_damaged).withColumnRenamed("restaurant_name", "name").join(cuts, _PLACE[:3])
        .select(*_PLACE, "name", F.explode(_parts(F.col("name"), F.col("parts"))).alias("p")).select(*_PLACE, "p.*", "name")
    )
    key = [*_PLACE, "part", "piece"]
    sizes = indexed.groupBy(*key).agg(F.count(F.lit(1)).alias("names"))
    asked = damaged.select("restaurant_name", *_PLACE, F.explode(_parts(F.col("restaurant_name"), F.col("parts"))).alias("p"))
    asked = asked.select("restaurant_name", *_PLACE, "p.*").where(~F.contains(F.col("piece"), F.lit(DAMAGE)))
    rarest = asked.join(sizes, key, "left").groupBy("restaurant_name", *_PLACE).agg(
        F.min(F.struct(F.coalesce("names", F.lit(0)).alias("names"), "part", "piece")).alias("best")
    )
    # In a pattern one underscore stands for one character; the names' own special characters are escaped.
    escaped = F.regexp_replace("restaurant_name", r"([\\_%])", r"\\$1")
    pattern = F.replace(escaped, F.lit(DAMAGE), F.lit("_"))
    found = rarest.select("restaurant_name", *_PLACE, "best.*").join(indexed, key, "left")
    fits = F.when(F.like(F.col("name"), pattern), F.col("name"))
    counted = found.groupBy(*OUTLET_KEY).agg(F.count(fits).alias("candidates"), F.min(fits).alias("only"))
    return counted.select(*OUTLET_KEY, "candidates", F.when(F.col("candidates") == 1, F.col("only")).alias("repaired_name"))


def one_typo_apart(rows: DataFrame) -> DataFrame:
    """Pairs of names of which one becomes the other by one inserted, deleted or replaced character.

    Every name is listed without each of its characters in turn.  Two names of equal length
    differ in one place if they agree without it; a longer name becomes a shorter one if it
    equals it without one character.  So only true pairs meet, besides equal hashes, which a last
    comparison rules out.  ``rows`` holds each listing row once.
    """
    # Every step below starts from the names and their places, so these are counted once.
    counted = freeze(rows.where("restaurant_name IS NOT NULL").groupBy(*OUTLET_KEY).agg(F.count(F.lit(1)).alias("rows")), "places")
    places = counted.select(*OUTLET_KEY).dropna()
    in_place = F.col("city").isNotNull() & F.col("locality").isNotNull()
    spread = freeze(counted.groupBy(F.col("restaurant_name").alias("name")).agg(F.sum("rows").alias("rows"), F.count_if(in_place).alias("places")), "names")
    names = spread.select("name")
    length = F.length("name")
    short = names.where(length > 0).select("name", length.alias("length"), F.explode(F.sequence(F.lit(1), length)).alias("at"))
    rest = F.concat(F.expr("substring(name, 1, at - 1)"), F.expr("substring(name, at + 1)"))
    # By estimate these lists are as small as the names; the hint keeps them from being broadcast.
    short = short.select("name", "length", "at", F.xxhash64(rest).alias("rest")).hint("merge")
    other = short.withColumnRenamed("name", "other_name")
    replaced = short.join(other, ["length", "at", "rest"]).select("name", "other_name")
    whole = names.select(F.col("name").alias("other_name"), length.alias("shorter"), F.xxhash64("name").alias("rest"))
    deleted = short.join(whole, "rest").where(F.col("length") == F.col("shorter") + 1).select("name", "other_name")
    both = replaced.where("name < other_name").unionByName(deleted.select(F.least("name", "other_name").alias("name"), F.greatest("name", "other_name").alias("other_name")))
    pairs = both.where(F.levenshtein("name", "other_name", 1) == 1).distinct()

    known = pairs.join(spread, "name").withColumnsRenamed({"rows": "name_rows", "places": "name_places"})
    known = known.join(spread.withColumnsRenamed({"name": "other_name", "rows": "other_rows"}), "other_name")
    # The name with fewer places is looked up at those of the other.
    fewer = F.col("name_places") <= F.col("places")
    known = known.withColumns({"one": F.when(fewer, F.col("name")).otherwise(F.col("other_name")), "two": F.when(fewer, F.col("other_name")).otherwise(F.col("name"))})
    one, two = (places.withColumnRenamed("restaurant_name", c) for c in ("one", "two"))
    shared = known.select("one", "two").join(one, "one").join(two, ["two", "city", "locality"]).groupBy("one", "two").agg(F.count(F.lit(1)).alias("shared_places"))
    return known.join(shared, ["one", "two"], "left").select(
        "name", "other_name", "name_rows", "other_rows", F.coalesce("shared_places", F.lit(0)).cast("bigint").alias("shared_places")
    )


REPAIR_OUTLET_NAMES_SQL = """
WITH outlets AS (
  SELECT DISTINCT restaurant_name, city, locality FROM outlet_listings
  WHERE restaurant_name IS NOT NULL AND city IS NOT NULL AND locality IS NOT NULL
),
damaged AS (
  SELECT *, replace(regexp_replace(restaurant_name, '([\\\\_%])', '\\\\\\1', 'g'), chr(65533), '_') AS pattern
  FROM outlets WHERE contains(restaurant_name, chr(65533))
),
intact AS (SELECT * FROM outlets WHERE NOT contains(restaurant_name, chr(65533)))
SELECT d.restaurant_name, d.city, d.locality, COUNT(i.restaurant_name) AS candidates,
       CASE WHEN COUNT(i.restaurant_name) = 1 THEN MIN(i.restaurant_name) END AS repaired_name
FROM damaged d LEFT JOIN intact i
  ON i.city = d.city AND i.locality = d.locality AND i.restaurant_name LIKE d.pattern ESCAPE '\\'
GROUP BY d.restaurant_name, d.city, d.locality
"""
